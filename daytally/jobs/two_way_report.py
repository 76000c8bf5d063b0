"""Write the two-way reconciliation report from loaded tables or directly from CSV exports."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally import sheets
from daytally.jobs import preparation
from daytally.plans import coverage, two_way, unreadable
from daytally.plans.pair_columns import sort_for_report
from daytally.rules import RULES, STORE_DAY, Rules
from daytally.scratch import materialize
from daytally.session import default_setting
from daytally.sinks.report import Report, Sheet
from daytally.sources import csv_files, tables, typed
from daytally.sources.exports import Exports
from daytally.sources.files import Paths, read_files, with_row_id
from daytally.sources.inspection import find_invalid_files, require_rows
from daytally.sources.layouts import PLATFORM_CSV, TICKET_CSV, Layout


def from_folders(
    ticket_folders: Paths,
    platform_exports: Paths,
    report: Report,
    rules: Rules = RULES,
    *,
    footer_rows: int = 1,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Reconcile folders of ``<store>.csv`` ticket files with the platform's CSV exports.

    Either input may instead be the output of :mod:`daytally.jobs.preparation`. Merged tickets keep
    their store and skip footer removal, and cleaned orders are not cleaned again.
    """
    spark, file_metadata = report.spark, []
    if (merged := preparation.read_merged_tickets(spark, ticket_folders)) is not None:
        ticket_lines = _normalize_prepared_rows(merged, "file_name", "seq")
    else:
        files = read_files(spark, pos=ticket_folders)
        ticket_lines, ticket_metadata = _read_downloaded_rows(
            files, "tickets", TICKET_CSV, footer_rows
        )
        file_metadata.append(ticket_metadata)
    if (
        cleaned := preparation.read_cleaned_orders(spark, platform_exports)
    ) is not None:
        order_rows = _normalize_prepared_rows(cleaned, "file_id", "source_row")
        rules = replace(rules, name_noise="")
    else:
        files = read_files(spark, platform=platform_exports)
        order_rows, order_metadata = _read_downloaded_rows(
            files, "platform", PLATFORM_CSV
        )
        file_metadata.append(order_metadata)
    return _write_report(ticket_lines, order_rows, file_metadata, report, rules, strict)


def from_files(
    files: DataFrame,
    report: Report,
    rules: Rules = RULES,
    *,
    footer_rows: int = 1,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Reconcile a DataFrame of CSV files, using all of a store's downloads without their footers.

    Also writes the ``unreadable_cells`` and ``file_warnings`` sheets. With ``strict``, an
    unparseable amount fails the run before anything is written.
    """
    ticket_lines, ticket_metadata = _read_downloaded_rows(
        files, "tickets", TICKET_CSV, footer_rows
    )
    order_rows, order_metadata = _read_downloaded_rows(files, "platform", PLATFORM_CSV)
    return _write_report(
        ticket_lines,
        order_rows,
        [ticket_metadata, order_metadata],
        report,
        rules,
        strict,
    )


def from_tables(
    exports: Exports, report: Report, *, strict: bool = False
) -> dict[str, DataFrame]:
    """Reconcile the loaded tables. With ``strict``, an unparseable amount fails the run."""
    if strict:
        order_rows = exports.raw(tables.PLATFORM_ORDERS_ES)
        unreadable.raise_on_fatal(
            unreadable.check_two_way_inputs(
                exports.ticket_lines, order_rows, exports.rules
            )
        )
    tickets = materialize(exports.tickets.filter("is_channel"), "tickets")
    orders = materialize(exports.spanish_orders, "orders")
    return report.write(**_build_sheets(tickets, orders, exports.rules))


def _read_downloaded_rows(
    files: DataFrame, input_name: str, layout: Layout, footer_rows: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized records and the file metadata for one input."""
    require_rows(**{input_name: files.filter(csv_files.is_csv(layout))})
    records, file_metadata = csv_files.read_and_describe(files, layout, footer_rows)
    return with_row_id(records, "source_row"), file_metadata


def _normalize_prepared_rows(
    prepared: DataFrame, source_col: str, row_number_col: str
) -> DataFrame:
    """Add file, record and row IDs to prepared rows, and materialize them.

    An archive's numeric file IDs were written as strings, so they are zero-padded to sort numerically.
    """
    file_number = F.col(source_col).try_cast("long")
    file_id = F.coalesce(F.lpad(file_number.cast("string"), 19, "0"), source_col)
    normalized = prepared.withColumns(
        {"file_id": file_id, "source_row": F.col(row_number_col)}
    )
    # Spark's default 4 MB file open cost would create a task and an output file for every few stores.
    with default_setting(
        prepared.sparkSession, "spark.sql.files.openCostInBytes", "128k"
    ):
        return materialize(with_row_id(normalized, "source_row"), "records")


def _write_report(
    ticket_lines: DataFrame,
    order_rows: DataFrame,
    file_metadata: list[DataFrame],
    report: Report,
    rules: Rules,
    strict: bool,
) -> dict[str, DataFrame]:
    parse_errors = unreadable.check_two_way_inputs(ticket_lines, order_rows, rules)
    if strict:
        unreadable.raise_on_fatal(parse_errors)
    tickets = typed.tickets(ticket_lines, rules)
    orders = typed.spanish_orders(order_rows, rules)
    warnings = (
        {"file_warnings": find_invalid_files(*file_metadata)} if file_metadata else {}
    )
    return report.write(
        **_build_sheets(tickets, orders, rules),
        unreadable_cells=parse_errors,
        **warnings,
    )


def _build_sheets(
    tickets: DataFrame, orders: DataFrame, rules: Rules
) -> dict[str, Sheet]:
    store_view = two_way.store_view(
        sort_for_report(two_way.pairs(tickets, orders, rules.tolerance))
    )
    summary = two_way.summary(two_way.compute_daily_totals(tickets, orders)).orderBy(
        *STORE_DAY
    )
    cancelled = two_way.cancellations(orders)
    titles = sheets.TWO_WAY_TITLES
    return {
        "summary": Sheet(summary, sheets.TWO_WAY_SUMMARY, titles["summary"]),
        "store_view": Sheet(
            store_view, sheets.TWO_WAY_STORE_VIEW, titles["store_view"]
        ),
        "cancellations": Sheet(
            cancelled, sheets.TWO_WAY_CANCELLATIONS, titles["cancellations"]
        ),
        "coverage_warnings": Sheet(coverage.find_coverage_gaps(tickets, orders)),
    }
