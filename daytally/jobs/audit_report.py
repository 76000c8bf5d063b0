"""Write the three-way audit report from loaded tables or directly from workbooks.

``pairing`` selects the detail sheets written between the summary and the cancellations:

- ``amount``: pairs matched by amount rank, plus their store view.
- ``sequence``: a drill-down from the summary to pairs matched by order number.
- ``both``: the ``amount`` sheets, plus pairs matched by order number.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame

from daytally import sheets
from daytally.plans import registry, three_way, unreadable, worksheets
from daytally.plans.pair_columns import sort_for_report
from daytally.rules import RULES, Rules
from daytally.scratch import cached
from daytally.sinks.report import Report, Sheet
from daytally.sources import summed, tables, typed, workbooks
from daytally.sources.exports import Exports
from daytally.sources.files import Paths, read_files, with_row_id
from daytally.sources.inspection import find_invalid_files, require_rows
from daytally.sources.layouts import WORKBOOK_LAYOUTS, Layout

PairingStrategy = Literal["amount", "sequence", "both"]


class _RawInputs(NamedTuple):
    """The four inputs before type casting. Field names match the workbook kinds."""

    ledger: DataFrame
    pos: DataFrame
    platform: DataFrame
    registry: DataFrame


def run_from_folders(
    ledger_paths: Paths,
    registry_paths: Paths,
    platform_paths: Paths,
    till_paths: Paths,
    report: Report,
    rules: Rules = RULES,
    *,
    pairing: PairingStrategy = "amount",
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run the audit on workbooks, with each input given as file or folder paths."""
    files_df = read_files(
        report.spark,
        ledger=ledger_paths,
        registry=registry_paths,
        platform=platform_paths,
        pos=till_paths,
    )
    return run_from_files(files_df, report, rules, pairing=pairing, strict=strict)


def run_from_files(
    files_df: DataFrame,
    report: Report,
    rules: Rules = RULES,
    *,
    pairing: PairingStrategy = "amount",
    strict: bool = False,
    layouts: Sequence[Layout] = WORKBOOK_LAYOUTS,
) -> dict[str, DataFrame]:
    """Run the audit on a DataFrame of workbook files, combining all registry workbooks into one.

    Also writes the ``unusable_workbooks`` and ``unreadable_cells`` sheets. With ``strict``, an
    unparseable timestamp on a sale or an audited order fails the run.
    """
    workbooks_df = workbooks.open_workbooks(files_df, layouts)
    inputs = _RawInputs(
        **{
            layout.kind: with_row_id(workbooks.rows(workbooks_df, layout), "sheet_row")
            for layout in layouts
        }
    )
    _validate_inputs(inputs, rules, strict)
    warning_sheets = {
        "unusable_workbooks": find_invalid_files(
            workbooks.describe_files(workbooks_df)
        ),
        "unreadable_cells": unreadable.check_audit_inputs(*inputs, rules),
    }
    return _write_report(inputs, report, rules, pairing, **warning_sheets)


def run_from_tables(
    exports: Exports,
    report: Report,
    *,
    pairing: PairingStrategy = "amount",
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run the audit on the loaded tables."""
    inputs = _RawInputs(
        ledger=exports.raw(tables.LEDGER_ENTRIES),
        pos=exports.raw(tables.POS_ORDERS),
        platform=exports.raw(tables.PLATFORM_ORDERS_EN),
        registry=exports.raw(tables.STORE_REGISTRY),
    )
    _validate_inputs(inputs, exports.rules, strict)
    return _write_report(inputs, report, exports.rules, pairing)


def save_review_lines(exports: Exports, report: Report) -> DataFrame:
    """Write the pairs matched by order number, sorted by store, day and signed difference."""
    lines_df = worksheets.pairs_by_difference(
        exports.till_orders, exports.mapped_orders
    )
    return report.write(lines=lines_df.orderBy("line_no"))["lines"]


def _validate_inputs(inputs: _RawInputs, rules: Rules, strict: bool) -> None:
    require_rows(**inputs._asdict())
    if strict:
        unreadable.raise_on_fatal(unreadable.check_audit_inputs(*inputs, rules))


def _write_report(
    inputs: _RawInputs,
    report: Report,
    rules: Rules,
    pairing: PairingStrategy,
    **warning_sheets: DataFrame,
) -> dict[str, DataFrame]:
    if pairing not in get_args(PairingStrategy):
        raise ValueError(
            f"pairing must be one of {get_args(PairingStrategy)}, not {pairing!r}."
        )
    ledger_df = typed.ledger_entries(inputs.ledger, rules)
    till_df = typed.till_orders(inputs.pos, rules)
    orders_df = typed.english_orders(inputs.platform, rules)
    mapped_df = typed.map_stores(orders_df, inputs.registry)

    summary_df = three_way.summary(
        ledger_df, till_df, summed.sum_active_orders(orders_df, inputs.registry)
    )
    cancelled_df = three_way.get_cancellations(mapped_df)
    titles = sheets.AUDIT_TITLES
    output_sheets = {
        "summary": Sheet(summary_df, sheets.THREE_WAY_SUMMARY, titles["summary"]),
        "cancellations": Sheet(
            cancelled_df, sheets.THREE_WAY_CANCELLATIONS, titles["cancellations"]
        ),
        "unmapped_names": registry.unmapped_names(orders_df, inputs.registry),
        **warning_sheets,
    }
    if pairing == "sequence":
        with cached(summary_df):
            detail_df = three_way.build_drilldown(
                summary_df, three_way.build_pair_sheet(till_df, mapped_df, "sequence")
            )
            drilldown_sheet = Sheet(
                sort_for_report(detail_df), sheets.DRILLDOWN, titles["drilldown"]
            )
            return report.write(**output_sheets, drilldown=drilldown_sheet)

    if pairing == "both":
        sequence_pairs_df = sort_for_report(
            three_way.build_pair_sheet(till_df, mapped_df, "sequence")
        )
        output_sheets["sequence_pairs"] = Sheet(
            sequence_pairs_df, sheets.SEQUENCE_PAIRS
        )
    with cached(
        sort_for_report(three_way.build_pair_sheet(till_df, mapped_df, "amount"))
    ) as pairs_df:
        store_view_df = three_way.store_view(pairs_df)
        output_sheets["pairs"] = Sheet(pairs_df, sheets.AMOUNT_PAIRS, titles["pairs"])
        output_sheets["store_view"] = Sheet(
            store_view_df, sheets.THREE_WAY_STORE_VIEW, titles["store_view"]
        )
        return report.write(**output_sheets)
