"""Data quality checks to run on a delivery before reconciliation."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import InputError
from daytally.operators.columns import union_by_name
from daytally.plans import unreadable
from daytally.scratch import materialize
from daytally.sinks.report import Report
from daytally.sources import csv_files, inspection, tables, workbooks
from daytally.sources.exports import Exports
from daytally.sources.layouts import CSV_LAYOUTS, WORKBOOK_LAYOUTS

_LAYOUTS = {"csv": CSV_LAYOUTS, "workbook": WORKBOOK_LAYOUTS}


def check_files(
    csv_files_df: DataFrame | None, workbook_files_df: DataFrame | None, report: Report
) -> dict[str, DataFrame]:
    """Validate the CSV files for a two-way run, the workbooks for an audit, or both.

    The ``files`` sheet gives each file a status: ``ignored``, ``unreadable``, ``empty``,
    ``missing_columns`` or ``ok``. Corrupt files never fail the job. The ``absent_inputs`` sheet
    lists the required inputs that have no file with status ``ok``.
    """
    statuses_by_source = {}
    if csv_files_df is not None:
        is_csv_export = reduce(or_, map(csv_files.is_csv, CSV_LAYOUTS))
        metadata_dfs = (
            csv_files.describe_files(csv_files_df, layout) for layout in CSV_LAYOUTS
        )
        statuses_by_source["csv"] = (
            inspection.get_file_statuses(*metadata_dfs),
            inspection.find_ignored_files(csv_files_df, is_csv_export),
        )
    if workbook_files_df is not None:
        workbooks_df = workbooks.open_workbooks(workbook_files_df, WORKBOOK_LAYOUTS)
        statuses_by_source["workbook"] = (
            inspection.get_file_statuses(workbooks.describe_files(workbooks_df)),
            inspection.find_ignored_files(
                workbook_files_df, workbooks.is_workbook(WORKBOOK_LAYOUTS)
            ),
        )
    if not statuses_by_source:
        raise InputError("There are no files to check.")

    statuses_df = union_by_name(
        union_by_name(dfs).select(F.lit(source).alias("source"), "*")
        for source, dfs in statuses_by_source.items()
    )
    statuses_df = materialize(statuses_df, "statuses")
    required_inputs = F.array(
        *(
            F.struct(F.lit(source).alias("source"), F.lit(layout.kind).alias("kind"))
            for source in statuses_by_source
            for layout in _LAYOUTS[source]
        )
    )
    valid_inputs_df = statuses_df.filter("status = 'ok'").agg(
        F.collect_set(F.struct("source", "kind")).alias("inputs")
    )
    missing_inputs_df = valid_inputs_df.select(
        F.inline(F.array_except(required_inputs, "inputs"))
    )
    return report.write(files=statuses_df, absent_inputs=missing_inputs_df)


def quarantine_cells(
    exports: Exports, report: Report, *, strict: bool = False
) -> DataFrame:
    """Write and return every unparseable amount and timestamp in the loaded tables.

    With ``strict``, a fatal finding raises after the write, so the output is available for triage.
    """
    audit_tables = (tables.LEDGER_ENTRIES, tables.POS_ORDERS, tables.PLATFORM_ORDERS_EN)
    findings_df = unreadable.check_two_way_inputs(
        exports.ticket_lines, exports.raw(tables.PLATFORM_ORDERS_ES), exports.rules
    ).unionByName(
        unreadable.check_audit_inputs(
            *map(exports.raw, audit_tables), exports.registry, exports.rules
        )
    )
    quarantine_df = report.write(quarantine=findings_df)["quarantine"]
    if strict:
        unreadable.raise_on_fatal(quarantine_df)
    return quarantine_df
