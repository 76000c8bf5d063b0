"""Jobs that load delivered files into typed tables.

Each job takes a DataFrame of files, which :func:`daytally.sources.files.read_files` builds from
folders.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.times import time_of_day
from daytally.operators.columns import union_by_name
from daytally.operators.joins import lookup_join, semi_join, anti_join
from daytally.rules import RULES, Rules
from daytally.scratch import materialize
from daytally.sinks.report import Report
from daytally.sinks.store import DELETED_COLUMN, Store, StoredTable
from daytally.sources import csv_files, layouts, typed, workbooks
from daytally.sources.inspection import find_invalid_files
from daytally.sources.versions import digests

LEDGER_BANNER_ROWS = layouts.LEDGER_WORKBOOK.banner_rows

LOADED_FILES = StoredTable("loaded_files", keys=("file_id",))
TICKETS = StoredTable("tickets", keys=("file_id",))
QUARANTINE = StoredTable("quarantine", keys=("file_id",))


def load_tickets(files: DataFrame, store: Store, rules: Rules = RULES) -> DataFrame:
    """Insert tickets from new files and replace those from files whose content has changed.

    A channel ticket with a non-null but unparseable amount is written to the quarantine table with
    its raw value. Returns all stored tickets with a ``quarantined`` flag.
    """
    ticket_files = files.filter(csv_files.is_csv(layouts.TICKET_CSV))
    incoming = digests(ticket_files)
    loaded = store.read(LOADED_FILES, like=incoming)
    changed = materialize(anti_join(incoming, loaded, incoming.columns), "changed")
    files_to_load = lookup_join(ticket_files, changed, ["file_id"], "left_semi")
    records = csv_files.read_records(files_to_load, layouts.TICKET_CSV, footer_rows=1)
    is_unparseable = F.col("raw_amount").isNotNull() & F.col("amount").isNull()
    tickets = typed.tickets(
        records.withColumn("raw_amount", F.col("amount")), rules
    ).select(
        "file_id",
        "source_row",
        "store",
        "tender",
        "amount",
        "order_ts",
        "business_date",
        time_of_day(F.col("order_ts")).alias("order_time"),
        "employee",
        "order_id",
        (F.col("is_channel") & is_unparseable).alias("quarantined"),
        "raw_amount",
    )
    tickets = materialize(tickets, "tickets")
    tickets = tickets.withColumn(DELETED_COLUMN, F.lit(False))
    # Tombstones delete a file's old rows even if its new content has no rows for that table.
    tombstones = semi_join(loaded, changed, ["file_id"]).select("file_id")
    tombstones = tombstones.withColumn(DELETED_COLUMN, F.lit(True))
    updates = {
        TICKETS: union_by_name(
            [tickets.filter("NOT quarantined").drop("raw_amount"), tombstones]
        ),
        QUARANTINE: union_by_name([tickets.filter("quarantined"), tombstones]),
    }
    with store.batch("load") as batch:
        for table, df in {**updates, LOADED_FILES: changed}.items():
            batch.write(table, df)
    store.compact_if_due(*updates, LOADED_FILES)
    stored_dfs = (store.read(table, like=df) for table, df in updates.items())
    return union_by_name(stored_dfs).drop("raw_amount", DELETED_COLUMN)


def load_ledger(
    files: DataFrame,
    report: Report,
    rules: Rules = RULES,
    banner_rows: int = LEDGER_BANNER_ROWS,
) -> DataFrame:
    """Write and return the entries of all valid ledger workbooks, regardless of channel."""
    layout = replace(layouts.LEDGER_WORKBOOK, banner_rows=banner_rows)
    workbooks_df = workbooks.open_workbooks(files, [layout])
    entries = typed.ledger_entries(workbooks.rows(workbooks_df, layout), rules).select(
        "file_id", "sheet_row", "business_date", "entry_id", "reference", "amount"
    )
    return _write_rows(entries, workbooks_df, report)


def load_platform_orders(
    files: DataFrame, report: Report, rules: Rules = RULES
) -> DataFrame:
    """Write and return the orders of all valid platform workbooks.

    ``store`` is looked up in the registry workbooks in ``files``, and is null if there is no match.
    """
    input_layouts = [layouts.PLATFORM_WORKBOOK, layouts.REGISTRY_WORKBOOK]
    workbooks_df = workbooks.open_workbooks(files, input_layouts)
    order_rows, registry = (
        workbooks.rows(workbooks_df, layout) for layout in input_layouts
    )
    orders = typed.map_stores(
        typed.english_orders(order_rows, rules), registry, "left"
    ).select("file_id", "sheet_row", "store", *layouts.PLATFORM_WORKBOOK.headers)
    return _write_rows(orders, workbooks_df, report)


def load_till_orders(
    files: DataFrame, report: Report, rules: Rules = RULES
) -> DataFrame:
    """Write and return the orders of all valid till workbooks, regardless of type and status."""
    layout = layouts.TILL_WORKBOOK
    workbooks_df = workbooks.open_workbooks(files, [layout])
    orders = typed.till_orders(workbooks.rows(workbooks_df, layout), rules).select(
        "file_id", "sheet_row", *layout.headers, "comment_ref"
    )
    return _write_rows(orders, workbooks_df, report)


def _write_rows(df: DataFrame, workbooks_df: DataFrame, report: Report) -> DataFrame:
    invalid_files = find_invalid_files(workbooks.describe_files(workbooks_df))
    return report.write(rows=df, unusable_workbooks=invalid_files)["rows"]
