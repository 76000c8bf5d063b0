"""Incrementally load delivered CSV files and workbooks into the tables that other jobs read.

The load is idempotent, so rerun it whenever files arrive. A file is keyed by table, folder and
name: an unchanged file is skipped, and a changed file replaces all rows of its previous version.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.operators.columns import union_by_name
from daytally.operators.joins import lookup_join, semi_join, anti_join
from daytally.operators.running import with_offsets
from daytally.operators.totals import get_latest_per_key
from daytally.scratch import materialize, short_lived_scratch
from daytally.sinks.store import DELETED_COLUMN, Store, StoredTable
from daytally.sources import csv_files, layouts, tables, versions, workbooks
from daytally.sources.files import Paths, read_files
from daytally.sources.inspection import get_file_statuses
from daytally.sources.layouts import Layout

_LOCATION_KEYS = ("table_name", "folder", "file_name")
_FILE_KEYS = ("table_name", "file_id")

LOADED_FILES = StoredTable("loaded_files", keys=_LOCATION_KEYS)
UNUSABLE_WORKBOOKS = StoredTable("unusable_workbooks", keys=("kind", "file_id"))

_CSV_TABLE_LAYOUTS = {
    "pos_tickets": layouts.TICKET_CSV,
    "platform_orders_es": layouts.PLATFORM_CSV,
}
_WORKBOOK_TABLE_LAYOUTS = {
    "platform_orders_en": layouts.PLATFORM_WORKBOOK,
    "pos_orders": layouts.TILL_WORKBOOK,
    "ledger_entries": layouts.LEDGER_WORKBOOK,
    "store_registry": layouts.REGISTRY_WORKBOOK,
}


def load_folders(
    spark: SparkSession,
    data_dir: str,
    csv_paths: Mapping[str, Paths],
    workbook_paths: Mapping[str, Paths],
) -> None:
    """Recursively :func:`load` all files under the given paths, which are keyed by file kind."""
    file_dfs = (
        read_files(spark, recursive=True, **paths)
        for paths in (csv_paths, workbook_paths)
    )
    load(*file_dfs, Store(spark, data_dir))


def load(csv_files_df: DataFrame, workbook_files_df: DataFrame, store: Store) -> None:
    """Atomically update the six raw tables from DataFrames of CSV files and workbook files.

    Footer rows and duplicates are loaded as is, and cells stay strings. A workbook that is
    unreadable, lacks a header or is empty replaces nothing and is listed in ``UNUSABLE_WORKBOOKS``.
    """
    csv_files_df = _with_table_name(
        csv_files_df.filter(F.col("file_name").endswith(".csv")), _CSV_TABLE_LAYOUTS
    )
    workbook_files_df = _with_table_name(workbook_files_df, _WORKBOOK_TABLE_LAYOUTS)
    with short_lived_scratch(store.spark), store.batch("load") as batch:
        incoming_df = union_by_name(
            versions.digests(df, *_LOCATION_KEYS, "exported_at")
            for df in (csv_files_df, workbook_files_df)
        )
        loaded_df = store.read(
            LOADED_FILES, like=incoming_df.withColumn("load_no", F.lit(0).cast("long"))
        )
        changed_df = materialize(
            anti_join(incoming_df, loaded_df, [*_FILE_KEYS, "digest"]), "changed"
        )

        workbooks_df = workbooks.open_workbooks(
            lookup_join(
                workbook_files_df,
                changed_df.select(*_FILE_KEYS),
                _FILE_KEYS,
                "left_semi",
            ),
            layouts.WORKBOOK_LAYOUTS,
        )
        statuses_df = get_file_statuses(workbooks.describe_files(workbooks_df))
        batch.write(
            UNUSABLE_WORKBOOKS,
            statuses_df.withColumn(DELETED_COLUMN, F.col("status") == "ok"),
        )
        unusable_df = _with_table_name(
            statuses_df.filter("status != 'ok'"), _WORKBOOK_TABLE_LAYOUTS
        )

        new_files_df = batch.write(
            LOADED_FILES,
            _select_files_to_load(
                anti_join(changed_df, unusable_df, _FILE_KEYS), loaded_df
            ),
        )
        batch.write(
            versions.RETIRED_LOADS,
            semi_join(loaded_df, new_files_df, _LOCATION_KEYS).select("load_no"),
        )
        new_csvs_df = lookup_join(
            csv_files_df, new_files_df.select(*_FILE_KEYS), _FILE_KEYS, "left_semi"
        )
        for table in tables.DELIVERED_TABLES:
            table_files_df = new_files_df.filter(F.col("table_name") == table.name)
            rows_df = lookup_join(
                _extract_raw_rows(table.name, new_csvs_df, workbooks_df),
                table_files_df,
                ["file_id"],
                "inner",
            )
            numbered_df = rows_df.withColumn("row_id", versions.build_row_id())
            batch.write(table.stored, numbered_df.select(*table.schema.names))


def read_loaded_rows(store: Store) -> DataFrame:
    """Union all six tables and join each row to its source file's metadata.

    The string ``amount`` column of the CSV tables is renamed to ``amount_text``.
    """

    def read_table(table: tables.Table) -> DataFrame:
        df = table.read(store.spark, store.folder).drop(
            "folder", "file_name", "exported_at"
        )
        return (
            df.withColumnRenamed("amount", "amount_text")
            if table.name in _CSV_TABLE_LAYOUTS
            else df
        )

    rows_df = versions.with_origin(
        union_by_name(map(read_table, tables.DELIVERED_TABLES))
    )
    return lookup_join(rows_df, store.read(LOADED_FILES), ["load_no"]).drop(
        "load_no", "digest"
    )


def _with_table_name(
    files_df: DataFrame, table_layouts: Mapping[str, Layout]
) -> DataFrame:
    table_name = F.coalesce(
        *(
            F.when(F.col("kind") == layout.kind, name)
            for name, layout in table_layouts.items()
        )
    )
    return files_df.withColumn("table_name", table_name).filter(table_name.isNotNull())


def _select_files_to_load(changed_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return the changed files that are the latest for their location, with new ``load_no`` values."""
    existing_versions_df = anti_join(
        semi_join(loaded_df, changed_df, _LOCATION_KEYS), changed_df, _FILE_KEYS
    )
    order_cols = ["exported_at", "file_id"]
    latest_df = get_latest_per_key(
        union_by_name([changed_df, existing_versions_df]),
        _LOCATION_KEYS,
        order_cols,
        [*order_cols, "digest", "load_no"],
    )
    to_load_df = latest_df.filter("load_no IS NULL").withColumn("one", F.lit(1))
    max_load_no = loaded_df.agg(F.max("load_no")).first()[0] or 0
    return with_offsets(to_load_df, _FILE_KEYS, "one").select(
        *changed_df.columns, (F.col("offset") + max_load_no + 1).alias("load_no")
    )


def _extract_raw_rows(
    table_name: str, csv_files_df: DataFrame, workbooks_df: DataFrame
) -> DataFrame:
    if table_name in _CSV_TABLE_LAYOUTS:
        return csv_files.read_records(
            csv_files_df, _CSV_TABLE_LAYOUTS[table_name]
        ).drop("file_name")
    # Excel limits a sheet to about a million rows, which bounds the window partition size.
    source_row = F.row_number().over(Window.partitionBy("file_id").orderBy("sheet_row"))
    return workbooks.rows(workbooks_df, _WORKBOOK_TABLE_LAYOUTS[table_name]).withColumn(
        "source_row", source_row
    )
