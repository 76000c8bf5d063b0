"""Jobs that clean CSV exports into new CSV datasets, each keeping all columns of its source files.

Cells stay in arrays throughout, so the query plan does not grow with the number of distinct headers.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.errors import InputError
from daytally.functions.arrays import let
from daytally.functions.text import file_stem, plain_form
from daytally.operators.columns import union_by_name
from daytally.operators.joins import lookup_join
from daytally.operators.sizing import get_rows_per_slice
from daytally.rules import RULES
from daytally.scratch import materialize, short_lived_scratch
from daytally.sinks.csv import to_csv_line, read_csv_files, write_csv_files
from daytally.sinks.report import Report
from daytally.sinks.runs import RUN_NAME_PATTERN, RunLog
from daytally.sources import csv_files
from daytally.sources.csv_syntax import split_cells, unquote
from daytally.sources.files import Paths, as_list, read_files
from daytally.sources.layouts import (
    PLATFORM_CSV,
    TICKET_CSV,
    Layout,
    null_if_missing,
    position_of,
)

_TICKETS, _ORDERS = "tickets", "orders"
_PART_KEYS = ("file_id", "part")


def consolidate_folder(
    spark: SparkSession, input_paths: Paths, output_folder: str
) -> DataFrame:
    """Run :func:`consolidate_tickets` on the ticket files found recursively under the paths."""
    return consolidate_tickets(
        read_files(spark, recursive=True, pos=input_paths), output_folder
    )


def consolidate_tickets(
    files: DataFrame, output_folder: str, footer_rows: int = 1
) -> DataFrame:
    """Merge downloads with the same file name into one dataset per store, dropping footers.

    ``seq`` numbers a store's tickets by download and then by position within it. Duplicates are
    kept. Returns the ticket columns as written.
    """
    spark = files.sparkSession
    with short_lived_scratch(spark):
        raw_parts = csv_files.open_files(files, TICKET_CSV)
        trimmed = raw_parts.withColumn(
            "records", csv_files.records_without_footer(footer_rows)
        )
        parts = materialize(
            trimmed.withColumn("n_records", F.size("records")), "downloads"
        )
        parts = parts.filter("n_records > 0").drop("rows_before")
        # Merge each store's downloads into output files of about one slice of records each.
        chunked = (
            lookup_join(parts, _compute_file_offsets(parts), _PART_KEYS)
            .withColumn(
                "chunk", F.floor(F.col("rows_before") / get_rows_per_slice(spark))
            )
            .repartition(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                "file_name",
                "chunk",
            )
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("rows_before", "lines")))[
            "lines"
        ]
        merged = (
            _with_output_lines(chunked, TICKET_CSV, F.col("extras"), "file_name", "seq")
            .groupBy("file_name", "chunk", "dataset", "header")
            .agg(F.array_join(sorted_lines, "\n").alias("lines"))
        )
        _publish_csv_files(merged, output_folder, _TICKETS)
    return read_merged_tickets(spark, output_folder)


def clean_export(
    spark: SparkSession,
    input_paths: Paths,
    output_folder: str,
    noise_text: str = RULES.name_noise,
) -> DataFrame:
    """Run :func:`clean_export_files` on the platform exports at the given paths."""
    return clean_export_files(
        read_files(spark, platform=input_paths), output_folder, noise_text
    )


def clean_export_files(
    files: DataFrame, output_folder: str, noise_text: str = RULES.name_noise
) -> DataFrame:
    """Remove ``noise_text`` from every non-header cell of the platform exports, in a single pass.

    Returns the order columns as written, with each row's source file and record number.
    """

    def clean_cell(cell: Column) -> Column:
        return let(F.replace(cell, F.lit(noise_text)), null_if_missing)

    parts = csv_files.open_files(files, PLATFORM_CSV)
    extra_headers = _get_extra_headers(PLATFORM_CSV)
    # Repartition to avoid skew: platform files stored together in an archive could all go to one task.
    repartitioned = parts.repartition(
        files.sparkSession.sparkContext.defaultParallelism, *_PART_KEYS
    )
    cleaned = _with_output_lines(
        repartitioned, PLATFORM_CSV, extra_headers, "file_id", "source_row", clean_cell
    )
    _publish_csv_files(cleaned, output_folder, _ORDERS)
    file_id = F.col("file_id").cast(files.schema["file_id"].dataType)
    return read_cleaned_orders(files.sparkSession, output_folder).withColumn(
        "file_id", file_id
    )


def read_merged_tickets(spark: SparkSession, paths: Paths) -> DataFrame | None:
    """Read :func:`consolidate_tickets` output, or return None if the paths are not its output."""
    return _read_prepared_output(
        spark, paths, _TICKETS, ["file_name string", "seq long"], TICKET_CSV
    )


def read_cleaned_orders(spark: SparkSession, paths: Paths) -> DataFrame | None:
    """Read :func:`clean_export_files` output, or return None if the paths are not its output."""
    return _read_prepared_output(
        spark, paths, _ORDERS, ["file_id string", "source_row long"], PLATFORM_CSV
    )


def _compute_file_offsets(parts: DataFrame) -> DataFrame:
    """Compute each file's offset in its store (``rows_before``) and that store's extra headers.

    Only one narrow row per file is sorted; record numbers are derived from the file's offset.
    """
    running_total = F.sum("n_records").over(
        Window.partitionBy("file_name").orderBy(*_PART_KEYS)
    )
    offsets = parts.select(
        "file_name",
        *_PART_KEYS,
        (running_total - F.col("n_records")).alias("rows_before"),
    )
    extra_headers = (
        parts.select(
            "file_name", F.explode(_get_extra_headers(TICKET_CSV)).alias("header")
        )
        .groupBy("file_name")
        .agg(F.sort_array(F.collect_set("header")).alias("extras"))
    )
    return offsets.join(extra_headers, "file_name", "left").select(
        *_PART_KEYS, "rows_before", F.coalesce("extras", F.array()).alias("extras")
    )


def _get_extra_headers(layout: Layout) -> Column:
    return F.array_except("headers", F.lit(list(layout.headers.values())))


def _with_output_lines(
    parts: DataFrame,
    layout: Layout,
    extra_headers: Column,
    source_col: str,
    row_number_col: str,
    transform_cell: Callable[[Column], Column] = lambda cell: cell,
) -> DataFrame:
    """Add each file's CSV ``header`` and ``lines``.

    The column order is: source, record number, layout columns, extra columns.
    """

    def format_line(record: Column, index: Column) -> Column:
        def align_cells(cells: Column) -> Column:
            values = F.transform(
                "positions", lambda position: unquote(F.get(cells, position))
            )
            return F.transform(
                values, lambda cell: transform_cell(null_if_missing(cell))
            )

        lineage_cols = F.col(source_col), F.col("rows_before") + index + 1
        lineage_cells = F.array(*(value.cast("string") for value in lineage_cols))
        return to_csv_line(
            F.concat(lineage_cells, let(split_cells(record), align_cells))
        )

    headers = F.concat(F.lit(list(layout.headers.values())), extra_headers)
    # Keep the dataset name filesystem-safe and human-readable.
    stem = plain_form(file_stem(F.col("file_name")))
    # Use a generator because, unlike a projection, it is never inlined and re-evaluated per record.
    positions = F.explode(
        F.when(F.size("records") > 0, F.array(F.transform(headers, position_of)))
    )
    return parts.withColumn("positions", positions).select(
        "*",
        F.format_string("%.60s-%016x", stem, F.xxhash64(source_col)).alias("dataset"),
        to_csv_line(F.concat(F.lit([source_col, row_number_col]), headers)).alias(
            "header"
        ),
        F.array_join(F.transform("records", format_line), "\n").alias("lines"),
    )


def _publish_csv_files(df: DataFrame, output_folder: str, output_name: str) -> None:
    files = df.select("dataset", F.concat_ws("\n", "header", "lines").alias("content"))
    with Report(files.sparkSession, output_folder, "csv").new_run() as run_folder:
        write_csv_files(files, f"{run_folder}/{output_name}")


def _read_prepared_output(
    spark: SparkSession,
    paths: Paths,
    output_name: str,
    lineage_fields: Sequence[str],
    layout: Layout,
) -> DataFrame | None:
    """Read prepared CSVs from paths inside a run, or from an output folder's latest completed run."""

    def resolve_path(path: str) -> str | None:
        if re.search(rf"(^|/){RUN_NAME_PATTERN}/{output_name}(/|$)", path):
            return path
        latest_run = RunLog(spark, path).completed()[-1:]
        return f"{path}/{latest_run[0]}/{output_name}" if latest_run else None

    resolved_paths = list(map(resolve_path, as_list(paths)))
    if not any(resolved_paths):
        return None
    if not all(resolved_paths):
        raise InputError(
            f"Give the {output_name} either all as downloaded or all as prepared."
        )
    schema = StructType.fromDDL(
        ", ".join([*lineage_fields, *(f"{c} string" for c in layout.headers)])
    )
    return union_by_name(read_csv_files(spark, path, schema) for path in resolved_paths)
