"""Parse CSV exports into records, aligning columns by header name.

Spark's CSV reader aligns columns across files by position and does not expose a record's row number
within its file. These exports vary in column order and end with a footer, so each file is parsed
with Spark string functions instead, in a single pass and without a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.joins import lookup_join
from daytally.scratch import materialize
from daytally.sources.csv_syntax import (
    decode_text,
    get_record_at,
    split_cells,
    split_records,
    unquote,
)
from daytally.sources.layouts import Layout, null_if_missing, position_of

_DESCRIPTION_COLUMNS = ("file_id", "kind", "data_rows", "absent_headers")


def is_csv(layout: Layout) -> Column:
    """Return a predicate for this layout's CSV exports. ``.CSV`` and ``.csv.bak`` do not match."""
    return (F.col("kind") == layout.kind) & F.col("file_name").endswith(".csv")


def open_files(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the content of a layout's exports into trimmed ``headers`` and data ``records``.

    ``data_rows`` is the record count of the whole file. For a file that is split into parts,
    ``rows_before`` is the record count of the preceding parts.
    """
    exports_df = files_df.filter(is_csv(layout))
    has_parts = "part" in files_df.columns
    text = decode_text(F.col("content"))
    part = F.col("part") if has_parts else F.lit(0)
    header_cells = split_cells(get_record_at(text, layout.banner_rows))
    split_df = exports_df.select(
        "file_id",
        "kind",
        "file_name",
        part.alias("part"),
        F.transform(header_cells, lambda cell: F.trim(unquote(cell))).alias("headers"),
        split_records(text).alias("records"),
    )
    first_data_record = F.when(F.col("part") == 0, layout.banner_rows + 2).otherwise(1)
    parsed_df = split_df.withColumn(
        "records", F.slice("records", first_data_record, F.size("records"))
    )
    parsed_df = parsed_df.withColumn("data_rows", F.size("records").cast("long"))
    return (
        _propagate_file_metadata(parsed_df)
        if has_parts
        else parsed_df.withColumn("rows_before", F.lit(0))
    )


def _propagate_file_metadata(parsed_df: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("part")
    metadata_df = parsed_df.select(
        "file_id",
        "part",
        F.first("headers").over(running_window).alias("headers"),
        (F.sum("data_rows").over(running_window) - F.col("data_rows")).alias(
            "rows_before"
        ),
        F.sum("data_rows").over(file_window).alias("data_rows"),
    )
    return lookup_join(
        parsed_df.drop("headers", "data_rows"), metadata_df, ["file_id", "part"]
    )


def records_without_footer(footer_rows: int) -> Column:
    """Return the ``records`` of a parsed file or part, minus the file's last ``footer_rows``."""
    n_remaining = F.col("data_rows") - footer_rows - F.col("rows_before")
    n_records = F.greatest(F.least(n_remaining, F.size("records")), F.lit(0)).cast(
        "int"
    )
    return F.slice("records", 1, n_records)


def read_records(
    files_df: DataFrame, layout: Layout, footer_rows: int = 0
) -> DataFrame:
    """Return one row per data record in a layout's exports, with a string column per header.

    ``source_row`` is the 1-based record number within the file. Missing cells and columns are null.
    The last ``footer_rows`` records of each file are dropped regardless of their content.
    """
    return _explode_records(
        open_files(files_df, layout), layout.headers, footer_rows, F.posexplode
    )


def read_and_describe(
    files_df: DataFrame, layout: Layout, footer_rows: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`read_records` and :func:`describe_files` in a single materialized pass."""
    parsed_df = open_files(files_df, layout).withColumn(
        "absent_headers", layout.absent_headers()
    )
    metadata_cols = ["kind", "part", "data_rows", "absent_headers"]
    records_df = materialize(
        _explode_records(
            parsed_df, layout.headers, footer_rows, F.posexplode_outer, metadata_cols
        ),
        "records",
    )
    first_rows_df = records_df.filter("part = 0 AND coalesce(source_row, 1) = 1")
    return records_df.filter("source_row IS NOT NULL").drop(
        *metadata_cols
    ), first_rows_df.select(*_DESCRIPTION_COLUMNS)


def _explode_records(
    parsed_df: DataFrame,
    headers: Mapping[str, str],
    footer_rows: int,
    explode_fn: Callable[[Column], Column],
    metadata_cols: Sequence[str] = (),
) -> DataFrame:
    passthrough_cols = ["file_id", "file_name", *metadata_cols]
    exploded_df = parsed_df.withColumn(
        "positions", F.array(*map(position_of, headers.values()))
    ).select(
        *passthrough_cols,
        "rows_before",
        "positions",
        explode_fn(records_without_footer(footer_rows)).alias("index", "record"),
    )
    cells = (
        unquote(F.get("cells", F.col("positions")[index]))
        for index in range(len(headers))
    )
    record_struct = F.struct(*(cell.alias(name) for cell, name in zip(cells, headers)))
    source_row = (
        (F.col("rows_before") + F.col("index") + 1).cast("long").alias("source_row")
    )
    # The generator blocks predicate pushdown, which would otherwise split each record again.
    return (
        exploded_df.withColumn("cells", split_cells(F.col("record")))
        .select(*passthrough_cols, source_row, F.inline(F.array(record_struct)))
        .withColumns({name: null_if_missing(F.col(name)) for name in headers})
    )


def describe_files(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``data_rows`` and ``absent_headers`` for each export."""
    first_parts_df = open_files(files_df, layout).filter("part = 0")
    return first_parts_df.withColumn("absent_headers", layout.absent_headers()).select(
        *_DESCRIPTION_COLUMNS
    )
