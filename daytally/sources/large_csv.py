"""Split CSV files that are too large for one task into parts aligned on record boundaries.

Spark splits a text file at any newline, but a quoted field can contain newlines too. Each chunk of
lines is therefore scanned twice: once assuming it starts outside quotes and once assuming it starts
inside. These two flags per chunk determine the actual quote state at each boundary, and a chunk
that starts inside quotes is merged with the previous one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally import filesystem
from daytally.functions.text import decode_uri_path
from daytally.operators.joins import lookup_join
from daytally.scratch import materialize
from daytally.sources.csv_syntax import ends_inside_quotes

_LINES_PER_CHUNK = 20_000


def split_into_parts(
    spark: SparkSession, paths: Sequence[str], lines_per_chunk: int = _LINES_PER_CHUNK
) -> DataFrame:
    """Split each file into consecutive rows of ``path``, zero-based ``part`` and ``content``."""
    lines = spark.read.text(
        list(map(filesystem.escape_glob, paths)), lineSep="\n"
    ).select(
        decode_uri_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.concat("value", F.lit("\n")).alias("content"),
    )
    chunk_key = F.struct(
        "split", F.expr(f"line div {lines_per_chunk}").alias("number")
    ).alias("piece")
    chunks = lines.groupBy("path", chunk_key).agg(_concat_ordered_by("line"))
    chunks = chunks.withColumns(
        {
            "opens": ends_inside_quotes(F.col("content")),
            "stays_open": ends_inside_quotes(F.concat(F.lit('"'), "content")),
        }
    )
    chunks = materialize(chunks, "pieces")
    numbered_chunks = lookup_join(
        chunks, _assign_part_numbers(chunks), ["path", "piece"]
    )
    parts = numbered_chunks.groupBy("path", "part").agg(_concat_ordered_by("piece"))
    return materialize(
        parts.withColumn("content", F.col("content").cast("binary")), "parts"
    )


def _concat_ordered_by(order_col: str) -> Column:
    sorted_structs = F.sort_array(F.collect_list(F.struct(order_col, "content")))
    return F.array_join(sorted_structs["content"], "").alias("content")


def _assign_part_numbers(chunks: DataFrame) -> DataFrame:
    """Assign each chunk a part number by tracking the quote state through the file.

    A chunk whose end state does not depend on its start state resets the quote state. Any other
    chunk toggles it if ``opens`` is true.
    """
    file_window = Window.partitionBy("path").orderBy("piece")
    reset_window = Window.partitionBy("path", "n_resets").orderBy("piece")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        chunks.withColumn(
            "n_resets", F.count_if(F.expr("opens = stays_open")).over(file_window)
        )
        .withColumn("ends_record", F.count_if("opens").over(reset_window) % 2 == 0)
        .select(
            "path",
            "piece",
            F.count_if("ends_record").over(preceding_window).alias("part"),
        )
    )
