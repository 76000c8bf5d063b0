"""CSV readers and writers that round-trip cell values exactly."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally import filesystem
from daytally.session import default_setting
from daytally.sources.csv_syntax import decode_text, split_cells, split_records, unquote

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
# The parser preallocates this many cells per record and cannot be configured to grow dynamically.
_PARSER_CELLS = 1 << 18
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new dataset with headers, doubled quotes and untrimmed cells."""
    writer = df.write.options(**_DIALECT)
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read :func:`write_csv` output. ``schema`` applies by position and defaults to all strings."""
    reader = spark.read.options(multiLine=True, recursiveFileLookup=True, **_DIALECT)
    return reader.csv(filesystem.escape_glob(path), schema, maxColumns=_PARSER_CELLS)


def to_csv_line(cells: Column) -> Column:
    """Serialize a string array as one CSV record in this dialect. Nulls become empty cells."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(reduce(or_, map(cell.contains, ',"\r\n')), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")


def write_csv_files(files_df: DataFrame, path: str) -> None:
    """Write each row's ``content`` as one file, partitioned by ``dataset``.

    Spark's CSV writer would force all datasets to share one schema.
    """
    files_df.write.partitionBy("dataset").option("maxRecordsPerFile", 1).text(path)
    output_glob = f"{filesystem.escape_glob(path)}/*/part-*.txt"
    filesystem.change_extension(files_df.sparkSession, output_glob, "csv")


def read_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv_files` output. ``schema`` applies by position.

    There are many files, each small enough to fit in a single value. Spark's CSV reader would spend
    longer initializing a parser per file than parsing it, and would run a listing task per folder.
    """
    with default_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files_df = reader.load(filesystem.escape_glob(path))
    records_df = files_df.select(
        F.posexplode(split_records(decode_text(F.col("content"))))
    ).filter("pos > 0")
    # Unlike a projection, a generator is not re-evaluated for each column that references it.
    cells_df = records_df.select(
        F.explode(F.array(split_cells(F.col("col")))).alias("cells")
    )
    cells = (
        F.nullif(unquote(F.get("cells", index)), F.lit(""))
        for index in range(len(schema))
    )
    return cells_df.select(
        *(cell.try_cast(f.dataType).alias(f.name) for cell, f in zip(cells, schema))
    )
