"""Size-based partitioning and broadcast heuristics. These affect performance, never results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally import filesystem

ROWS_PER_SLICE = "spark.daytally.rowsPerSlice"
ROWS_PER_TASK = "spark.daytally.rowsPerTask"

_DEFAULT_ROWS_PER_SLICE = 200_000
_DEFAULT_ROWS_PER_TASK = 200_000
# Up to this many partitions, Spark writes shuffle output without buffering rows, so it cannot
# spill. To stay within the limit, tasks may grow to a few times their target size.
_MAX_UNBUFFERED_PARTITIONS = 200
_MAX_TASK_GROWTH = 4
_MAX_BROADCAST_CELLS = 2_000_000
# Minimum input split size of Spark's file readers.
_MIN_SPLIT_BYTES = 4 << 20


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the session's target number of rows from one group for a task to sort."""
    return int(spark.conf.get(ROWS_PER_SLICE, str(_DEFAULT_ROWS_PER_SLICE)))


def repartition_for_sort(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition about ``n_rows`` rows by key so that each partition can be sorted in memory.

    By default Spark sizes partitions by compressed bytes, but a sort needs ten times that memory.
    """
    spark = df.sparkSession
    n_target = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    )
    if n_target <= 1:
        return df
    n_min = max(
        math.ceil(n_target / _MAX_TASK_GROWTH), spark.sparkContext.defaultParallelism
    )
    return df.repartition(max(min(n_target, _MAX_UNBUFFERED_PARTITIONS), n_min), *keys)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized numeric table and add a broadcast hint if it is at most 16 MB."""
    is_small = (
        materialized_df.count() * len(materialized_df.columns) <= _MAX_BROADCAST_CELLS
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single small file across all cores to parallelize expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if filesystem.is_file_smaller_than(
        df.sparkSession, path, n_cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(n_cores)
    return df
