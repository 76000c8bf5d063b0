"""Apply a Python function to the rows of a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows converted to Python objects at a time, and target row count of a numeric batch.
_OBJECT_BATCH_ROWS = 256
_NUMERIC_BATCH_ROWS = 100_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each task holds several off-heap copies of its batch, and larger batches are no faster.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator, producing rows that match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_weight(
            func(_rows(batches)), _OBJECT_BATCH_ROWS, lambda row: 1
        ):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    use_small_batches(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_numeric_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like :func:`map_rows`, but each output tuple expands to one row per element of its first array.

    The remaining fields are arrays of the same length, or scalars repeated for each of those rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in batch_by_weight(
            func(_rows(batches)), _NUMERIC_BATCH_ROWS, lambda chunk: len(chunk[0])
        ):
            lengths = [len(first) for first, *_ in chunks]
            columns = [
                (
                    np.concatenate(values)
                    if np.ndim(values[0])
                    else np.repeat(values, lengths)
                )
                for values in zip(*chunks)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    use_small_batches(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def batch_by_weight(
    items: Iterable, target_weight: int, weight_func: Callable
) -> Iterator[list]:
    """Yield consecutive batches, ending each once its total weight reaches ``target_weight``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_func(item)
        if batch_weight >= target_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _OBJECT_BATCH_ROWS):
            columns = batch.slice(start, _OBJECT_BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))
