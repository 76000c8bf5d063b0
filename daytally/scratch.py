"""Intermediate results. Tables are written to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from daytally.filesystem import TemporaryFolder, escape_glob

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scratch_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lasts until the current scratch scope or the application ends."""
    folder = _current_scratch_folder.get() or _get_application_folder(
        spark, get_scratch_root(spark)
    )
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and freezing its rows."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


def materialize_with_cleanup(
    spark: SparkSession, prefix: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the scratch tables it created."""
    path = new_scratch_path(spark, prefix)
    with short_lived_scratch(spark):
        return _write_and_read_back(build_df(), path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs do not accumulate them."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    token = _current_scratch_folder.set(folder)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        folder.remove()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write, unless the session already configures it.

    The written table makes these files redundant. Left to garbage collection, they would
    accumulate across steps.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root folder for intermediate tables. It must be configured outside local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
