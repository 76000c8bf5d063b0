"""Named queries over a data directory. Each is a function of ``(spark, data_dir)``.

A query that wraps a job runs it in a new scratch directory and returns the saved output.
To set the output directory or use custom rules, call the job or plan directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daytally.queries import (
    analysis,
    files,
    incremental,
    learning,
    matching,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (
        reports,
        files,
        quality,
        matching,
        analysis,
        incremental,
        streams,
        learning,
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
