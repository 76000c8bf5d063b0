"""Atomic output using commit markers.

Each run writes under a unique name, then creates an empty marker file with that name. Readers only
see runs that have a marker. This requires no rename or overwrite, so it is as safe on an object
store as on HDFS. Concurrent writers to the same folder are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from daytally import filesystem

RUN_NAME_PATTERN = r"\d{8}-[0-9a-f]{8}-[A-Za-z0-9_.-]+"


class RunLog:
    """A commit log of the completed runs in one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._markers = f"{folder}/_completed"

    def completed(self) -> list[str]:
        """Return the names of the completed runs, oldest first."""
        return filesystem.list_names(self._spark, self._markers)

    @contextmanager
    def new_run(self, label: str) -> Iterator[str]:
        """Yield a new run name, and commit the run if the block succeeds."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A run label takes letters, digits and '_.-' only, not {label!r}."
            )
        last_number = max(
            (int(name.partition("-")[0]) for name in self.completed()), default=0
        )
        name = f"{last_number + 1:08d}-{uuid.uuid4().hex[:8]}-{label}"
        yield name
        filesystem.create_marker(self._spark, f"{self._markers}/{name}")


def label_of(run: str) -> str:
    """Extract the label from a run name."""
    return run.split("-", 2)[2]
