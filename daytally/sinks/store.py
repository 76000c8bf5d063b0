"""Merge-on-read Parquet tables maintained by incremental and streaming jobs.

A batch atomically adds ``<folder>/<table>/_batch=<run>`` to every table in a store. Keyed tables
are upserted by rewriting only the affected keys: readers take each key from the latest batch that
contains it. Write volume therefore scales with the batch size, not the table size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally import filesystem
from daytally.errors import InputError
from daytally.operators.joins import lookup_join, semi_join
from daytally.sinks.runs import RunLog, label_of

# Optional boolean tombstone column for keyed tables. A row that sets it to true deletes its key.
DELETED_COLUMN = "_deleted"

_BATCH_COLUMN = "_batch"
_DAY_COLUMN = "business_date"
_SNAPSHOT = "_snapshot"
_BATCHES_PER_SNAPSHOT = 64
# Limits on the number and length of key prefixes pushed down to a scan.
_MAX_PREFIXES = 64
_MAX_PREFIX_LENGTH = 16


@dataclass(frozen=True)
class StoredTable:
    """The definition of a table in a store.

    Attributes:
        keys: Upsert keys. A batch replaces all rows for each key it writes. A table without keys
            is append-only.
        by_day: Whether the table is partitioned by business date.
        sorted_by: A string key to range-partition and sort by, so lookups can skip most files.
    """

    name: str
    keys: tuple[str, ...] = ()
    by_day: bool = False
    sorted_by: str | None = None


class Store:
    """A folder of tables that are committed together. Every batch writes each, even if empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._log = RunLog(spark, folder)

    def has_batch(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return label in map(label_of, self._log.completed())

    def has_table(self, table: StoredTable) -> bool:
        """Return whether the latest committed batch wrote this table."""
        latest_runs = self._log.completed()[-1:]
        return any(
            filesystem.exists(self.spark, self.path(table, run)) for run in latest_runs
        )

    def abandoned_folders(self, table: StoredTable) -> set[str]:
        """Return the names of the table's uncommitted batch folders."""
        batch_folders = filesystem.list_names(self.spark, f"{self.folder}/{table.name}")
        return set(batch_folders) - {
            f"{_BATCH_COLUMN}={run}" for run in self._log.completed()
        }

    def live_batches(self) -> list[str]:
        """Return the committed batches readers need: the latest snapshot and all later batches."""
        runs = self._log.completed()
        snapshot_indices = [
            index for index, run in enumerate(runs) if label_of(run) == _SNAPSHOT
        ]
        return runs[max(snapshot_indices, default=0) :]

    @contextmanager
    def batch(self, label: str) -> Iterator["Batch"]:
        """Start a batch. Its writes become visible to readers once the block succeeds."""
        with self._log.new_run(label) as run:
            yield Batch(self, run)

    def read(
        self,
        table: StoredTable,
        *,
        like: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table's current rows.

        Args:
            like: A DataFrame with the table's schema. If given, an unwritten table reads as empty.
            where: A predicate on the keys, applied first to avoid resolving the latest version of
                every other key.
        """
        runs = self.live_batches()
        if not runs:
            if like is None:
                raise InputError(f"Nothing has been stored in {self.folder}.")
            return like.limit(0)
        stored_df = self.scan(table, runs, like)
        return _resolve_current_rows(
            table, stored_df if where is None else stored_df.filter(where), runs
        )

    def read_touched(
        self,
        table: StoredTable,
        incoming_df: DataFrame,
        keys: Sequence[str],
        *,
        like: DataFrame | None = None,
        days_apart: int | None = None,
    ) -> DataFrame:
        """Read the current rows that match ``incoming_df`` on ``keys``.

        Args:
            like: A DataFrame with the table's schema, if it differs from that of ``incoming_df``.
            days_apart: The maximum number of days between an incoming row and a matching stored
                row, used to prune the scan. Defaults to 0 if the business date is one of the keys.
        """
        like = incoming_df if like is None else like
        runs = self.live_batches()
        if not runs:
            return like.limit(0)
        stored_df = self.scan(table, runs, like)
        if _DAY_COLUMN in keys or days_apart is not None:
            stored_df = stored_df.filter(
                _build_date_filter(incoming_df, days_apart or 0)
            )
        if table.sorted_by in keys:
            stored_df = stored_df.filter(
                _build_prefix_filter(incoming_df, table.sorted_by)
            )
        return _resolve_current_rows(
            table, semi_join(stored_df, incoming_df, keys, nulls_match=True), runs
        )

    def compact(self, *tables: StoredTable) -> None:
        """Write a snapshot of all the store's tables, after which readers skip older batches."""
        with self.batch(_SNAPSHOT) as snapshot:
            for table in tables:
                snapshot.write(table, _rebalance_by_day(self.read(table)))

    def compact_if_due(self, *tables: StoredTable) -> None:
        """Run :meth:`compact` if the number of live batches exceeds the snapshot threshold."""
        if len(self.live_batches()) > _BATCHES_PER_SNAPSHOT:
            self.compact(*tables)

    def path(self, table: StoredTable, run: str) -> str:
        """Return the folder for one batch of a table."""
        return f"{self.folder}/{table.name}/{_BATCH_COLUMN}={run}"

    def scan(
        self, table: StoredTable, runs: Sequence[str], like: DataFrame | None
    ) -> DataFrame:
        """Read all rows that the given batches wrote to a table, including superseded ones."""
        reader = self.spark.read.option("basePath", f"{self.folder}/{table.name}")
        if like is not None:
            reader = reader.schema(
                StructType(list(like.schema)).add(_BATCH_COLUMN, "string")
            )
        return reader.parquet(
            *(filesystem.escape_glob(self.path(table, run)) for run in runs)
        )


@dataclass(frozen=True)
class Batch:
    """A single atomic update to a store."""

    store: Store
    run: str

    def write(self, table: StoredTable, rows: DataFrame) -> DataFrame:
        """Write rows to a table and read them back so that later steps do not recompute them."""
        if table.sorted_by:
            rows = rows.repartitionByRange(table.sorted_by).sortWithinPartitions(
                table.sorted_by
            )
        writer = (
            _rebalance_by_day(rows).write.partitionBy(_DAY_COLUMN)
            if table.by_day
            else rows.write
        )
        writer.parquet(self.store.path(table, self.run))
        return self.store.scan(table, [self.run], rows).select(*rows.columns)


def _resolve_current_rows(
    table: StoredTable, rows: DataFrame, runs: Sequence[str]
) -> DataFrame:
    if table.keys and len(runs) > 1:
        latest_df = rows.groupBy(*table.keys).agg(
            F.max(_BATCH_COLUMN).alias(_BATCH_COLUMN)
        )
        rows = lookup_join(
            rows, latest_df, latest_df.columns, "left_semi", nulls_match=True
        )
    return (
        rows.filter(~F.col(DELETED_COLUMN)) if DELETED_COLUMN in rows.columns else rows
    ).drop(_BATCH_COLUMN)


def _build_date_filter(rows: DataFrame, days_apart: int) -> Column:
    """Build a predicate of date literals so that Parquet statistics can skip whole files."""
    distinct_days = rows.select(F.unix_date(_DAY_COLUMN)).dropna().distinct().collect()
    days_in_range = {
        day + offset
        for (day,) in distinct_days
        for offset in range(-days_apart, days_apart + 1)
    }
    dates_sql = ", ".join(
        f"date_from_unix_date({day})" for day in sorted(days_in_range)
    )
    return F.isnull(_DAY_COLUMN) | F.expr(f"{_DAY_COLUMN} IN ({dates_sql or 'NULL'})")


def _build_prefix_filter(rows: DataFrame, key: str) -> Column:
    """Build a pushdown predicate for a string key from its longest low-cardinality prefixes."""
    lengths = F.explode(F.sequence(F.lit(1), F.lit(_MAX_PREFIX_LENGTH))).alias("length")
    within_limit = F.approx_count_distinct(F.left(key, "length")) <= _MAX_PREFIXES
    length_checks = (
        rows.select(key, lengths).groupBy("length").agg(within_limit).collect()
    )
    prefix_length = max(
        (length for length, is_within_limit in length_checks if is_within_limit),
        default=0,
    )
    prefixes = (
        rows.select(F.left(key, F.lit(prefix_length))).dropna().distinct().collect()
    )
    return reduce(
        or_, (F.col(key).startswith(prefix) for (prefix,) in prefixes), F.isnull(key)
    )


def _rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance by date to write few files per day while splitting skewed days across tasks."""
    if _DAY_COLUMN not in rows.columns:
        return rows
    return rows.hint("rebalance", _DAY_COLUMN).sortWithinPartitions(_DAY_COLUMN)
