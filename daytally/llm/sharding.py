"""Size-balanced sharding over a fixed set of virtual slots, using built-in Spark functions.

Each record's id hashes to a permanent slot. A small, versioned map assigns slots to shards, so
rebalancing updates the map and moves only the records in reassigned slots.

Duplicate texts are distributed like any other records. Rows with the same ``doc_id``, including
null, share a slot. A null size counts as 0. Slots are never split, so a slot larger than the target
shard size produces an oversized shard; ties between equally loaded shards are broken by index.
Other columns pass through regardless of their names. Empty input yields a valid map and no rows.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally import filesystem
from daytally.llm.expressions import (
    collection_literal,
    null_to_empty,
    unique_column_name,
)
from daytally.sinks.runs import RunLog

_RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotLoads:
    """The row count (``rows``) and total size (``sizes``) of each virtual slot."""

    rows: Sequence[int]
    sizes: Sequence[int]


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``owners[slot]`` is the slot's shard."""

    version: int
    n_shards: int
    owners: tuple[int, ...]

    def shard(self) -> Column:
        """Return the shard for a row's ``doc_id``, without a join or shuffle."""
        return collection_literal(list(self.owners), "array<int>")[
            virtual_slot(len(self.owners))
        ]


def record_size(text: Column | str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 for null), plus 16 bytes for its id and length."""
    return F.octet_length(null_to_empty(text)).cast("long") + _RECORD_OVERHEAD_BYTES


def virtual_slot(n_slots: int) -> Column:
    """Hash a row's ``doc_id`` to its virtual slot."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(n_slots)).cast("int")


def measure(records: DataFrame, size: Column, n_slots: int = 16_384) -> SlotLoads:
    """Aggregate row counts and sizes per slot, collecting at most ``n_slots`` rows."""
    totals = records.groupBy(virtual_slot(n_slots)).agg(F.count("*"), F.sum(size))
    row_counts, sizes = [0] * n_slots, [0] * n_slots
    for slot, n_rows, total in totals.collect():
        row_counts[slot], sizes[slot] = n_rows, total or 0
    return SlotLoads(row_counts, sizes)


def balance_shards(
    loads: SlotLoads,
    n_shards: int,
    previous: SlotMap | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Build an initial slot map, or rebalance ``previous`` for new loads or a new shard count.

    Unassigned slots go to the least loaded shard, largest first. Slots then move from the most to
    the least loaded shards while the gap exceeds ``tolerance`` times the mean load and a move
    reduces it. If nothing changes, ``previous`` itself is returned.
    """
    sizes = loads.sizes
    if not 0 < n_shards <= len(sizes) or (
        previous and len(previous.owners) != len(sizes)
    ):
        raise ValueError(
            "The number of slots is fixed, and each shard needs at least one."
        )
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for slot, size in enumerate(sizes):
        is_assigned = previous and previous.owners[slot] < n_shards
        (shard_slots[previous.owners[slot]] if is_assigned else unassigned).append(
            (size, slot)
        )
    _assign_unowned_slots(unassigned, shard_slots)
    _rebalance_slots(shard_slots, tolerance * sum(sizes) / n_shards)

    shard_by_slot = {
        slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
    }
    owners = tuple(shard_by_slot[slot] for slot in range(len(sizes)))
    if previous and (previous.n_shards, previous.owners) == (n_shards, owners):
        return previous
    return SlotMap(previous.version + 1 if previous else 1, n_shards, owners)


def assign_shard_positions(
    records: DataFrame, slot_map: SlotMap, loads: SlotLoads
) -> DataFrame:
    """Add each row's ``shard`` and its contiguous, zero-based ``position`` within that shard.

    Rows are ordered by slot and id. The window is partitioned by slot, so no task sorts a whole
    shard. ``loads`` must have been measured on these records.
    """
    shard_row_counts = [0] * slot_map.n_shards
    slot_offsets = []
    for shard, n_rows in zip(slot_map.owners, loads.rows):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += n_rows
    slot_col = unique_column_name(records, "slot")
    position_in_slot = (
        F.row_number().over(Window.partitionBy(slot_col).orderBy("doc_id")) - 1
    )
    return (
        records.withColumn(slot_col, virtual_slot(len(slot_map.owners)))
        .withColumn("position", position_in_slot)
        .withColumns(
            {
                "shard": slot_map.shard(),
                "position": collection_literal(slot_offsets, "array<long>")[
                    F.col(slot_col)
                ]
                + F.col("position"),
            }
        )
        .drop(slot_col)
    )


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``.

    Rows are ordered as in :func:`assign_shard_positions`. The number of tasks writing a shard
    scales with its size, and each task writes a range of its slots.
    """
    slot_col = unique_column_name(records, "slot")
    keyed_df = records.withColumns(
        {"shard": slot_map.shard(), slot_col: virtual_slot(len(slot_map.owners))}
    )
    sorted_df = keyed_df.repartitionByRange("shard", slot_col).sortWithinPartitions(
        "shard", slot_col, "doc_id"
    )
    sorted_df.drop(slot_col).write.partitionBy("shard").parquet(path)


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the rows moved by a rebalance, with their ``old_shard`` and new ``shard``."""
    with_shards = records.withColumns(
        {"old_shard": old_map.shard(), "shard": new_map.shard()}
    )
    return with_shards.filter("old_shard != shard")


class SlotMapStore:
    """Stores every version of a slot map in a directory on any Spark-supported file system."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._runs = RunLog(spark, folder)

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version (the latest by default), or return None if the store is empty."""
        completed_runs = self._runs.completed()
        if not completed_runs:
            return None
        path = f"{self._folder}/{completed_runs[version - 1 if version else -1]}"
        rows = sorted(self._spark.read.parquet(filesystem.escape_glob(path)).collect())
        return SlotMap(
            rows[0].version, rows[0].n_shards, tuple(row.shard for row in rows)
        )

    def rebalance(
        self, loads: SlotLoads, n_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Rebalance the latest map and save the result as a new version if it changed."""
        previous = self.read()
        slot_map = balance_shards(loads, n_shards, previous, tolerance)
        if slot_map != previous:
            map_df = self._spark.range(1, numPartitions=1).select(
                F.posexplode(
                    collection_literal(list(slot_map.owners), "array<int>")
                ).alias("slot", "shard"),
                F.lit(slot_map.version).alias("version"),
                F.lit(n_shards).alias("n_shards"),
            )
            with self._runs.new_run("slot-map") as run:
                map_df.write.parquet(f"{self._folder}/{run}")
        return slot_map


def _assign_unowned_slots(
    unassigned: list[tuple[int, int]], shard_slots: list[list[tuple[int, int]]]
) -> None:
    """Assign slots to the least loaded shard, largest first.

    Empty slots are assigned round-robin so that future records are also evenly distributed.
    """
    load_heap = sorted(
        (sum(size for size, _ in slots), shard)
        for shard, slots in enumerate(shard_slots)
    )
    for index, (size, slot) in enumerate(sorted(unassigned, reverse=True)):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard))
        shard_slots[shard if size else index % len(shard_slots)].append((size, slot))


def _rebalance_slots(
    shard_slots: list[list[tuple[int, int]]], allowed_gap: float
) -> None:
    """Move slots to the least loaded shard until loads are within ``allowed_gap`` or no move helps.

    Each move transfers at most half the gap between two shards, which guarantees termination.
    """
    loads = [sum(size for size, _ in slots) for slots in shard_slots]
    for slots in shard_slots:
        slots.sort()
    while True:
        target, *sources = sorted(range(len(shard_slots)), key=loads.__getitem__)
        for source in reversed(sources):
            gap = loads[source] - loads[target]
            n_movable = bisect_left(shard_slots[source], (gap // 2 + 1, 0))
            if (
                gap > allowed_gap
                and n_movable
                and shard_slots[source][n_movable - 1][0]
            ):
                size, slot = shard_slots[source].pop(n_movable - 1)
                insort(shard_slots[target], (size, slot))
                loads[source] -= size
                loads[target] += size
                break
        else:
            return
