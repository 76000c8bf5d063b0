"""Tests that shards are balanced and that rebalancing moves little data."""

import random
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from daytally.llm import queries, sharding
from daytally.llm.sharding import SlotMapStore, SlotLoads, balance_shards
from tests.llm.support import (
    make_documents,
    collect_dicts,
    read_corpus_rows,
    with_clashing_columns,
)
from tests.support.frames import count_rows


def compute_shard_skew(slot_map, sizes):
    """Return the difference between the max and min shard load as a fraction of the mean."""
    loads = [0] * slot_map.n_shards
    for shard, size in zip(slot_map.owners, sizes):
        loads[shard] += size
    return (max(loads) - min(loads)) * len(loads) / sum(loads)


def assert_contiguous(rows, position_col):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize(("n_shards", "growth"), [(41, 1), (39, 1), (40, 2)])
def test_rebalancing_removes_skew_with_near_minimal_data_movement(n_shards, growth):
    rng = random.Random(1)
    sizes = [rng.randrange(1_000) for _ in range(16_384)]
    before = balance_shards(SlotLoads(sizes, sizes), 40)
    assert compute_shard_skew(before, sizes) < 0.001
    sizes = [
        size * (growth if shard == 0 else 1)
        for size, shard in zip(sizes, before.owners)
    ]
    after = balance_shards(SlotLoads(sizes, sizes), n_shards, before)
    moved_size = sum(
        size for size, a, b in zip(sizes, before.owners, after.owners) if a != b
    )
    assert after.version == 2 and compute_shard_skew(after, sizes) <= 0.01
    assert moved_size < 1.1 * sum(sizes) / 40


def test_store_reads_back_every_slot_map_version(spark, tmp_path):
    docs = make_documents(spark, ["a third of all rows"] * 600)
    store = SlotMapStore(spark, str(tmp_path))
    loads = sharding.measure(docs, sharding.record_size())
    assert store.read() is None
    first_map = store.rebalance(loads, 5)
    assert store.rebalance(loads, 5) == first_map
    second_map = store.rebalance(loads, 6)
    assert (store.read(1), store.read()) == (first_map, second_map)
    moved_counts = count_rows(
        sharding.find_moved_records(docs, first_map, second_map), "shard"
    )
    assert list(moved_counts) == [(5,)] and 98 <= moved_counts.total() <= 100


def test_written_shards_match_assigned_positions(spark, tmp_path):
    docs = make_documents(spark, ["x" * n for n in range(200)])
    loads = sharding.measure(docs, sharding.record_size())
    slot_map = balance_shards(loads, 3)
    sharding.write_shards(docs, slot_map, f"{tmp_path}/shards")
    written = {
        (doc_id, shard, position): 1
        for shard in range(3)
        for ids in [
            pq.read_table(f"{tmp_path}/shards/shard={shard}")["doc_id"].to_pylist()
        ]
        for position, doc_id in enumerate(ids)
    }
    assert (
        count_rows(
            sharding.assign_shard_positions(docs, slot_map, loads),
            "doc_id",
            "shard",
            "position",
        )
        == written
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (-4, "x" * 1_000_000),
    ]
    for docs in (make_documents(spark, rows), make_documents(spark, [])):
        docs = with_clashing_columns(docs)
        loads = sharding.measure(docs, sharding.record_size(), 4_096)
        assigned = sharding.assign_shard_positions(
            docs, balance_shards(loads, 3), loads
        )
        assert assigned.columns == [*docs.columns, "shard"]
        assert count_rows(assigned.drop("position", "shard")) == count_rows(
            docs.drop("position")
        )
        assert_contiguous(collect_dicts(assigned), "position")


def test_sample_shards_are_complete_and_balanced(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_corpus_rows(sample_dir, "documents")
    }
    actual = collect_dicts(queries.shard_assignments(spark, sample_dir))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    loads = [
        sum(row["size"] for row in actual if row["shard"] == shard)
        for shard in range(40)
    ]
    assert max(loads) < 1.01 * min(loads)
    assert_contiguous(actual, "slot")
