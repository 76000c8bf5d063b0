"""Test the generic operators against plain Python reference implementations."""

import random
from collections import Counter
from itertools import groupby, zip_longest

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally import InputError
from daytally.operators import columns, slicing
from daytally.operators.asof import asof_join
from daytally.operators.components import find_component_roots
from daytally.operators.joins import flag_membership, lookup_join
from daytally.operators.pairing import by_amount, rank_pair_join
from daytally.operators.running import (
    PreviousNonNull,
    RowNumber,
    RunningSum,
    with_running_measures,
    with_offsets,
)
from tests.support.frames import get_final_plan, make_df, count_rows, with_settings

NO_COALESCING_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_skewed_rows(n_rows=600):
    """Generate (key, time, row id, value) rows with tied times and two hot keys, one of them null."""
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 15 + [f"cold {number}" for number in range(25)]
    return [
        (
            rng.choice(keys),
            rng.randint(0, 9),
            row_id,
            rng.choice([None] * 20 + [1, 5, -3]),
        )
        for row_id in rng.sample(range(-n_rows, n_rows), n_rows)
    ]


def create_skewed_df(spark, rows):
    return make_df(spark, "key string, time long, row_id long, value long", rows)


@pytest.mark.usefixtures("tiny_slices")
def test_running_measures_carry_across_slices(spark):
    rows, expected = generate_skewed_rows(), []
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), *r[1:3])), lambda r: r[0]
    ):
        total, previous = 0, None
        for row_number, (_, _, row_id, value) in enumerate(group, 1):
            total += value or 0
            expected.append((row_id, row_number, total, previous))
            previous = previous if value is None else value

    value = F.col("value")
    measures = {
        "place": RowNumber(),
        "total": RunningSum(value),
        "previous": PreviousNonNull(value),
    }
    result = with_running_measures(
        create_skewed_df(spark, rows), ["key"], ["time", "row_id"], **measures
    )
    assert count_rows(result, "row_id", *measures) == Counter(expected)


def test_hot_key_with_tied_amounts_is_sliced_evenly(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") < 30_000, -1)
        .otherwise(F.floor(F.col("id") / 50))
        .alias("store"),
        F.lit(5).alias("amount"),
        F.col("id").alias("row_id"),
    )
    with with_settings(spark, {"spark.daytally.rowsPerSlice": "1000"}):
        sliced = slicing.plan_slices(df, ["store"], by_amount()).assign(df)
    sizes = sliced.groupBy("store", slicing.SLICE).count().collect()
    assert sum(size["count"] for size in sizes) == 90_000
    assert max(size["count"] for size in sizes) < 2_500
    assert {size.store for size in sizes if size[slicing.SLICE] > 0} == {-1}


@pytest.mark.usefixtures("tiny_slices")
def test_slice_boundary_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(slicing, "_MAX_CUTS", 10)
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    assert 5 <= slicing.plan_slices(df, ["key"], ["id"]).most_cuts <= 13


def test_offsets_accumulate_across_partitions(spark):
    groups = spark.range(200).select(
        (199 - F.col("id")).alias("place"), F.lit(3).alias("size")
    )
    with with_settings(spark, NO_COALESCING_CONF):
        result = with_offsets(groups, ["place"], "size")
    assert count_rows(result, "place", "offset") == Counter(
        (i, 3 * i) for i in range(200)
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_candidate(spark, forward):
    rows = generate_skewed_rows(300)
    probes, candidates = rows[:100], rows[100:]

    def find_nearest(key, time):
        same_key = [
            (t, row_id)
            for k, t, row_id, _ in candidates
            if key is not None and k == key
        ]
        if forward:
            return min((c for c in same_key if c[0] >= time), default=(None, None))[1]
        return max((c for c in same_key if c[0] <= time), default=(None, None))[1]

    result = asof_join(
        create_skewed_df(spark, probes),
        create_skewed_df(spark, candidates),
        ["key"],
        probe_time=F.col("time"),
        candidate_time=F.col("time"),
        forward=forward,
        found=F.col("row_id"),
    )
    expected = Counter(
        (row_id, find_nearest(key, time)) for key, time, row_id, _ in probes
    )
    assert count_rows(result, "row_id", "found") == expected


AMOUNT_LISTS_STRATEGY = st.lists(st.none() | st.integers(-3, 3), max_size=6)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.tuples(AMOUNT_LISTS_STRATEGY, AMOUNT_LISTS_STRATEGY),
        min_size=20,
        max_size=40,
    )
)
def test_rank_pair_join_zips_sorted_sides_per_group(spark, groups):
    def make_side_df(side):
        rows = [
            (key, *row)
            for key, sides in enumerate(groups)
            for row in enumerate(sides[side])
        ]
        return make_df(spark, "key long, row_id long, amount long", rows).repartition(3)

    def argsort_desc(amounts):
        return sorted(
            range(len(amounts)), key=lambda i: (amounts[i] is None, -(amounts[i] or 0))
        )

    expected = Counter(
        (key, seq, *pair)
        for key, sides in enumerate(groups)
        for seq, pair in enumerate(zip_longest(*map(argsort_desc, sides)), 1)
    )
    pairs = rank_pair_join(make_side_df(0), make_side_df(1), ["key"], by_amount())
    assert count_rows(pairs, "key", "seq", "pos_row_id", "platform_row_id") == expected


def test_rank_pair_join_leaves_null_keys_unmatched(spark):
    schema = "store string, amount long, row_id long"
    df = make_df(
        spark, schema, [("A", None, 1), ("A", 2, 2), (None, 9, 3), (None, 9, 3)]
    )
    pairs = rank_pair_join(df, df, ["store"], by_amount())
    assert count_rows(pairs, "seq", "pos_row_id", "platform_row_id") == Counter(
        {(1, 2, 2): 1, (2, 1, 1): 1, (None, 3, None): 2, (None, None, 3): 2}
    )
    with pytest.raises(ValueError, match="at least one key"):
        rank_pair_join(df, df, [], by_amount())


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark):
    facts = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "greatest(id, 40000) AS key"
    )
    totals = facts.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with with_settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(lookup_join(facts, totals, ["key"]))


def test_flag_membership_does_not_duplicate_rows_or_match_nulls(spark):
    facts = make_df(spark, "id string", [("a",), ("b",), (None,)])
    members = make_df(spark, "id string", [("a",), ("a",), (None,)])
    assert count_rows(flag_membership(facts, members, ["id"], "is_member")) == Counter(
        [("a", True), ("b", False), (None, False)]
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 250) for leaf in range(200, 300)),
        (999, 999),
    ]
    rng.shuffle(edges)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        roots = find_component_roots(make_df(spark, "a long, b long", edges * 2))
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 300)
    ]
    assert count_rows(roots) == Counter(expected)


def test_conform_columns_adds_drops_and_casts_columns(spark):
    raw_df = make_df(
        spark, "id double, store long, spare string", [(1234567890.0, 101, "x")]
    )
    schema = StructType.fromDDL("store string, id string, note string")
    conformed = columns.conform_columns(raw_df, schema)
    assert count_rows(conformed) == Counter([("101", "1234567890", None)])
    with pytest.raises(InputError, match="'orders' lacks the columns: note"):
        columns.require_columns(raw_df, schema.names, "orders")


def test_strip_substring_makes_single_pass_over_string_columns(spark):
    df = make_df(spark, "`Phone No.` string, size long", [("A Re Restosto Resto", 1)])
    stripped = columns.strip_substring(df, " Resto")
    assert stripped.columns == df.columns
    assert count_rows(stripped) == Counter([("A Resto", 1)])
