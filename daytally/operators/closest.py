"""Greedy one-to-one matching by smallest time gap, for groups of any size.

A group that fits in one task is matched there directly. A larger group is reduced iteratively, in
passes that accept only matches the greedy algorithm is guaranteed to make. The result is therefore
exact, and no task receives more than a few slices' worth of one group. Each pass has two steps:

1. Rows with the same side and second form a tie group. Tie groups that are mutual nearest
   neighbours are matched using their row counts, regardless of their size or the length of the
   chain of equal gaps they form.
2. The timeline is sliced, using only the first rows of each tie group. Sentinel rows represent the
   rows outside a task, and rows whose result depends on a sentinel are deferred to the next pass.

Equidistant tie groups with interleaved row ids can only be resolved sequentially. If a pass leaves
over half of its rows unresolved, the next also matches one slice of the highest-priority rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.operators.closest_solver import solve_partition
from daytally.operators.columns import union_by_name
from daytally.operators.joins import lookup_join
from daytally.operators.piles import describe_tie_groups, offers
from daytally.operators.running import RowNumber, with_running_measures
from daytally.operators.sizing import get_rows_per_slice
from daytally.operators.slicing import LAST_SLICE, SLICE, plan_slices
from daytally.scratch import materialize, materialize_with_cleanup

_TIME_ORDER_COLUMNS = ("second", "row_id")
_ROW = ("is_pos", "row_id")
_PARTNER = ("partner_id", "partner_second")
_TIE_GROUPS_PER_SLICE = 8
_MIN_ROW_ID = -(1 << 63)


def match_closest(rows: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Greedily match the closest unmatched rows of opposite sides, up to ``reach`` seconds apart.

    Ties are broken by smallest POS ``row_id``, then by smallest platform ``row_id``.

    Args:
        rows: Both sides, with non-null keys, ``is_pos``, ``second`` and an integer ``row_id``.

    Returns:
        Every input row once, with ``partner_id`` and ``partner_second`` (null if unmatched).
    """
    resolved_dfs, n_pending = [], None
    while slice_plan := plan_slices(rows, keys, _TIME_ORDER_COLUMNS):
        large_groups = slice_plan.large_groups(rows).select(*rows.columns)
        n_previous = n_pending
        n_pending = large_groups.count()
        is_stubborn = n_previous is not None and 2 * n_pending > n_previous
        pass_result = materialize_with_cleanup(
            rows.sparkSession,
            "pass",
            partial(_run_matching_pass, large_groups, keys, reach, is_stubborn),
        )
        resolved_dfs.append(_solve_unsliced(slice_plan.small_groups(rows), keys, reach))
        resolved_dfs.append(pass_result.filter("settled").drop("settled"))
        rows = pass_result.filter("NOT settled").select(*rows.columns)
    return union_by_name([*resolved_dfs, _solve_unsliced(rows, keys, reach)])


def with_partner_amount(matched: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``partner_amount`` to the result of :func:`match_closest` on ``rows``."""
    partners = rows.select(~F.col("is_pos"), "row_id", "amount")
    keys = ["is_pos", "partner_id"]
    return lookup_join(matched, partners.toDF(*keys, "partner_amount"), keys)


def _solve_unsliced(rows: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    solved = _solve(rows.withColumn("stand_in", F.lit(False)), keys, reach)
    return solved.drop("stand_in", "settled")


def _solve(rows: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    schema = StructType(list(rows.schema))
    schema.add("partner_id", "long").add("partner_second", "long").add(
        "settled", "boolean"
    )
    sorted_df = rows.repartition(*keys).sortWithinPartitions(
        *keys, *_TIME_ORDER_COLUMNS
    )
    return sorted_df.mapInArrow(
        partial(solve_partition, keys=list(keys), reach=reach), schema
    )


def _run_matching_pass(
    rows: DataFrame, keys: Sequence[str], reach: int, is_stubborn: bool
) -> DataFrame:
    """Run one pass and return every row with its partner, if any, and a ``settled`` flag."""
    rows = materialize(rows, "crowded")
    tie_groups = materialize(describe_tie_groups(rows, keys, reach), "piles")
    tie_group_keys = [*keys, "second", "is_pos"]
    ranked = lookup_join(
        _with_tie_rank(rows, keys),
        tie_groups.select(*tie_group_keys, "gap"),
        tie_group_keys,
    )
    ranked = materialize(ranked, "piled")
    matches = _match_tie_groups(ranked, offers(tie_groups, keys), keys)
    if is_stubborn:
        matches = matches.unionByName(
            _find_first_greedy_matches(ranked, keys, reach)
        ).distinct()

    is_resolved = F.col("partner_id").isNotNull() | F.col("gap").isNull()
    with_matches = lookup_join(ranked, matches, [*keys, *_ROW]).withColumn(
        "settled", is_resolved
    )
    with_matches = materialize(
        with_matches.select(*rows.columns, *_PARTNER, "settled"), "answered"
    )
    unresolved = with_matches.filter("NOT settled").select(*rows.columns)
    return union_by_name(
        [with_matches.filter("settled"), _solve_in_slices(unresolved, keys, reach)]
    )


def _with_tie_rank(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``depth``, each row's rank by ``row_id`` (its match priority) within its tie group."""
    return with_running_measures(
        rows, [*keys, "second", "is_pos"], ["row_id"], depth=RowNumber()
    )


def _match_tie_groups(
    ranked: DataFrame, offers_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the rows that two tie groups have available for each other on rank."""
    candidates = (
        lookup_join(
            ranked,
            materialize(offers_df, "offers"),
            [*keys, "second", "is_pos"],
            "inner",
        )
        .withColumn("rank", F.col("depth") - F.col("taken"))
        .filter("rank > 0")
    )
    partners = candidates.select(
        *keys, "toward", ~F.col("is_pos"), "second", "rank", "row_id"
    )
    join_keys = [*keys, "second", "is_pos", "toward", "rank"]
    matched = lookup_join(
        candidates, partners.toDF(*join_keys, "partner_id"), join_keys, "inner"
    )
    return matched.select(
        *keys, *_ROW, "partner_id", F.col("toward").alias("partner_second")
    )


def _find_first_greedy_matches(
    ranked: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Return the first matches the greedy algorithm makes in each group, up to one slice."""
    min_gaps = ranked.groupBy(*keys).agg(F.min("gap").alias("gap"))
    closest = lookup_join(ranked, min_gaps, [*keys, "gap"], "left_semi")
    closest = materialize(closest, "closest")
    ranked_pos = with_running_measures(
        closest.filter("is_pos"), keys, ["row_id"], turn=RowNumber()
    )
    pos_rows = ranked_pos.filter(
        F.col("turn") <= get_rows_per_slice(ranked.sparkSession)
    ).drop("turn")
    neighbour_second = F.explode(
        F.expr("array_distinct(array(second - gap, second + gap))")
    )
    demand = (
        pos_rows.select(*keys, neighbour_second.alias("second"))
        .groupBy(*keys, "second")
        .count()
    )
    platform_rows = lookup_join(
        closest.filter("NOT is_pos"),
        demand,
        [*keys, "second"],
        "left_semi",
        condition=F.expr("depth <= count"),
    )
    solved = _solve_unsliced(pos_rows.unionByName(platform_rows), keys, reach)
    return solved.filter("abs(second - partner_second) = gap").select(
        *keys, *_ROW, *_PARTNER
    )


def _solve_in_slices(rows: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    # The row at the depth limit acts as a sentinel for the rest of its tie group.
    max_depth = get_rows_per_slice(rows.sparkSession) // _TIE_GROUPS_PER_SLICE + 2
    ranked = materialize(_with_tie_rank(rows, keys), "depths")
    top_rows = ranked.filter(F.col("depth") <= max_depth).withColumn(
        "stand_in", F.col("depth") == max_depth
    )
    if slice_plan := plan_slices(top_rows, keys, _TIME_ORDER_COLUMNS):
        sliced = slice_plan.assign(top_rows)
        top_rows = union_by_name([sliced, _build_boundary_sentinels(sliced, keys)])
        keys = [*keys, SLICE]
    solved = _solve(top_rows, keys, reach).filter("NOT stand_in")
    deferred = ranked.filter(F.col("depth") >= max_depth).withColumn(
        "settled", F.lit(False)
    )
    return union_by_name([solved, deferred]).select(*rows.columns, *_PARTNER, "settled")


def _build_boundary_sentinels(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one sentinel per side at each inner slice boundary, outranking any row beyond it."""
    first_second = F.min(F.when(F.col(SLICE) > 0, F.col("second")))
    last_second = F.max(F.when(F.col(SLICE) < F.col(LAST_SLICE), F.col("second")))
    boundaries = sliced.groupBy(*keys, SLICE).agg(
        F.array_compact(F.array(first_second, last_second)).alias("second")
    )
    return (
        boundaries.withColumn("second", F.explode("second"))
        .withColumn("is_pos", F.explode(F.lit([False, True])))
        .withColumns({"row_id": F.lit(_MIN_ROW_ID), "stand_in": F.lit(True)})
    )
