"""Rank-pair join for two systems that share no reliable order key.

Each side is ranked 1..n within a group, and rows with equal ranks form a pair.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.text import parse_numeric_id
from daytally.operators.columns import (
    all_not_null,
    as_column,
    prefix_columns,
    union_by_name,
)
from daytally.operators.running import RowNumber, RunningSum, compute_running_parts
from daytally.operators.slicing import Order

SIDES = ("pos", "platform")

_UNMATCHED_SALT_BUCKETS = 1 << 20


def by_amount() -> Order:
    """Return sort keys for descending amount, nulls last, with ties broken by load order."""
    amount = F.col("amount")
    return [amount.isNull(), -amount, "row_id"]


def by_order_number() -> Order:
    """Return sort keys for numeric ids by value, then non-numeric ids, then null ids.

    Ties are broken by id string, order time and load order.
    """
    order_id = F.col("order_id")
    numeric_id = parse_numeric_id(order_id, max_digits=38)
    return [
        order_id.isNull(),
        numeric_id.isNull(),
        numeric_id,
        "order_id",
        "order_ts",
        "row_id",
    ]


def order_by_time() -> Order:
    """Return sort keys for ascending order time, with ties broken by load order."""
    return ["order_ts", "row_id"]


def rank_pair_join(
    pos: DataFrame, platform: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Pair the n-th POS row with the n-th platform row of each group.

    Every input row appears exactly once, so a group yields as many rows as its larger side has. A
    row with a null key belongs to no group and is returned unpaired, with a null ``seq``.

    Both sides are ranked and paired in one shuffle. Only a group that is too large for one task is
    ranked in slices, and needs a second shuffle, by rank, to co-locate its pairs.

    Returns:
        The keys, ``seq``, the flags ``has_pos`` and ``has_platform``, and each side's other
        columns prefixed with ``pos_`` or ``platform_``.
    """
    if not keys:
        raise ValueError("A rank-pair join needs at least one key.")
    sort_keys = {f"_key{index}": as_column(key) for index, key in enumerate(order)}
    rows = union_by_name(
        _prepare_join_side(df, side, keys, sort_keys)
        for side, df in zip(SIDES, (pos, platform))
    )
    counts = {"_n_all": RowNumber(), "_n_pos": RunningSum(F.col("has_pos").cast("int"))}
    parts = compute_running_parts(rows, [*keys, "_lane"], list(sort_keys), **counts)
    return union_by_name(_join_on_rank(ranked, keys) for ranked in parts)


def _join_on_rank(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_pos = F.col("has_pos")
    seq = F.when(is_pos, F.col("_n_pos")).otherwise(F.col("_n_all") - F.col("_n_pos"))
    # The POS row sorts last in a pair. It copies the platform row's columns and is the one kept.
    pair_window = Window.partitionBy(*keys, "_lane", "seq").orderBy(is_pos)
    platform_columns = [
        F.coalesce(name, F.lag(name).over(pair_window)).alias(name)
        for name in _get_side_columns(ranked, "platform", keys)
    ]
    paired = ranked.withColumn("seq", seq).select(
        *keys,
        F.when(F.col("_lane") == 0, F.col("seq")).alias("seq"),
        is_pos,
        (~F.coalesce(F.lag(is_pos).over(pair_window), is_pos)).alias("has_platform"),
        *_get_side_columns(ranked, "pos", keys),
        *platform_columns,
        F.lead(is_pos).over(pair_window).isNull().alias("_stays"),
    )
    return paired.filter("_stays").drop("_stays")


def _get_side_columns(pairs: DataFrame, side: str, keys: Sequence[str]) -> list[str]:
    return [
        name
        for name in pairs.columns
        if name.startswith(f"{side}_") and name not in keys
    ]


def _prepare_join_side(
    df: DataFrame, side: str, keys: Sequence[str], sort_keys: Mapping[str, Column]
) -> DataFrame:
    is_pos = side == "pos"
    # Salt null-key rows to avoid skew. Each side uses its own buckets, so these rows never pair.
    *_, tiebreaker = sort_keys.values()
    null_key_salt = (F.pmod(F.hash(tiebreaker), _UNMATCHED_SALT_BUCKETS) + 1) * (
        1 if is_pos else -1
    )
    shared_columns = {
        "_lane": F.when(all_not_null(keys), 0).otherwise(null_key_salt),
        "has_pos": F.lit(is_pos),
        **sort_keys,
    }
    return prefix_columns(
        df.withColumns(shared_columns), side, keep=[*keys, *shared_columns]
    )


def is_two_sided() -> Column:
    """Return a condition that is true when a :func:`rank_pair_join` row has both sides."""
    return F.col("has_pos") & F.col("has_platform")


def get_unpaired_rows(pairs: DataFrame, side: str, keys: Sequence[str]) -> DataFrame:
    """Return the unpaired rows of one side, with their original column names restored."""
    side_columns = [
        F.col(c).alias(c.removeprefix(f"{side}_"))
        for c in _get_side_columns(pairs, side, keys)
    ]
    return pairs.filter(F.col(f"has_{side}") & ~is_two_sided()).select(
        *keys, *side_columns
    )
