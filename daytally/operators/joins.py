"""Joins of a large, possibly skewed table to a smaller one.

Nothing here forces a broadcast, because registries and daily totals grow with the business. Spark
broadcasts a side whose size is below ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it
shuffles both sides, and adaptive query execution (AQE) splits the partitions of hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.columns import all_not_null, rename_columns


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup`` so that AQE can always split skewed partitions.

    Spark splits a skewed join only if both sides read directly from their own shuffle, which is
    not the case for a lookup that was just aggregated by the join keys. Null-safe equality hashes
    differently from an aggregation, which forces that shuffle on both sides.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``. A full join cannot be split.
        nulls_match: Whether null join keys match each other.
        condition: An additional join condition on top of key equality.
    """
    if not nulls_match:
        lookup = lookup.filter(all_not_null(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if condition is not None:
        conditions.append(condition)
    return facts.join(rename_columns(lookup, aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows of ``facts`` whose keys occur in ``lookup``, without duplicating them."""
    distinct_keys = lookup.select(*keys).distinct()
    return lookup_join(facts, distinct_keys, keys, "left_semi", nulls_match=nulls_match)


def anti_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return the rows of ``facts`` whose keys do not occur in ``lookup``."""
    distinct_keys = lookup.select(*keys).distinct()
    return lookup_join(facts, distinct_keys, keys, "left_anti", nulls_match=nulls_match)


def flag_membership(
    facts: DataFrame, members: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean ``flag_column`` indicating whether the keys occur in ``members``."""
    flagged = members.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return lookup_join(facts, flagged, keys).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )
