"""Aggregations for comparing totals across sources and selecting the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.money import TOTAL_TYPE, fill_zero
from daytally.operators.columns import all_not_null, union_by_name, where_parsed


def union_sides(columns: Sequence[Column | str], **sides: DataFrame) -> DataFrame:
    """Union the given columns of several DataFrames, recording each row's source in ``side``."""
    return union_by_name(
        df.select(F.lit(side).alias("side"), *columns) for side, df in sides.items()
    )


def side_total(side: str) -> Column:
    """Build the ``<side>_total`` aggregate. Null amounts count as 0; an empty side yields null."""
    amount = F.when(F.col("side") == side, fill_zero("amount"))
    return F.sum(amount).cast(TOTAL_TYPE).alias(f"{side}_total")


def compare_totals(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Return ``n_<side>`` and ``<side>_total`` for every non-null key present on any side.

    This is equivalent to a full outer join of per-side totals, but runs as one aggregation with a
    single shuffle of partial sums. A pre-aggregated side supplies its row counts in ``n_rows``.
    """
    weighted_sides = {
        side: df if "n_rows" in df.columns else df.withColumn("n_rows", F.lit(1))
        for side, df in sides.items()
    }
    rows = where_parsed(
        union_sides([*keys, "n_rows", "amount"], **weighted_sides), all_not_null(keys)
    )
    counts = [
        F.sum(F.when(F.col("side") == side, F.col("n_rows")).otherwise(0)).alias(
            f"n_{side}"
        )
        for side in sides
    ]
    return rows.groupBy(*keys).agg(*counts, *map(side_total, sides))


def merge_partial_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates by summing every non-key column per key, preserving its type."""
    sums = [
        F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals.drop(*keys).schema
    ]
    return totals.groupBy(*keys).agg(*sums)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from each key's last row by ``order``, using map-side aggregation."""
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return df.groupBy(*keys).agg(
        *(F.max_by(name, sort_key).alias(name) for name in value_cols)
    )
