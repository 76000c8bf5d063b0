"""Handle data skew by range-partitioning oversized groups into consecutive slices.

A window function sorts each group in a single task, which adaptive query execution cannot split.
The busiest store's daily groups grow with the data, so every order-dependent operator first uses
this module to split such groups along their sort order. Sampling only determines the boundaries:
each row belongs to exactly one slice, and results do not depend on where the boundaries fall.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.columns import as_column
from daytally.operators.joins import lookup_join
from daytally.operators.sizing import get_rows_per_slice
from daytally.scratch import cached, materialize, get_scratch_root

SLICE, LAST_SLICE = "_slice", "_last_slice"

# Ascending sort keys, nulls first; negate a numeric key to sort descending. The last key is the
# tie-breaker and must be unique within a group.
Order = Sequence[Column | str]

_SAMPLES_PER_SLICE = 16
# Caps the boundary count to limit the broadcast size; slices exceed their target size instead.
_MAX_CUTS = 65_536
# Up to this many hot store keys go into an IN filter, so that the scan can skip all other stores.
_MAX_LISTED_KEYS = 1_000


def composite_sort_key(order: Order) -> Column:
    """Combine the sort keys into a single struct with the same ordering."""
    return F.struct(
        *(as_column(key).alias(f"key{index}") for index, key in enumerate(order))
    )


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for the large groups of a table.

    Attributes:
        cuts: One row per large group, with its keys and a sorted array of its boundaries.
        most_cuts: The maximum number of boundaries in any group.
        may_be_large: A cheap pushdown predicate that holds for every row of a large group.
    """

    keys: Sequence[str]
    order: Order
    cuts: DataFrame
    most_cuts: int
    may_be_large: Column

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based ``SLICE`` and its group's ``LAST_SLICE`` (0 if not split)."""
        return self._search(df, "left")

    def large_groups(self, df: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but return only the rows of large groups."""
        return self._search(df.filter(self.may_be_large), "inner")

    def small_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are not split, unchanged."""
        return lookup_join(
            df, F.broadcast(self.cuts), self.keys, "left_anti", nulls_match=True
        )

    def _search(self, df: DataFrame, how: str) -> DataFrame:
        """Find each row's slice by binary search, unrolled to stay within whole-stage codegen."""
        rows = lookup_join(df, F.broadcast(self.cuts), self.keys, how, nulls_match=True)
        rows = rows.withColumns(
            {"_position": composite_sort_key(self.order), SLICE: F.lit(0)}
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            probe = F.col(SLICE) + (1 << bit)
            is_past_boundary = F.get("_cuts", probe - 1) < F.col("_position")
            rows = rows.withColumn(
                SLICE, F.when(is_past_boundary, probe).otherwise(F.col(SLICE))
            )
        last_slice = F.coalesce(F.array_size("_cuts"), F.lit(0))
        return rows.withColumn(LAST_SLICE, last_slice).drop("_cuts", "_position")


def plan_slices(df: DataFrame, keys: Sequence[str], order: Order) -> SlicePlan | None:
    """Plan slices of about the configured size, or return None if no group is that large."""
    return estimate_rows_and_plan_slices(df, keys, order)[1]


def estimate_rows_and_plan_slices(
    df: DataFrame, keys: Sequence[str], order: Order
) -> tuple[int, SlicePlan | None]:
    """Return the estimated row count and the :func:`plan_slices` result from a single sample."""
    # Fail fast on a missing scratch setting, rather than only once a group needs slicing.
    get_scratch_root(df.sparkSession)
    n_rows, boundaries = _find_slice_boundaries(
        df, keys, order, get_rows_per_slice(df.sparkSession)
    )
    return n_rows, (
        None if boundaries is None else _build_slicing(boundaries, keys, order)
    )


def _build_slicing(
    boundaries: DataFrame, keys: Sequence[str], order: Order
) -> SlicePlan | None:
    first_key = F.col(keys[0])
    boundary_counts = dict(
        boundaries.groupBy(first_key).agg(F.max(F.size("_cuts"))).collect()
    )
    if not boundary_counts:
        return None
    may_be_large = F.lit(True)
    if len(boundary_counts) <= _MAX_LISTED_KEYS:
        may_be_large = first_key.isin(*boundary_counts) | first_key.isNull()
    return SlicePlan(
        keys, order, boundaries, max(boundary_counts.values()), may_be_large
    )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Order, rows_per_slice: int
) -> tuple[int, DataFrame | None]:
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    fraction = stride / rows_per_slice
    # Unlike random sampling, a hash filter is pushed down below the upstream parsing and joins.
    unit_hash = F.xxhash64(order[-1]) / 2.0**64 + 0.5
    positions = df.select(
        *keys, composite_sort_key(order).alias("_position"), unit_hash.alias("_draw")
    )
    with cached(positions.filter(F.col("_draw") <= fraction)) as sample:
        count_if_large = F.when(F.col("count") >= stride, F.col("count"))
        group_sizes = sample.groupBy(*keys).count()
        n_sampled, n_sampled_large = group_sizes.agg(
            F.sum("count"), F.sum(count_if_large)
        ).first()
        n_rows = round((n_sampled or 0) / fraction)
        if not n_sampled_large:
            return n_rows, None
        downsample_ratio = min(1.0, _MAX_CUTS * stride / n_sampled_large)
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_position"))
        boundaries = (
            sample.filter(F.col("_draw") <= fraction * downsample_ratio)
            .withColumn("_ends_slice", row_number % stride == 0)
            .filter("_ends_slice")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
        )
        return n_rows, materialize(boundaries, "cuts")
