"""Row numbers, running totals and previous values over groups of any size.

Small groups use a regular window. Large groups are split into slices: each slice runs its own
window, and the result is combined with an aggregate carried over from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daytally.functions.money import fill_zero
from daytally.operators.joins import lookup_join
from daytally.operators.sizing import repartition_for_sort
from daytally.operators.slicing import (
    LAST_SLICE,
    SLICE,
    Order,
    SlicePlan,
    estimate_rows_and_plan_slices,
    plan_slices,
    composite_sort_key,
)
from daytally.scratch import materialize


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class RunningMeasure(Protocol):
    """A running value that can be computed slice by slice."""

    def over(self, window: WindowSpec) -> Column:
        """Return the value within one ordered window of rows."""

    def carried(self, order: Order, slice_window: WindowSpec) -> Column:
        """Return a per-slice aggregate, accumulated over the earlier slices in ``slice_window``."""

    def combine(self, carried: Column, local_value: Column) -> Column:
        """Return the value within the whole group. ``carried`` is null in the first slice."""


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of ``value``, including the current row. Nulls count as 0."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(fill_zero(self.value)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def carried(self, order: Order, slice_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.value)).over(_preceding_rows(slice_window))

    def combine(self, carried: Column, local_value: Column) -> Column:
        return fill_zero(carried) + local_value


@dataclass(frozen=True)
class RowNumber:
    """The 1-based row number within a group."""

    def over(self, window: WindowSpec) -> Column:
        return F.row_number().over(window).cast("long")

    def carried(self, order: Order, slice_window: WindowSpec) -> Column:
        return F.sum(F.count("*")).over(_preceding_rows(slice_window))

    def combine(self, carried: Column, local_value: Column) -> Column:
        return fill_zero(carried) + local_value


@dataclass(frozen=True)
class PreviousNonNull:
    """The last non-null ``value`` before the current row, or null if there is none."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(_preceding_rows(window))

    def carried(self, order: Order, slice_window: WindowSpec) -> Column:
        last_in_slice = F.max_by(
            self.value, F.when(self.value.isNotNull(), composite_sort_key(order))
        )
        return F.last(last_in_slice, ignorenulls=True).over(
            _preceding_rows(slice_window)
        )

    def combine(self, carried: Column, local_value: Column) -> Column:
        return F.coalesce(local_value, carried)


def with_running_measures(
    df: DataFrame, keys: Sequence[str], order: Order, **measures: RunningMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order``.

    Example::

        with_running_measures(
            sales, ["store"], ["order_ts", "row_id"], sold=RunningSum(F.col("amount"))
        )
    """
    if not keys:
        raise ValueError(
            "running() needs a key; use with_offsets() to run across groups."
        )
    slice_plan = plan_slices(df, keys, order)
    if slice_plan:
        return _with_running_in_slices(
            slice_plan.assign(df), slice_plan.large_groups(df), slice_plan, measures
        )
    return with_running_in_small_groups(df, keys, order, **measures)


def compute_running_parts(
    df: DataFrame, keys: Sequence[str], order: Order, **measures: RunningMeasure
) -> list[DataFrame]:
    """Like :func:`with_running_measures`, but return any large groups as a separate DataFrame.

    This keeps the small groups partitioned by key.
    """
    n_rows, slice_plan = estimate_rows_and_plan_slices(df, keys, order)
    small_groups = repartition_for_sort(
        slice_plan.small_groups(df) if slice_plan else df, keys, n_rows
    )
    parts = [with_running_in_small_groups(small_groups, keys, order, **measures)]
    if slice_plan:
        large_groups = slice_plan.large_groups(df)
        parts.append(
            _with_running_in_slices(large_groups, large_groups, slice_plan, measures)
        )
    return parts


def with_running_in_small_groups(
    df: DataFrame, keys: Sequence[str], order: Order, **measures: RunningMeasure
) -> DataFrame:
    """Like :func:`with_running_measures`, for groups known to fit in one task.

    Calls with the same keys share one shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def _with_running_in_slices(
    sliced: DataFrame,
    large_groups: DataFrame,
    slice_plan: SlicePlan,
    measures: Mapping[str, RunningMeasure],
) -> DataFrame:
    keys, order = slice_plan.keys, slice_plan.order
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    row_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    carried = large_groups.groupBy(*keys, SLICE).agg(
        *(m.carried(order, slice_window).alias(name) for name, m in measures.items())
    )
    # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
    joined = lookup_join(sliced, F.broadcast(carried), [*keys, SLICE], nulls_match=True)
    results = {
        name: m.combine(F.col(name), m.over(row_window)) for name, m in measures.items()
    }
    return joined.withColumns(results).drop(SLICE, LAST_SLICE)


def with_offsets(
    groups: DataFrame, order: Sequence[str], size_column: str
) -> DataFrame:
    """Add ``offset``, the sum of ``size_column`` over all preceding rows in global sort order.

    Given one row per group, the offset turns a per-group running value into a global one. The
    rows are range-partitioned, and only one sum per partition is collected to the driver.
    """
    partitioned = groups.repartitionByRange(*order).withColumn(
        SLICE, F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    sums = dict(partitioned.groupBy(SLICE).agg(fill_zero(F.sum(size_column))).collect())
    partition_offsets = accumulate(
        (sums.get(index, 0) for index in range(max(sums, default=0))), initial=0
    )
    partition_offset = F.get(F.array(*map(F.lit, partition_offsets)), F.col(SLICE))
    local_offset = F.sum(size_column).over(
        _preceding_rows(Window.partitionBy(SLICE).orderBy(*order))
    )
    return partitioned.withColumn(
        "offset", partition_offset + fill_zero(local_offset)
    ).drop(SLICE)
