"""Closest-first matching of whole tie groups (``piles``): rows with the same side and second.

A tie group with two equidistant neighbours matches the one with the smaller row ids first. Its
offer to the other is the number of rows that remain. Along a chain of equal gaps, each offer thus
follows the recurrence ``max(size - previous offer, 0)``. These steps are clamped linear functions,
which are closed under composition, so each block of a chain reduces to four numbers and only those
are propagated between blocks.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.asof import asof_join
from daytally.operators.joins import lookup_join
from daytally.operators.sizing import get_rows_per_slice
from daytally.scratch import materialize
from daytally.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A span covers a chain's tie groups from ``start`` to ``index``. It maps an incoming offer x to the
# outgoing offer ``sign * x + shift``, clamped between ``low`` and ``high``.
_SPAN_FIELDS = ("start", "index", "sign", "shift", "low", "high")


def describe_tie_groups(rows: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Return each tie group's ``size`` and its opposite-side neighbours ``before`` and ``after``.

    ``gap`` is the time to the nearer neighbour, or null if that exceeds ``reach``.
    """
    second = F.col("second")
    piles = rows.groupBy(*keys, "second", "is_pos").agg(
        F.count("*").alias("size"),
        F.min("row_id").alias("row_id"),
        F.max("row_id").alias("last_id"),
    )
    piles = materialize(piles, "seconds")
    opposite_side = piles.withColumn("is_pos", ~F.col("is_pos"))
    neighbour = F.struct("second", "row_id", "last_id")
    join_nearest = partial(
        asof_join, keys=[*keys, "is_pos"], probe_time=second, candidate_time=second
    )
    with_before = materialize(
        join_nearest(piles, opposite_side, before=neighbour), "before"
    )
    with_neighbours = join_nearest(
        with_before, opposite_side, forward=True, after=neighbour
    )
    gap = F.least(second - F.col("before.second"), F.col("after.second") - second)
    return with_neighbours.withColumn("gap", F.when(gap <= reach, gap))


def offers(piles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute which rows each tie group has available for each of its nearest neighbours.

    ``toward`` is the neighbour's second, and ``taken`` is the number of rows matched elsewhere
    first. An offer is omitted if it is empty or cannot be determined from row counts alone.
    """
    gap = F.col("gap")
    second = F.col("second")
    size = F.col("size")
    neighbour_steps = F.array(
        _nearest_neighbour_step("before", "after"),
        F.when(gap > 0, _nearest_neighbour_step("after", "before")),
    )
    is_first = F.col("is_first")
    index = F.floor(F.try_divide(second, "step"))
    steps = (
        piles.select(*keys, second, "is_pos", gap, size, F.inline(neighbour_steps))
        .filter(is_first.isNotNull())
        .withColumn("index", F.coalesce(index, second))
        .withColumns(
            {
                "lane": F.try_mod(second + gap * F.col("is_pos").cast("int"), 2 * gap),
                "block": F.floor(
                    F.col("index") / get_rows_per_slice(piles.sparkSession)
                ),
                "start": F.col("index"),
                "sign": F.lit(-1),
                "shift": size,
                "low": F.when(is_first, size).otherwise(0),
                "high": size,
            }
        )
    )
    chain_keys = [*keys, "step", "lane"]
    block_spans = materialize(_composed(steps, [*chain_keys, "block"]), "blocks")
    is_block_end = (F.col("index") + 1) % get_rows_per_slice(piles.sparkSession) == 0
    incoming = _composed(block_spans.filter(is_block_end), chain_keys).filter(
        "low = high"
    )
    incoming = incoming.select(*chain_keys, F.col("index") + 1, "low").toDF(
        *chain_keys, "start", "incoming"
    )
    n_available = F.expr(
        "CASE WHEN low = high THEN low WHEN incoming IS NOT NULL"
        " THEN least(greatest(sign * incoming + shift, low), high) END"
    )
    return (
        lookup_join(block_spans, incoming, [*chain_keys, "start"])
        .withColumns({"toward": second + F.col("step"), "taken": size - n_available})
        .filter("taken < size")
        .select(*keys, "second", "is_pos", "toward", "taken")
    )


def _nearest_neighbour_step(direction: str, opposite_direction: str) -> Column:
    """Return the signed ``step`` to a neighbour and its priority, or null if it is not nearest.

    ``is_first`` is null if the two neighbours are equidistant and their row ids interleave.
    """
    neighbour = F.col(direction)
    other = F.col(opposite_direction)
    second = F.col("second")
    is_tied = F.abs(other["second"] - second).eqNullSafe(F.col("gap"))
    is_first = F.when(~is_tied | (neighbour["last_id"] < other["row_id"]), True).when(
        other["last_id"] < neighbour["row_id"], False
    )
    step = neighbour["second"] - second
    step_struct = F.struct(step.alias("step"), is_first.alias("is_first"))
    return F.when(F.abs(step) == F.col("gap"), step_struct)


def _composed(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compose each span with all contiguous preceding spans in its group (a prefix scan)."""
    sorted_spans = spans.repartition(*keys).sortWithinPartitions(*keys, "index")
    return sorted_spans.mapInArrow(
        partial(_compose_partition, keys=list(keys)), spans.schema
    )


def _compose_partition(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    expected_next, earlier = None, None
    for batch in batches:
        groups = zip(*(batch[key].to_pylist() for key in keys))
        composed = []
        for group, span in zip(
            groups, zip(*(batch[name].to_pylist() for name in _SPAN_FIELDS))
        ):
            earlier = (
                _compose_spans(earlier, span)
                if (group, span[0]) == expected_next
                else span
            )
            expected_next = group, span[1] + 1
            composed.append(earlier)
        columns = dict(zip(batch.column_names, batch.columns)) | dict(
            zip(_SPAN_FIELDS, zip(*composed))
        )
        yield pa.record_batch(columns, schema=batch.schema)


def _compose_spans(earlier: tuple, later: tuple) -> tuple:
    start, _, first_sign, first_shift, *first_bounds = earlier
    _, index, sign, shift, low, high = later
    bounds = sorted(min(max(sign * bound + shift, low), high) for bound in first_bounds)
    return start, index, sign * first_sign, sign * first_shift + shift, *bounds
