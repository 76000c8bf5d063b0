"""Compute the size of a maximum bipartite matching within a tolerance, without enumerating pairs.

With both sides sorted by amount, the orders within tolerance of a POS amount form a range of ranks.
A maximum matching has the same size as a minimum vertex cover (König's theorem). A cover includes
some tickets individually and, for each run of the remaining tickets, all orders in that run's
range. Scanning amounts in descending order is therefore a shortest-path problem with two states,
outside and inside a run. The transitions compose by min-plus matrix multiplication, so blocks of
amounts are reduced in parallel and only the block results are combined sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.running import RowNumber, RunningSum, with_running_measures
from daytally.rules import Tolerance
from daytally.scratch import materialize

_POINTS_PER_BLOCK = 65_536
_STATES = ("outside", "inside")
_INFINITE_COST = 1 << 60


def count_tolerance_matches(
    pos: DataFrame,
    platform: DataFrame,
    keys: Sequence[str],
    tolerance: Tolerance,
    points_per_block: int = _POINTS_PER_BLOCK,
) -> DataFrame:
    """Return ``n_pos``, ``n_platform``, ``best_matches`` and ``rank_matches`` for each group.

    ``best_matches`` is the maximum number of one-to-one pairs within tolerance. ``rank_matches`` is
    the number achieved by pairing rows by descending amount. Keys and amounts must not be null.
    """
    points = with_running_measures(
        materialize(_build_amount_points(pos, platform, keys, tolerance), "amounts"),
        keys,
        [-F.col("amount")],
        place=RowNumber(),
        last_ticket=RunningSum(F.col("n_pos")),
        last_order=RunningSum(F.col("n_platform")),
        all_expired=RunningSum(F.col("n_expiring")),
    )
    n_tickets, last_ticket, last_order = map(
        F.col, ("n_pos", "last_ticket", "last_order")
    )
    n_expired = F.col("all_expired") - F.col("n_expiring")
    rank_overlap = F.least(last_ticket, last_order) - F.greatest(
        last_ticket - n_tickets, n_expired
    )
    cost = _build_cost_struct(
        outside_outside=F.least(n_tickets, last_order - n_expired),
        outside_inside=-n_expired,
        inside_outside=last_order,
        inside_inside=F.lit(0),
    )
    steps = points.withColumns(
        {
            "block": F.floor(F.col("place") / points_per_block),
            "rank_matches": F.greatest(rank_overlap, F.lit(0)),
            "cost": cost,
        }
    )
    groups = _reduce_steps(
        _reduce_steps(steps, [*keys, "block"], "place"), keys, "block"
    )
    best_matches = F.col("cost.outside_outside").alias("best_matches")
    return groups.select(*keys, "n_pos", "n_platform", best_matches, "rank_matches")


def _build_amount_points(
    pos: DataFrame, platform: DataFrame, keys: Sequence[str], tolerance: Tolerance
) -> DataFrame:
    """Count, per amount, the tickets and the orders whose tolerance range starts or ends there."""
    event_types = ("n_pos", "n_platform", "n_expiring")

    def build_event(event_type: str, amount: Column) -> Column:
        return F.struct(F.lit(event_type).alias("kind"), amount.alias("amount"))

    amount = F.col("amount")
    range_events = F.array(
        build_event("n_platform", amount + tolerance.high),
        build_event("n_expiring", amount + tolerance.low),
    )
    events = pos.select(*keys, F.lit("n_pos").alias("kind"), "amount").unionByName(
        platform.select(*keys, F.inline(range_events))
    )
    return events.groupBy(*keys, "amount").agg(
        *(
            F.count_if(F.col("kind") == event_type).alias(event_type)
            for event_type in event_types
        )
    )


def _reduce_steps(steps: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Reduce each group to one step by summing its counts and composing its costs in order."""
    identity = _build_cost_struct(
        **{
            f"{a}_{b}": F.lit(0 if a == b else _INFINITE_COST)
            for a in _STATES
            for b in _STATES
        }
    )
    ordered_costs = F.sort_array(F.collect_list(F.struct(order_col, "cost")))["cost"]
    return steps.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_pos", "n_platform", "rank_matches")),
        F.aggregate(ordered_costs, identity, _min_plus_product).alias("cost"),
    )


def _min_plus_product(first: Column, second: Column) -> Column:
    return _build_cost_struct(
        **{
            f"{a}_{b}": F.least(
                *(first[f"{a}_{via}"] + second[f"{via}_{b}"] for via in _STATES)
            )
            for a in _STATES
            for b in _STATES
        }
    )


def _build_cost_struct(**transition_costs: Column) -> Column:
    return F.struct(
        *(cost.cast("long").alias(name) for name, cost in transition_costs.items())
    )
