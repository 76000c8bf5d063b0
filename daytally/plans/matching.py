"""Matching strategies that, unlike rank-based pairing, are robust to a missing order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.functions.times import epoch_seconds
from daytally.operators.asof import asof_join
from daytally.operators.closest import match_closest
from daytally.operators.columns import (
    all_not_null,
    union_by_name,
    where_parsed,
    filter_valid_store_day,
)
from daytally.operators.pairing import (
    SIDES,
    by_amount,
    order_by_time,
    is_two_sided,
    get_unpaired_rows,
    rank_pair_join,
)
from daytally.operators.running import PreviousNonNull, with_running_measures
from daytally.operators.tolerance import count_tolerance_matches
from daytally.operators.totals import union_sides
from daytally.rules import RING_UP_WINDOW, STORE_DAY, TOLERANCE, RingUpWindow, Tolerance
from daytally.scratch import materialize
from daytally.sources.typed import map_stores, filter_numbered_names

# Maximum time between two tickets for them to be considered parts of one split order.
SPLIT_SECONDS = 120


def with_time_in_seconds(df: DataFrame) -> DataFrame:
    """Add a ``second`` column holding ``order_ts`` as epoch seconds."""
    return df.withColumn("second", epoch_seconds(F.col("order_ts")))


def find_unmatched_by_amount(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the rows left unmatched after pairing equal amounts per store-day in time order."""
    pairs = rank_pair_join(
        filter_valid_store_day(tickets.filter("is_channel")),
        filter_valid_store_day(orders.filter("is_active")),
        [*STORE_DAY, "amount"],
        order_by_time(),
    )
    coalesced_columns = {
        name: F.coalesce(f"pos_{name}", f"platform_{name}")
        for name in ("row_id", "order_id", "order_ts")
    }
    side = F.when(F.col("has_pos"), "pos").otherwise("platform").alias("side")
    unmatched = pairs.filter(~is_two_sided()).withColumns(coalesced_columns)
    return unmatched.select(
        side, "row_id", *STORE_DAY, "order_id", "order_ts", "amount"
    )


def join_preceding_orders(
    tickets: DataFrame, orders: DataFrame, window: RingUpWindow = RING_UP_WINDOW
) -> DataFrame:
    """As-of join each channel ticket to its store's latest preceding order within the window."""
    event_time = F.col("second")
    joined = asof_join(
        with_time_in_seconds(tickets.filter("is_channel")),
        with_time_in_seconds(orders.filter("is_active")),
        ["store"],
        probe_time=event_time,
        candidate_time=event_time,
        order=F.struct("row_id", "order_id", "second", "amount"),
    )
    order = F.col("order")
    lag = event_time - order["second"]
    difference = money.amount_difference("amount", order["amount"])
    return joined.withColumn("order", F.when(lag <= window.late_seconds, order)).select(
        F.col("row_id").alias("pos_row_id"),
        "store",
        F.col("order_ts").alias("pos_ts"),
        F.col("amount").alias("pos_amount"),
        order["row_id"].alias("platform_row_id"),
        order["order_id"].alias("platform_order_id"),
        lag.alias("lag_seconds"),
        F.when(order.isNotNull(), difference).alias("difference"),
    )


def wrong_tender_candidates(
    tickets: DataFrame, orders: DataFrame, window: RingUpWindow = RING_UP_WINDOW
) -> DataFrame:
    """Return orders that match a non-channel ticket on amount and time, but no channel ticket."""
    event_time = F.col("second")
    is_channel = F.col("is_channel")
    joined = asof_join(
        with_time_in_seconds(orders.filter("is_active")),
        with_time_in_seconds(tickets),
        ["store", "amount"],
        probe_time=event_time - window.early_seconds,
        candidate_time=event_time,
        forward=True,
        channel_second=F.when(is_channel, event_time),
        other=F.when(~is_channel, F.struct("row_id", "second", "tender", "employee")),
    )
    window_end = event_time + window.late_seconds
    has_channel_match = F.coalesce(F.col("channel_second") <= window_end, F.lit(False))
    return joined.filter(
        ~has_channel_match & (F.col("other.second") <= window_end)
    ).select(
        F.col("row_id").alias("platform_row_id"),
        "store",
        "order_ts",
        "amount",
        F.col("other.row_id").alias("pos_row_id"),
        "other.tender",
        "other.employee",
    )


def combine_adjacent_tickets(
    tickets: DataFrame, max_seconds: int = SPLIT_SECONDS
) -> DataFrame:
    """Combine each pair of a store's consecutive paid tickets at most ``max_seconds`` apart.

    Each result row has the earlier ticket's ``row_id`` and ``second`` and the summed ``amount``.
    """
    paid_tickets = where_parsed(
        tickets, F.col("second").isNotNull() & (F.col("amount") > 0)
    )
    previous_ticket = PreviousNonNull(F.struct("row_id", "second", "amount"))
    with_previous = with_running_measures(
        paid_tickets, ["store"], ["second", "row_id"], earlier=previous_ticket
    )
    return with_previous.filter(
        F.col("second") - F.col("earlier.second") <= max_seconds
    ).select(
        "store",
        "earlier.row_id",
        "earlier.second",
        (F.col("earlier.amount") + F.col("amount"))
        .cast(money.AMOUNT_TYPE)
        .alias("amount"),
        F.col("row_id").alias("second_row_id"),
        F.col("earlier.amount").alias("first_amount"),
        F.col("amount").alias("second_amount"),
    )


def split_ticket_matches(
    tickets: DataFrame, orders: DataFrame, window: RingUpWindow = RING_UP_WINDOW
) -> DataFrame:
    """Match two consecutive channel tickets to an order for their sum within the window."""
    event_time = F.col("second")
    joined = asof_join(
        materialize(
            combine_adjacent_tickets(
                with_time_in_seconds(tickets.filter("is_channel"))
            ),
            "neighbours",
        ),
        with_time_in_seconds(orders.filter("is_active")),
        ["store", "amount"],
        probe_time=event_time + window.early_seconds,
        candidate_time=event_time,
        order=F.struct("row_id", "order_id", "second"),
    )
    return joined.filter(
        event_time - F.col("order.second") <= window.late_seconds
    ).select(
        "store",
        F.col("row_id").alias("first_row_id"),
        "second_row_id",
        "first_amount",
        "second_amount",
        F.col("order.row_id").alias("platform_row_id"),
        F.col("order.order_id").alias("platform_order_id"),
    )


def union_timed_amounts(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Union the channel tickets and active orders that have a non-null store, time and amount."""
    columns = ["store", "amount", "second", "row_id"]
    combined = union_sides(
        columns,
        pos=with_time_in_seconds(tickets.filter("is_channel")),
        platform=with_time_in_seconds(orders.filter("is_active")),
    ).select(*columns, (F.col("side") == "pos").alias("is_pos"))
    return where_parsed(combined, all_not_null(columns))


def match_by_closest_time(
    tickets: DataFrame,
    orders: DataFrame,
    max_lag_seconds: int = RING_UP_WINDOW.late_seconds,
) -> DataFrame:
    """Match tickets to orders one-to-one on store and amount, closest in time first."""
    matched = match_closest(
        union_timed_amounts(tickets, orders), ["store", "amount"], max_lag_seconds
    )
    return matched.filter(F.col("is_pos") & F.col("partner_id").isNotNull()).select(
        F.col("row_id").alias("pos_row_id"),
        F.col("partner_id").alias("platform_row_id"),
        "store",
        "amount",
        (F.col("second") - F.col("partner_second")).alias("lag_seconds"),
    )


def compute_tolerance_match_counts(
    tickets: DataFrame, orders: DataFrame, tolerance: Tolerance = TOLERANCE
) -> DataFrame:
    """Count pairs within tolerance per store-day, under maximum matching and under rank pairing."""
    is_complete = all_not_null([*STORE_DAY, "amount"])
    counts = count_tolerance_matches(
        where_parsed(tickets.filter("is_channel"), is_complete),
        where_parsed(orders.filter("is_active"), is_complete),
        STORE_DAY,
        tolerance,
    )
    two_sided = counts.filter("n_pos > 0 AND n_platform > 0")
    return two_sided.withColumnsRenamed(
        {"n_pos": "n_tickets", "n_platform": "n_orders"}
    )


def match_waterfall(
    pos_orders: DataFrame, orders: DataFrame, registry: DataFrame
) -> DataFrame:
    """Match sales to orders in successive passes: by order reference, equal amount, then rank."""
    columns = ["row_id", *STORE_DAY, "order_ts", "amount"]
    mapped_orders = map_stores(
        orders.filter("is_active"), filter_numbered_names(registry).distinct()
    )
    sales = pos_orders.filter("is_sale").select(
        *columns, F.col("comment_ref").alias("ref")
    )
    mapped_orders = mapped_orders.select(*columns, F.col("order_id").alias("ref"))
    unmatched = [filter_valid_store_day(sales), filter_valid_store_day(mapped_orders)]

    results = []
    for pass_name, join_keys in (
        ("reference", ["store", "ref"]),
        ("amount", [*STORE_DAY, "amount"]),
    ):
        pairs = materialize(
            rank_pair_join(*unmatched, join_keys, order_by_time()), f"by-{pass_name}"
        )
        results.append(_select_waterfall_rows(pairs.filter(is_two_sided()), pass_name))
        unmatched = [get_unpaired_rows(pairs, side, join_keys) for side in SIDES]
    results.append(
        _select_waterfall_rows(
            rank_pair_join(*unmatched, STORE_DAY, by_amount()), "rank"
        )
    )
    return union_by_name(results)


def _select_waterfall_rows(pairs: DataFrame, matched_by: str) -> DataFrame:
    def resolve_side_columns(name: str) -> list[str]:
        return [name if name in pairs.columns else f"{side}_{name}" for side in SIDES]

    return pairs.select(
        "store",
        F.coalesce(*resolve_side_columns("business_date")).alias("business_date"),
        "pos_row_id",
        "platform_row_id",
        F.when(is_two_sided(), matched_by).otherwise("none").alias("matched_by"),
        money.amount_difference(*resolve_side_columns("amount")).alias("difference"),
    )
