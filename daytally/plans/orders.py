"""Latest state, status history and cancellation bursts of platform orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.functions.times import epoch_seconds, seconds_between
from daytally.operators.joins import lookup_join
from daytally.operators.running import (
    RunningMeasure,
    PreviousNonNull,
    RowNumber,
    with_running_measures,
    with_running_in_small_groups,
)
from daytally.operators.slicing import plan_slices
from daytally.operators.totals import get_latest_per_key
from daytally.scratch import materialize

BURST_PAUSE_SECONDS = 3600

_STATE_COLUMNS = (
    "row_id",
    "store_name",
    "order_ts",
    "status",
    "amount",
    "cancel_reason",
    "cancel_owner",
)


def to_order_states(orders: DataFrame) -> DataFrame:
    """Convert each exported row to an order state record, without deduplicating."""
    first_exported_at = F.col("exported_at").alias("first_exported_at")
    return orders.select("order_id", *_STATE_COLUMNS, "exported_at", first_exported_at)


def merge_states(states: DataFrame) -> DataFrame:
    """Keep the most recently exported state of each order, breaking ties by last loaded row.

    The merge is order-independent and idempotent.
    """
    latest = F.max_by(
        F.struct(*_STATE_COLUMNS, "exported_at"), F.struct("exported_at", "row_id")
    )
    merged = states.groupBy("order_id").agg(
        latest.alias("latest"), F.min("first_exported_at").alias("first_exported_at")
    )
    return merged.select("order_id", "latest.*", "first_exported_at")


def build_status_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per change in an order's status or amount."""
    state = F.struct("status", "amount")
    keys = ["order_id"]
    exports = get_latest_per_key(
        snapshots, [*keys, "exported_at"], ["row_id"], ["status", "amount"]
    )
    has_hot_key = plan_slices(snapshots, keys, ["row_id"]) is not None

    def with_measures(
        df: DataFrame, order_by: Column | str, **measures: RunningMeasure
    ) -> DataFrame:
        if has_hot_key:
            return with_running_measures(
                materialize(df, "history"), keys, [order_by], **measures
            )
        return with_running_in_small_groups(df, keys, [order_by], **measures)

    with_previous = with_measures(exports, "exported_at", before=PreviousNonNull(state))
    changes = with_previous.filter(~state.eqNullSafe(F.col("before"))).drop("before")
    versions = with_measures(changes, "exported_at", version=RowNumber())
    history = with_measures(
        versions, -F.col("version"), valid_to=PreviousNonNull(F.col("exported_at"))
    )
    valid_from = F.col("exported_at").alias("valid_from")
    return history.select(
        "order_id", "version", "status", "amount", valid_from, "valid_to"
    )


def find_overcounted_orders(orders: DataFrame) -> DataFrame:
    """Return orders exported more than once, with the amount by which they inflate the totals.

    Totals include every active row, whereas only the order's latest state should count.
    """
    active_amount = F.when(F.col("is_active"), F.col("amount"))
    recency_key = F.struct("exported_at", "row_id")
    per_order = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("store", "order_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max_by("status", recency_key).alias("latest_status"),
            money.total(active_amount).alias("counted_amount"),
            money.fill_zero(F.max_by(active_amount, recency_key)).alias("due_amount"),
        )
    )
    excess = money.amount_difference("counted_amount", "due_amount", money.TOTAL_TYPE)
    return per_order.filter("n_rows > 1").withColumn("excess_amount", excess)


def sessionize_cancellations(
    cancellations: DataFrame, max_gap_seconds: int = BURST_PAUSE_SECONDS
) -> DataFrame:
    """Sessionize each restaurant's timestamped cancellations, splitting on gaps over the maximum.

    Rows in the same time bucket of width ``max_gap_seconds`` always belong to one session, so only
    the buckets are sorted. The date range bounds their number, regardless of a restaurant's volume.
    """
    bucket_keys = ["store_name", "stretch"]
    bucketed = cancellations.withColumn(
        "stretch", F.floor(epoch_seconds(F.col("order_ts")) / max_gap_seconds)
    )
    time_bounds = [
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
    ]
    store_window = Window.partitionBy("store_name").orderBy("stretch")
    gap_seconds = seconds_between(
        F.lag("last_ts").over(store_window), F.col("first_ts")
    )
    bucket_sessions = (
        bucketed.groupBy(*bucket_keys)
        .agg(*time_bounds)
        .withColumn("starts_anew", gap_seconds > max_gap_seconds)
        .select(
            *bucket_keys, F.count_if("starts_anew").over(store_window).alias("burst")
        )
    )
    return (
        lookup_join(bucketed, bucket_sessions, bucket_keys, "inner")
        .groupBy("store_name", "burst")
        .agg(
            *time_bounds,
            F.count("*").alias("n_rows"),
            F.count_distinct("order_id").alias("n_orders")
        )
        .drop("burst")
    )
