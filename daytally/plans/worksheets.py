"""Worksheets for reviewing the audit store by store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.columns import union_by_name, filter_valid_store_day
from daytally.operators.joins import lookup_join
from daytally.operators.running import (
    RowNumber,
    RunningSum,
    with_running_measures,
    with_offsets,
)
from daytally.operators.totals import union_sides
from daytally.plans import three_way
from daytally.rules import STORE_DAY
from daytally.scratch import materialize
from daytally.sources import summed

# A sketch with 2**14 entries is exact up to that cardinality, with about 0.8% error above it.
_SKETCH_SIZE_BITS = 14


def pairs_by_difference(till_orders: DataFrame, mapped_orders: DataFrame) -> DataFrame:
    """Assign line numbers to the order-number pairs, sorted by store, day and signed difference."""
    output_columns = ["seq", "pos_order_id", "platform_order_id", "difference"]
    pairs = three_way.build_store_day_pairs(till_orders, mapped_orders, "sequence")
    pairs = materialize(pairs.select(*STORE_DAY, *output_columns), "pairs")
    day_offsets = with_offsets(pairs.groupBy(*STORE_DAY).count(), STORE_DAY, "count")
    lines = with_running_measures(
        pairs, STORE_DAY, ["difference", "seq"], day_line_no=RowNumber()
    )
    line_no = (F.col("offset") + F.col("day_line_no")).alias("line_no")
    return lookup_join(lines, day_offsets, STORE_DAY).select(
        line_no, *STORE_DAY, "day_line_no", *output_columns
    )


def build_timeline(till_orders: DataFrame, mapped_orders: DataFrame) -> DataFrame:
    """Sequence each store-day's orders and sales by timestamp, with the running gap."""
    output_columns = ["row_id", "order_id", "order_ts", "amount"]
    events = union_sides(
        [*STORE_DAY, *output_columns],
        pos=filter_valid_store_day(till_orders.filter("is_sale")),
        platform=filter_valid_store_day(mapped_orders.filter("is_active")),
    )
    is_sale = F.col("side") == "pos"
    amount = F.col("amount")
    ordered = with_running_measures(
        events,
        STORE_DAY,
        ["order_ts", is_sale, "row_id"],
        seq=RowNumber(),
        gap=RunningSum(F.when(is_sale, amount).otherwise(-amount)),
    )
    running_gap = F.col("gap").cast(money.TOTAL_TYPE).alias("running_gap")
    return ordered.select(*STORE_DAY, "seq", "side", *output_columns, running_gap)


def cancellation_breakdown(orders: DataFrame, registry: DataFrame) -> DataFrame:
    """Sum lost (cancelled) and disputed (still active) order amounts by store, owner and reason."""
    is_active = F.col("is_active")
    cause_columns = ["cancel_owner", "cancel_reason"]
    cancelled_or_disputed = orders.filter(
        F.col("cancel_reason").isNotNull() | ~is_active
    )
    by_cause = (
        summed.mapped_orders(
            cancelled_or_disputed, registry, *cause_columns, "is_active"
        )
        .groupBy("store", *cause_columns)
        .agg(
            F.sum("n_rows").alias("n_orders"),
            F.sum(F.when(is_active, 0).otherwise(F.col("n_rows"))).alias("n_cancelled"),
            money.total_if(~is_active, "amount").alias("lost_amount"),
            money.total_if(is_active, "amount").alias("disputed_amount"),
        )
    )
    by_store = summed.mapped_orders(orders, registry).groupBy("store")
    store_counts = by_store.agg(F.sum("n_rows").alias("n_in_store"))
    share = (F.col("n_orders") / F.col("n_in_store")).alias("share_of_orders")
    return lookup_join(by_cause, store_counts, ["store"]).select(
        *by_cause.columns, share
    )


def estimate_distinct_customers(till_orders: DataFrame) -> DataFrame:
    """Count sales and estimate distinct phone numbers per store and chain-wide (null store).

    A theta sketch depends only on the set of phone numbers, so duplicates and row order do not
    affect the estimate.
    """

    def build_metrics(n_sales: Column, sketch: Column) -> list[Column]:
        n_phones = F.theta_sketch_estimate(sketch)
        return [money.fill_zero(n_sales).alias("n_sales"), n_phones.alias("n_phones")]

    # Hash first: sketches ignore empty strings, which count as a phone number here.
    phone_hash = F.when(F.col("phone").isNotNull(), F.xxhash64("phone"))
    sales = till_orders.filter(F.col("is_sale") & F.col("store").isNotNull())
    by_store = sales.groupBy("store").agg(
        F.count("*").alias("count"),
        F.theta_sketch_agg(phone_hash, _SKETCH_SIZE_BITS).alias("sketch"),
    )
    overall = by_store.agg(
        *build_metrics(F.sum("count"), F.theta_union_agg("sketch", _SKETCH_SIZE_BITS))
    )
    return union_by_name(
        [
            by_store.select("store", *build_metrics(F.col("count"), F.col("sketch"))),
            overall,
        ]
    )
