"""Analyses based on the platform order ids referenced in POS comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.functions.times import epoch_seconds, minutes_between, seconds_between
from daytally.operators.columns import prefix_columns, union_by_name
from daytally.operators.joins import flag_membership, lookup_join, semi_join
from daytally.operators.pairing import is_two_sided
from daytally.operators.running import RunningSum, with_running_measures
from daytally.operators.totals import compare_totals, get_latest_per_key
from daytally.plans import three_way
from daytally.rules import RING_UP_WINDOW, STORE_DAY, TOLERANCE, RingUpWindow, Tolerance
from daytally.scratch import materialize
from daytally.sources.typed import map_stores, filter_numbered_names


def reconcile_by_reference(
    till_orders: DataFrame, mapped_orders: DataFrame, tolerance: Tolerance = TOLERANCE
) -> DataFrame:
    """Reconcile sales with active orders by store and referenced order id instead of by rank."""
    totals = compare_totals(
        ["store", "order_ref"],
        pos=till_orders.filter("is_sale").withColumnRenamed("comment_ref", "order_ref"),
        platform=mapped_orders.filter("is_active").withColumnRenamed(
            "order_id", "order_ref"
        ),
    ).withColumnsRenamed({"n_pos": "n_sales", "n_platform": "n_orders"})
    difference = money.amount_difference(
        "pos_total", "platform_total", money.TOTAL_TYPE
    )
    outcome = (
        F.when(F.col("n_orders") == 0, "pos_only")
        .when(F.col("n_sales") == 0, "platform_only")
        .when(F.greatest("n_sales", "n_orders") > 1, "repeated")
        .when(~money.is_within_tolerance(difference, tolerance), "amount_differs")
        .otherwise("matched")
    )
    return totals.withColumns({"difference": difference, "outcome": outcome})


def find_sales_of_cancelled_orders(
    till_orders: DataFrame, orders: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return sales that reference a cancelled order, with its latest cancellation details."""
    with_reason = orders.filter(F.col("cancel_reason").isNotNull())
    cancelled = semi_join(
        with_reason, filter_numbered_names(registry), ["store_name"]
    ).withColumnsRenamed({"order_id": "comment_ref", "status": "platform_status"})
    status_cols = ["platform_status", "cancel_reason", "cancel_owner"]
    latest = get_latest_per_key(
        cancelled, ["comment_ref"], ["exported_at", "row_id"], status_cols
    )
    sales = till_orders.filter("is_sale").select(
        "row_id",
        *STORE_DAY,
        F.col("order_id").alias("pos_order_id"),
        F.col("amount").alias("pos_amount"),
        "comment_ref",
    )
    return lookup_join(sales, latest, ["comment_ref"], "inner")


def orders_never_rung(
    till_orders: DataFrame, orders: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return active orders not referenced by any sale at the same store, with the likely cause."""
    active_orders = map_stores(
        orders.filter("is_active"), filter_numbered_names(registry).distinct()
    )
    refs = till_orders.groupBy("store", F.col("comment_ref").alias("order_id")).agg(
        F.bool_or("is_sale").alias("by_sale")
    )
    unmatched = lookup_join(active_orders, refs, ["store", "order_id"]).filter(
        "by_sale IS NOT TRUE"
    )
    unmatched = flag_membership(
        unmatched, refs.filter("by_sale"), ["order_id"], "sold_elsewhere"
    )
    cause = (
        F.when(F.col("by_sale").isNotNull(), "not_a_sale")
        .when(F.col("sold_elsewhere"), "other_store")
        .otherwise("not_cited")
    )
    return unmatched.select(
        "row_id", "store", "order_id", "business_date", "amount", cause.alias("cause")
    )


def compute_pairing_accuracy(
    till_orders: DataFrame, mapped_orders: DataFrame
) -> DataFrame:
    """Compute pairing accuracy per store and strategy, using referenced ids as ground truth."""
    pairs = union_by_name(
        three_way.build_store_day_pairs(
            till_orders, mapped_orders, strategy
        ).withColumn("strategy", F.lit(strategy))
        for strategy in three_way.STRATEGIES
    )
    n_checkable = F.count_if(is_two_sided() & F.col("comment_ref").isNotNull())
    n_confirmed = F.count_if("ref_matches")
    return pairs.groupBy("store", "strategy").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_two_sided()).alias("n_two_sided"),
        n_checkable.alias("n_checkable"),
        n_confirmed.alias("n_confirmed"),
        F.try_divide(n_confirmed, n_checkable).alias("accuracy"),
        money.total(F.abs("difference")).alias("absolute_difference"),
    )


def join_referenced_orders(
    till_orders: DataFrame, mapped_orders: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join sales to the active orders they reference at the same store.

    The order's ``columns`` are added as ``platform_*``. Orders that were exported more than once
    are deduplicated by keeping the last loaded row.
    """
    keys = ["store", "comment_ref"]
    active = mapped_orders.filter("is_active").withColumnRenamed(
        "order_id", "comment_ref"
    )
    latest = prefix_columns(
        get_latest_per_key(active, keys, ["row_id"], columns), "platform", keys
    )
    return lookup_join(till_orders.filter("is_sale"), latest, keys, "inner")


def compute_midnight_adjustments(
    till_orders: DataFrame, mapped_orders: DataFrame
) -> DataFrame:
    """Total the amounts to move between days for sales dated differently from their orders."""
    matched = join_referenced_orders(
        till_orders, mapped_orders, "order_ts", "business_date"
    )
    gap_seconds = F.abs(seconds_between(F.col("platform_order_ts"), F.col("order_ts")))
    return (
        matched.withColumnsRenamed(
            {"platform_business_date": "platform_date", "business_date": "pos_date"}
        )
        .filter("pos_date != platform_date")
        .groupBy("store", "platform_date", "pos_date")
        .agg(
            F.count("*").alias("n_sales"),
            money.total("amount").alias("pos_total"),
            F.max(gap_seconds).alias("max_gap_seconds"),
        )
    )


def compute_lag_distribution(
    till_orders: DataFrame, mapped_orders: DataFrame
) -> DataFrame:
    """Compute each store's exact distribution of order-to-sale lag, in minutes."""
    lag, count = F.col("lag"), F.col("count")
    lags = join_referenced_orders(till_orders, mapped_orders, "order_ts").select(
        "store",
        minutes_between(F.col("platform_order_ts"), F.col("order_ts")).alias("lag"),
    )
    histogram = materialize(
        lags.filter(lag.isNotNull()).groupBy("store", "lag").count(), "lags"
    )
    store_counts = histogram.groupBy("store").agg(F.sum(count).alias("n_sales"))
    cumulative = with_running_measures(
        histogram, ["store"], ["lag"], reached=RunningSum(count)
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("n_sales") * percent, lag))

    return (
        lookup_join(cumulative, store_counts, ["store"], nulls_match=True)
        .groupBy("store", "n_sales")
        .agg(
            F.min(lag).alias("min_lag"),
            percentile(50).alias("median_lag"),
            percentile(90).alias("p90_lag"),
            F.max(lag).alias("max_lag"),
            F.sum(F.when(lag > 30, count).otherwise(0)).alias("n_over_30"),
        )
    )


def find_frequent_differences(
    till_orders: DataFrame, mapped_orders: DataFrame, min_percent: int = 2
) -> DataFrame:
    """Return price differences found in at least ``min_percent`` of all mismatched sales.

    Counts are exact.
    """
    counts = (
        join_referenced_orders(till_orders, mapped_orders, "amount")
        .filter("amount != platform_amount")
        .groupBy(
            money.amount_difference("amount", "platform_amount").alias("difference")
        )
        .agg(F.count("*").alias("n_sales"))
    )
    with_total = counts.withColumn("n_differing", counts.agg(F.sum("n_sales")).scalar())
    return with_total.filter(
        F.col("n_sales") * 100 >= F.col("n_differing") * min_percent
    )


def join_references_within_window(
    sales: DataFrame, orders: DataFrame, how: str, window: RingUpWindow = RING_UP_WINDOW
) -> DataFrame:
    """Join each timestamped sale to every row of its referenced order within the time window.

    The join key includes a time bucket, so an id that is referenced day after day does not produce
    a cross product of all its sales and orders.
    """
    bucket_seconds = window.early_seconds + window.late_seconds + 1
    ts_seconds = epoch_seconds(F.col("order_ts"))
    buckets = F.sequence(
        F.floor((ts_seconds - window.early_seconds) / bucket_seconds),
        F.floor((ts_seconds + window.late_seconds) / bucket_seconds),
    )
    bucketed_orders = orders.select(
        F.col("order_id").alias("comment_ref"),
        F.explode(buckets).alias("stretch"),
        F.col("row_id").alias("platform_row_id"),
        F.col("status").alias("platform_status"),
        F.col("order_ts").alias("platform_ts"),
    )
    lag = seconds_between(F.col("platform_ts"), F.col("order_ts"))
    joined = lookup_join(
        sales.withColumn("stretch", F.floor(ts_seconds / bucket_seconds)),
        bucketed_orders,
        ["comment_ref", "stretch"],
        how,
        condition=lag.between(-window.early_seconds, window.late_seconds),
    )
    return joined.select(
        F.col("row_id").alias("pos_row_id"),
        "store",
        "comment_ref",
        "platform_row_id",
        "platform_status",
        lag.alias("lag_seconds"),
    )
