"""Reconcile ledger postings against POS sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.columns import all_not_null, where_parsed
from daytally.operators.joins import flag_membership, lookup_join
from daytally.operators.pairing import order_by_time
from daytally.operators.running import RunningSum, with_running_measures
from daytally.operators.totals import compare_totals
from daytally.plans import three_way
from daytally.plans.registry import build_identity_groups
from daytally.rules import STORE_DAY, TOLERANCE, Tolerance
from daytally.scratch import materialize
from daytally.sources import summed
from daytally.sources.typed import filter_numbered_names


def compute_day_balance(
    ledger: DataFrame,
    pos_orders: DataFrame,
    mapped_orders: DataFrame,
    tolerance: Tolerance = TOLERANCE,
) -> DataFrame:
    """Return ledger, POS and platform totals and a status for each store-day in any source."""
    totals = compare_totals(
        STORE_DAY,
        ledger=ledger.filter("is_posting"),
        pos=pos_orders.filter("is_sale"),
        platform=mapped_orders.filter("is_active"),
    )
    ledger_gap = money.amount_difference("ledger_total", "pos_total", money.TOTAL_TYPE)
    platform_gap = money.amount_difference(
        "pos_total", "platform_total", money.TOTAL_TYPE
    )
    status = (
        F.when(F.col("n_ledger") == 0, "unposted")
        .when(F.col("n_pos") == 0, "no_sales")
        .when(money.round_money(ledger_gap) != 0, "ledger_differs")
        .when(~money.is_within_tolerance(platform_gap, tolerance), "platform_differs")
        .otherwise("balanced")
    )
    return totals.withColumns(
        {"ledger_gap": ledger_gap, "platform_gap": platform_gap, "status": status}
    ).withColumnsRenamed(
        {"n_ledger": "n_postings", "n_pos": "n_sales", "n_platform": "n_orders"}
    )


def compute_group_balance(
    ledger: DataFrame,
    pos_orders: DataFrame,
    orders: DataFrame,
    registry: DataFrame,
    tolerance: Tolerance = TOLERANCE,
) -> DataFrame:
    """Run :func:`compute_day_balance` with renamed and renumbered stores merged into groups.

    All store numbers for a name belong to the same group, so each order is counted once even if
    its store name appears several times in the registry.
    """
    groups = materialize(
        build_identity_groups(registry).select("store", "group_store"), "groups"
    )

    def map_to_group(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, groups, ["store"])
        return joined.withColumn("store", F.coalesce("group_store", "store")).drop(
            "group_store"
        )

    order_totals = summed.sum_active_orders(
        orders, map_to_group(filter_numbered_names(registry)).distinct()
    )
    balance = compute_day_balance(
        map_to_group(ledger), map_to_group(pos_orders), order_totals, tolerance
    )
    return balance.withColumnRenamed("store", "group_store")


def suspect_postings(
    ledger: DataFrame, pos_orders: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the postings that fail a check, each labelled with the first problem that applies."""
    amount = F.col("ledger_amount")
    postings = three_way.get_postings(ledger)
    with_abs_amount = postings.withColumn("size", F.abs(amount))
    abs_amount_keys = [*STORE_DAY, "size"]
    first_row_ids = with_abs_amount.groupBy(*abs_amount_keys).agg(
        F.min(F.when(amount >= 0, F.col("row_id"))).alias("first_booking"),
        F.min(F.when(amount < 0, F.col("row_id"))).alias("first_reversal"),
    )
    enriched = flag_membership(with_abs_amount, registry, ["store"], "is_known_store")
    enriched = lookup_join(enriched, first_row_ids, abs_amount_keys)
    enriched = lookup_join(
        enriched, _sum_current_and_previous_day_sales(pos_orders), STORE_DAY
    )

    first_same_sign_id = F.when(amount < 0, F.col("first_reversal")).otherwise(
        F.col("first_booking")
    )
    is_posted_day_late = (amount == F.col("previous_sales")) & ~amount.eqNullSafe(
        F.col("own_sales")
    )
    problem = (
        F.when(~all_not_null(abs_amount_keys) | (F.col("store") == ""), "incomplete")
        .when(~F.col("is_known_store"), "unknown_store")
        .when(F.col("row_id") > first_same_sign_id, "duplicate")
        .when((amount < 0) & F.col("first_booking").isNotNull(), "reversal")
        .when(is_posted_day_late, "previous_day")
    )
    classified = enriched.select("row_id", *STORE_DAY, amount, problem.alias("problem"))
    return classified.filter(F.col("problem").isNotNull())


def _sum_current_and_previous_day_sales(pos_orders: DataFrame) -> DataFrame:
    day_offset = F.col("days_later")
    sales_total = money.round_money("pos_total")
    return (
        compare_totals(STORE_DAY, pos=pos_orders.filter("is_sale"))
        .withColumn("days_later", F.explode(F.lit([0, 1])))
        .groupBy(
            "store", F.date_add("business_date", day_offset).alias("business_date")
        )
        .agg(
            F.max(F.when(day_offset == 0, sales_total)).alias("own_sales"),
            F.max(F.when(day_offset == 1, sales_total)).alias("previous_sales"),
        )
    )


def compute_running_gap(
    ledger: DataFrame, pos_orders: DataFrame, clear_threshold: int = 1
) -> DataFrame:
    """Return each store's daily, 7-day and cumulative ledger-minus-POS gap and last clear date."""
    totals = compare_totals(
        STORE_DAY, ledger=ledger.filter("is_posting"), pos=pos_orders.filter("is_sale")
    )
    day_gap = money.amount_difference("ledger_total", "pos_total", money.TOTAL_TYPE)
    # Each store has one row per date here, so the date range bounds the window partition size.
    store_window = Window.partitionBy("store").orderBy("day_number")
    gaps = totals.withColumn("day_number", F.unix_date("business_date")).withColumns(
        {
            "day_gap": day_gap,
            "running_gap": F.sum(day_gap).over(store_window).cast(money.TOTAL_TYPE),
            "week_gap": F.sum(day_gap)
            .over(store_window.rangeBetween(-6, 0))
            .cast(money.TOTAL_TYPE),
        }
    )
    clear_date = F.when(F.abs("running_gap") < clear_threshold, F.col("business_date"))
    last_clear_date = F.max(clear_date).over(store_window).alias("last_clear_date")
    return gaps.select(
        *STORE_DAY, "day_gap", "running_gap", "week_gap", last_clear_date
    )


def find_unbooked_sales(ledger: DataFrame, pos_orders: DataFrame) -> DataFrame:
    """Allocate each store's postings to its sales FIFO and return the open sales with their age."""
    amount = F.col("amount")
    credits = (
        ledger.filter("is_posting")
        .groupBy("store")
        .agg(F.greatest(money.total(amount), F.lit(0)).alias("credit"))
    )
    sales = where_parsed(
        pos_orders.filter("is_sale"), all_not_null(STORE_DAY) & (amount > 0)
    )
    sales = materialize(sales.select("row_id", *STORE_DAY, "order_ts", amount), "sales")
    latest_day = sales.agg(F.max("business_date")).scalar()
    cumulative_sales = with_running_measures(
        sales, ["store"], order_by_time(), sold=RunningSum(amount)
    )
    open_balance = money.amount_difference("sold", "credit", money.TOTAL_TYPE)
    return (
        lookup_join(cumulative_sales, credits, ["store"])
        .filter(open_balance > 0)
        .select(
            "row_id",
            *STORE_DAY,
            amount,
            F.least(amount, open_balance).cast(money.AMOUNT_TYPE).alias("open_amount"),
            F.datediff(latest_day, "business_date").cast("long").alias("age_days"),
        )
    )
