"""Reconcile the platform's weekly payouts against the orders they cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.columns import union_by_name
from daytally.operators.totals import get_latest_per_key
from daytally.rules import TOLERANCE, Tolerance

_COUNTED_COLUMNS = ("restaurant_id", "business_date", "amount")


def reconcile_payouts(
    payouts: DataFrame, orders: DataFrame, tolerance: Tolerance = TOLERANCE
) -> DataFrame:
    """Return the expected amount, paid amount and ``status`` per restaurant and week.

    Weeks start on Monday. Orders and payouts are deduplicated to their latest export. The expected
    amount is the active order total minus the commission and refunds reported by the platform. Rows
    without a restaurant or a date are grouped as ``unassigned``, so no amounts are dropped.
    """
    orders = _deduplicate_by_id(
        orders, "order_id", [*_COUNTED_COLUMNS, "is_active"]
    ).filter("is_active")
    payouts = _deduplicate_by_id(
        payouts, "payout_id", [*_COUNTED_COLUMNS, "commission", "refunds"]
    )
    is_order = F.col("is_active").isNotNull()
    weekday = F.weekday("business_date")
    # Use a weekday bitmask to count distinct days without a second shuffle.
    weekday_mask = money.fill_zero(
        F.bit_or(F.when(is_order, F.pow(2, weekday).cast("int")))
    )
    weekly_totals = (
        union_by_name([orders, payouts])
        .groupBy(
            "restaurant_id", F.date_sub("business_date", weekday).alias("week_start")
        )
        .agg(
            F.count_if(is_order).alias("n_orders"),
            F.bit_count(weekday_mask).cast("long").alias("n_order_days"),
            F.count_if(~is_order).alias("n_payouts"),
            money.total_if(is_order, "amount").alias("order_total"),
            money.total("commission").alias("commission"),
            money.total("refunds").alias("refunds"),
            money.total_if(~is_order, "amount").alias("paid"),
        )
    )
    expected = F.expr("order_total - commission - refunds").cast(money.TOTAL_TYPE)
    difference = money.amount_difference("paid", expected, money.TOTAL_TYPE)
    status = (
        F.when(F.isnull("restaurant_id") | F.isnull("week_start"), "unassigned")
        .when(F.col("n_payouts") == 0, "unpaid")
        .when(F.col("n_orders") == 0, "no_orders")
        .when(difference < tolerance.low, "underpaid")
        .when(difference > tolerance.high, "overpaid")
        .otherwise("settled")
    )
    return weekly_totals.select(
        *weekly_totals.drop("paid").columns,
        expected.alias("expected"),
        "paid",
        difference.alias("difference"),
        status.alias("status"),
    )


def _deduplicate_by_id(
    df: DataFrame, id_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each id. Rows with a null id are all kept."""
    keyed = df.withColumn("alone", F.when(F.isnull(id_column), F.col("row_id")))
    return get_latest_per_key(
        keyed, [id_column, "alone"], ["exported_at", "row_id"], value_columns
    )
