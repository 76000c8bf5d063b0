"""Two-way reconciliation of POS channel tickets against active platform orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.columns import rename_columns, filter_valid_store_day
from daytally.operators.pairing import by_amount, rank_pair_join
from daytally.operators.totals import compare_totals
from daytally.plans.pair_columns import with_side_details
from daytally.rules import STORE_DAY, TOLERANCE, Tolerance
from daytally.sheets import TWO_WAY_CANCELLATIONS, TWO_WAY_PAIRS, TWO_WAY_STORE_VIEW


def build_ranked_pairs(
    tickets: DataFrame, orders: DataFrame, tolerance: Tolerance = TOLERANCE
) -> DataFrame:
    """Pair rows by amount rank per store-day, and add the unrounded difference and its verdict."""
    ranked = rank_pair_join(
        tickets.filter("is_channel"), orders.filter("is_active"), STORE_DAY, by_amount()
    )
    difference = money.amount_difference("pos_amount", "platform_amount")
    verdict = money.classify_difference(difference, tolerance)
    return ranked.withColumns({"difference": difference, "verdict": verdict})


def build_store_day_pairs(
    tickets: DataFrame, orders: DataFrame, tolerance: Tolerance = TOLERANCE
) -> DataFrame:
    """Run :func:`build_ranked_pairs` on rows with a valid store-day, as input to pair analyses."""
    return build_ranked_pairs(
        filter_valid_store_day(tickets), filter_valid_store_day(orders), tolerance
    )


def pairs(
    tickets: DataFrame, orders: DataFrame, tolerance: Tolerance = TOLERANCE
) -> DataFrame:
    """Build the pair sheet. Null amounts become 0, and rounding is applied after the verdict."""
    rounded_columns = {
        name: money.round_money(money.fill_zero(name), money.ROUNDED_AMOUNT_TYPE)
        for name in ("pos_amount", "platform_amount", "difference")
    }
    detailed_pairs = with_side_details(build_ranked_pairs(tickets, orders, tolerance))
    return detailed_pairs.withColumns(rounded_columns).select(*TWO_WAY_PAIRS)


def store_view(pair_sheet: DataFrame, *, original_labels: bool = False) -> DataFrame:
    """Select the :func:`pairs` columns for store managers, optionally with the original labels."""
    view = pair_sheet.select(*TWO_WAY_STORE_VIEW)
    return rename_columns(view, TWO_WAY_STORE_VIEW) if original_labels else view


def compute_daily_totals(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute POS and platform counts and totals per store-day, and the ``gap`` between totals."""
    totals = compare_totals(
        STORE_DAY, pos=tickets.filter("is_channel"), platform=orders.filter("is_active")
    )
    gap = money.amount_difference("pos_total", "platform_total", money.TOTAL_TYPE)
    return totals.withColumn("gap", gap)


def day_balance(totals: DataFrame, tolerance: Tolerance = TOLERANCE) -> DataFrame:
    """Add a verdict to each :func:`compute_daily_totals` row, including days the summary omits."""
    classified = totals.withColumn(
        "verdict", money.classify_difference(F.col("gap"), tolerance)
    )
    return classified.withColumnsRenamed(
        {"n_pos": "n_tickets", "n_platform": "n_orders"}
    )


def summary(totals: DataFrame) -> DataFrame:
    """Build the summary sheet from :func:`compute_daily_totals`, one row per store-day with tickets.

    Every input row belongs to exactly one pair, so a day's pair differences sum to its gap and
    the summary can skip the pairing step.
    """
    has_orders = F.col("n_platform") > 0
    return totals.filter("n_pos > 0").select(
        *STORE_DAY,
        money.round_money("pos_total").alias("pos_total"),
        F.when(has_orders, F.col("store")).alias("platform_store"),
        F.when(has_orders, F.col("business_date")).alias("platform_date"),
        money.round_money("platform_total").alias("platform_total"),
        F.lit(None).cast(money.ROUNDED_TOTAL_TYPE).alias("discount_difference"),
        money.round_money("gap").alias("explained_difference"),
        money.residual(F.col("pos_total"), F.col("platform_total"), F.col("gap")).alias(
            "residual"
        ),
    )


def cancellations(orders: DataFrame) -> DataFrame:
    """Return the orders with a cancelled status."""
    amount = money.round_money("amount", money.ROUNDED_AMOUNT_TYPE)
    cancelled = orders.filter("NOT is_active").withColumn("amount", amount)
    return cancelled.select("row_id", *TWO_WAY_CANCELLATIONS)
