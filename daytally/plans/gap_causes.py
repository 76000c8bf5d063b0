"""Root-cause attribution for the gap between a store-day's POS and platform totals.

The gap is the sum of channel ticket amounts minus the sum of active order amounts. Rows are
classified in passes, from the most certain cause to the least. Each row is classified only once, so
the causes for a store-day sum exactly to its gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.functions.times import SECONDS_PER_DAY
from daytally.operators.closest import match_closest, with_partner_amount
from daytally.operators.columns import union_by_name, filter_valid_store_day
from daytally.operators.joins import flag_membership, lookup_join, anti_join
from daytally.operators.running import RowNumber, with_running_measures
from daytally.operators.slicing import Order
from daytally.plans.matching import combine_adjacent_tickets, with_time_in_seconds
from daytally.plans.tickets import TICKET_DEDUP_KEYS
from daytally.rules import RING_UP_WINDOW, STORE_DAY
from daytally.scratch import materialize

_ENTRY_COLUMNS = (
    *STORE_DAY,
    "row_id",
    "second",
    "amount",
    "is_pos",
    "in_totals",
    "cause",
)
_AGREES = "agrees"
# A price difference is plausible if it is at most this fraction of the order amount, or if it
# recurs in at least this number and this share of the store's mismatched pairs.
_MAX_PRICE_DIFFERENCE_RATIO = 0.25
_RECURRING_PAIRS, _RECURRING_SHARE = 3, 0.02


def explain_gaps(
    tickets: DataFrame,
    orders: DataFrame,
    max_lag_seconds: int = RING_UP_WINDOW.late_seconds,
) -> DataFrame:
    """Return row counts, the signed ``amount`` and the ``day_gap`` per store-day and cause.

    Causes are evaluated in this order:

    - ``repeated_export``: a duplicate ticket, or an order superseded by a later export.
    - ``no_amount``: the amount is missing or cannot be parsed.
    - ``midnight_crossing``: a ticket and an order of equal amount fall on different days.
    - ``wrong_tender``: an order matches a ticket with a different tender type.
    - ``cancelled_order``: a ticket matches a cancelled order.
    - ``split_ticket``: an order matches the sum of two consecutive tickets. This affects the gap
      only when the split spans midnight.
    - ``discount`` and ``surcharge``: a ticket is within an order's time window but has a lower or
      higher amount. The difference must be at most 25% of the order, or recur at that store.
    - ``amount_mismatch``: as above, but the amounts differ by a misplaced decimal point.
    - ``refund``, ``ticket_without_order`` and ``unrung_order``: all remaining rows.

    Tickets and orders that reconcile are omitted, as are store-days that contain no other rows.
    """
    rows = materialize(_build_entries(tickets, orders), "entries")
    explained_dfs = []
    for match_pass in (
        _match_equal_amounts,
        _match_uncounted_rows,
        _match_split_tickets,
        _match_price_differences,
    ):
        explained_dfs.append(rows.filter(F.col("cause").isNotNull()))
        classified = match_pass(rows.filter(F.col("cause").isNull()), max_lag_seconds)
        rows = materialize(
            classified.filter(~F.col("cause").eqNullSafe(_AGREES)), "causes"
        )

    is_pos, amount = F.col("is_pos"), F.col("amount")
    fallback_cause = (
        F.when(~is_pos, "unrung_order")
        .when(amount < 0, "refund")
        .otherwise("ticket_without_order")
    )
    causes = (
        union_by_name([*explained_dfs, rows])
        .filter("in_totals")
        .groupBy(*STORE_DAY, F.coalesce("cause", fallback_cause).alias("cause"))
        .agg(
            F.count_if(is_pos).alias("n_tickets"),
            F.count_if(~is_pos).alias("n_orders"),
            money.total(F.when(is_pos, amount).otherwise(-amount)).alias("amount"),
        )
    )
    day_gap = F.sum(amount).over(Window.partitionBy(*STORE_DAY)).cast(money.TOTAL_TYPE)
    return causes.withColumn("day_gap", day_gap)


def _build_entries(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Union tickets and orders. Other tenders and cancelled orders are kept only for matching."""

    def prepare_side(
        rows: DataFrame, is_pos: bool, dedup_keys: Sequence[str], dedup_order: Order
    ):
        fallback_key = F.when(F.col("order_id").isNull(), F.col("row_id"))
        valid = with_time_in_seconds(filter_valid_store_day(rows)).withColumn(
            "alone", fallback_key
        )
        ranked = with_running_measures(
            valid, [*dedup_keys, "alone"], dedup_order, copy=RowNumber()
        )
        cause = F.when(F.col("copy") > 1, "repeated_export").when(
            F.isnull("amount"), "no_amount"
        )
        in_totals = F.col("is_channel" if is_pos else "is_active")
        derived_cols = {"is_pos": F.lit(is_pos), "in_totals": in_totals, "cause": cause}
        return ranked.withColumns(derived_cols).select(*_ENTRY_COLUMNS)

    export_age = F.expr("TIMESTAMP_NTZ '1970-01-01' - exported_at")
    return prepare_side(tickets, True, TICKET_DEDUP_KEYS, ["row_id"]).unionByName(
        prepare_side(
            orders, False, ["store", "order_id"], [export_age, F.bitwise_not("row_id")]
        )
    )


def _assign_cause(
    matched: DataFrame, cause: Column, *skipped_dfs: DataFrame
) -> DataFrame:
    """Set ``cause`` on rows that have a match, and union back the rows that skipped this pass."""
    classified = matched.withColumn(
        "cause", F.when(F.col("partner_id").isNotNull(), cause)
    )
    return union_by_name([classified, *skipped_dfs]).select(*_ENTRY_COLUMNS)


def _match_equal_amounts(rows: DataFrame, reach: int) -> DataFrame:
    day, partner_day = (
        F.floor(F.col(c) / SECONDS_PER_DAY) for c in ("second", "partner_second")
    )
    cause = F.when(day == partner_day, _AGREES).otherwise("midnight_crossing")
    matched = match_closest(rows.filter("in_totals"), ["store", "amount"], reach)
    return _assign_cause(matched, cause, rows.filter("NOT in_totals"))


def _match_uncounted_rows(rows: DataFrame, reach: int) -> DataFrame:
    """Match orders to tickets of other tenders, and tickets to cancelled orders, in one pass."""
    candidate_cause = F.when(
        F.col("is_pos") == F.col("in_totals"), "cancelled_order"
    ).otherwise("wrong_tender")
    candidates = rows.withColumn("suspicion", candidate_cause)
    matched = match_closest(candidates, ["store", "amount", "suspicion"], reach)
    return _assign_cause(matched, F.col("suspicion")).filter("in_totals")


def _match_split_tickets(rows: DataFrame, reach: int) -> DataFrame:
    ticket_sums = combine_adjacent_tickets(rows.filter("is_pos")).withColumn(
        "is_pos", F.lit(True)
    )
    candidates = materialize(
        union_by_name([ticket_sums, rows.filter("NOT is_pos")]), "sums"
    )
    matched = match_closest(candidates, ["store", "amount"], reach)
    splits = matched.filter(F.col("is_pos") & F.col("partner_id").isNotNull())
    splits = materialize(
        splits.select("row_id", "second_row_id", "partner_id"), "splits"
    )
    # Drop overlapping splits: the second ticket of one cannot also be the first of the next.
    splits = anti_join(
        splits, splits.select("second_row_id").toDF("row_id"), ["row_id"]
    )
    split_members = splits.unpivot([], splits.columns, "role", "row_id").withColumn(
        "is_pos", F.col("role") != "partner_id"
    )
    flagged = flag_membership(rows, split_members, ["is_pos", "row_id"], "is_split")
    return flagged.withColumn("cause", F.when(F.col("is_split"), "split_ticket")).drop(
        "is_split"
    )


def _match_price_differences(rows: DataFrame, reach: int) -> DataFrame:
    is_positive = F.col("amount") > 0
    is_pos = F.col("is_pos")
    matched = with_partner_amount(
        match_closest(rows.filter(is_positive), ["store"], reach), rows
    )
    sign = F.when(is_pos, 1).otherwise(-1)
    difference = sign * (F.col("amount") - F.col("partner_amount"))
    matched = materialize(matched.withColumn("difference", difference), "prices")

    n_pairs = F.count("*")
    share = n_pairs / F.sum(n_pairs).over(Window.partitionBy("store"))
    recurrence_flags = (
        matched.filter("is_pos AND difference IS NOT NULL")
        .groupBy("store", "difference")
        .agg(
            ((n_pairs >= _RECURRING_PAIRS) & (share >= _RECURRING_SHARE)).alias(
                "recurs"
            )
        )
    )
    order_amount = F.when(is_pos, F.col("partner_amount")).otherwise(F.col("amount"))
    is_plausible = F.col("recurs") | (
        F.abs(difference) <= order_amount * _MAX_PRICE_DIFFERENCE_RATIO
    )
    low = F.least("amount", "partner_amount")
    high = F.greatest("amount", "partner_amount")
    cause = (
        F.when(high.isin(low * 10, low * 100, low * 1_000), "amount_mismatch")
        .when(is_plausible & (difference < 0), "discount")
        .when(is_plausible & (difference > 0), "surcharge")
    )
    is_in_window = (
        sign * (F.col("second") - F.col("partner_second"))
        >= -RING_UP_WINDOW.early_seconds
    )
    with_recurrence = lookup_join(matched, recurrence_flags, ["store", "difference"])
    return _assign_cause(
        with_recurrence, F.when(is_in_window, cause), rows.filter(~is_positive)
    )
