"""Three-way reconciliation of ledger postings, mapped platform orders and POS sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally import sheets
from daytally.functions import money
from daytally.functions.text import reference_matches
from daytally.functions.times import minutes_between
from daytally.operators.columns import (
    prefix_columns,
    rename_columns,
    union_by_name,
    filter_valid_store_day,
)
from daytally.operators.joins import flag_membership, lookup_join
from daytally.operators.pairing import (
    by_amount,
    by_order_number,
    is_two_sided,
    rank_pair_join,
)
from daytally.operators.totals import compare_totals
from daytally.plans.pair_columns import with_side_details, drop_side_details
from daytally.rules import STORE_DAY
from daytally.scratch import materialize

# Strategies for ranking rows within a store-day before pairing them.
STRATEGIES = {"amount": by_amount, "sequence": by_order_number}

_PAIRED_ORDER_COLUMNS = (
    *STORE_DAY,
    "row_id",
    "store_name",
    "order_id",
    "order_ts",
    "amount",
    "is_active",
)


def get_postings(ledger: DataFrame) -> DataFrame:
    """Return one row per ledger posting for the delivery channel."""
    postings = ledger.filter("is_posting").withColumnRenamed("amount", "ledger_amount")
    return postings.select("row_id", *sheets.POSTINGS)


def get_cancellations(mapped_orders: DataFrame) -> DataFrame:
    """Return the orders that have a cancellation reason, even if their status is delivered."""
    cancellations = mapped_orders.filter(F.col("cancel_reason").isNotNull())
    return cancellations.select(*sheets.THREE_WAY_CANCELLATIONS)


def build_ranked_pairs(
    pos_orders: DataFrame, mapped_orders: DataFrame, strategy: str
) -> DataFrame:
    """Pair sales with active orders by rank within each store-day, and add comparison metrics."""
    pairs = rank_pair_join(
        pos_orders.filter("is_sale"),
        mapped_orders.filter("is_active"),
        STORE_DAY,
        STRATEGIES[strategy](),
    )
    amounts = F.col("pos_amount"), F.col("platform_amount")
    lag = minutes_between(F.col("platform_order_ts"), F.col("pos_order_ts"))
    return pairs.withColumns(
        {
            "difference": money.amount_difference(*amounts),
            "whole_difference": money.whole_unit_difference(*amounts, is_two_sided()),
            "lag_minutes": money.fill_zero(lag),
            "pos_type": F.col("pos_order_type"),
            "comment_ref": F.col("pos_comment_ref"),
            "ref_matches": reference_matches(
                F.col("pos_comment_ref"), F.col("platform_order_id")
            ),
        }
    )


def build_store_day_pairs(
    pos_orders: DataFrame, mapped_orders: DataFrame, strategy: str
) -> DataFrame:
    """Run :func:`build_ranked_pairs` on rows with a valid store-day, as input to pair analyses."""
    return build_ranked_pairs(
        filter_valid_store_day(pos_orders),
        filter_valid_store_day(mapped_orders),
        strategy,
    )


def build_detailed_pairs(
    pos_orders: DataFrame, mapped_orders: DataFrame, strategy: str
) -> DataFrame:
    """Run :func:`build_ranked_pairs` and add each side's store, date, time, rank and match key."""
    return with_side_details(build_ranked_pairs(pos_orders, mapped_orders, strategy))


def build_pair_sheet(
    pos_orders: DataFrame, mapped_orders: DataFrame, strategy: str = "amount"
) -> DataFrame:
    """Build the pair sheet, with the whole-unit difference by amount or the lag by sequence."""
    columns = sheets.AMOUNT_PAIRS if strategy == "amount" else sheets.SEQUENCE_PAIRS
    detailed_pairs = build_detailed_pairs(
        pos_orders, _flag_cancelled(mapped_orders), strategy
    )
    return _with_cancelled_flag(detailed_pairs).select(*columns)


def dual_pairing(pos_orders: DataFrame, mapped_orders: DataFrame) -> DataFrame:
    """Union both strategies' pairs into one sheet with the whole-unit difference and the lag."""
    # Materialize both sides so that parsing and mapping run once for the two strategies.
    sales = materialize(pos_orders.filter("is_sale"), "sales")
    orders = _flag_cancelled(mapped_orders)
    pairs = union_by_name(
        build_ranked_pairs(sales, orders, name).withColumn("strategy", F.lit(name))
        for name in STRATEGIES
    )
    flagged = _with_cancelled_flag(with_side_details(pairs))
    return flagged.select("strategy", *sheets.AMOUNT_PAIRS, "lag_minutes")


def _flag_cancelled(mapped_orders: DataFrame) -> DataFrame:
    """Materialize the active orders, flagging those whose id also appears in the cancellations.

    Doing this lookup after pairing would add a shuffle of the much wider pair rows.
    """
    active_orders = mapped_orders.filter("is_active").select(*_PAIRED_ORDER_COLUMNS)
    flagged = flag_membership(
        active_orders, get_cancellations(mapped_orders), ["order_id"], "is_cancelled"
    )
    return materialize(flagged, "orders")


def _with_cancelled_flag(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "is_cancelled", F.coalesce("platform_is_cancelled", F.lit(False))
    )


def store_view(pair_sheet: DataFrame, *, original_labels: bool = False) -> DataFrame:
    """Select the columns for store managers, optionally renamed to their original labels.

    Accepts the output of :func:`build_pair_sheet` or :func:`build_detailed_pairs`.
    """
    view = pair_sheet.select(*sheets.THREE_WAY_STORE_VIEW)
    return (
        rename_columns(view, sheets.THREE_WAY_STORE_VIEW) if original_labels else view
    )


def summary(
    ledger: DataFrame, pos_orders: DataFrame, mapped_orders: DataFrame
) -> DataFrame:
    """Build the summary sheet, comparing each posting with the full totals of its store-day.

    A day's pair differences sum to sales minus orders under any strategy, so the summary needs no
    pairing, and the unexplained residual is the posting minus the sales.
    """
    totals = compare_totals(
        STORE_DAY,
        pos=pos_orders.filter("is_sale"),
        platform=mapped_orders.filter("is_active"),
    )
    explained_difference = money.amount_difference(
        "pos_total", "platform_total", money.TOTAL_TYPE
    )
    totals = totals.select(
        *STORE_DAY, "platform_total", explained_difference.alias("explained_difference")
    )
    residual_inputs = [
        F.col(name)
        for name in ("ledger_amount", "platform_total", "explained_difference")
    ]
    has_orders = F.col("platform_total").isNotNull()
    reconciled = lookup_join(get_postings(ledger), totals, STORE_DAY).withColumns(
        {
            "platform_date": F.when(has_orders, F.col("business_date")),
            "platform_store": F.when(has_orders, F.col("store")),
            "residual": money.residual(*residual_inputs),
        }
    )
    return reconciled.select("row_id", *sheets.THREE_WAY_SUMMARY)


def build_drilldown(summary_sheet: DataFrame, pair_sheet: DataFrame) -> DataFrame:
    """Join summary rows to pairs on store-day, keeping unmatched rows from both sides.

    A full outer join cannot split a skewed store-day, but a left join can. The summary rows that
    it misses are exactly those with a null explained difference, so they are unioned back in.
    """
    summary_rows = prefix_columns(
        summary_sheet.select(*sheets.THREE_WAY_SUMMARY), "summary"
    )
    summary_rows = materialize(summary_rows, "summary")
    keyed_summary = summary_rows.withColumns(
        {key: F.col(f"summary_{key}") for key in STORE_DAY}
    )
    joined = lookup_join(drop_side_details(pair_sheet), keyed_summary, STORE_DAY)
    detailed_pairs = with_side_details(joined)
    unmatched_summary = summary_rows.filter(
        F.col("summary_explained_difference").isNull()
    )
    return union_by_name([detailed_pairs, unmatched_summary]).select(
        *summary_rows.columns, *pair_sheet.columns
    )
