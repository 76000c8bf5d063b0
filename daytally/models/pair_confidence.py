"""Estimate the probability that two rows paired by amount rank are the same order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.times import seconds_between
from daytally.models.logistic import BinnedFeature, with_probability
from daytally.operators.joins import lookup_join
from daytally.operators.pairing import is_two_sided
from daytally.plans import three_way
from daytally.rules import STORE_DAY
from daytally.scratch import materialize

_LAG_MINUTE_BIN_EDGES = (
    -120,
    -30,
    -10,
    -5,
    -2,
    -1,
    0,
    2,
    5,
    10,
    15,
    20,
    30,
    45,
    60,
    120,
    240,
)
_PRICE_GAP_BIN_EDGES = (-5, -2, -0.5, -0.005, 0.005, 0.5, 2, 5)
_PAIR_COUNT_BIN_EDGES = (2, 3, 5, 10, 20, 50, 100, 300, 1_000, 10_000)


def score_pairs(
    pos_orders: DataFrame, mapped_orders: DataFrame, holdout_start: date
) -> DataFrame:
    """Score each two-sided pair with a ``confidence``, trained on pairs with an order reference.

    Order references are used only as labels. Training uses dates before ``holdout_start``, leaving
    the rest for evaluation. The features are the time lag, the price difference and the number of
    pairs for that store and day.
    """
    pairs = three_way.build_store_day_pairs(pos_orders, mapped_orders, "amount").filter(
        is_two_sided()
    )
    pairs = pairs.select(
        *STORE_DAY,
        "seq",
        F.when(F.col("comment_ref").isNotNull(), F.col("ref_matches")).alias("label"),
        (F.col("business_date") >= holdout_start).alias("held_out"),
        seconds_between(F.col("platform_order_ts"), F.col("pos_order_ts")).alias("lag"),
        (F.col("pos_amount") - F.col("platform_amount")).alias("price_gap"),
    )
    pairs = materialize(pairs, "pairs")
    features = [
        BinnedFeature(F.col("lag") / 60, _LAG_MINUTE_BIN_EDGES),
        BinnedFeature(F.col("price_gap"), _PRICE_GAP_BIN_EDGES),
        BinnedFeature(F.col("count"), _PAIR_COUNT_BIN_EDGES),
    ]
    scored = with_probability(
        lookup_join(pairs, pairs.groupBy(*STORE_DAY).count(), STORE_DAY),
        features,
        label=F.when(~F.col("held_out"), F.col("label")),
        output="confidence",
    )
    return scored.select(*STORE_DAY, "seq", "label", "held_out", "confidence")
