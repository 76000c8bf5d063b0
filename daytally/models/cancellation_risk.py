"""Predict the cancellation risk of platform orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.models.logistic import BinnedFeature, with_probability
from daytally.operators.columns import where_parsed
from daytally.operators.joins import lookup_join
from daytally.scratch import materialize

_HOUR_BIN_EDGES = tuple(range(2, 24, 2))
_AMOUNT_BIN_EDGES = (5, 10, 15, 20, 30, 50, 100)
# Smoothing prior: at this many expected cancellations, a store's own history has the same weight as
# the chain-wide estimate.
_PRIOR_COUNT = 3


def predict_cancellations(orders: DataFrame, predict_from: date) -> DataFrame:
    """Predict the ``risk`` of each order on or after ``predict_from``, training on earlier orders.

    A logistic regression on hour and amount gives the chain-wide odds. These are scaled by each
    store's smoothed ratio of observed to expected cancellations; unseen stores are not adjusted.
    """
    dated_orders = where_parsed(orders, F.col("business_date").isNotNull()).select(
        "row_id",
        "business_date",
        (~F.col("is_active")).alias("cancelled"),
        "store_name",
        F.hour("order_ts").alias("hour"),
        "amount",
    )
    is_history = F.col("business_date") < predict_from
    scored = with_probability(
        materialize(dated_orders, "orders"),
        [
            BinnedFeature(F.col("hour"), _HOUR_BIN_EDGES),
            BinnedFeature(F.col("amount"), _AMOUNT_BIN_EDGES),
        ],
        label=F.when(is_history, F.col("cancelled")),
        output="chain_risk",
    )
    # Sum as decimals so that the result does not depend on row order.
    expected = F.sum(F.col("chain_risk").cast("decimal(10,9)")).cast("double")
    scale = (F.count_if("cancelled") + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
    store_scales = (
        scored.filter(is_history).groupBy("store_name").agg(scale.alias("scale"))
    )

    scaled_risk = F.col("chain_risk") * F.coalesce("scale", F.lit(1.0))
    risk = (scaled_risk / (scaled_risk + (1 - F.col("chain_risk")))).alias("risk")
    upcoming_orders = lookup_join(
        scored.filter(~is_history), store_scales, ["store_name"]
    )
    return upcoming_orders.select("row_id", "business_date", "cancelled", risk)
