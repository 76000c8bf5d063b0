"""Queries that fit models to the exports and return their predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.models.cancellation_risk import predict_cancellations
from daytally.models.forecast import forecast_week
from daytally.models.linkage import link_tickets
from daytally.models.pair_confidence import score_pairs
from daytally.models.store_clusters import cluster_stores
from daytally.plans import two_way
from daytally.sources.exports import Exports

# Train/test split: models train on the days before this Monday and are evaluated on the rest.
HELD_OUT_FROM = date(2024, 3, 11)


def learn_pair_confidence(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each amount-ranked pair is a true match."""
    exports = Exports(spark, data_dir)
    return score_pairs(exports.till_orders, exports.mapped_orders, held_out_from)


def learn_cancellation_risk(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the cancellation probability of each held-out order."""
    return predict_cancellations(Exports(spark, data_dir).english_orders, held_out_from)


def forecast_channel_sales(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Forecast each store's channel revenue for the seven held-out days."""
    return forecast_week(Exports(spark, data_dir).summed_tickets, held_out_from)


def cluster_stores_by_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four groups with similar discrepancy patterns."""
    exports = Exports(spark, data_dir)
    return cluster_stores(
        two_way.build_store_day_pairs(exports.tickets, exports.spanish_orders)
    )


def probabilistic_order_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link tickets to orders, with match probabilities estimated from each store's own data."""
    exports = Exports(spark, data_dir)
    return link_tickets(exports.tickets, exports.spanish_orders)
