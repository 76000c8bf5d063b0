"""Cluster stores with similar discrepancy patterns."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.money import SHORTAGE, SURPLUS
from daytally.scratch import materialize


def cluster_stores(
    pairs: DataFrame, n_clusters: int = 4, n_starts: int = 3
) -> DataFrame:
    """Cluster stores present on both sides by their shortage, surplus and unmatched-row rates.

    K-means can converge to a poor local optimum, so the lowest-cost of ``n_starts`` seeded runs is
    used. Clusters are numbered in ascending order of total discrepancy rate.
    """
    feature_conditions = {
        "faltante_share": F.col("verdict") == SHORTAGE,
        "sobrante_share": F.col("verdict") == SURPLUS,
        "pos_only_share": ~F.col("has_platform"),
        "platform_only_share": ~F.col("has_pos"),
    }
    shares = (
        pairs.groupBy("store")
        .agg(
            *(
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in feature_conditions.items()
            )
        )
        .filter("pos_only_share < 1 AND platform_only_share < 1")
    )
    shares = materialize(shares.orderBy("store"), "shares")
    if shares.select(*feature_conditions).distinct().count() < 2:
        return shares.withColumn("cluster", F.lit(0))

    features_df = VectorAssembler(
        inputCols=list(feature_conditions), outputCol="features"
    ).transform(shares)
    models = [
        KMeans(k=n_clusters, seed=seed, maxIter=50).fit(features_df)
        for seed in range(n_starts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    ranks = np.sum(best_model.clusterCenters(), axis=1).argsort().argsort().tolist()
    cluster = F.get(F.lit(ranks), F.col("prediction")).alias("cluster")
    return best_model.transform(features_df).select(*shares.columns, cluster)
