"""Logistic regression on binned features, with a fitting cost independent of the row count."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.scratch import cached


@dataclass(frozen=True)
class BinnedFeature:
    """A numeric feature and its bin edges. Each bin gets its own weight, as do nulls."""

    value: Column
    edges: Sequence[float]


def with_probability(
    rows: DataFrame, features: Sequence[BinnedFeature], label: Column, output: str
) -> DataFrame:
    """Train on rows with a non-null ``label``, and add the predicted probability to every row.

    A single pass counts the examples per combination of bins. The model is fitted on those counts,
    so the training set size is bounded by the number of bin combinations.
    """
    value_cols, bin_cols, onehot_cols = (
        [f"_{prefix}{index}" for index in range(len(features))]
        for prefix in ("value", "band", "flag")
    )
    values = [
        F.coalesce(feature.value.cast("double"), F.lit(math.nan))
        for feature in features
    ]
    binned = Bucketizer(
        splitsArray=[[-math.inf, *feature.edges, math.inf] for feature in features],
        inputCols=value_cols,
        outputCols=bin_cols,
        handleInvalid="keep",
    ).transform(rows.withColumns(dict(zip(value_cols, values))))

    examples = binned.withColumn("label", label.cast("double")).filter(
        "label IS NOT NULL"
    )
    bin_counts = examples.groupBy(*bin_cols, "label").count()
    # Sorting these few rows in a single partition makes the fit exactly reproducible.
    # coalesce(1) would also move the aggregation into that task, with a hash table per partition.
    with cached(
        bin_counts.repartition(1).sortWithinPartitions(*bin_cols, "label")
    ) as counts:
        n_by_label = dict(counts.groupBy("label").sum("count").collect())
        n_examples = sum(n_by_label.values())
        if len(n_by_label) < 2:
            return rows.withColumn(
                output, F.lit((n_by_label.get(1, 0) + 1) / (n_examples + 2))
            )
        stages = [
            OneHotEncoder(
                inputCols=bin_cols,
                outputCols=onehot_cols,
                handleInvalid="keep",
                dropLast=False,
            ),
            VectorAssembler(inputCols=onehot_cols, outputCol="features"),
            # This L2 penalty is a standard normal prior on each weight, shrinking rare bins toward 0.
            LogisticRegression(
                weightCol="count",
                regParam=1 / n_examples,
                standardization=False,
                maxIter=30,
            ),
        ]
        model = Pipeline(stages=stages).fit(counts)
    probability = vector_to_array(F.col("probability"))[1].alias(output)
    return model.transform(binned).select(*rows.columns, probability)
