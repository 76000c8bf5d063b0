"""Control totals that let downstream consumers verify that a report is complete."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.columns import union_by_name


def compute_control_totals(
    outputs: Mapping[str, DataFrame],
    sum_columns: Mapping[str, str],
    total_type: str = money.TOTAL_TYPE,
) -> DataFrame:
    """Return the row count and column sum of each written sheet listed in ``sum_columns``.

    ``lag_minutes`` is also summed where present, since amounts alone would not reveal a change in
    pairing.
    """

    def build_aggregations(sheet: str, column: str) -> list[Column]:
        lag_total = money.total("lag_minutes").cast("long").alias("lag_total")
        return [
            F.lit(sheet).alias("sheet"),
            F.count("*").alias("n_rows"),
            money.total(column).cast(total_type).alias("control_total"),
            *([lag_total] if "lag_minutes" in outputs[sheet].columns else []),
        ]

    return union_by_name(
        outputs[name].agg(*build_aggregations(name, column))
        for name, column in sum_columns.items()
    )
