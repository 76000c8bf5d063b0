"""Expression helpers for operators implemented with built-in Spark functions."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.arrays import let


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array with a Hillis-Steele scan."""

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        offsets = F.transform(
            exponents, lambda exponent: F.pow(2, exponent).cast("int")
        )
        return F.aggregate(offsets, array, add_shifted)

    def add_shifted(sums: Column, offset: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    return let(values, scan)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a list or dictionary as a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
