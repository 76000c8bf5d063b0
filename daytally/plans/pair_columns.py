"""Per-side pair columns shared by the two-way and three-way reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.text import build_match_key
from daytally.functions.times import time_of_day
from daytally.operators.pairing import SIDES
from daytally.rules import STORE_DAY

_DERIVED_COLUMNS = ("store", "date", "seq", "key", "time")


def with_side_details(pairs: DataFrame) -> DataFrame:
    """Add each side's store, date, time, rank and match key. They are null for a missing side."""
    store = F.col("store")
    day = F.col("business_date")
    seq = F.col("seq")
    shared_columns = {
        "store": store,
        "date": day,
        "seq": seq,
        "key": build_match_key(store, day, seq),
    }
    details = {}
    for side in SIDES:
        is_present = F.col(f"has_{side}")
        details |= {
            f"{side}_{name}": F.when(is_present, value)
            for name, value in shared_columns.items()
        }
        details[f"{side}_time"] = time_of_day(F.col(f"{side}_order_ts"))
        details[f"{side}_ts"] = F.col(f"{side}_order_ts")
    return pairs.withColumns(details)


def drop_side_details(pair_sheet: DataFrame) -> DataFrame:
    """Drop the columns that :func:`with_side_details` can recompute, to reduce shuffle size."""
    # A side with a null store and date also has no rank or key, so it can be treated as missing.
    presence_flags = {
        f"has_{side}": F.col(f"{side}_store").isNotNull()
        | F.col(f"{side}_date").isNotNull()
        for side in SIDES
    }
    timestamp_renames = {f"{side}_ts": f"{side}_order_ts" for side in SIDES}
    derived_columns = [f"{side}_{name}" for side in SIDES for name in _DERIVED_COLUMNS]
    return (
        pair_sheet.withColumns(presence_flags)
        .drop(*derived_columns)
        .withColumnsRenamed(timestamp_renames)
    )


def sort_for_report(pair_sheet: DataFrame) -> DataFrame:
    """Sort by store (as a string), date and rank, with nulls last."""
    # A store's undated rows tie on all other keys. The partition id spreads them across tasks.
    sort_keys = *map(F.asc_nulls_last, [*STORE_DAY, "seq"]), F.spark_partition_id()
    sorted_pairs = drop_side_details(pair_sheet).orderBy(*sort_keys)
    return with_side_details(sorted_pairs).select(*pair_sheet.columns)
