"""As-of join: match each row to the nearest earlier or later row of another DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.columns import all_not_null, union_by_name, where_parsed
from daytally.operators.running import PreviousNonNull, with_running_measures


def asof_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: Column,
    candidate_time: Column,
    forward: bool = False,
    **picks: Column,
) -> DataFrame:
    """Add the ``picks`` columns to each probe row from the nearest candidate with equal keys.

    The nearest candidate is the latest at or before the probe time, with ties broken by largest
    ``row_id``. With ``forward`` it is the earliest at or after the probe time, with ties broken by
    smallest ``row_id``. Both inputs are unioned into one timeline, so the cost is that of a sort
    regardless of how many rows are close in time.

    Args:
        probe_time: A numeric time, such as :func:`~daytally.functions.times.epoch_seconds`.
        candidate_time: The same for the candidates. Both inputs need an integer ``row_id``.
        picks: Candidate expressions by output column name. Each expression skips the candidates
            for which it is null.
    """

    def build_sort_columns(time: Column, is_probe: bool) -> list[Column]:
        return [
            (-time if forward else time).alias("_time"),
            F.lit(is_probe).alias("_is_probe"),
            (F.bitwise_not("row_id") if forward else F.col("row_id")).alias("_tie"),
        ]

    candidate_values = candidates.select(
        *keys,
        *build_sort_columns(candidate_time, False),
        *(v.alias(name) for name, v in picks.items()),
    )
    timeline = union_by_name(
        [
            probes.select("*", *build_sort_columns(probe_time, True)),
            where_parsed(candidate_values, all_not_null([*keys, "_time"])),
        ]
    )
    order = ["_time", "_is_probe", "_tie"]
    filled = with_running_measures(
        timeline,
        keys,
        order,
        **{f"_{name}": PreviousNonNull(F.col(name)) for name in picks},
    )
    return filled.filter("_is_probe").select(
        *probes.columns, *(F.col(f"_{name}").alias(name) for name in picks)
    )
