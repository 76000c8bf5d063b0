"""Breakdowns of two-way reconciliation differences by store, employee and day.

``pairs`` is the output of :func:`daytally.plans.two_way.build_store_day_pairs`, and
``daily_totals`` is the output of :func:`daytally.plans.two_way.compute_daily_totals`. The latter
has one row per store and date, so per-store window partitions are bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.columns import union_by_name
from daytally.operators.joins import lookup_join
from daytally.operators.pairing import is_two_sided
from daytally.operators.running import RunningSum, with_running_measures
from daytally.plans.two_way import day_balance
from daytally.rules import STORE_DAY, TOLERANCE, Tolerance
from daytally.scratch import materialize

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def _build_verdict_aggregates(verdict: str) -> list[Column]:
    has_verdict = F.col("verdict") == verdict
    return [
        F.count_if(has_verdict).alias(f"n_{verdict.lower()}"),
        money.total_if(has_verdict, "difference").alias(f"{verdict.lower()}_total"),
    ]


def build_scorecard(pairs: DataFrame) -> DataFrame:
    """Aggregate verdicts per store and month, per store, and across all stores."""
    month = F.substring(F.col("business_date").cast("string"), 1, len("yyyy-MM"))
    monthly_totals = pairs.groupBy("store", month.alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("has_platform")).alias("n_pos_only"),
        F.count_if(~F.col("has_pos")).alias("n_platform_only"),
        *_build_verdict_aggregates(money.SHORTAGE),
        *_build_verdict_aggregates(money.SURPLUS),
        money.total("difference").alias("net_difference"),
    )
    sums = [
        money.fill_zero(F.sum(field.name)).cast(field.dataType).alias(field.name)
        for field in monthly_totals.drop("store", "month").schema
    ]
    # Unlike a rollup, this produces a grand total row even when the input is empty.
    levels = {
        "store_month": monthly_totals,
        "store": monthly_totals.groupBy("store").agg(*sums),
        "all": monthly_totals.agg(*sums),
    }
    return union_by_name(
        df.select(F.lit(name).alias("level"), "*") for name, df in levels.items()
    )


def rank_employee_shortages(pairs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each store's ``top_n`` employees by the total shortage on their tickets."""
    employees = (
        pairs.filter(F.col("pos_employee").isNotNull())
        .groupBy("store", F.col("pos_employee").alias("employee"))
        .agg(
            F.count("*").alias("n_tickets"), *_build_verdict_aggregates(money.SHORTAGE)
        )
        .filter("n_faltante > 0")
    )
    return _top_n_per_key(
        employees, "store", [F.desc("faltante_total"), F.asc("employee")], top_n
    ).select("store", "place", "employee", "n_tickets", "n_faltante", "faltante_total")


def find_largest_discrepancies(pairs: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's ``top_n`` out-of-tolerance pairs across all stores."""
    discrepancies = pairs.filter(F.col("verdict") != money.WITHIN_TOLERANCE)
    order = [F.abs("difference").desc(), F.asc("store"), F.asc("seq")]
    output_cols = [
        "store",
        "seq",
        "pos_order_id",
        "platform_order_id",
        "difference",
        "verdict",
    ]
    return _top_n_per_key(discrepancies, "business_date", order, top_n).select(
        "business_date", "place", *output_cols
    )


def _top_n_per_key(
    df: DataFrame, key: str, order: list[Column], top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows per key. Spark applies the limit per task before the shuffle."""
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(F.col("place") <= top_n).withColumn(
        "place", F.col("place").cast("long")
    )


def compute_difference_quantiles(pairs: DataFrame) -> DataFrame:
    """Compute exact daily quantiles of the differences in two-sided pairs, without interpolation.

    Differences have low cardinality, so an exact histogram is about as cheap as a quantile sketch
    and avoids converting amounts to floating point.
    """
    keys = ["business_date"]
    n_pairs = F.col("n_pairs")
    counts = materialize(
        pairs.filter(is_two_sided()).groupBy(*keys, "difference").count(), "counts"
    )
    totals = counts.groupBy(*keys).agg(F.sum("count").alias("n_pairs"))
    cumulative = with_running_measures(
        counts, keys, ["difference"], so_far=RunningSum(F.col("count"))
    )
    quantiles = (
        F.min(F.when(F.col("so_far") >= fraction * n_pairs, F.col("difference"))).alias(
            name
        )
        for name, fraction in _QUANTILES.items()
    )
    return lookup_join(cumulative, totals, keys).groupBy(*keys, n_pairs).agg(*quantiles)


def find_gap_streaks(
    daily_totals: DataFrame, min_days: int = 3, tolerance: Tolerance = TOLERANCE
) -> DataFrame:
    """Find runs of consecutive days on which a store is out of tolerance in the same direction."""
    flagged_days = day_balance(daily_totals, tolerance).filter(
        F.col("verdict") != money.WITHIN_TOLERANCE
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("store", "verdict").orderBy("business_date")
    )
    runs = flagged_days.withColumn("run", F.date_sub("business_date", row_number))
    return (
        runs.groupBy("store", "verdict", "run")
        .agg(
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
            F.count("*").alias("n_days"),
            money.total("gap").alias("gap_total"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def find_gap_outliers(
    daily_totals: DataFrame,
    min_days: int = 7,
    mad_threshold: int = 5,
    min_deviation: int = 1,
) -> DataFrame:
    """Find two-sided store-days whose gap is an outlier by median absolute deviation (MAD).

    The gap must differ from the store's median by more than ``mad_threshold`` MADs and by more than
    ``min_deviation``.
    """

    def lower_median(values: Column) -> Column:
        middle = F.ceil(F.size("gaps") / 2).cast("int")
        return F.element_at(F.sort_array(values), middle).cast(money.TOTAL_TYPE)

    def absolute_deviation(gap: Column) -> Column:
        return F.abs(gap - F.col("usual_gap"))

    store_days = materialize(
        daily_totals.filter("n_pos > 0 AND n_platform > 0"), "days"
    )
    store_stats = (
        store_days.groupBy("store")
        .agg(F.collect_list("gap").alias("gaps"))
        .filter(F.size("gaps") >= min_days)
        .withColumn("usual_gap", lower_median(F.col("gaps")))
        .withColumn(
            "usual_spread", lower_median(F.transform("gaps", absolute_deviation))
        )
    )
    deviation = absolute_deviation(F.col("gap"))
    return (
        lookup_join(store_days, store_stats, ["store"], "inner")
        .filter(
            (deviation > min_deviation)
            & (deviation > F.col("usual_spread") * mad_threshold)
        )
        .select(*STORE_DAY, "gap", "usual_gap", "usual_spread")
    )
