"""Export completeness checks: stores and days missing from one side, and late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.columns import where_parsed, filter_valid_store_day
from daytally.operators.joins import anti_join
from daytally.operators.similarity import with_closest_name
from daytally.operators.totals import union_sides
from daytally.rules import STORE_DAY
from daytally.scratch import materialize


def find_coverage_gaps(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the POS stores and, separately, the POS dates that have no active platform orders."""
    store_days = union_sides(
        STORE_DAY,
        pos=filter_valid_store_day(tickets.filter("is_channel")),
        platform=orders.filter("is_active"),
    ).distinct()
    dimension_values = store_days.select(
        "side", "store", F.col("business_date").cast("string").alias("date")
    ).unpivot("side", ["store", "date"], "dimension", "value")
    is_covered = F.bool_or(F.col("side") == "platform").alias("is_covered")
    coverage = dimension_values.groupBy("dimension", "value").agg(is_covered)
    return coverage.filter("NOT is_covered").drop("is_covered")


def suggest_store_spellings(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Return platform store names missing from the POS data, with the closest POS store name."""
    pos_stores = tickets.select("store").distinct()
    platform_stores = (
        orders.filter(F.col("is_active") & F.col("store").isNotNull())
        .groupBy("store")
        .agg(
            F.count("*").alias("n_orders"),
            money.total("amount").alias("platform_total"),
        )
    )
    unmatched_stores = materialize(
        anti_join(platform_stores, pos_stores, ["store"]), "names"
    )
    suggestions = with_closest_name(
        unmatched_stores, pos_stores, "store", F.col("store")
    )
    return suggestions.withColumnsRenamed(
        {"store": "platform_store", "closest": "suggested_store"}
    )


def missing_days_notice(daily_totals: DataFrame) -> DataFrame:
    """Per store and side, list the dates present only on the other side, separated by newlines."""
    missing_side = F.when(F.col("n_pos") == 0, "pos").when(
        F.col("n_platform") == 0, "platform"
    )
    # Each date appears once per store, so the collected list is bounded by the date range.
    days = F.sort_array(F.collect_list("business_date")).cast("array<string>")
    return (
        daily_totals.withColumn("missing_side", missing_side)
        .filter(F.col("missing_side").isNotNull())
        .groupBy("store", "missing_side")
        .agg(F.count("*").alias("n_days"), F.array_join(days, "\n").alias("days"))
    )


def compute_export_lateness(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per source and export delay in days, with the cumulative share received."""
    delay = F.datediff(F.col("exported_at").cast("date"), "business_date").cast("long")
    delays = union_sides([delay.alias("delay_days")], **sources)
    counts = (
        where_parsed(delays, F.col("delay_days").isNotNull())
        .groupBy(F.col("side").alias("source"), "delay_days")
        .agg(F.count("*").alias("n_rows"))
    )
    source_window = Window.partitionBy("source")
    cumulative_rows = F.sum("n_rows").over(source_window.orderBy("delay_days"))
    return counts.withColumn(
        "share_arrived", cumulative_rows / F.sum("n_rows").over(source_window)
    )
