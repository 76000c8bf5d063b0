"""Forecast next week's channel revenue per store, as an accrual for exports not yet received."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions import money
from daytally.operators.totals import compare_totals
from daytally.rules import STORE_DAY
from daytally.scratch import materialize

_DAYS_PER_WEEK = 7


def forecast_week(
    tickets: DataFrame, first_day: date, half_life_days: int = 28
) -> DataFrame:
    """Forecast seven days from ``first_day``, alongside the actual and previous-week totals.

    Each forecast is the product of the store's weekly ticket count, the weekday's share of
    chain-wide tickets and the store's typical ticket amount. That amount is the median of daily
    averages, so it is robust to outliers such as a banquet order. All days before ``first_day`` are
    used for training. The weekly ticket count is exponentially weighted with ``half_life_days``.
    """
    daily = materialize(
        compare_totals(STORE_DAY, pos=tickets.filter("is_channel")), "daily"
    )
    day = F.col("business_date")
    n_tickets = F.col("n_pos")
    last_day = first_day + timedelta(days=_DAYS_PER_WEEK - 1)
    is_history = day < first_day
    in_report_range = day.between(first_day - timedelta(days=_DAYS_PER_WEEK), last_day)

    decay = 0.5 ** (1 / half_life_days)
    age_days = F.datediff(F.lit(first_day), day)
    # Sum as decimals so that the result does not depend on row order.
    weighted_tickets = F.when(is_history, n_tickets * F.pow(decay, age_days - 1)).cast(
        "decimal(28,15)"
    )
    store_stats = daily.groupBy("store").agg(
        F.max(age_days).alias("days_open"),
        F.sum(weighted_tickets).alias("weighted_tickets"),
        F.median(F.when(is_history, F.col("pos_total") / n_tickets)).alias(
            "typical_ticket"
        ),
        F.map_from_entries(
            F.collect_list(F.when(in_report_range, F.struct(day, "pos_total")))
        ).alias("totals"),
    )
    weighted_days = (1 - F.pow(decay, "days_open")) / (1 - decay)
    weekly_total = (
        F.col("weighted_tickets")
        / weighted_days
        * _DAYS_PER_WEEK
        * F.col("typical_ticket")
    )
    forecast = F.greatest(
        weekly_total * _weekday_share(daily.filter(is_history)), F.lit(0.0)
    )

    def get_daily_total(target_date: Column) -> Column:
        return money.fill_zero(F.try_element_at("totals", target_date)).cast(
            money.TOTAL_TYPE
        )

    return (
        store_stats.filter("days_open > 0")
        .withColumn(
            "business_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .select(
            *STORE_DAY,
            get_daily_total(day).alias("actual_total"),
            get_daily_total(F.date_sub(day, _DAYS_PER_WEEK)).alias("last_week_total"),
            forecast.alias("forecast"),
        )
    )


def _weekday_share(history: DataFrame) -> Column:
    """Return the share of weekly tickets that falls on the weekday of ``business_date``."""
    weekday = F.weekday("business_date")
    avg_tickets = F.sum("n_pos") / F.count_distinct("business_date")
    avg_by_weekday = dict(history.groupBy(weekday).agg(avg_tickets).collect())
    default_avg = (
        sum(avg_by_weekday.values()) / len(avg_by_weekday) if avg_by_weekday else 1.0
    )
    weights = [
        avg_by_weekday.get(index, default_avg) for index in range(_DAYS_PER_WEEK)
    ]
    return F.get(F.lit([weight / sum(weights) for weight in weights]), weekday)
