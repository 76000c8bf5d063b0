"""Rankings, balances and distributions that help auditors prioritize their review."""

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs.audit_report import save_review_lines
from daytally.plans import (
    citations,
    discrepancies,
    ledger,
    tickets,
    two_way,
    worksheets,
)
from daytally.scratch import new_scratch_path
from daytally.sinks.report import Report
from daytally.sources.exports import Exports
from daytally.sources.tables import POS_TICKETS


def _load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = Exports(spark, data_dir)
    return two_way.build_store_day_pairs(exports.tickets, exports.spanish_orders)


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = Exports(spark, data_dir)
    return two_way.compute_daily_totals(exports.summed_tickets, exports.spanish_orders)


def store_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum two-way shortages and surpluses per store and month, with subtotals and a grand total."""
    return discrepancies.build_scorecard(_load_pairs(spark, data_dir))


def employee_shortage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three employees per store by ticket shortages."""
    return discrepancies.rank_employee_shortages(_load_pairs(spark, data_dir))


def largest_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pairs per day by absolute difference, across all stores."""
    return discrepancies.find_largest_discrepancies(_load_pairs(spark, data_dir))


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of pair differences per day."""
    return discrepancies.compute_difference_quantiles(_load_pairs(spark, data_dir))


def two_way_day_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS and platform totals with a verdict per store-day, including platform-only days."""
    return two_way.day_balance(_load_daily_totals(spark, data_dir))


def discrepancy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's shortage or surplus streaks of three or more consecutive days."""
    return discrepancies.find_gap_streaks(_load_daily_totals(spark, data_dir))


def store_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose gap is an outlier for the store."""
    return discrepancies.find_gap_outliers(_load_daily_totals(spark, data_dir))


def tender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store-day's revenue by payment method."""
    return tickets.tender_mix(POS_TICKETS.read(spark, data_dir))


def monetary_unit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary unit sample of channel tickets, with a sampling interval of 500."""
    return tickets.monetary_unit_sample(Exports(spark, data_dir).tickets)


def pairs_by_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the order-number pairs as numbered lines, sorted by store, day and signed difference."""
    report = Report(spark, new_scratch_path(spark, "lines"))
    return save_review_lines(Exports(spark, data_dir), report)


def store_day_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence each store-day's orders and sales by timestamp, with the running gap."""
    exports = Exports(spark, data_dir)
    return worksheets.build_timeline(exports.till_orders, exports.mapped_orders)


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's cancellation costs by owner and reason."""
    exports = Exports(spark, data_dir)
    return worksheets.cancellation_breakdown(exports.english_orders, exports.registry)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and estimate distinct customer phone numbers, per store and overall."""
    return worksheets.estimate_distinct_customers(Exports(spark, data_dir).till_orders)


def ring_up_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's distribution of lag, in minutes, from platform order to POS sale."""
    exports = Exports(spark, data_dir)
    return citations.compute_lag_distribution(
        exports.till_orders, exports.mapped_orders
    )


def frequent_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent price differences between sales and orders (standard discounts and fees)."""
    exports = Exports(spark, data_dir)
    return citations.find_frequent_differences(
        exports.till_orders, exports.mapped_orders
    )


def ledger_day_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ledger, POS and platform totals per store-day."""
    exports = Exports(spark, data_dir)
    return ledger.compute_day_balance(
        exports.ledger, exports.till_orders, exports.summed_orders
    )


def store_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ledger, POS and platform totals, combining the store numbers of each store."""
    exports = Exports(spark, data_dir)
    return ledger.compute_group_balance(
        exports.ledger, exports.till_orders, exports.english_orders, exports.registry
    )


def running_ledger_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's cumulative gap between ledger and POS totals by day."""
    exports = Exports(spark, data_dir)
    return ledger.compute_running_gap(exports.ledger, exports.till_orders)


def unbooked_sales_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales not yet covered by each store's ledger postings, with their age."""
    exports = Exports(spark, data_dir)
    return ledger.find_unbooked_sales(exports.ledger, exports.till_orders)
