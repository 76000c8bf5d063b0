"""Queries that match POS rows to platform orders by reference, amount and time instead of rank."""

from pyspark.sql import DataFrame, SparkSession

from daytally.plans import citations, gap_causes, matching
from daytally.sources.exports import Exports


def reference_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales against platform orders by referenced order ID."""
    exports = Exports(spark, data_dir)
    return citations.reconcile_by_reference(exports.till_orders, exports.mapped_orders)


def sales_of_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed sales that reference an order with a cancellation reason."""
    exports = Exports(spark, data_dir)
    return citations.find_sales_of_cancelled_orders(
        exports.till_orders, exports.english_orders, exports.registry
    )


def orders_never_rung(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active orders with no matching sale in their store."""
    exports = Exports(spark, data_dir)
    return citations.orders_never_rung(
        exports.till_orders, exports.english_orders, exports.registry
    )


def pairing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pairing strategy selects the referenced order, per store."""
    exports = Exports(spark, data_dir)
    return citations.compute_pairing_accuracy(
        exports.till_orders, exports.mapped_orders
    )


def midnight_cutoff_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amounts that the POS and the platform record on different business dates."""
    exports = Exports(spark, data_dir)
    return citations.compute_midnight_adjustments(
        exports.till_orders, exports.mapped_orders
    )


def equal_amount_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets and orders left unmatched after matching equal amounts per store-day."""
    exports = Exports(spark, data_dir)
    return matching.find_unmatched_by_amount(exports.tickets, exports.spanish_orders)


def preceding_order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each channel ticket to its store's latest order in the preceding hour."""
    exports = Exports(spark, data_dir)
    return matching.join_preceding_orders(exports.tickets, exports.spanish_orders)


def wrong_tender_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that appear in the POS under a non-channel tender."""
    exports = Exports(spark, data_dir)
    return matching.wrong_tender_candidates(exports.tickets, exports.spanish_orders)


def split_ticket_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of consecutive tickets whose amounts sum to a single order."""
    exports = Exports(spark, data_dir)
    return matching.split_ticket_matches(exports.tickets, exports.spanish_orders)


def waterfall_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales to orders one-to-one, using the strongest applicable rule for each."""
    exports = Exports(spark, data_dir)
    return matching.match_waterfall(
        exports.till_orders, exports.english_orders, exports.registry
    )


def closest_time_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tickets to orders of equal amount one-to-one, closest timestamps first."""
    exports = Exports(spark, data_dir)
    return matching.match_by_closest_time(exports.tickets, exports.spanish_orders)


def max_tolerance_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-tolerance pairs per store-day under maximum matching and under rank pairing."""
    exports = Exports(spark, data_dir)
    return matching.compute_tolerance_match_counts(
        exports.tickets, exports.spanish_orders
    )


def explain_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store-day's POS-minus-platform gap into causes that sum to the gap."""
    exports = Exports(spark, data_dir)
    return gap_causes.explain_gaps(exports.tickets, exports.spanish_orders)
