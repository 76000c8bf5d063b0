"""Data quality checks for the exports, the registry and the ledger."""

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs import checks
from daytally.plans import (
    coverage,
    ledger,
    orders,
    registry,
    store_votes,
    tickets,
    two_way,
)
from daytally.scratch import new_scratch_path
from daytally.sinks.report import Report
from daytally.sources import inspection, tables
from daytally.sources.exports import Exports


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find POS stores and dates that are missing from the platform export."""
    exports = Exports(spark, data_dir)
    return coverage.find_coverage_gaps(exports.summed_tickets, exports.spanish_orders)


def store_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest similar POS store names for unmatched store names in the Spanish export."""
    exports = Exports(spark, data_dir)
    return coverage.suggest_store_spellings(exports.tickets, exports.spanish_orders)


def missing_days_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days missing from the POS export or the platform export, per store."""
    exports = Exports(spark, data_dir)
    daily_totals = two_way.compute_daily_totals(
        exports.summed_tickets, exports.spanish_orders
    )
    return coverage.missing_days_notice(daily_totals)


def export_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of a business day's data by source and export lag in days."""
    exports = Exports(spark, data_dir)
    return coverage.compute_export_lateness(
        {
            tables.POS_TICKETS.name: exports.tickets,
            tables.PLATFORM_ORDERS_ES.name: exports.spanish_orders,
            tables.PLATFORM_ORDERS_EN.name: exports.english_orders,
            tables.POS_ORDERS.name: exports.till_orders,
            tables.LEDGER_ENTRIES.name: exports.ledger,
        }
    )


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amounts and times that cannot be read, saved to a quarantine table."""
    report = Report(spark, new_scratch_path(spark, "quarantine"))
    return checks.quarantine_cells(Exports(spark, data_dir), report)


def footer_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ticket file's footer total equals the sum of its rows."""
    return tickets.footer_control_totals(tables.POS_TICKETS.read(spark, data_dir))


def repeated_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickets and the amount by which they inflate the totals."""
    return tickets.repeated_tickets(Exports(spark, data_dir).tickets)


def overcounted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate Spanish orders and the amount by which they inflate the totals."""
    return orders.find_overcounted_orders(Exports(spark, data_dir).spanish_orders)


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files that are exact duplicates and would be double-counted."""
    return inspection.find_duplicate_files(
        csv=tables.CSV_FILES.read(spark, data_dir),
        workbook=tables.WORKBOOK_FILES.read(spark, data_dir),
    )


def ticket_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of ticket numbers missing from each store's exports."""
    return tickets.find_ticket_number_gaps(Exports(spark, data_dir).tickets)


def unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List restaurant names without a store number, alongside registry names and duplicates."""
    exports = Exports(spark, data_dir)
    return registry.unmapped_names(exports.english_orders, exports.registry)


def unmapped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders excluded from the audit because they do not map to a store number."""
    exports = Exports(spark, data_dir)
    return registry.unmapped_orders(exports.english_orders, exports.registry)


def registry_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registry name for each unmapped name that is a likely misspelling."""
    exports = Exports(spark, data_dir)
    return registry.suggest_registry_names(exports.english_orders, exports.registry)


def infer_store_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each restaurant's store from sales that reference its orders; check the registry."""
    exports = Exports(spark, data_dir)
    return store_votes.infer_store_mapping(
        exports.till_orders, exports.english_orders, exports.registry
    )


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group store numbers that identify the same store, based on shared registry names."""
    return registry.build_identity_groups(Exports(spark, data_dir).registry)


def suspect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger postings that need an accountant's review, with the reason for each."""
    exports = Exports(spark, data_dir)
    return ledger.suspect_postings(
        exports.ledger, exports.till_orders, exports.registry
    )
