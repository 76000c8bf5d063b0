"""Individual sheets and full reports for the two-way reconciliation and the three-way audit."""

from pyspark.sql import DataFrame, SparkSession

from daytally.functions.money import ROUNDED_TOTAL_TYPE
from daytally.jobs import audit_report, two_way_report
from daytally.jobs.control_totals import compute_control_totals
from daytally.plans import three_way, two_way
from daytally.plans.payouts import reconcile_payouts
from daytally.scratch import new_scratch_path
from daytally.sinks.report import Report
from daytally.sources.exports import Exports


def two_way_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair channel tickets with platform orders by amount rank, with a verdict for each pair."""
    exports = Exports(spark, data_dir)
    return two_way.pairs(exports.tickets, exports.spanish_orders)


def two_way_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return POS and platform totals for each store-day with channel tickets."""
    exports = Exports(spark, data_dir)
    return two_way.summary(
        two_way.compute_daily_totals(exports.summed_tickets, exports.spanish_orders)
    )


def two_way_store_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12-column view of the two-way pairs for store managers."""
    return two_way.store_view(two_way_pairs(spark, data_dir))


def two_way_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancelled orders in the platform's Spanish export."""
    return two_way.cancellations(Exports(spark, data_dir).spanish_orders)


def two_way_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the two-way report and return control totals for the saved sheets."""
    report = Report(spark, new_scratch_path(spark, "two-way"))
    saved_sheets = two_way_report.from_tables(Exports(spark, data_dir), report)
    sum_columns = {
        "summary": "explained_difference",
        "store_view": "difference",
        "cancellations": "amount",
    }
    return compute_control_totals(saved_sheets, sum_columns, ROUNDED_TOTAL_TYPE)


def ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery channel's ledger postings with their business date and store."""
    return three_way.get_postings(Exports(spark, data_dir).ledger)


def three_way_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair sales with orders by amount rank, checked against order references and cancellations."""
    exports = Exports(spark, data_dir)
    return three_way.build_pair_sheet(
        exports.till_orders, exports.mapped_orders, "amount"
    )


def three_way_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its day's platform total, explained difference and residual."""
    exports = Exports(spark, data_dir)
    return three_way.summary(exports.ledger, exports.till_orders, exports.summed_orders)


def three_way_store_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-column view of the audit pairs for store managers."""
    exports = Exports(spark, data_dir)
    pairs = three_way.build_detailed_pairs(
        exports.till_orders, exports.mapped_orders, "amount"
    )
    return three_way.store_view(pairs)


def three_way_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audited platform orders that have a cancellation reason."""
    return three_way.get_cancellations(Exports(spark, data_dir).mapped_orders)


def sequence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair sales with orders by order-number rank, with the time difference in minutes."""
    exports = Exports(spark, data_dir)
    return three_way.build_pair_sheet(
        exports.till_orders, exports.mapped_orders, "sequence"
    )


def summary_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each audit summary row into its underlying order-number pairs."""
    exports = Exports(spark, data_dir)
    return three_way.build_drilldown(
        three_way.summary(exports.ledger, exports.till_orders, exports.summed_orders),
        three_way.build_pair_sheet(
            exports.till_orders, exports.mapped_orders, "sequence"
        ),
    )


def dual_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit pairs from both pairing strategies in one sheet."""
    exports = Exports(spark, data_dir)
    return three_way.dual_pairing(exports.till_orders, exports.mapped_orders)


def three_way_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the audit paired by amount and return control totals for the saved sheets."""
    report = Report(spark, new_scratch_path(spark, "audit"))
    saved_sheets = audit_report.run_from_tables(Exports(spark, data_dir), report)
    sum_columns = {
        "summary": "residual",
        "pairs": "difference",
        "store_view": "pos_amount",
        "cancellations": "amount",
    }
    return compute_control_totals(saved_sheets, sum_columns)


def sequence_audit_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the audit paired by order number and return control totals for the saved sheets."""
    report = Report(spark, new_scratch_path(spark, "audit"))
    saved_sheets = audit_report.run_from_tables(
        Exports(spark, data_dir), report, pairing="sequence"
    )
    sum_columns = {
        "summary": "residual",
        "drilldown": "difference",
        "cancellations": "amount",
    }
    return compute_control_totals(saved_sheets, sum_columns)


def platform_payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each restaurant's weekly payouts against orders net of commission and refunds."""
    exports = Exports(spark, data_dir)
    return reconcile_payouts(exports.payouts, exports.spanish_orders)
