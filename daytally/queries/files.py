"""Queries that run jobs on raw CSV files and workbooks."""

from pyspark.sql import DataFrame, SparkSession

from daytally.jobs import (
    audit_report,
    checks,
    deliveries,
    loading,
    preparation,
    two_way_report,
)
from daytally.scratch import new_scratch_path
from daytally.sinks.report import Report
from daytally.sinks.store import Store
from daytally.sources.tables import CSV_FILES, WORKBOOK_FILES

_LOADED_COLUMNS = """
    table_name file_id source_row row_id folder file_name exported_at store store_name restaurant_id
    order_id order_ts order_type status tender amount amount_text employee customer phone comments
    cancelled_at cancel_reason cancel_type cancel_owner entry_date entry_id reference cost_center
    entry_source entry_type origin
""".split()


def consolidate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each store's ticket exports into one CSV dataset and read it back."""
    return preparation.consolidate_tickets(
        CSV_FILES.read(spark, data_dir), new_scratch_path(spark, "merged")
    )


def clean_platform_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip platform-added text from store names in the CSV exports, then save and reload them."""
    return preparation.clean_export_files(
        CSV_FILES.read(spark, data_dir), new_scratch_path(spark, "cleaned")
    )


def two_way_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the two-way report from CSV files, and return the summary figures."""
    report = Report(spark, new_scratch_path(spark, "two-way"))
    summary = two_way_report.from_files(CSV_FILES.read(spark, data_dir), report)[
        "summary"
    ]
    return summary.drop("platform_store", "platform_date", "discount_difference")


def reconcile_merged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and clean the CSV files, reconcile the two saved outputs, and return the store view."""
    files = CSV_FILES.read(spark, data_dir)
    merged_dir = new_scratch_path(spark, "merged")
    cleaned_dir = new_scratch_path(spark, "cleaned")
    preparation.consolidate_tickets(files, merged_dir)
    preparation.clean_export_files(files, cleaned_dir)
    report = Report(spark, new_scratch_path(spark, "two-way"))
    return two_way_report.from_folders(merged_dir, cleaned_dir, report)["store_view"]


def three_way_audit_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the audit report from workbooks, and return the summary figures."""
    report = Report(spark, new_scratch_path(spark, "audit"))
    summary = audit_report.run_from_files(WORKBOOK_FILES.read(spark, data_dir), report)[
        "summary"
    ]
    return summary.drop("platform_store", "platform_date")


def check_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input file is readable, is not empty and has the required columns."""
    report = Report(spark, new_scratch_path(spark, "checks"))
    input_files = CSV_FILES.read(spark, data_dir), WORKBOOK_FILES.read(spark, data_dir)
    return checks.check_files(*input_files, report)["files"].drop("error")


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files and workbooks into tables, and return the rows with file metadata."""
    store = Store(spark, new_scratch_path(spark, "tables"))
    deliveries.load(
        CSV_FILES.read(spark, data_dir), WORKBOOK_FILES.read(spark, data_dir), store
    )
    return deliveries.read_loaded_rows(store).select(*_LOADED_COLUMNS)


def load_pos_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ticket CSV files into one typed table, quarantining unparseable channel amounts."""
    store = Store(spark, new_scratch_path(spark, "tickets"))
    return loading.load_tickets(CSV_FILES.read(spark, data_dir), store)


def load_ledger_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger workbooks into one typed table."""
    output = Report(spark, new_scratch_path(spark, "ledger"))
    return loading.load_ledger(WORKBOOK_FILES.read(spark, data_dir), output)


def load_platform_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the platform workbooks into one typed table, with registry store numbers if mapped."""
    output = Report(spark, new_scratch_path(spark, "orders"))
    return loading.load_platform_orders(WORKBOOK_FILES.read(spark, data_dir), output)


def load_pos_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the POS workbooks into one typed table."""
    output = Report(spark, new_scratch_path(spark, "till"))
    return loading.load_till_orders(WORKBOOK_FILES.read(spark, data_dir), output)
