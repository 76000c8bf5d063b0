"""Queries that run the incremental jobs on the exports, split into two successive batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.jobs import incremental
from daytally.jobs.transactions import write_transactions
from daytally.scratch import new_scratch_path
from daytally.sinks.store import Store
from daytally.sources.exports import Exports

# Rows exported before this timestamp form the first batch, and later rows form the second.
_CUT_OFF = "2024-03-05 00:00:00"


def _split_at_cut_off(rows: DataFrame, cut_off: str) -> tuple[DataFrame, DataFrame]:
    is_on_time = F.col("exported_at") < F.lit(cut_off).cast("timestamp_ntz")
    return rows.filter(is_on_time), rows.filter(~is_on_time)


def canonical_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions from all four exports to one table, partitioned by day."""
    store = Store(spark, new_scratch_path(spark, "transactions"))
    return write_transactions(Exports(spark, data_dir), store)


def upsert_platform_orders(
    spark: SparkSession, data_dir: str, cut_off: str = _CUT_OFF
) -> DataFrame:
    """Upsert both batches in sequence and return the latest state of each order."""
    store = Store(spark, new_scratch_path(spark, "orders"))
    for batch in _split_at_cut_off(Exports(spark, data_dir).english_orders, cut_off):
        incremental.upsert_orders(batch, store)
    return store.read(incremental.ORDER_STATES)


def order_status_history(
    spark: SparkSession, data_dir: str, cut_off: str = _CUT_OFF
) -> DataFrame:
    """Merge both batches in sequence and return each order's status and amount history."""
    store = Store(spark, new_scratch_path(spark, "history"))
    for batch in _split_at_cut_off(Exports(spark, data_dir).spanish_orders, cut_off):
        incremental.update_order_history(batch, store)
    return store.read(incremental.ORDER_HISTORY)


def incremental_summary_restatements(
    spark: SparkSession, data_dir: str, cut_off: str = _CUT_OFF
) -> DataFrame:
    """Return the published two-way summary rows restated by data arriving after the cut-off."""
    exports = Exports(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "summary"))
    tickets, late_tickets = _split_at_cut_off(exports.tickets, cut_off)
    orders, late_orders = _split_at_cut_off(exports.spanish_orders, cut_off)
    incremental.refresh_summary(tickets, orders, store, "on-time")
    return incremental.refresh_summary(late_tickets, late_orders, store, "late")
