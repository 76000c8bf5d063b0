"""Queries that run streaming jobs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from daytally.scratch import new_scratch_path
from daytally.sinks.store import Store
from daytally.sources.exports import Exports
from daytally.streaming import catalog


def _run_backfill(
    spark: SparkSession, data_dir: str, job: catalog.StreamJob
) -> DataFrame:
    store = Store(spark, new_scratch_path(spark, "stream"))
    job.start(Exports(spark, data_dir), store).awaitTermination()
    return job.result(store)


def stream_pos_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update channel totals per store-day as ticket files arrive."""
    return _run_backfill(spark, data_dir, catalog.TICKET_FILES)


def stream_platform_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update platform totals per store, name and day as orders arrive."""
    return _run_backfill(spark, data_dir, catalog.PLATFORM_TOTALS)


def stream_ledger_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days whose ledger and POS totals still disagree after the latest batch."""
    return _run_backfill(spark, data_dir, catalog.LEDGER_ALERTS)


def stream_two_way_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain two-way pairs and verdicts, re-ranking a store-day when it receives new rows."""
    return _run_backfill(spark, data_dir, catalog.RANKED_PAIRS)


def stream_reference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each sale with an order reference to that order, within the allowed time window."""
    return _run_backfill(spark, data_dir, catalog.CITATIONS)


def stream_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate platform order states across exports."""
    return _run_backfill(spark, data_dir, catalog.DISTINCT_STATES)


def stream_cancellation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of order cancellations per restaurant."""
    return _run_backfill(spark, data_dir, catalog.CANCELLATION_BURSTS)
