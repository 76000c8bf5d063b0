"""Tests for partition sizes and shuffled columns, which determine whether large exports scale."""

import re

import pytest
from pyspark.sql import functions as F

from daytally.models import logistic
from daytally.queries import learning, reports
from daytally.scratch import cached
from daytally.sinks.report import Report
from tests.support.frames import assert_matches_statement, with_settings


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_model_fit_stage_plan(monkeypatch, query, *args):
    """Run the query and return the plan after the last shuffle of the model's training counts."""
    plans = []

    def cached_spy(counts_df):
        plans.append(get_executed_plan(counts_df))
        return cached(counts_df)

    monkeypatch.setattr(logistic, "cached", cached_spy)
    query(*args)
    (plan,) = plans
    return plan.partition("Exchange")[0]


def test_pairs_are_aggregated_before_single_partition_stage(
    spark, sample_dir, monkeypatch
):
    stage_plan = capture_model_fit_stage_plan(
        monkeypatch, learning.learn_pair_confidence, spark, sample_dir
    )
    assert "Sort" in stage_plan and "Aggregate" not in stage_plan


@pytest.fixture
def long_exports(spark):
    """Simulate large exports by targeting 1,000 rows per task and disabling auto-broadcast joins."""
    settings = {
        "spark.daytally.rowsPerTask": "1000",
        "spark.daytally.rowsPerSlice": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, settings):
        yield


def get_max_rows_per_task(df):
    task_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return task_counts_df.agg(F.max("count")).first()[0]


def get_shuffled_columns(df):
    """Return the names of all columns that pass through a shuffle in the query plan."""

    def collect_exchange_columns(node):
        columns = node.schema().fieldNames() if node.nodeName() == "Exchange" else ()
        children = (node.children().apply(i) for i in range(node.children().size()))
        return set(columns).union(*map(collect_exchange_columns, children))

    return collect_exchange_columns(
        df._jdf.queryExecution().executedPlan().initialPlan()
    )


@pytest.mark.usefixtures("long_exports")
def test_dual_pairing_uses_small_partitions_and_does_not_shuffle_output(
    spark, sample_dir
):
    pairs_df = reports.dual_pairing(spark, sample_dir)
    assert "difference" not in get_shuffled_columns(pairs_df)
    assert get_max_rows_per_task(pairs_df) < 2_000
    assert_matches_statement(pairs_df, "dual_pairing", sample_dir)


@pytest.fixture
def saved_sheets(monkeypatch):
    """Capture the sheets passed to ``Report.write``, keyed by name."""
    captured_sheets, original_write = {}, Report.write

    def write_spy(report, **sheets):
        captured_sheets.update(sheets)
        return original_write(report, **sheets)

    monkeypatch.setattr(Report, "write", write_spy)
    return captured_sheets


def test_saved_drilldown_sort_does_not_shuffle_derived_columns(
    spark, sample_dir, saved_sheets
):
    reports.sequence_audit_bundle(spark, sample_dir)
    shuffled_columns = get_shuffled_columns(saved_sheets["drilldown"].rows)
    assert "summary_residual" in shuffled_columns
    assert not shuffled_columns & {
        "pos_key",
        "pos_time",
        "platform_key",
        "platform_time",
    }


@pytest.mark.usefixtures("long_exports")
def test_postings_join_does_not_shuffle_derived_columns(spark, odd_dir):
    drilldown_df = reports.summary_drilldown(spark, odd_dir)
    shuffled_columns = get_shuffled_columns(drilldown_df)
    assert not shuffled_columns & {
        "pos_key",
        "pos_time",
        "platform_key",
        "platform_time",
    }
    assert_matches_statement(drilldown_df, "summary_drilldown", odd_dir)


def test_orders_are_aggregated_before_single_partition_stage(
    spark, sample_dir, monkeypatch
):
    query = learning.learn_cancellation_risk
    stage_plan = capture_model_fit_stage_plan(monkeypatch, query, spark, sample_dir)
    assert "Sort" in stage_plan and "Aggregate" not in stage_plan


@pytest.mark.usefixtures("long_exports")
def test_saved_store_view_partition_count_scales_with_row_count(
    spark, sample_dir, saved_sheets
):
    totals_df = reports.two_way_report_bundle(spark, sample_dir)
    plan = get_executed_plan(saved_sheets["store_view"].rows)
    (num_partitions,) = re.findall(r"Exchange hashpartitioning\(store.*, (\d+)\)", plan)
    assert int(num_partitions) > 10
    assert_matches_statement(totals_df, "two_way_report_bundle", sample_dir)


@pytest.mark.usefixtures("long_exports")
def test_store_view_pairing_uses_small_partitions(spark, sample_dir):
    store_view_df = reports.two_way_store_view(spark, sample_dir)
    assert get_max_rows_per_task(store_view_df) < 1_500
    assert_matches_statement(store_view_df, "two_way_store_view", sample_dir)
