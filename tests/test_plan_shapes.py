"""Check the scans, shuffles and Python UDF usage in the physical plans of the core reports."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from daytally.operators import closest_solver, components, piles
from daytally.operators.slicing import plan_slices
from daytally.queries import analysis, matching, reports
from daytally.sources import xlsx
from tests.support.frames import with_settings


@pytest.fixture
def plan_of(spark, sample_dir):
    """Return a function that renders a query's physical plan with auto-broadcast disabled."""

    def explain(query):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with with_settings(spark, settings):
            return (
                query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
            )

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.two_way_pairs,
        reports.dual_pairing,
        reports.summary_drilldown,
        matching.wrong_tender_candidates,
        matching.split_ticket_matches,
        matching.max_tolerance_matching,
    ],
)
def test_plan_has_no_python_udf_broadcast_cross_join_or_single_partition(
    plan_of, query
):
    assert not re.findall(
        "Python|InArrow|Broadcast|Cartesian|SinglePartition", plan_of(query)
    )


def test_both_sides_are_ranked_and_paired_in_one_shuffle(plan_of):
    assert plan_of(reports.two_way_pairs).count("Exchange hashpartitioning(store") == 1


def test_three_way_summary_pushes_down_filters_prunes_columns_and_has_no_window(
    plan_of,
):
    plan = plan_of(reports.three_way_summary)
    assert "EqualNullSafe(order_type,H)" in plan
    assert "StringStartsWith(reference,PedidosYa)" in plan
    assert not re.findall("Window|comments|customer|cancel_reason", plan)


def test_two_way_summary_scans_each_table_once_without_joins(plan_of):
    plan = plan_of(reports.two_way_summary)
    assert plan.count("FileScan") == 2
    assert not re.findall("Join|SortAggregate", plan)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    ("query", "most_scans"),
    [(reports.dual_pairing, (0, 0)), (reports.summary_drilldown, (3, 4))],
)
def test_shared_subplans_are_not_recomputed_when_groups_are_sliced(
    plan_of, query, most_scans
):
    plan = plan_of(query)
    assert plan.count("pos_orders.parquet") <= most_scans[0]
    assert plan.count("platform_orders_en.parquet") <= most_scans[1]


def test_large_group_in_highly_compressed_file_is_sliced(spark, tmp_path):
    df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "'A' AS store", "id AS row_id"
    )
    df.write.parquet(f"{tmp_path}/rows", compression="zstd")
    assert (
        plan_slices(
            spark.read.parquet(f"{tmp_path}/rows"), ["store"], ["row_id"]
        ).most_cuts
        >= 3
    )


def test_daily_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        "WindowGroupLimit .* 20, Partial", plan_of(analysis.largest_discrepancies)
    )


def test_executor_functions_unpickle_without_package_installed():
    functions = (
        xlsx.unpack_sheets,
        closest_solver.solve_partition,
        components._compress_paths,
    )
    functions += (piles._compose_partition,)
    script = "import pickle, sys; sys.modules['daytally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(functions), check=True
    )
