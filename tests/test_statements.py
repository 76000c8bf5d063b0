"""Check that every query with a reference SQL statement returns exactly the same rows."""

import pytest

from daytally import statements
from daytally.queries import get_catalog
from tests.support.frames import assert_matches_statement, write_data_dir

QUERIES = get_catalog()

ORDER_DEPENDENT_QUERIES = (
    "two_way_pairs",
    "pairs_by_difference",
    "store_day_timeline",
    "ticket_number_gaps",
    "wrong_tender_candidates",
    "split_ticket_matches",
    "waterfall_matching",
    "unbooked_sales_aging",
    "monetary_unit_sample",
    "order_status_history",
)
RUNTIME_DEPENDENT_QUERIES = (
    "two_way_report_bundle",
    "canonical_transactions",
    "store_month_scorecard",
    "monetary_unit_sample",
    "store_identity_groups",
    "stream_ledger_alerts",
)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in statements.names()]
)
def test_matches_sql_on_sample_and_edge_case_rows(spark, odd_dir, name):
    assert assert_matches_statement(QUERIES[name](spark, odd_dir), name, odd_dir) > 0


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("name", ORDER_DEPENDENT_QUERIES)
def test_matches_sql_when_skewed_groups_are_sliced(spark, odd_dir, name):
    assert_matches_statement(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", RUNTIME_DEPENDENT_QUERIES)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_data_dir(tmp_path)
    assert_matches_statement(QUERIES[name](spark, data_dir), name, data_dir)
