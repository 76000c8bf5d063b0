"""Test that streaming and incremental results are independent of arrival order and restarts."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daytally.cli import main
from daytally.jobs import incremental
from daytally.queries import files as file_queries
from daytally.queries import streams as stream_queries
from daytally.sinks.store import Store
from daytally.sources import tables
from daytally.sources.layouts import TICKET_CSV
from daytally.streaming import orders, pairs, totals
from daytally.streaming.catalog import STREAMS
from tests.support.frames import (
    assert_matches_statement,
    read_rows,
    count_rows,
    write_rows,
)
from tests.support.plain_files import to_csv_text
from tests.support.stops import stopping


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def copy_table_half(table, half, source_dir, target_dir):
    """Copy half of a table to a directory. The split mixes all days but keeps ticket files whole."""

    def assign_half(row):
        is_ticket = table is tables.POS_TICKETS
        split_key = (
            row["folder"] + row["file_name"]
            if is_ticket
            else row[table.schema.names[0]]
        )
        return random.Random(split_key).randint(1, 2)

    rows = [row for row in read_rows(table, source_dir) if assign_half(row) == half]
    write_rows(table, rows, f"{table.path(target_dir)}/{half}.parquet")


def run(data_dir, store, *command):
    assert main([*command, "--tables", str(data_dir), "--output", store.folder]) == 0


@pytest.fixture
def stream_in_halves(odd_dir, tmp_path, store):
    """Stream both halves, crashing once during the first to check exactly-once processing."""

    def run_stream(name, *, after_completing):
        job = STREAMS[name]
        for table in job.fixed:
            write_rows(table, read_rows(table, odd_dir), table.path(tmp_path))
        for table in job.followed:
            copy_table_half(table, 1, odd_dir, tmp_path)
        with stopping(StreamingQueryException, after_completing=after_completing):
            run(tmp_path, store, "stream", name)
        for table in job.followed:
            copy_table_half(table, 2, odd_dir, tmp_path)
        run(tmp_path, store, "stream", name)
        return job.result(store)

    return run_stream


def test_ticket_file_stream_matches_batch_load(spark, odd_dir, store, stream_in_halves):
    result = stream_in_halves("ticket-files", after_completing=True)
    tickets = file_queries.load_pos_export_folder(spark, odd_dir)
    expected = count_rows(
        tickets.filter("tender = 'PedidosYa' AND business_date IS NOT NULL")
        .groupBy("store", "business_date")
        .agg(
            F.count("*"),
            F.count_distinct("file_id"),
            F.expr("sum(coalesce(amount, 0))"),
        )
    )
    assert store.read(totals.TICKETS).count() == tickets.count()
    assert count_rows(result) == expected
    assert count_rows(stream_queries.stream_pos_file_ingest(spark, odd_dir)) == expected


def test_watch_ingests_each_file_once(tmp_path, store):
    landing_dir = tmp_path / "landing"
    rows = [TICKET_CSV.headers.values(), ["PedidosYa", "5", "2024-03-01"], ["Total"]]
    for subdir in ("monday", "tuesday"):
        (landing_dir / subdir).mkdir(parents=True)
        (landing_dir / subdir / "Vía 100% A+B.csv").write_bytes(
            to_csv_text(rows).encode()
        )
        assert main(["watch", str(landing_dir), "--output", store.folder]) == 0
    channel_totals = store.read(totals.CHANNEL_TOTALS).drop("business_date")
    assert count_rows(channel_totals) == Counter([("Vía 100% A+B", 2, 2, 10)])


def test_watch_warns_about_hidden_export_files(tmp_path, store):
    landing_dir = tmp_path / "landing"
    (landing_dir / "monday").mkdir(parents=True)
    rows = [TICKET_CSV.headers.values(), ["PedidosYa", "5", "2024-03-01"], ["Total"]]
    for name in ("Centro.csv", "_Norte.csv", "_SUCCESS"):
        (landing_dir / "monday" / name).write_bytes(to_csv_text(rows).encode())
    with pytest.warns(UserWarning, match=r"left out.*\n.*/monday/_Norte\.csv$"):
        assert main(["watch", str(landing_dir), "--output", store.folder]) == 0
    assert count_rows(store.read(totals.CHANNEL_TOTALS), "store") == Counter(
        [("Centro",)]
    )


def test_platform_totals_match_sql(odd_dir, stream_in_halves):
    result = stream_in_halves("platform-totals", after_completing=True)
    assert_matches_statement(result, "stream_platform_daily_totals", odd_dir)


def test_late_rows_resolve_ledger_alerts(spark, odd_dir, store, stream_in_halves):
    result = stream_in_halves("ledger-alerts", after_completing=False)
    assert_matches_statement(result, "stream_ledger_alerts", odd_dir)
    changelog = spark.read.parquet(f"{store.folder}/{totals.LEDGER_ALERTS.name}")
    assert not changelog.filter("_deleted").isEmpty()


def test_ranked_pairs_are_renumbered(odd_dir, store, stream_in_halves):
    result = stream_in_halves("ranked-pairs", after_completing=False)
    assert_matches_statement(result, "stream_two_way_pairs", odd_dir)
    assert not store.read(pairs.WITHOUT_STORE_DAY).isEmpty()


def test_order_references_match_regardless_of_arrival_order(
    odd_dir, store, stream_in_halves
):
    result = stream_in_halves("citations", after_completing=True)
    assert_matches_statement(result, "stream_reference_match", odd_dir)
    matched = store.read(pairs.CITATIONS)
    unmatched = store.read(pairs.UNMATCHED_SALES)
    assert matched.filter("platform_row_id IS NULL").isEmpty()
    assert matched.join(unmatched, "pos_row_id").isEmpty()


def test_distinct_states_are_preserved_across_snapshots(
    odd_dir, store, stream_in_halves, monkeypatch
):
    monkeypatch.setattr("daytally.sinks.store._BATCHES_PER_SNAPSHOT", 0)
    result = stream_in_halves("distinct-states", after_completing=False)
    assert len(store.live_batches()) == 1
    assert_matches_statement(result, "stream_distinct_orders", odd_dir)
    assert not store.read(orders.WITHOUT_ORDER_ID).isEmpty()


def test_cancellation_bursts_merge_across_batches(odd_dir, stream_in_halves):
    result = stream_in_halves("cancellation-bursts", after_completing=True)
    assert_matches_statement(result, "stream_cancellation_bursts", odd_dir)


@pytest.fixture
def halves(odd_dir, tmp_path):
    """Split the input rows across two data directories."""
    for table in (
        tables.POS_TICKETS,
        tables.PLATFORM_ORDERS_ES,
        tables.PLATFORM_ORDERS_EN,
    ):
        copy_table_half(table, 1, odd_dir, tmp_path / "first")
        copy_table_half(table, 2, odd_dir, tmp_path / "second")
    return tmp_path / "first", tmp_path / "second"


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        ("upsert-orders", incremental.ORDER_STATES, "upsert_platform_orders"),
        ("extend-history", incremental.ORDER_HISTORY, "order_status_history"),
    ],
    ids=["states", "history"],
)
def test_out_of_order_and_replayed_exports_are_merged_and_compacted(
    odd_dir, halves, store, monkeypatch, command, table, statement
):
    monkeypatch.setattr("daytally.sinks.store._BATCHES_PER_SNAPSHOT", 2)
    first_dir, second_dir = halves
    for delivery_dir in (first_dir, second_dir, first_dir):
        run(delivery_dir, store, command)
    assert len(store.live_batches()) == 1
    assert_matches_statement(store.read(table), statement, odd_dir)


def test_incremental_summary_matches_full_recompute(odd_dir, halves, store):
    first_dir, second_dir = halves
    run(first_dir, store, "refresh-summary", "--delivery", "first")
    with stopping(OSError, after_completing=False):
        run(second_dir, store, "refresh-summary", "--delivery", "second")
    run(second_dir, store, "refresh-summary", "--delivery", "second")
    restatements = count_rows(store.read(incremental.RESTATEMENTS))

    run(second_dir, store, "refresh-summary", "--delivery", "second")
    assert count_rows(store.read(incremental.RESTATEMENTS)) == restatements
    assert_matches_statement(
        store.read(incremental.SUMMARY), "two_way_summary", odd_dir
    )
