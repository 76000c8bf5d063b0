"""Tests for atomic writes, input validation, and scratch data in the checkpoint directory."""

import re
import time
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daytally import InputError, filesystem, scratch
from daytally.jobs import audit_report
from daytally.jobs.transactions import read_day, write_transactions
from daytally.sinks.report import Report
from daytally.sinks.store import DELETED_COLUMN, Store, StoredTable
from daytally.sources import tables
from daytally.sources.exports import Exports
from tests.support.frames import (
    get_final_plan,
    make_df,
    count_rows,
    count_scanned_rows,
    with_settings,
    write_data_dir,
)

KEYED_TABLE = StoredTable("keyed", keys=("key",))
LOG_TABLE = StoredTable("log")


def test_failed_write_preserves_previous_report(spark, tmp_path):
    report = Report(spark, str(tmp_path / "March [draft]"))
    with pytest.raises(InputError, match="no complete report"):
        report.read()
    report.write(first=spark.range(1), second=spark.range(1))
    failing_df = spark.range(2).select(
        F.raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(PySparkException, match="disk full"):
        report.write(first=spark.range(2), second=failing_df)
    assert {name: df.count() for name, df in report.read().items()} == {
        "first": 1,
        "second": 1,
    }

    report.write(first=spark.range(3))
    assert {name: df.count() for name, df in report.read().items()} == {"first": 3}


def test_audit_pairs_stay_sorted_across_part_files(spark, odd_dir, tmp_path):
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        audit_report.run_from_tables(
            Exports(spark, odd_dir), Report(spark, str(tmp_path))
        )

    def read_in_file_order(sheet, *columns):
        files = sorted(tmp_path.glob(f"*/{sheet}/*.parquet"))
        assert len(files) > 1
        return [
            row
            for file in files
            for row in pq.read_table(file).select(columns).to_pylist()
        ]

    def nulls_last(row):
        return [(value is None, value) for value in row.values()]

    sort_keys = read_in_file_order("pairs", "store", "business_date", "seq")
    assert sort_keys == sorted(sort_keys, key=nulls_last)
    id_columns = "store", "pos_order_id", "platform_order_id"
    assert read_in_file_order("store_view", *id_columns) == read_in_file_order(
        "pairs", *id_columns
    )


def test_batch_upserts_by_key_and_commits_atomically(spark, tmp_path):
    store = Store(spark, str(tmp_path))

    def write_rows(batch, *rows):
        df = make_df(spark, f"key string, value long, {DELETED_COLUMN} boolean", rows)
        batch.write(KEYED_TABLE, df)
        batch.write(LOG_TABLE, df.select("value"))

    with store.batch("first") as batch:
        write_rows(batch, *((key, 1, False) for key in ("a", "a", "b", "c", None)))
    with pytest.raises(KeyboardInterrupt), store.batch("stopped") as batch:
        write_rows(batch, ("b", 9, False))
        raise KeyboardInterrupt
    with store.batch("second") as batch:
        write_rows(batch, ("a", 2, False), ("c", 2, True), (None, 2, False))

    expected = Counter([("a", 2), ("b", 1), (None, 2)])
    assert count_rows(store.read(KEYED_TABLE), "key", "value") == expected
    store.compact(KEYED_TABLE, LOG_TABLE)
    assert len(store.live_batches()) == 1
    assert count_rows(store.read(KEYED_TABLE), "key", "value") == expected
    assert count_rows(store.read(LOG_TABLE)) == Counter({(1,): 5, (2,): 3})
    assert [store.has_batch(label) for label in ("first", "stopped")] == [True, False]


@pytest.mark.parametrize("key", ["order_id", "business_date"])
def test_read_touched_skips_unaffected_history_files(spark, tmp_path, key):
    store = Store(spark, str(tmp_path))
    table = StoredTable("history", sorted_by="order_id")
    history_df = spark.range(10_000, 20_000).selectExpr(
        "string(id) AS order_id", "date_from_unix_date(int(id / 50)) AS business_date"
    )
    small_file_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "500",
    }
    with with_settings(spark, small_file_settings), store.batch("history") as batch:
        batch.write(table, history_df)
    affected_df = store.read_touched(
        table, history_df.filter("order_id IN ('10007', '19990')"), [key]
    )
    assert len(affected_df.collect()) == (2 if key == "order_id" else 100)
    # Each of the two IDs or dates spans at most two files of 500 rows.
    assert count_scanned_rows(affected_df) <= 4 * 500


def test_rewriting_transactions_overwrites_only_affected_date_partitions(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))

    def load_orders(amount, *timestamps):
        orders = [{"store": "A", "order_ts": ts, "amount": amount} for ts in timestamps]
        data_dir = write_data_dir(tmp_path / amount, platform_orders_es=orders)
        return write_transactions(Exports(spark, data_dir), store)

    load_orders("1", "2024-03-01", "2024-03-02", "2024-03-02", None)
    assert count_rows(
        load_orders("2", "2024-03-02", None), "business_date", "amount"
    ) == Counter([(date(2024, 3, 1), 1), (date(2024, 3, 2), 2), (None, 2)])
    assert count_rows(read_day(store, None), "amount") == Counter([(2,)])
    scans = re.findall(
        r"PartitionFilters: \[.*?]", get_final_plan(read_day(store, date(2024, 3, 2)))
    )
    assert scans and all("2024-03-02" in scan for scan in scans)


def test_input_error_names_missing_table_or_column(spark, tmp_path):
    registry = tables.STORE_REGISTRY
    with pytest.raises(InputError, match="'store_registry' is absent"):
        registry.read(spark, str(tmp_path))
    make_df(spark, "row_id long, store long", [(1, 101)]).write.parquet(
        registry.path(tmp_path)
    )
    with pytest.raises(InputError, match="lacks the columns: store_name"):
        registry.read(spark, str(tmp_path))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR) in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "lasting")
    with scratch.short_lived_scratch(spark):
        temp_file = scratch.materialize(spark.range(3), "passing").inputFiles()[0]
        assert filesystem.exists(spark, temp_file)
    assert not filesystem.exists(spark, temp_file)
    assert outer_df.count() == 3


def test_materialize_cleans_up_shuffle_files_and_restores_config(spark):
    def list_shuffle_files():
        return set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*"))

    files_before = list_shuffle_files()
    settings_before = spark.conf.getAll
    materialized_df = scratch.materialize(spark.range(1_000).repartition(3), "shuffled")
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert spark.conf.getAll == settings_before and materialized_df.count() == 1_000


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "numbers"
        )
