"""Test the chained delivery jobs on the sample files against pure Python parsers."""

from collections import Counter
from datetime import datetime
from operator import itemgetter

from daytally.jobs import deliveries
from daytally.queries import streams
from daytally.queries import files as file_queries
from daytally.sinks.store import Store
from daytally.sources import layouts, tables
from tests.support.frames import read_rows, count_rows, write_data_dir
from tests.support.plain_files import parse_csv_records, to_csv_text, read_workbook_rows
from tests.support.stops import stopping


def test_loads_each_record_of_latest_valid_files_once(spark, odd_dir):
    def parse_records(file, layout):
        if layout in layouts.WORKBOOK_LAYOUTS:
            return list(read_workbook_rows(file["content"], layout).values()) or None
        rows = parse_csv_records(file["content"], layout.headers.values())
        is_csv = file["file_name"].endswith(".csv")
        return [dict(zip(layout.headers, row)) for row in rows] if is_csv else None

    sources = [
        (tables.CSV_FILES, layouts.CSV_LAYOUTS),
        (tables.WORKBOOK_FILES, layouts.WORKBOOK_LAYOUTS),
    ]
    latest_files = {
        (table.name, file["kind"], file["folder"], file["file_name"]): (
            file["file_id"],
            records,
        )
        for table, table_layouts in sources
        for file in sorted(
            read_rows(table, odd_dir), key=itemgetter("exported_at", "file_id")
        )
        for layout in table_layouts
        if layout.kind == file["kind"]
        and (records := parse_records(file, layout)) is not None
    }
    loaded = file_queries.load_delivered_files(spark, odd_dir)
    assert count_rows(
        loaded, "file_name", "file_id", "source_row", "status", "tender"
    ) == Counter(
        (name, file_id, source_row, record.get("status"), record.get("tender"))
        for (*_, name), (file_id, records) in latest_files.items()
        for source_row, record in enumerate(records, 1)
    )
    assert set(count_rows(loaded, "table_name", "row_id").values()) == {1}


def test_late_arriving_older_file_does_not_overwrite_newer_file(spark, tmp_path):
    def make_export(day):
        content = to_csv_text(
            [layouts.TICKET_CSV.headers.values(), ["PedidosYa", str(day)]]
        )
        exported_at = datetime(2024, 3, day)
        return {
            "kind": "pos",
            "file_name": "A.csv",
            "content": content,
            "exported_at": exported_at,
        }

    data_dir = write_data_dir(tmp_path, csv_files=[make_export(9), make_export(2)])
    files = tables.CSV_FILES.read(spark, data_dir)
    store = Store(spark, f"{tmp_path}/loaded")
    for delivery in (files.filter("file_id = 1"), files):
        deliveries.load(delivery, tables.WORKBOOK_FILES.read(spark, data_dir), store)
    assert count_rows(
        deliveries.read_loaded_rows(store), "file_id", "amount_text"
    ) == Counter([(1, "9")])


def test_stream_skips_superseded_files_and_uncommitted_loads(spark, tmp_path):
    def make_export(day):
        order = ["A", "1", "7", "2024-03-01", str(day)]
        content = to_csv_text([layouts.PLATFORM_CSV.headers.values(), order])
        return {"kind": "platform", "file_name": "all.csv", "content": content}

    data_dir = write_data_dir(
        tmp_path, csv_files=[make_export(day) for day in (1, 2, 3)]
    )
    files = tables.CSV_FILES.read(spark, data_dir)
    store = Store(spark, f"{tmp_path}/loaded")
    workbooks = tables.WORKBOOK_FILES.read(spark, data_dir)
    deliveries.load(files.filter("file_id = 1"), workbooks, store)
    with stopping(OSError, after_completing=False):
        deliveries.load(files.filter("file_id = 2"), workbooks, store)
    deliveries.load(files, workbooks, store)
    assert count_rows(
        streams.stream_distinct_orders(spark, store.folder), "amount"
    ) == Counter([(3,)])
