"""Test CSV export processing against Python's built-in CSV reader."""

import csv
import random
from collections import Counter
from pathlib import Path

import pytest

from daytally.jobs import loading, preparation
from daytally.queries import files as file_queries
from daytally.sinks.store import Store
from daytally.sources import csv_files, tables
from daytally.sources.files import read_files
from daytally.sources.layouts import PLATFORM_CSV, TICKET_CSV, Layout
from tests.support import frames
from tests.support.frames import make_file_table, count_rows
from tests.support.plain_files import parse_csv_records, to_csv_text

ABC_LAYOUT = Layout("pos", {"a": "A", "b": "B", "c": "C"})
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Tokens that commonly break naive CSV parsers and writers.
SPECIAL_CSV_TOKENS = (*"\"',\\# \t\r\n\0é", '""', "\r\n", "N/A", " Resto")


def generate_special_char_rows(rng, n_rows, n_columns):
    return [
        [
            "".join(rng.choices(SPECIAL_CSV_TOKENS, k=rng.randint(0, 3)))
            for _ in range(n_columns)
        ]
        for _ in range(n_rows)
    ]


def iter_numbered_records(contents, layout, footer_rows=0):
    for file_id, (_, text) in enumerate(contents, 1):
        records = parse_csv_records(text, layout.headers.values())
        for source_row, cells in enumerate(records[: len(records) - footer_rows], 1):
            yield file_id, source_row, *cells


def test_resolves_columns_by_header_across_dialects(spark):
    rng = random.Random(6)
    texts = [
        "",
        "\n\n",
        "A,B,C",
        f'{BYTE_ORDER_MARK}"A",B\r\n\r\n1,2,3,4\n \n""\n5',
        'A,B\n5" pie,"never closed\n1,2\n',
        "a,A,A\n1,2,3\n",
        "A\n" + '"' + 'long ""cell"", ' * 5_000 + '"',
    ]
    for _ in range(40):
        rows = [
            rng.sample(["A", " B ", "C", "D"], 3),
            *generate_special_char_rows(rng, 6, rng.randint(2, 4)),
        ]
        texts.append(
            to_csv_text(rows, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        )
    contents = [("x.csv", text) for text in texts]
    actual = csv_files.read_records(
        make_file_table(spark, "pos", contents), ABC_LAYOUT
    ).drop("file_name")
    assert count_rows(actual) == Counter(iter_numbered_records(contents, ABC_LAYOUT))


def test_banner_and_footer_rows_count_records_not_lines(spark):
    text = '"Sales\nreport"\n\nA,B\n1,2\n3,4\nSum\n"End\n"\n'
    files = make_file_table(spark, "pos", [("x.csv", text)])
    actual = csv_files.read_records(
        files, Layout("pos", {"a": "A"}, banner_rows=1), footer_rows=2
    )
    assert count_rows(actual, "source_row", "a") == Counter([(1, "1"), (2, "3")])


def test_reads_large_file_with_cells_spanning_splits(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        ["C", "A", "B"],
        *generate_special_char_rows(rng, 150, 3),
        ["line\n" * 200, "", "end"],
    ]
    text = (
        to_csv_text(rows)
        + '12" pie,a stray quote,x\n'
        + to_csv_text(generate_special_char_rows(rng, 150, 3))
    )
    (tmp_path / "Vía 100% [1+1].csv").write_bytes(text.encode())
    (tmp_path / "small.csv").write_text("A\nsmall\nfooter")
    (tmp_path / "large.txt").write_text("not an export " * 100)
    with frames.with_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        files = read_files(spark, largest_whole_csv=1_000, pos=str(tmp_path))
    assert files.count() > 10

    large_file_records = iter_numbered_records([("", text)], ABC_LAYOUT, footer_rows=1)
    expected = [("Vía 100% [1+1].csv", *row[1:]) for row in large_file_records]
    expected.append(("small.csv", 1, "small", None, None))
    actual = csv_files.read_records(files, ABC_LAYOUT, footer_rows=1).drop("file_id")
    assert count_rows(actual) == Counter(expected)


def test_cleaning_preserves_cells_and_columns_through_csv_round_trip(spark, tmp_path):
    headers = [
        *PLATFORM_CSV.headers.values(),
        "Nota Resto",
        "nota resto",
        "file_id",
        "",
    ]
    rows = [
        *generate_special_char_rows(random.Random(8), 200, len(headers)),
        ["Bar Resto"] * len(headers),
    ]
    contents = [("orders.csv", to_csv_text([headers, *rows]))]
    cleaned_rows = [[cell.replace(" Resto", "") for cell in row] for row in rows]
    expected = iter_numbered_records(
        [("", to_csv_text([headers, *cleaned_rows]))], PLATFORM_CSV
    )

    actual = preparation.clean_export_files(
        make_file_table(spark, "platform", contents), str(tmp_path)
    )
    assert count_rows(actual) == Counter(expected)
    (output_file,) = tmp_path.glob("*/orders/*/*.csv")
    with output_file.open(encoding="utf-8", newline="") as lines:
        header_row, *_, last_row = csv.reader(lines)
    assert header_row == ["file_id", "source_row", *headers]
    assert last_row == ["1", "201", *["Bar"] * len(headers)]


def write_tickets(path, *amounts, extra_header="Caja"):
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [
        ["PedidosYa", amount, "2024-03-01 10:00", "E1", "7.0", "3"]
        for amount in amounts
    ]
    headers = [*TICKET_CSV.headers.values(), extra_header]
    path.write_bytes(to_csv_text([headers, *rows, ["Total"]]).encode())


def test_consolidation_rerun_overwrites_each_store_dataset(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    output_dir = str(tmp_path / "merged")
    write_tickets(downloads_dir / "1" / "Vía 1.5+A.csv", "1", "2")
    preparation.consolidate_folder(spark, str(downloads_dir), output_dir)
    write_tickets(downloads_dir / "2" / "Vía 1.5+A.csv", "3", extra_header="Mesa")
    write_tickets(downloads_dir / "2" / "Norte.csv", "4")
    write_tickets(downloads_dir / "2" / "Norte.CSV", "5")

    merged = preparation.consolidate_folder(spark, str(downloads_dir), output_dir)
    expected = [
        *(("Vía 1.5+A.csv", seq, str(seq)) for seq in (1, 2, 3)),
        ("Norte.csv", 1, "4"),
    ]
    assert count_rows(merged, "file_name", "seq", "amount") == Counter(expected)
    output_texts = [
        file.read_text("utf-8")
        for file in sorted(Path(output_dir).glob("00000002-*/*/*/*.csv"))
    ]
    assert [
        parse_csv_records(text, ["Importe de pago", "Caja", "Mesa"])
        for text in output_texts
    ] == [
        [("4", "3", None)],
        [("1", "3", None), ("2", "3", None), ("3", None, "3")],
    ]
    assert "Mesa" not in output_texts[0]


@pytest.mark.usefixtures("tiny_slices")
def test_headerless_files_do_not_fail_merge_or_add_columns_to_other_stores(
    spark, tmp_path
):
    def make_headerless_csv(file_index):
        return to_csv_text(
            [[f"{file_index}-{column}" for column in range(6)], ["x"], ["Total"]]
        )

    valid_csv = to_csv_text(
        [TICKET_CSV.headers.values(), *[["PedidosYa", "5"]] * 20, ["Total"]]
    )
    contents = [(f"Dirty {i % 30}.csv", make_headerless_csv(i)) for i in range(3_000)]
    files = make_file_table(spark, "pos", [*contents, *[("Clean.csv", valid_csv)] * 5])
    merged = preparation.consolidate_tickets(files, str(tmp_path))
    assert merged.count() == 3_100
    assert sorted(count_rows(merged.filter("amount = '5'"), "seq")) == [
        (n,) for n in range(1, 101)
    ]
    output_files = tmp_path.glob("*/tickets/*clean*/*.csv")
    headers = [file.read_text("utf-8").splitlines()[0] for file in output_files]
    assert headers == [",".join(["file_name", "seq", *TICKET_CSV.headers.values()])] * 4


def test_listing_and_reading_merged_stores_uses_few_tasks(spark, tmp_path):
    text = to_csv_text(
        [TICKET_CSV.headers.values(), ["PedidosYa", '5,"0"\n'], ["Total"]]
    )
    names = [f"Store {i}.csv" for i in range(60)]
    files = make_file_table(spark, "pos", [(name, text) for name in names])
    preparation.consolidate_tickets(files, str(tmp_path))

    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "reading")
    try:
        merged = count_rows(preparation.read_merged_tickets(spark, str(tmp_path)))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert merged == Counter(
        (name, 1, "PedidosYa", '5,"0"\n', None, None, None) for name in names
    )
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("reading"))
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )
        < 10
    )


def test_reloading_modified_file_replaces_its_tickets(spark, tmp_path):
    input_dir = tmp_path / "tickets"
    store = Store(spark, str(tmp_path / "store"))
    for amounts in (["1", "abc"], ["2"], ["2"]):
        write_tickets(input_dir / "_Norte.csv", *amounts)
        loaded = loading.load_tickets(read_files(spark, pos=str(input_dir)), store)
    assert count_rows(loaded, "store", "amount") == Counter([("_Norte", 2)])


def test_incremental_load_adds_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "tickets"
    store = Store(spark, str(tmp_path / "store"))
    write_tickets(input_dir / "100% Café.csv", "1.50", "abc", "N/A")
    loading.load_tickets(read_files(spark, pos=str(input_dir)), store)
    write_tickets(input_dir / "Norte.csv", "2")

    loaded = loading.load_tickets(read_files(spark, pos=str(input_dir)), store)
    assert count_rows(
        loaded, "store", "amount", "order_id", "order_time", "quarantined"
    ) == Counter(
        [
            ("100% Café", 1.5, "7", "10:00:00", False),
            ("100% Café", None, "7", "10:00:00", True),
            ("100% Café", None, "7", "10:00:00", False),
            ("Norte", 2, "7", "10:00:00", False),
        ]
    )
    assert count_rows(store.read(loading.QUARANTINE), "raw_amount") == Counter(
        [("abc",)]
    )


@pytest.fixture(scope="module")
def opened_sample(sample_dir, tmp_path_factory):
    """Build a data directory whose row tables hold the sample CSV files as parsed by Python."""
    files = sorted(
        frames.read_rows(tables.CSV_FILES, sample_dir), key=lambda f: f["file_id"]
    )

    def parse_rows(layout):
        return [
            dict(zip(layout.headers, cells))
            | {"folder": str(file["file_id"]), "file_name": file["file_name"]}
            for file in files
            if file["kind"] == layout.kind and file["file_name"].endswith(".csv")
            for cells in parse_csv_records(file["content"], layout.headers.values())
        ]

    data_dir = tmp_path_factory.mktemp("opened")
    return frames.write_data_dir(
        data_dir,
        pos_tickets=parse_rows(TICKET_CSV),
        platform_orders_es=parse_rows(PLATFORM_CSV),
    )


@pytest.mark.parametrize(
    ("query", "statement", "columns"),
    [
        (
            file_queries.two_way_report_from_files,
            "two_way_summary",
            "store, business_date, pos_total, platform_total, explained_difference, residual",
        ),
        (file_queries.reconcile_merged_exports, "two_way_store_view", "*"),
        (
            file_queries.consolidate_exports,
            "tickets",
            "file_name, row_number() OVER (PARTITION BY file_name ORDER BY row_id) AS seq, tender, "
            "amount_text AS amount, time_text AS order_ts, employee",
        ),
        (
            file_queries.load_pos_export_folder,
            "tickets",
            "folder::BIGINT AS file_id, store, tender, amount, ts AS order_ts, employee, order_id",
        ),
        (
            file_queries.clean_platform_export,
            "spanish_orders",
            "store, restaurant_id, status, cancelled_at, cancel_reason, cancel_type",
        ),
    ],
    ids=["report", "chain", "consolidation", "loading", "cleaning"],
)
def test_file_queries_match_sql_on_parsed_rows(
    spark, sample_dir, opened_sample, query, statement, columns
):
    expected = frames.run_statement(statement, opened_sample).project(columns)
    assert count_rows(query(spark, sample_dir), *expected.columns) == Counter(
        expected.fetchall()
    )
