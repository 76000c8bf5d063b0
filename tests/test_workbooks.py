"""Tests for loading workbook exports and validating input files."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from daytally.jobs import checks, loading
from daytally.queries import files as file_queries
from daytally.sinks.report import Report
from daytally.sources import layouts, tables, xlsx
from tests.support import frames
from tests.support.frames import make_file_table, count_rows
from tests.support.plain_files import (
    RawCellXml,
    to_csv_text,
    build_workbook,
    read_workbook_rows,
)

TILL_HEADERS = list(layouts.TILL_WORKBOOK.headers.values())


def create_workbook_files_df(spark, kind, *contents):
    return make_file_table(
        spark, kind, [("book.xlsx", content) for content in contents], "binary"
    )


def test_cells_are_cast_by_column_header(spark, tmp_path):
    rich_text = RawCellXml(
        't="inlineStr"><is><r><t>A</t></r><r><t>na</t></r><rPh><t>x</t></rPh></is>'
    )
    rows = [
        [f" {header} " for header in TILL_HEADERS] + ["Store"],
        [
            101.0,
            "007",
            45361.1041666666,
            "H",
            " x ",
            "Ana",
            5e21,
            2.66665,
            "A1;app",
            "ignored",
        ],
        [],
        ["N/A", None, "", "null"],
        ["101.0", 1.5, "03/01/2024", None, None, None, None, "1e3", "A\n1;"],
        [*[None] * 10, "a note under no header"],
        [
            None,
            None,
            1e9,
            None,
            "x",
            rich_text,
            RawCellXml('t="str"><v>1.0</v>'),
            "4.5",
        ],
    ]
    files_df = create_workbook_files_df(
        spark, "pos", build_workbook(rows), build_workbook(rows, shared=True)
    )
    first_row_prefix = (
        "101",
        "007",
        datetime(2024, 3, 10, 2, 30),
        "H",
        " x ",
        "Ana",
        "5" + "0" * 21,
    )
    expected = [
        (2, *first_row_prefix, Decimal("2.6666"), "A1;app", "A1"),
        (5, "101.0", "1.5", datetime(2024, 3, 1), *[None] * 5, "A\n1;", None),
        (6, *[None] * 10),
        (7, None, None, None, None, "x", "Ana", "1.0", 4.5, None, None),
    ]
    loaded_df = loading.load_till_orders(files_df, Report(spark, str(tmp_path)))
    assert count_rows(loaded_df.drop("file_id")) == Counter(expected * 2)


def test_streaming_parse_of_large_sheet_matches_in_memory_parse(monkeypatch):
    content = build_workbook(
        [["NOMBRE", "NUMERO"], ["Centro", 101], [None, 2.5]], shared=True
    )
    files_batch = pa.record_batch({"kind": ["registry"], "content": [content]})
    header_specs = {"registry": (1, ["NOMBRE", "NUMERO"])}
    (in_memory_batch,) = xlsx.unpack_sheets([files_batch], header_specs, [])
    monkeypatch.setattr(xlsx, "_LARGEST_WHOLE_PART", 0)
    assert list(xlsx.unpack_sheets([files_batch], header_specs, [])) == [
        in_memory_batch
    ]
    assert in_memory_batch["cells"].to_pylist() == [
        None,
        ["Centro", "101"],
        [None, "2.5"],
    ]


def test_load_ledger_honors_banner_rows_and_quarantines_invalid_workbooks(
    spark, tmp_path
):
    rows = [
        list(layouts.LEDGER_WORKBOOK.headers.values()),
        [45352, 1, "PedidosYa 101", 60],
    ]
    files_df = create_workbook_files_df(
        spark,
        "ledger",
        build_workbook(rows, first_row=3),
        build_workbook(rows, first_row=9),
    )
    report = Report(spark, str(tmp_path))
    assert count_rows(loading.load_ledger(files_df, report, banner_rows=2)) == Counter(
        [(1, 4, date(2024, 3, 1), "1", "PedidosYa 101", 60)]
    )
    quarantined_df = report.read()["unusable_workbooks"]
    assert count_rows(quarantined_df, "file_id", "status") == Counter(
        [(2, "missing_columns")]
    )


def test_check_files_assigns_first_matching_status(spark, tmp_path):
    headers = list(layouts.TICKET_CSV.headers.values())
    csv_files = [
        ("a.csv", to_csv_text([[*reversed(headers), "Caja"], ["1"], ["Total"]])),
        ("a.CSV", ""),
        ("a.csv", "only,a,header\n"),
        ("a.csv", to_csv_text([headers[2:], ["1"]])),
    ]
    valid_workbook = build_workbook([["NOMBRE", "NUMERO"], ["Centro", 101]])
    # Deliberately corrupt workbooks: truncated, empty, malformed XML, and a bad shared-string index.
    corrupt_workbooks = [
        valid_workbook[:200],
        b"",
        build_workbook([[RawCellXml("<")]]),
        build_workbook([[RawCellXml('t="s"><v>9</v>')]]),
    ]
    registries = [
        valid_workbook,
        build_workbook([["NOMBRE"], ["NA"]]),
        build_workbook([["nombre"], ["x"]]),
        *corrupt_workbooks,
    ]
    outputs = checks.check_files(
        make_file_table(spark, "pos", csv_files),
        create_workbook_files_df(spark, "registry", *registries).union(
            create_workbook_files_df(spark, "menu", valid_workbook)
        ),
        Report(spark, str(tmp_path)),
    )
    assert count_rows(outputs["files"].drop("kind", "error")) == Counter(
        [
            ("csv", 1, "ok", 2, None),
            ("csv", 2, "ignored", None, None),
            ("csv", 3, "empty", 0, None),
            ("csv", 4, "missing_columns", 1, "Importe de pago|Tipo de medio de pago"),
            ("workbook", 1, "ignored", None, None),
            ("workbook", 1, "ok", 1, None),
            ("workbook", 2, "empty", 0, None),
            ("workbook", 3, "missing_columns", 1, "NOMBRE|NUMERO"),
            *(
                ("workbook", file_id, "unreadable", None, None)
                for file_id in (4, 5, 6, 7)
            ),
        ]
    )
    assert count_rows(outputs["absent_inputs"]) == Counter(
        [
            ("csv", "platform"),
            *(("workbook", kind) for kind in ("ledger", "platform", "pos")),
        ]
    )


def to_loaded_value(column, cell):
    if column == "amount":
        is_numeric = (
            isinstance(cell, Decimal)
            or (cell or "").lstrip("-").replace(".", "").isdigit()
        )
        return round(Decimal(cell), 4) if is_numeric else None
    if not isinstance(cell, Decimal):
        return cell
    if column in ("order_ts", "entry_date"):
        return str(datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86_400)))
    return format(cell.normalize(), "f")


@pytest.fixture(scope="module")
def opened_sample(sample_dir, tmp_path_factory):
    """Return a data directory of tables parsed from the sample workbooks in plain Python."""
    files = frames.read_rows(tables.WORKBOOK_FILES, sample_dir)

    def parse_rows(layout):
        return [
            {"row_id": file["file_id"] * 10_000 + row_number}
            | {column: to_loaded_value(column, cell) for column, cell in row.items()}
            for file in files
            if file["kind"] == layout.kind
            for row_number, row in read_workbook_rows(file["content"], layout).items()
        ]

    return frames.write_data_dir(
        tmp_path_factory.mktemp("opened"),
        ledger_entries=parse_rows(layouts.LEDGER_WORKBOOK),
        platform_orders_en=parse_rows(layouts.PLATFORM_WORKBOOK),
        pos_orders=parse_rows(layouts.TILL_WORKBOOK),
        store_registry=parse_rows(layouts.REGISTRY_WORKBOOK),
    )


@pytest.mark.parametrize(
    ("query", "statement", "columns"),
    [
        (
            file_queries.three_way_audit_from_workbooks,
            "three_way_summary",
            "business_date, store, ledger_amount, platform_total, explained_difference, residual",
        ),
        (
            file_queries.load_ledger_workbooks,
            "ledger_lines",
            "business_date, entry_id, reference, amount",
        ),
        (
            file_queries.load_pos_workbooks,
            "till_orders",
            "store, order_id, ts AS order_ts, order_type, status, phone, amount, comment_ref",
        ),
    ],
    ids=["audit", "ledger", "till"],
)
def test_workbook_queries_match_reference_sql_on_parsed_rows(
    spark, sample_dir, opened_sample, query, statement, columns
):
    expected = get_expected_rows(statement, opened_sample, columns)
    assert count_rows(query(spark, sample_dir), *expected.columns) == Counter(
        expected.fetchall()
    )


def test_platform_workbooks_keep_unmapped_orders(spark, sample_dir, opened_sample):
    loaded_df = file_queries.load_platform_workbooks(spark, sample_dir)
    mapped = get_expected_rows(
        "mapped_orders", opened_sample, "store, order_id, status, amount"
    )
    unmapped = get_expected_rows(
        "unmapped_orders", opened_sample, "NULL, order_id, status, amount"
    )
    assert count_rows(loaded_df, *mapped.columns) == Counter(
        mapped.fetchall() + unmapped.fetchall()
    )


def test_only_valid_sample_workbooks_have_status_ok(spark, sample_dir):
    layouts_by_kind = {layout.kind: layout for layout in layouts.WORKBOOK_LAYOUTS}
    expected = Counter(
        (file["file_id"], len(rows))
        for file in frames.read_rows(tables.WORKBOOK_FILES, sample_dir)
        if (rows := read_workbook_rows(file["content"], layouts_by_kind[file["kind"]]))
    )
    statuses_df = file_queries.check_inputs(spark, sample_dir)
    valid_df = statuses_df.filter("source = 'workbook' AND status = 'ok'")
    assert count_rows(valid_df, "file_id", "data_rows") == expected


def get_expected_rows(statement, data_dir, columns):
    lineage_columns = (
        "row_id // 10000 AS file_id, row_id - file_id * 10000 AS sheet_row"
    )
    return frames.run_statement(statement, data_dir).project(
        f"{lineage_columns}, {columns}"
    )
