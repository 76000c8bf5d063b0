"""End-to-end CLI tests on two small file-based examples with hand-calculated expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from daytally import sheets
from daytally.cli import main
from daytally.sinks.report import Report
from daytally.sources import layouts, tables
from tests.support.frames import count_rows
from tests.support.plain_files import parse_csv_records, to_csv_text, build_workbook

# The footer row looks like a sale, and the cash ticket's invalid amount must not fail a strict run.
CENTRO_TICKETS_CSV = """\
Tipo de medio de pago,Importe de pago,Fecha y hora de cierre de ticket,Número de cuenta
PedidosYa,1235.57,2024-03-01 12:05:00,1001
PedidosYa,21.00,2024-03-01 13:00:00,1002
Efectivo,abc,2024-03-01 13:30:00,1003
PedidosYa,10.00,2024-03-01 15:00:00,1005
PedidosYa,10.00,2024-03-01 14:00:00,1004
PedidosYa,7.00,2024-03-02 09:00:00,1006
PedidosYa,1283.57,2024-03-02 23:59:00,
"""
NORTE_TICKETS_CSV = """\
Importe de pago,Tipo de medio de pago,Fecha y hora de cierre de ticket,Número de cuenta
4.00,PedidosYa,2024-03-01 10:00:00,2001
4.00,Total,,
"""
PLATFORM_EXPORT_CSV = """\
ID de pedido,Nombre del local,Fecha del pedido,Estado del pedido,Total del pedido
9001,Vía Centro,2024-03-01 12:00:00,Entregado,"1.234,56"
9002,Vía Centro Resto,2024-03-01 12:55:00,Entregado,"20,00"
9003,Vía Centro,2024-03-01 13:55:00,Entregado,"10,21"
9004,Vía Centro,2024-03-01 14:55:00,,"10,20"
9005,Vía Centro,2024-03-01 16:00:00,Entregado,"3,00"
9006,Vía Centro,2024-03-02 08:55:00,Cancelado,"7,00"
9007,Vía Centro,2024-03-03 11:00:00,Entregado,"6,00"
"""

PLATFORM_ROWS = [
    ["Centro", "A1", "2024-03-01 12:00:00", "Delivered", 18],
    ["Centro", "A2", "2024-03-01 13:00:00", "Delivered", 30, "Late"],
    ["Centro", "A3", "2024-03-01 14:00:00", "Cancelled", 9, "No rider"],
    ["Centro", "A4", "2024-03-01 15:00:00", "Cancelled", 5, "N/A"],
    ["Sur", "A5", "not a time", "Delivered", 11],
    ["Norte", "A6", "2024-03-02 10:00:00", "Delivered", 8],
]
TILL_ROWS = [
    [101, 9, "2024-03-01 12:02:50", "H", "Completed", None, None, 19.99, "A1;app"],
    [101, 10, "2024-03-01 12:58:10", "H", "Completed", None, None, 28.5, "A2;app;x"],
    [101, 11, "2024-03-01 14:01:00", "H", "Completed", None, None, 9, "A3;"],
    [101, 12, "2024-03-01 15:00:00", "C", "Completed", None, None, 50],
    [101, 13, "2024-03-01 15:01:00", "H", "Void", None, None, 5, "A4;app"],
    [102, 1, "2024-03-01 11:00:00", "H", "Completed", None, None, 12, "sin ref"],
]
LEDGER_ROWS = [
    ["2024-03-01", 1, "PedidosYa 101", 60],
    ["2024-03-01", 2, "PedidosYa 101", 2],
    ["2024-03-01", 3, "PedidosYa 102", 12],
    ["2024-03-03", 4, "PedidosYa 101", 4],
    ["2024-03-01", 5, "Efectivo 101", 50],
    ["2024-03-01", 6, None, 1],
]


def run(command, base_dir, inputs, *options):
    path_args = [
        arg
        for name in [*inputs, "output"]
        for arg in (f"--{name}", str(base_dir / name))
    ]
    return main([command, *path_args, *options])


def write_file(path, content):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def write_workbook(path, layout, rows):
    write_file(
        path,
        build_workbook([list(layout.headers.values()), *rows], layout.banner_rows + 1),
    )


@pytest.fixture
def report(spark, tmp_path):
    return Report(spark, str(tmp_path / "output"))


@pytest.fixture
def two_way(spark, tmp_path):
    write_file(tmp_path / "tickets" / "Vía Centro.csv", CENTRO_TICKETS_CSV)
    write_file(tmp_path / "tickets" / "Norte.csv", NORTE_TICKETS_CSV)
    write_file(tmp_path / "platform" / "orders.csv", PLATFORM_EXPORT_CSV)
    return lambda *options: run("two-way", tmp_path, ["tickets", "platform"], *options)


@pytest.fixture
def audit(spark, tmp_path):
    inputs = {
        "ledger": (layouts.LEDGER_WORKBOOK, LEDGER_ROWS),
        "registry": (layouts.REGISTRY_WORKBOOK, [["Centro", 101], ["Norte", 102]]),
        "platform": (layouts.PLATFORM_WORKBOOK, PLATFORM_ROWS),
        "till": (layouts.TILL_WORKBOOK, TILL_ROWS),
    }
    for name, (layout, rows) in inputs.items():
        write_workbook(tmp_path / name / "export.xlsx", layout, rows)
    return lambda *options: run("audit", tmp_path, inputs, *options)


def test_two_way_report_as_csv_with_original_labels(two_way, report, tmp_path):
    assert two_way("--strict", "--format", "csv", "--original-labels") == 0

    columns = ["Numero", "Order ID", "DIFERENCIA DESCUENTO"]
    part_files = sorted(tmp_path.glob("output/*/store_view/*.csv"))
    assert [
        row
        for file in part_files
        for row in parse_csv_records(file.read_text("utf-8"), columns)
    ] == [
        ("2001", None, "4.00"),
        ("1001", "9001", "1.01"),
        ("1002", "9002", "1.00"),
        ("1005", "9003", "-0.21"),
        ("1004", "9004", "-0.20"),
        (None, "9005", "-3.00"),
        ("1006", None, "7.00"),
        (None, "9007", "-6.00"),
    ]
    outputs = report.read()
    assert outputs["summary"].columns == list(sheets.TWO_WAY_SUMMARY.values())
    amount_columns = ["pos_total", "platform_total", "explained_difference", "residual"]
    assert count_rows(
        outputs["summary"].toDF(*sheets.TWO_WAY_SUMMARY), "store", *amount_columns
    ) == Counter(
        [
            ("Norte", "4.00", None, "4.00", None),
            ("Vía Centro", "1276.57", "1277.97", "-1.40", "0.00"),
            ("Vía Centro", "7.00", None, "7.00", None),
        ]
    )
    assert count_rows(outputs["cancellations"], "ID de pedido") == Counter([("9006",)])
    expected_warnings = [("store", "Norte"), ("date", "2024-03-02")]
    assert count_rows(outputs["coverage_warnings"]) == Counter(expected_warnings)
    assert count_rows(outputs["unreadable_cells"], "raw_text", "fatal") == Counter(
        [("abc", "false")]
    )


def test_custom_channel_with_day_first_dates_and_no_footers(report, tmp_path):
    def replace_channel_and_date(text):
        return text.replace("PedidosYa", "Reparto").replace("2024-03-01", "01/03/2024")

    footerless_csv = NORTE_TICKETS_CSV.removesuffix("4.00,Total,,\n")
    write_file(
        tmp_path / "tickets" / "Vía Centro.csv",
        replace_channel_and_date(footerless_csv),
    )
    write_file(
        tmp_path / "platform" / "orders.csv",
        replace_channel_and_date(PLATFORM_EXPORT_CSV),
    )
    options = (
        "--channel",
        "Reparto",
        "--date-layouts",
        "dd/MM/yyyy",
        "--footer-rows",
        "0",
    )
    assert run("two-way", tmp_path, ["tickets", "platform"], *options) == 0
    summary = count_rows(
        report.read()["summary"], "business_date", "pos_total", "platform_total"
    )
    assert summary == Counter([(date(2024, 3, 1), 4, Decimal("1277.97"))])


def test_consolidated_and_cleaned_outputs_reconcile_like_raw_exports(
    two_way, report, tmp_path
):
    write_file(tmp_path / "tickets" / "_Sur Resto.csv", NORTE_TICKETS_CSV)
    nested_suffix_csv = PLATFORM_EXPORT_CSV.replace("Vía Centro,", "_Sur Re Restosto,")
    write_file(tmp_path / "platform" / ".late.csv", nested_suffix_csv)

    def read_results():
        return [
            count_rows(report.read()[name]) for name in ("CUADRE", "ANALISIS TIENDA")
        ]

    assert two_way("--original-names") == 0
    raw_export_results = read_results()
    assert any(row[0] == row[3] == "_Sur Resto" for row in raw_export_results[0])

    prepared_dir = tmp_path / "prepared"
    for command, source in (("consolidate", "tickets"), ("clean", "platform")):
        assert (
            main(
                [
                    command,
                    f"--{source}={tmp_path / source}",
                    f"--output={prepared_dir / source}",
                ]
            )
            == 0
        )
    partition_dirs = map(str, prepared_dir.glob("tickets/*/tickets/dataset=*"))
    for ticket_paths in ([str(prepared_dir / "tickets")], partition_dirs):
        input_args = (
            "--tickets",
            *ticket_paths,
            "--platform",
            str(prepared_dir / "platform"),
        )
        assert (
            main(
                ["two-way", *input_args, "--output", report.folder, "--original-names"]
            )
            == 0
        )
        assert read_results() == raw_export_results


def test_loaded_tables_match_file_audit_and_refresh_on_reload(
    audit, two_way, report, tmp_path
):
    def load_and_count_tickets():
        dirs_by_option = {
            name: name for name in ("tickets", "ledger", "registry", "platform", "till")
        }
        dirs_by_option |= {"platform-csv": "platform", "output": "tables"}
        assert (
            main(
                [
                    "load",
                    *(
                        f"--{name}={tmp_path / subdir}"
                        for name, subdir in dirs_by_option.items()
                    ),
                ]
            )
            == 0
        )
        return count_rows(
            tables.POS_TICKETS.read(report.spark, f"{tmp_path}/tables"), "file_name"
        )

    write_file(tmp_path / "tickets" / "week 2" / "_Norte.csv", NORTE_TICKETS_CSV)
    assert load_and_count_tickets() == Counter(
        {("Vía Centro.csv",): 7, ("Norte.csv",): 2, ("_Norte.csv",): 2}
    )
    write_file(tmp_path / "tickets" / "Norte.csv", CENTRO_TICKETS_CSV)
    write_workbook(
        tmp_path / "ledger" / "export.xlsx", layouts.LEDGER_WORKBOOK, LEDGER_ROWS[1:]
    )
    assert audit() == 0
    file_audit_summary = count_rows(report.read()["summary"], *sheets.THREE_WAY_SUMMARY)

    write_file(tmp_path / "till" / "export.xlsx", "cut off")
    assert load_and_count_tickets() == Counter(
        {("Vía Centro.csv",): 7, ("Norte.csv",): 7, ("_Norte.csv",): 2}
    )
    assert run("audit-tables", tmp_path, ["tables"], "--original-names") == 0
    assert (
        count_rows(report.read()["CUADRE"], *sheets.THREE_WAY_SUMMARY)
        == file_audit_summary
    )
    assert {"ANALISIS_PWR_PEDYA", "ANALISIS_TIENDA", "CANCELADAS"} < set(report.read())
    assert (
        report.spark.read.parquet(
            f"{tmp_path}/tables/platform_orders_es.parquet"
        ).count()
        == 7
    )
    path_args = f"--tables={tmp_path}/tables", f"--output={tmp_path}/totals"
    assert main(["stream", "platform-totals", *path_args]) == 0


def test_strict_run_fails_on_unparseable_channel_amount(two_way, tmp_path, capsys):
    write_file(
        tmp_path / "tickets" / "Sur.csv", NORTE_TICKETS_CSV.replace("4.00", "$4")
    )
    assert two_way("--strict") == 2
    assert "amount '$4'" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_error_names_missing_or_unusable_input(spark, tmp_path, capsys):
    write_file(tmp_path / "tickets" / "Norte.csv", NORTE_TICKETS_CSV)
    assert run("two-way", tmp_path, ["tickets", "platform"]) == 2
    assert "'platform' is absent" in capsys.readouterr().err
    write_file(tmp_path / "platform" / "orders.txt", to_csv_text([["not an export"]]))
    assert run("two-way", tmp_path, ["tickets", "platform"]) == 2
    assert "unusable: platform" in capsys.readouterr().err


def test_audit_with_both_pairings(audit, report):
    assert audit("--strict", "--pairing", "both") == 0

    outputs = report.read()
    pair_columns = ["seq", "pos_order_id", "platform_order_id"]
    check_columns = ["difference", "whole_difference", "ref_matches", "is_cancelled"]
    assert count_rows(outputs["pairs"], *pair_columns, *check_columns) == Counter(
        [
            (1, "10", "A2", -1.5, -1, True, True),
            (2, "9", "A1", Decimal("1.99"), 1, True, False),
            (3, "11", None, 9, 0, False, False),
            (1, "1", None, 12, 0, False, False),
            (1, None, "A6", -8, 0, False, False),
        ]
    )
    sequence_pairs_df = outputs["sequence_pairs"].filter("store = '101'")
    assert count_rows(sequence_pairs_df, *pair_columns, "lag_minutes") == Counter(
        [(1, "9", "A1", 2), (2, "10", "A2", -1), (3, "11", None, 0)]
    )
    amount_columns = [
        "ledger_amount",
        "platform_total",
        "explained_difference",
        "residual",
    ]
    assert count_rows(
        outputs["summary"], "store", "business_date", *amount_columns
    ) == Counter(
        [
            ("101", date(2024, 3, 1), 60, 48, Decimal("9.49"), Decimal("2.51")),
            ("101", date(2024, 3, 1), 2, 48, Decimal("9.49"), Decimal("-55.49")),
            ("102", date(2024, 3, 1), 12, None, 12, None),
            ("101", date(2024, 3, 3), 4, None, None, None),
        ]
    )
    assert count_rows(outputs["cancellations"], "order_id") == Counter(
        [("A2",), ("A3",)]
    )
    assert ("unmapped", "Sur", 1) in count_rows(outputs["unmapped_names"])
    assert count_rows(outputs["unreadable_cells"], "sheet_row", "fatal") == Counter(
        [(7, False)]
    )


def test_strict_audit_fails_on_unparseable_sale_timestamp(audit, tmp_path, capsys):
    invalid_ts_row = [101, 1, "noon", "H", "Completed"]
    write_workbook(
        tmp_path / "till" / "more.xlsx", layouts.TILL_WORKBOOK, [invalid_ts_row]
    )
    assert audit("--strict") == 2
    assert "order_ts 'noon'" in capsys.readouterr().err


def test_audit_fails_on_empty_input(audit, tmp_path, capsys):
    write_workbook(tmp_path / "ledger" / "export.xlsx", layouts.LEDGER_WORKBOOK, [])
    assert audit() == 2
    assert "unusable: ledger" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("example", "command", "inputs", "printed"),
    [
        ("two_way", "consolidate", ["tickets"], "tickets: 7 rows"),
        ("two_way", "clean", ["platform"], "orders: 7 rows"),
        ("two_way", "load-tickets", ["tickets"], "tickets: 7 rows"),
        ("audit", "load-ledger", ["ledger"], "rows: 6 rows"),
        ("audit", "load-platform", ["platform", "registry"], "rows: 6 rows"),
        ("audit", "load-till", ["till"], "rows: 6 rows"),
    ],
)
def test_file_commands_print_row_counts(
    request, tmp_path, capsys, example, command, inputs, printed
):
    request.getfixturevalue(example)
    assert run(command, tmp_path, inputs) == 0
    assert printed in capsys.readouterr().out


def test_check_command_detects_zero_byte_files(two_way, report, tmp_path):
    write_file(tmp_path / "tickets" / "Vacía 100%.csv", "")
    assert run("check", tmp_path, ["tickets"]) == 0
    assert count_rows(report.read()["files"], "status", "missing_columns") == Counter(
        {("missing_columns", "Empleado de transacción"): 2, ("empty", None): 1}
    )


def test_named_queries_can_be_listed_and_saved(report, odd_dir, capsys):
    assert main(["list"]) == 0
    assert "ledger_postings: " in capsys.readouterr().out
    path_args = ["--tables", odd_dir, "--output", report.folder]
    assert main(["query", "ledger_postings", *path_args, "--original-labels"]) == 0
    assert not report.read()["ledger_postings"].select("MONTOS_CUADRE").isEmpty()


@pytest.mark.parametrize("command", ["two-way-tables", "audit-tables", "quarantine"])
def test_strict_run_on_loaded_tables_fails_on_unparseable_values(
    report, odd_dir, capsys, command
):
    assert (
        main([command, "--tables", odd_dir, "--output", report.folder, "--strict"]) == 2
    )
    assert "cannot be read" in capsys.readouterr().err
