"""Test the column functions that parse and compare scalar values."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daytally import Tolerance
from daytally.functions import money, text, times
from tests.support.frames import make_df


@pytest.fixture
def check(spark):
    def assert_outputs(function, cases, value_type="string"):
        df = make_df(spark, f"value {value_type}", [(value,) for value in cases])
        assert dict(df.select("value", function(F.col("value"))).collect()) == cases

    return assert_outputs


def test_parse_amount_accepts_only_plain_decimals(check):
    valid = {raw: Decimal(raw) for raw in ("0", "-12.5", "007", "999999999999.9999")}
    invalid = (
        None,
        "",
        " 5",
        "5\n",
        "+5",
        "5.",
        ".5",
        "1e3",
        "1,000",
        "1.23456",
        "9" * 13,
        "٥",
    )
    check(money.parse_amount, valid | dict.fromkeys(invalid))


def test_parse_locale_amount_strips_thousands_separators_at_any_position(check):
    cases = {
        "1.234,56": Decimal("1234.56"),
        "12.50": Decimal(1250),
        "1,2,3": None,
        "5 $": None,
    }
    check(lambda value: money.parse_locale_amount(value, ".", ","), cases)


def test_money_is_rounded_half_to_even(check):
    cases = {"2.665": "2.66", "2.675": "2.68", "-2.665": "-2.66", "2.6651": "2.67"}
    check(
        money.round_money,
        {Decimal(a): Decimal(b) for a, b in cases.items()},
        money.AMOUNT_TYPE,
    )


def test_tolerance_bounds_are_inclusive(check):
    cases = {"-0.2001": "SOBRANTE", "-0.2": "NA", "1": "NA", "1.0001": "FALTANTE"}
    check(
        money.classify_difference,
        {Decimal(a): b for a, b in cases.items()},
        money.AMOUNT_TYPE,
    )


def test_tolerance_is_configurable(check):
    zero_tolerance = Tolerance(Decimal(0), Decimal(0))
    cases = {Decimal("0.01"): "FALTANTE", Decimal(0): "NA"}
    check(
        lambda value: money.classify_difference(value, zero_tolerance),
        cases,
        money.AMOUNT_TYPE,
    )


def test_whole_unit_difference_is_truncated_toward_zero(check):
    cases = {Decimal("11.99"): 1, Decimal("8.5"): -1, None: None}
    platform, is_paired = F.lit(10), F.lit(True)
    check(
        lambda pos: money.whole_unit_difference(pos, platform, is_paired),
        cases,
        money.AMOUNT_TYPE,
    )


def test_parse_timestamp_requires_strict_format_and_valid_date(check):
    valid = {
        "2024-03-10 02:30:05": datetime(2024, 3, 10, 2, 30, 5),
        "03/04/2024 23:59": datetime(2024, 3, 4, 23, 59),
        "2024-02-29": datetime(2024, 2, 29),
        "1582-10-10": datetime(1582, 10, 10),
    }
    bad_dates = (
        None,
        "",
        "2023-02-29",
        "13/01/2024",
        "2024-3-01",
        "0000-01-01",
        "2024-03-01 ",
    )
    bad_times = [
        f"2024-03-01{suffix}"
        for suffix in ("T10:00", " 24:00", " 10", " 10:00:60", "\n")
    ]
    check(times.parse_timestamp, valid | dict.fromkeys([*bad_dates, *bad_times]))


def test_parse_timestamp_with_custom_date_formats(check):
    cases = {"03.04.2024 10:00": datetime(2024, 4, 3, 10), "03/04/2024": None}
    check(lambda value: times.parse_timestamp(value, ["dd.MM.yyyy"]), cases)
    with pytest.raises(ValueError, match="date layout"):
        times.parse_timestamp(F.col("value"), ["d/M/yy"])


def test_converts_excel_serial_dates(check):
    cases = {
        "45361.1041666666": datetime(2024, 3, 10, 2, 30),
        "45361.999999": datetime(2024, 3, 11),
        "0": datetime(1899, 12, 30),
        "-1.5": datetime(1899, 12, 28, 12),
        "2958466": None,
        "99999999999": None,
    }
    check(times.from_serial_date, cases)


def test_time_functions_ignore_dst_in_session_time_zone(check):
    in_dst_gap = datetime(2024, 3, 10, 2, 30)
    after_dst_gap = datetime(2024, 3, 10, 3, 1, 59)
    start = F.lit("2024-03-10 01:59:00").cast("timestamp_ntz")
    check(times.time_of_day, {in_dst_gap: "02:30:00"}, "timestamp_ntz")
    lags = {in_dst_gap: 31, after_dst_gap: 62, datetime(2024, 3, 10, 1, 57, 10): -1}
    check(lambda end: times.minutes_between(start, end), lags, "timestamp_ntz")


def test_file_stem(check):
    check(
        text.file_stem,
        {"Vía 1.5+A.csv": "Vía 1.5+A", "plain": "plain", ".csv": "", "a.": "a"},
    )


def test_clean_id_strips_decimal_suffix_only_from_integers(check):
    unchanged = ("A.0", "1.01", "1.00", ".0", "1.0.0", "007", None)
    check(text.clean_id, {"1001.0": "1001", **{value: value for value in unchanged}})


def test_extracts_store_from_ledger_reference(check):
    check(
        text.referenced_store,
        {"Canal 101 ajuste": "101", "Canal": None, "Canal  101": ""},
    )


def test_extracts_order_id_from_comment(check):
    cases = {"A1;app;x": "A1", " A1 ;": " A1 ", ";x": "", "A\r;": "A\r"}
    check(text.leading_token, cases | {"none": None, "A\n1;": None})


def test_normalizes_names_to_lowercase_ascii_alphanumerics(check):
    decomposed = "Vi\N{COMBINING ACUTE ACCENT}a"
    cases = {"VÍA  Ñandú-2": "vianandu2", decomposed: "via", "Øß\N{KELVIN SIGN}": "k"}
    check(text.plain_form, cases)
