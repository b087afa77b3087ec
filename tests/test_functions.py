"""Test the string parsing functions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, get, split

from starmart.functions import dates, numbers, text
from starmart.session import create_literal_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Assert that a function maps each key of `cases` to its value, with ANSI mode on and off."""

    def assert_cases(column_fn, cases):
        df = create_literal_df(spark, ({"text": key} for key in cases), "text string")
        assert dict(df.select("text", column_fn(col("text"))).collect()) == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


NON_NUMERIC_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "1d",
        "1f",
        "nan",
        "Infinity",
        "0x1p3",
        "1,000",
        "1 0",
    ]
    + ["7\n", "\t7", "\xa07", "٧", "--7"]
)


def test_parse_integer(check):
    valid = {"041": 41, " +7 ": 7, "-0": 0, "-2147483648": -(2**31), "0" * 40 + "5": 5}
    check(
        numbers.parse_integer,
        NON_NUMERIC_CASES | valid | dict.fromkeys(["1.0", "1e1", "2147483648"]),
    )


def test_parse_decimal_rounds_half_away_from_zero(check):
    valid = {
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0.00499999999999999999999": "0",
        ".5": "0.5",
        "5.": "5",
        " -1.2E+05 ": "-120000",
        "9999999999999999.994": "9999999999999999.99",
        "1e-999999999": "0",
        "0e999": "0",
    }
    overflow = dict.fromkeys(
        ["9999999999999999.995", "1e20", "1e2147483647", "1e99999999999"]
    )
    cases = (
        NON_NUMERIC_CASES
        | overflow
        | {key: Decimal(value) for key, value in valid.items()}
    )
    check(lambda value: numbers.parse_decimal(value, "decimal(18,2)"), cases)


def test_parse_double_accepts_only_finite_values(check):
    check(
        numbers.parse_double,
        NON_NUMERIC_CASES | {"2e3": 2000.0, " -.5": -0.5, "1e999": None},
    )


def test_parse_truncated_int_truncates_toward_zero_exactly(check):
    valid = {
        "2001.0": 2001,
        "-1.9": -1,
        "2.0019e3": 2001,
        "2001.99999999999999999999": 2001,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "1e-400": 0,
    }
    overflow = dict.fromkeys(["2147483648", "-2147483649", "1e999", "1" * 30])
    check(numbers.parse_truncated_int, NON_NUMERIC_CASES | valid | overflow)


def test_strip_currency_removes_dollar_signs_and_commas(check):
    cases = {"-$1,250.00": "-1250.00", " $ 7 ": "  7 ", "$-": "-", None: None}
    check(numbers.strip_currency, cases)


def test_parse_boolean(check):
    valid = {" YES ": True, "t": True, "1": True, "No": False, "0": False}
    check(
        text.parse_boolean,
        valid | dict.fromkeys([None, "", "on", "ye", "no\t", "unknown"]),
    )


def test_map_values_and_fill_unknown_require_exact_match(check):
    check(
        lambda value: text.map_values(value, {"yes": 1}),
        {"yes": 1, "YES": None, "yes ": None},
    )
    cases = {
        None: "?",
        "unknown": "?",
        "Unknown": "Unknown",
        "unknown job": "unknown job",
        "": "",
    }
    check(lambda value: text.fill_unknown(value, "?"), cases)


def test_pad_to_width_does_not_truncate(check):
    check(
        lambda value: text.pad_to_width(value, 3),
        {"": "   ", "😀": "😀  ", "ABCD": "ABCD", None: None},
    )


def test_header_normalization_and_period_parsing(check):
    check(text.normalized_header, {"Emp.Var.Rate": "emp_var_rate"})
    check(text.sanitized_header, {'Agent."Note"': "Agent_Note"})
    check(
        text.extract_period,
        {"Fees Q12 Q3": 12, "FAQ07": 7, "Total": None, "Q" + "9" * 11: None},
    )
    check(
        text.strip_period,
        {"Fees Q1 Q2\t": "Fees", "Q1 Fees": "Q1 Fees", "\xa0Fees Q4 ": "Fees"},
    )


@pytest.mark.parametrize("year", [1900, 2024])
def test_invalid_dates_use_fallback(check, year):
    fallback = date(1999, 9, 9)
    cases = dict.fromkeys(
        ["31|apr", "0|may", "005|may", " 5|may", "5|sept", "5", None], fallback
    )
    cases |= {"05|mAy": date(year, 5, 5), "31|dec": date(year, 12, 31)}
    cases["29|feb"] = date(2024, 2, 29) if year == 2024 else fallback

    def parse_date(value):
        day, month = (get(split(value, r"\|"), index) for index in (0, 1))
        return dates.date_from_parts(day, month, year, fallback)

    check(parse_date, cases)


def test_truncate_to_hour_preserves_hour_in_session_timezone_dst_gap(check):
    cases = {"2025-03-09 02:59:59.999999": datetime(2025, 3, 9, 2), None: None}
    check(lambda value: dates.truncate_to_hour(value.cast("timestamp_ntz")), cases)
