"""Tests for the exact sums used in loan totals, with Python's Fraction as the reference."""

import random
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql.functions import col

from starmart.functions.numbers import parse_truncated_int
from starmart.operators.sums import exact_sums
from starmart.plans.loans import queries as loans
from starmart.plans.warehouse import queries as warehouse
from starmart.session import create_literal_df
from tests.helpers import assert_rows, get_physical_plan


def random_cells(rng):
    """Generate numeric strings that exercise carries and cancellation when summed."""

    def generate_digits():
        return "".join(
            rng.choices(
                rng.choice(["09", "9", "0123456789"]), k=rng.choice([1, 6, 13, 30])
            )
        )

    exponents = ["", "", "", "e-1", "E+20", f"e{rng.randrange(-90, 90)}"]
    cells = [
        f"{generate_digits()}.{generate_digits()}{rng.choice(exponents)}"
        for _ in range(rng.randrange(1, 5))
    ]
    negated_cells = [f"-{cell}" for cell in cells if rng.random() < 0.6]
    return [
        *cells,
        *negated_cells,
        rng.choice(["-7", " +.5 ", "0e99", "-1e-40", "12."]),
    ]


def compute_truncated_sum(cells):
    millionths = int(sum(Fraction(Decimal(cell)) for cell in cells) * 10**6)
    return Decimal(f"{millionths}e-6") if abs(millionths) < 10**36 else None


def test_exact_sums_match_fraction_reference(spark):
    rng = random.Random(5)
    groups = [random_cells(rng) for _ in range(1500)]
    expected = [
        (key, len(cells), compute_truncated_sum(cells))
        for key, cells in enumerate(groups)
    ]
    huge_exponent = "9" * 30
    groups += [
        [None],
        [f"1e{huge_exponent}", "1"],
        [f"-1e-{huge_exponent}", "1"],
        [f"0e{huge_exponent}"],
    ]
    expected += [
        (1500, 0, None),
        (1501, 2, None),
        (1502, 2, Decimal("0.999999")),
        (1503, 1, Decimal(0)),
    ]
    rows = (
        {"key": key, "cell": cell} for key, cells in enumerate(groups) for cell in cells
    )
    sums_df = exact_sums(
        create_literal_df(spark, rows, "key int, cell string"), ["key"], ["cell"]
    )
    assert_rows(sums_df.select("key", "cell_cells", "cell"), expected)


def test_shuffle_once_returns_same_sums_with_single_scan(spark, tmp_path):
    rng = random.Random(6)
    groups = [random_cells(rng) for _ in range(200)]
    groups += [
        [None],
        ["1.5", "1.5", None, "-3"],
        ["1e30", "-1e30"],
        ["1e" + "9" * 30],
        ["7"],
    ]
    rows = (
        {"key": key or None, "cell": cell, "other": rng.choice(["2", None])}
        for key, cells in enumerate(groups)
        for cell in cells
    )
    path = f"{tmp_path}/cells"
    create_literal_df(spark, rows, "key int, cell string, other string").write.parquet(
        path
    )
    compute_sums = partial(
        exact_sums, spark.read.parquet(path), numbers=["cell", "other"]
    )
    for keys in (["key"], []):
        assert_rows(compute_sums(keys, shuffle_once=True), compute_sums(keys).collect())
    projected_df = compute_sums(["key"], shuffle_once=True).select("other")
    projected_df.collect()
    assert (
        get_physical_plan(projected_df).partition("Initial Plan")[0].count("FileScan")
        == 1
    )


@pytest.mark.parametrize("shuffle_once", [False, True])
def test_unused_aggregates_are_pruned(spark, shuffle_once):
    data = [
        (1, "1.5", "1e40"),
        (1, "2", "3"),
        (2, "1e20", None),
        (3, None, "4"),
        (4, "5", "6"),
    ]
    rows = (dict(zip(["key", "wanted", "unread"], row)) for row in data)
    df = create_literal_df(spark, rows, "key int, wanted string, unread string")
    sums_df = exact_sums(df, ["key"], ["wanted", "unread"], shuffle_once).select(
        "key", "wanted"
    )
    assert_rows(
        sums_df, [(1, Decimal("3.5")), (2, Decimal("1e20")), (3, None), (4, Decimal(5))]
    )
    assert (
        max(
            line.count("partial_sum(")
            for line in get_physical_plan(sums_df).splitlines()
        )
        == 1
    )


def test_year_is_truncated_regardless_of_decimal_places(spark):
    expected_years = {
        "2001." + "9" * 30: 2001,
        "-2001." + "9" * 90: -2001,
        "0.02001" + "9" * 50 + "e5": 2001,
        "0" * 60 + "7": 7,
        "0e" + "9" * 30: 0,
        "1e-" + "9" * 30: 0,
        "1e" + "9" * 30: None,
    }
    df = create_literal_df(
        spark, ({"text": text} for text in expected_years), "text string"
    )
    assert (
        dict(df.select("text", parse_truncated_int(col("text"))).collect())
        == expected_years
    )
