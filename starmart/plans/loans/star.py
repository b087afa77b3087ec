"""Loan star schema: the school dimension and the quarterly fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from starmart.operators.columns import all_not_null
from starmart.operators.constraints import count_cast_failures
from starmart.operators.reshape import build_dimension
from starmart.operators.sums import exact_sums
from starmart.operators.versions import get_latest_records
from starmart.plans.build import Build, Share, unshared
from starmart.plans.loans.sheet import (
    ACADEMIC_YEAR,
    cast_measures,
    has_value_without_quarter,
    filter_rows_with_measures,
    unpivot_quarters,
    find_headers_without_quarter,
)
from starmart.plans.schema import (
    DIM_SCHOOL,
    FACT_STUDENT_LOAN,
    LOAN_KEY,
    LOAN_MEASURES,
    SCHOOL_COLUMNS,
)
from starmart.sources.landing import INGESTION_COLUMNS


def aggregate_school_quarters(
    sheet: DataFrame, extra_keys: Sequence[str] = (), shuffle_once: bool = False
) -> DataFrame:
    """Sum the four measures and their `<measure>_cells` counts by school attributes and quarter.

    Each measure is summed exactly and rounded once. `extra_keys` are additional grouping columns.
    `shuffle_once` is passed through to `exact_sums`.
    """
    group_keys = [*extra_keys, *SCHOOL_COLUMNS, "quarter_n"]
    totals = exact_sums(
        unpivot_quarters(sheet, extra_keys), group_keys, LOAN_MEASURES, shuffle_once
    )
    return cast_measures(totals).drop("row_count")


def get_latest_quarters(sheet: DataFrame) -> DataFrame:
    """Deduplicate redeliveries by keeping the latest valid batch for each school ID and quarter.

    A batch is valid for that key if it has a single set of school attributes and all four measures.
    """
    key_columns = ["ope_id", "quarter_n"]
    per_batch = aggregate_school_quarters(sheet, ["drop_date"]).groupBy(
        "drop_date", *key_columns
    )
    per_batch = per_batch.agg(
        count("*").alias("descriptions"),
        *(F.max(name).alias(name) for name in LOAN_MEASURES),
    )
    valid_quarters = per_batch.filter(
        (col("descriptions") == 1) & all_not_null(LOAN_MEASURES)
    )
    return get_latest_records(
        valid_quarters.drop("descriptions"), key_columns, ["drop_date"]
    )


def to_fact_rows(quarters: DataFrame, academic_year: str = ACADEMIC_YEAR) -> DataFrame:
    """Select the fact columns from the output of `aggregate_school_quarters`.

    A school ID with two sets of attributes in a quarter produces two rows.
    """
    with_year = quarters.withColumn("academic_year", lit(academic_year))
    return with_year.select(*LOAN_KEY, *LOAN_MEASURES)


def get_schools(sheet: DataFrame) -> DataFrame:
    """Return the distinct school attributes of rows that have measure values."""
    return build_dimension(filter_rows_with_measures(sheet), SCHOOL_COLUMNS)


def build_loans(
    sheet: DataFrame, share: Share = unshared, academic_year: str = ACADEMIC_YEAR
) -> Build:
    """Build the school dimension and the loan fact table from a wide sheet.

    A value whose header has no quarter cannot be assigned to a fact row. It is counted as a cast
    failure on `quarter_n`, so the load fails instead of silently dropping amounts.
    """
    sheet = sheet.drop(*INGESTION_COLUMNS)
    headers_without_quarter = find_headers_without_quarter(sheet.columns)
    if headers_without_quarter:
        sheet = share(sheet)
    # The single-shuffle plan is larger and, unless materialized, would be repeated for every table.
    quarters = share(
        aggregate_school_quarters(sheet, shuffle_once=share is not unshared)
    )

    fact_name = FACT_STUDENT_LOAN.name
    overflow_checks = {
        (fact_name, name): isnull(name) & (col(f"{name}_cells") > 0)
        for name in LOAN_MEASURES
    }
    failures = count_cast_failures(quarters, overflow_checks)
    if headers_without_quarter:
        missing_quarter = has_value_without_quarter(sheet.columns)
        failures = failures.unionByName(
            count_cast_failures(sheet, {(fact_name, "quarter_n"): missing_quarter})
        )
    tables = {
        DIM_SCHOOL: build_dimension(quarters, SCHOOL_COLUMNS),
        FACT_STUDENT_LOAN: to_fact_rows(quarters, academic_year),
    }
    return Build(tables, failures)
