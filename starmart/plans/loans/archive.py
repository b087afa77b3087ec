"""Load archived loan sheets, inferring metrics and quarters from each file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from starmart.functions.numbers import strip_currency
from starmart.functions.text import extract_period, strip_period
from starmart.operators.columns import all_not_null
from starmart.operators.reshape import with_columns_no_pushdown
from starmart.operators.sums import exact_sums
from starmart.plans.loans.sheet import (
    EXCLUDED_PREFIX,
    FACT_METRICS,
    SCHOOL_HEADERS,
    parse_cell_amount,
    cast_measures,
)
from starmart.plans.schema import FACT_STUDENT_LOAN, LOAN_MEASURES
from starmart.sources.csv_files import (
    find_column_indexes,
    parse_header,
    extract_fields,
    extract_records,
    split_fields,
    explode_records,
)
from starmart.sources.store import PartitionedTable

FILE_COLUMNS = ("file_id", "academic_year")


def unpivot_cells(files: DataFrame) -> DataFrame:
    """Unpivot all files to one row per numeric measure cell, with metric, quarter and amount."""
    cells = _extract_numeric_cells(_with_layout(files))
    return cells.select(*FILE_COLUMNS, "ope_id", "metric", "quarter_n", "amount")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file with its rejection `reason`, which is null for valid files."""
    return _with_layout(files).select(
        *FILE_COLUMNS, "file_name", _rejection_reason().alias("reason")
    )


def build_yearly_fact(files: DataFrame) -> DataFrame:
    """Sum the four measures from valid files by academic year, school id and quarter."""
    cells = _extract_numeric_cells(
        _with_layout(files).filter(_rejection_reason().isNull())
    )
    fact_cells = cells.filter(col("described") & col("metric").isin(*FACT_METRICS))
    amount_text = strip_currency(get("cells", "index"))
    measure_columns = {
        name: when(col("metric") == metric, amount_text)
        for metric, name in FACT_METRICS.items()
    }
    keys = ["academic_year", "ope_id", "quarter_n"]
    totals = exact_sums(fact_cells.withColumns(measure_columns), keys, LOAN_MEASURES)
    return cast_measures(totals).select(*keys, *LOAN_MEASURES)


class LoanArchive:
    """Historical quarterly facts and file validation results, partitioned by academic year."""

    def __init__(self, spark: SparkSession, root: str):
        year_column = "academic_year"
        fields = sorted(
            FACT_STUDENT_LOAN.fields, key=lambda field: field.name != year_column
        )
        fact_schema = ", ".join(f"{field.name} {field.dtype}" for field in fields)
        validation_schema = (
            f"file_id bigint, {year_column} string, file_name string, reason string"
        )
        self.fact = PartitionedTable(
            spark, f"{root}/fact_student_loan", year_column, fact_schema
        )
        self.verdicts = PartitionedTable(
            spark, f"{root}/file_verdicts", year_column, validation_schema
        )

    def backfill(self, files: DataFrame) -> None:
        """Store validation results and overwrite only the years that have data in valid files."""
        self.verdicts.replace_partitions(validate_files(files))
        self.fact.replace_partitions(build_yearly_fact(files))

    def rejected_files(self) -> DataFrame:
        """Return the files that failed validation, with the rejection reason."""
        return self.verdicts.read().dropna(subset="reason")


def _with_layout(files: DataFrame) -> DataFrame:
    """Parse each file's header once to add the `measures` and `school_indexes` columns."""
    header = col("header")

    def parse_measure(name: Column, index: Column) -> Column:
        measure = struct(
            index.alias("index"),
            strip_period(name).alias("metric"),
            extract_period(name).alias("quarter_n"),
        )
        return when(
            ~name.isin(*SCHOOL_HEADERS) & ~name.startswith(EXCLUDED_PREFIX), measure
        )

    layout = {
        "measures": array_compact(transform(header, parse_measure)),
        "school_indexes": find_column_indexes(header, SCHOOL_HEADERS),
    }
    return with_columns_no_pushdown(
        files.withColumn("header", parse_header(col("file_text"))), layout
    )


def _rejection_reason() -> Column:
    """Return a file's rejection reason, or null if valid. Requires the `_with_layout` columns.

    Data rows are scanned only if the file has a measure column without a quarter.
    """
    indexes_without_quarter = F.filter(
        "measures", lambda measure: measure["quarter_n"].isNull()
    )["index"]

    def has_value_without_quarter(line: Column) -> Column:
        cells = split_fields(line)
        return exists(
            indexes_without_quarter,
            lambda index: parse_cell_amount(get(cells, index)).isNotNull(),
        )

    missing_school_column = coalesce(array_min("school_indexes") < 0, lit(True))
    lines = extract_records(col("file_text"))
    missing_quarter = (size(indexes_without_quarter) > 0) & exists(
        lines, has_value_without_quarter
    )
    return when(missing_school_column, "missing_school_column").when(
        missing_quarter, "figure_without_quarter"
    )


def _extract_numeric_cells(files: DataFrame) -> DataFrame:
    """Extract numeric measure cells from the output of `_with_layout`.

    `described` is true when all school fields are non-null.
    """
    records = explode_records(files, [*FILE_COLUMNS, "measures", "school_indexes"])
    school_indexes = {
        name: get("school_indexes", i) for i, name in enumerate(SCHOOL_HEADERS.values())
    }
    records = with_columns_no_pushdown(
        extract_fields(records, school_indexes),
        {"described": all_not_null(school_indexes)},
    )
    cells = records.select(
        *FILE_COLUMNS, "ope_id", "described", "cells", inline("measures")
    )
    amounts = with_columns_no_pushdown(
        cells, {"amount": parse_cell_amount(get("cells", "index"))}
    )
    return amounts.filter(col("amount").isNotNull())
