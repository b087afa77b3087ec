"""Parse the wide loan sheet's headers and currency values, and unpivot it by quarter."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starmart.functions.numbers import (
    narrow_decimal,
    is_number,
    parse_decimal,
    strip_currency,
)
from starmart.functions.text import QUARTER_PATTERN, QUARTER_SUFFIX_PATTERN
from starmart.operators.columns import any_of, named, all_not_null, require_columns
from starmart.operators.reshape import with_columns_no_pushdown, stack
from starmart.plans.schema import FACT_STUDENT_LOAN, LOAN_MEASURES, SCHOOL_COLUMNS
from starmart.sources.csv_files import UNNAMED_PREFIX, scan_csv
from starmart.sources.landing import INGESTION_SCHEMA

ACADEMIC_YEAR = "2009-2010"

# Mappings from source headers to warehouse column names.
SCHOOL_HEADERS = {
    "OPE ID": "ope_id",
    "School": "school_name",
    "State": "state_code",
    "Zip Code": "zip_code",
    "School Type": "school_type",
}
FACT_METRICS = {
    "Recipients": "recipients_n",
    "Loans Originated": "loans_originated_n",
    "Loan Amount (USD)": "loan_amount_usd",
    "Disbursement Amount (USD)": "disbursement_amount_usd",
}
EXCLUDED_PREFIX = "Disbursements Q"
NOTES_HEADER = "Notes"

# Measure columns in the landing table are named <prefix>_q<quarter>.
QUARTERS = (1, 2, 3, 4)
LANDING_PREFIXES = {
    "Recipients": "recipients",
    "Loans Originated": "loans_originated",
    "Loan Amount (USD)": "loan_amount_usd",
    "Disbursements": "disbursements",
    "Disbursement Amount (USD)": "disbursement_amount_usd",
}
CELL_HEADERS = {
    f"{prefix}_q{quarter}": f"{metric} Q{quarter}"
    for quarter in QUARTERS
    for metric, prefix in LANDING_PREFIXES.items()
}
SHEETS_SCHEMA = ", ".join(
    [
        INGESTION_SCHEMA,
        *(f"{name} string" for name in (*SCHOOL_COLUMNS, *CELL_HEADERS, "notes")),
    ]
)


@dataclass(frozen=True)
class Measure:
    """A measure column with the metric and quarter parsed from its header."""

    header: str
    metric: str
    quarter: int | None


def find_measures(headers: Iterable[str]) -> list[Measure]:
    """Parse headers into measures, skipping school fields, notes and disbursement counts."""
    measures = []
    for header in headers:
        if header in (*SCHOOL_COLUMNS, NOTES_HEADER) or header.startswith(
            EXCLUDED_PREFIX
        ):
            continue
        quarter_match = re.search(QUARTER_PATTERN, header)
        metric = re.sub(QUARTER_SUFFIX_PATTERN, "", header).strip()
        measures.append(
            Measure(header, metric, int(quarter_match[1]) if quarter_match else None)
        )
    return measures


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV sheet, using warehouse names for school columns and source headers otherwise."""
    return as_sheet(scan_csv(spark, path))


def as_sheet(records: DataFrame) -> DataFrame:
    """Rename the school columns of CSV records to warehouse names. Raise if any is missing."""
    return require_columns(records, SCHOOL_HEADERS).withColumnsRenamed(SCHOOL_HEADERS)


def from_landing(rows: DataFrame) -> DataFrame:
    """Convert landing rows to the `read_sheet` schema, keeping the ingestion metadata columns."""
    return rows.withColumnsRenamed({**CELL_HEADERS, "notes": NOTES_HEADER})


def to_landing(sheet: DataFrame) -> DataFrame:
    """Convert a sheet with a `written_at` column to the landing table's schema.

    Extra columns raise `ValueError`, unless they are unnamed and empty, in which case they are
    dropped.
    """
    headers = {**CELL_HEADERS, "notes": NOTES_HEADER}
    unnamed = [header for header in sheet.columns if header.startswith(UNNAMED_PREFIX)]
    if unnamed and sheet.dropna(how="all", subset=unnamed).isEmpty():
        sheet = sheet.drop(*unnamed)
    if extra_columns := sorted(
        set(sheet.columns) - {"written_at", *SCHOOL_COLUMNS, *headers.values()}
    ):
        raise ValueError(
            f"The row table has no place for {extra_columns}; land the sheet as a file"
        )
    missing_columns = dict.fromkeys(
        set(headers.values()) - set(sheet.columns), lit(None).cast("string")
    )
    renamed_columns = (named(header).alias(name) for name, header in headers.items())
    return sheet.withColumns(missing_columns).select(
        "written_at", *SCHOOL_HEADERS.values(), *renamed_columns
    )


def is_numeric_cell(cell: Column) -> Column:
    """Check whether a cell is numeric after stripping dollar signs and commas."""
    return is_number(strip_currency(cell))


def parse_cell_amount(cell: Column, dtype: str = "decimal(38,10)") -> Column:
    """Parse a cell as `dtype`, returning null if it is non-numeric or overflows."""
    return parse_decimal(strip_currency(cell), dtype)


def to_decimal_text(cell: Column) -> Column:
    """Return a cell as a full-precision decimal string, or null if it is non-numeric."""
    return when(is_numeric_cell(cell), strip_currency(cell))


def find_headers_without_quarter(headers: Iterable[str]) -> list[str]:
    """Return the measure headers without a quarter, such as totals or unnamed columns."""
    return [
        measure.header for measure in find_measures(headers) if measure.quarter is None
    ]


def has_value_without_quarter(headers: Iterable[str]) -> Column:
    """Check whether a row has a numeric value in a measure column without a quarter."""
    return any_of(
        is_numeric_cell(named(header))
        for header in find_headers_without_quarter(headers)
    )


def filter_rows_with_measures(sheet: DataFrame) -> DataFrame:
    """Keep rows with complete school fields and at least one numeric fact measure."""
    numeric_checks = (
        is_numeric_cell(named(measure.header)) for measure in _find_fact_measures(sheet)
    )
    return sheet.filter(all_not_null(SCHOOL_COLUMNS) & any_of(numeric_checks))


def unpivot_quarters(
    sheet: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and quarter, with the fact measures as decimal strings.

    Rows with a null school field and quarters with no numeric measure are dropped. A quarter's
    measures stay in separate columns, which avoids melting them and pivoting them back.
    """
    null_string = lit(None).cast("string")
    columns_by_quarter = defaultdict(lambda: {name: [] for name in LOAN_MEASURES})
    for measure in _find_fact_measures(sheet):
        columns_by_quarter[measure.quarter][FACT_METRICS[measure.metric]].append(
            named(measure.header)
        )
    # Two headers may map to the same metric and quarter; the second gets its own row.
    row_specs = [
        {"quarter_n": lit(quarter), **dict(zip(LOAN_MEASURES, row_values))}
        for quarter, columns_by_measure in columns_by_quarter.items()
        for row_values in zip_longest(
            *columns_by_measure.values(), fillvalue=null_string
        )
    ]
    placeholder_specs = [
        {"quarter_n": lit(0), **dict.fromkeys(LOAN_MEASURES, null_string)}
    ]
    quarters = stack(
        sheet.filter(all_not_null(SCHOOL_COLUMNS)),
        [*passthrough_columns, *SCHOOL_COLUMNS],
        row_specs or placeholder_specs,
    )
    return with_columns_no_pushdown(quarters, _decimal_text_columns()).dropna(
        how="all", subset=LOAN_MEASURES
    )


def cast_measures(totals: DataFrame) -> DataFrame:
    """Round exact totals to the fact table's types; totals that overflow become null."""
    types = {name: FACT_STUDENT_LOAN.field(name).dtype for name in LOAN_MEASURES}
    return totals.withColumns(
        {name: narrow_decimal(col(name), types[name]) for name in types}
    )


def _find_fact_measures(sheet: DataFrame) -> list[Measure]:
    measures = find_measures(sheet.columns)
    return [
        measure
        for measure in measures
        if measure.metric in FACT_METRICS and measure.quarter is not None
    ]


@cache
def _decimal_text_columns() -> dict[str, Column]:
    return {name: to_decimal_text(col(name)) for name in LOAN_MEASURES}
