"""The eight warehouse tables, pre-aggregated for null and length checks in one scan per source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from starmart.operators.constraints import ROW_COUNT_COLUMN
from starmart.operators.reshape import build_dimension
from starmart.operators.tables import TableSpec
from starmart.parallel import map_concurrently
from starmart.plans import schema
from starmart.plans.banking.cleaning import clean_contacts
from starmart.plans.indicators.records import extract_observations
from starmart.plans.indicators.star import padded_country_code
from starmart.plans.loans.star import to_fact_rows, aggregate_school_quarters
from starmart.plans.warehouse.validation import Tables
from starmart.session import materialize

COUNTRY = ("country_code", "country_name")
INDICATOR = ("indicator_code", "indicator_name")


def summarize_sources(
    contacts: DataFrame, sheet: DataFrame, records: DataFrame
) -> list[DataFrame]:
    """Aggregate each source in a single pass, keeping its dimension attributes."""
    return [
        _condense(
            clean_contacts(contacts),
            schema.PROFILE_COLUMNS,
            schema.FACT_BANKING_CAMPAIGN,
        ),
        aggregate_school_quarters(sheet),
        _condense(
            extract_observations(records),
            [*COUNTRY, *INDICATOR],
            schema.FACT_INDICATOR_VALUE,
        ),
    ]


def build_condensed_tables(
    contacts: DataFrame, sheet: DataFrame, records: DataFrame
) -> Tables:
    """Return each table's columns to validate, collapsing fact rows the checks treat as equal."""
    summaries = summarize_sources(contacts, sheet, records)
    bank, quarters, series = map_concurrently(
        contacts.sparkSession, materialize, summaries
    )
    countries = series.withColumn("country_code", padded_country_code())
    return {
        schema.DIM_BANKING_CLIENT: build_dimension(bank, schema.PROFILE_COLUMNS),
        schema.FACT_BANKING_CAMPAIGN: bank,
        schema.REPORT_MARKETING_METRICS: build_dimension(
            bank, schema.SEGMENT_COLUMNS
        ).dropna(),
        schema.DIM_SCHOOL: build_dimension(quarters, schema.SCHOOL_COLUMNS),
        schema.FACT_STUDENT_LOAN: to_fact_rows(quarters),
        schema.DIM_COUNTRY: build_dimension(countries, COUNTRY),
        schema.DIM_INDICATOR: build_dimension(series, INDICATOR),
        schema.FACT_INDICATOR_VALUE: series,
    }


def _condense(df: DataFrame, attributes: Sequence[str], spec: TableSpec) -> DataFrame:
    """Count rows by `attributes`, length-limited columns and null flags of other required columns."""
    group_columns = [
        *attributes,
        *(field.name for field in spec.loaded_fields if field.max_length),
    ]
    required = [
        field.name
        for field in spec.loaded_fields
        if field.required and field.name not in group_columns
    ]
    grouped = df.groupBy(*group_columns, *map(isnull, required))
    counts = grouped.agg(
        count("*").alias(ROW_COUNT_COLUMN),
        *(F.max(name).alias(name) for name in required),
    )
    return counts.select(*group_columns, *required, ROW_COUNT_COLUMN)
