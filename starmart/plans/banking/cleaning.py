"""Parse and clean raw bank contacts, converting string fields to typed columns."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.dates import date_from_parts, format_iso_date
from starmart.functions.numbers import parse_decimal, parse_integer
from starmart.functions.text import fill_unknown, map_values, parse_boolean
from starmart.operators.columns import drop_columns, normalize_headers, require_columns
from starmart.plans.schema import CAMPAIGN_COLUMNS, MONEY_TYPE, PROFILE_COLUMNS
from starmart.sources.csv_files import scan_csv
from starmart.sources.landing import INGESTION_SCHEMA
from starmart.sources.store import store

SOURCE_FIELDS = (
    "age",
    "job",
    "marital",
    "education",
    "credit_default",
    "balance",
    "housing",
    "loan",
    "contact",
    "contact_day",
    "contact_month",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "poutcome",
    "y",
)
# Maps each source field to its CSV header. Only three headers differ from the field name.
HEADER_OF = {field: field for field in SOURCE_FIELDS} | {
    "credit_default": "default",
    "contact_day": "day",
    "contact_month": "month",
}
CONTACTS_SCHEMA = ", ".join(
    [INGESTION_SCHEMA, *(f"{field} string" for field in SOURCE_FIELDS)]
)

CLEAN_COLUMNS = (*PROFILE_COLUMNS, *CAMPAIGN_COLUMNS)
CATEGORY_COLUMNS = ("job", "education", "contact", "poutcome")
INTEGER_COLUMNS = ("age", "duration", "campaign", "pdays", "previous")
UNKNOWN_GROUP = "unknown_group"

# The source has no year. Valid dates use a placeholder year; invalid ones get a distant sentinel.
CONTACT_YEAR = 1900
FALLBACK_DATE = date(2024, 1, 1)


def read_contacts(spark: SparkSession, path: str) -> DataFrame:
    """Read raw contacts from CSV, ignoring header case. Raise if a source column is missing."""
    return as_contacts(scan_csv(spark, path))


def as_contacts(records: DataFrame) -> DataFrame:
    """Normalise and validate CSV headers, then rename them to the source field names."""
    normalized_df = normalize_headers(records)
    header_to_field = {header: field for field, header in HEADER_OF.items()}
    return require_columns(normalized_df, header_to_field).withColumnsRenamed(
        header_to_field
    )


@cache
def cleaning_rules() -> Mapping[str, Column]:
    """Map each cleaned column to its expression over the raw fields. `marital` is unchanged."""
    return {
        **{name: parse_integer(col(name)) for name in INTEGER_COLUMNS},
        **{name: fill_unknown(col(name), UNKNOWN_GROUP) for name in CATEGORY_COLUMNS},
        "balance": parse_decimal(col("balance"), MONEY_TYPE),
        "default": parse_boolean(col("credit_default")),
        "subscribed": map_values(col("y"), {"yes": True, "no": False}),
        "contact_date": date_from_parts(
            col("contact_day"), col("contact_month"), CONTACT_YEAR, FALLBACK_DATE
        ),
    }


def clean_contacts(
    raw_df: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Apply the cleaning rules in one projection, preserving all rows and any unrelated columns.

    `extra_columns` are also evaluated against the raw fields, before those are replaced.
    """
    rules = {**cleaning_rules(), **(extra_columns or {})}
    cleaned_df = require_columns(raw_df, SOURCE_FIELDS).withColumns(rules)
    return drop_columns(
        cleaned_df,
        "contact_day",
        "contact_month",
        "housing",
        "loan",
        "credit_default",
        "y",
    )


def get_source_field(column: str) -> str:
    """Return the name of the raw field that a cleaned column is derived from."""
    return {"default": "credit_default", "subscribed": "y"}.get(column, column)


def is_unparseable(column: str) -> Column:
    """Return a predicate over raw rows: the source value is non-null but `column` parses to null."""
    return col(get_source_field(column)).isNotNull() & cleaning_rules()[column].isNull()


def stage_contacts(cleaned_df: DataFrame, path: str) -> DataFrame:
    """Write cleaned contacts to a staging path and read them back for the next stage.

    The date is serialised as YYYY-MM-DD because tools disagree on day offsets as far back as 1900.
    """
    staged_df = store(
        cleaned_df.withColumn("contact_date", format_iso_date(col("contact_date"))),
        path,
    )
    return staged_df.withColumn("contact_date", col("contact_date").cast("date"))
