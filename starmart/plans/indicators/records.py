"""JSON schemas for nested country records, and helpers to flatten them to yearly observations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists
from pyspark.sql.types import ArrayType, StructType

from starmart.functions.numbers import parse_double, parse_truncated_int
from starmart.operators.columns import all_not_null
from starmart.operators.reshape import with_columns_no_pushdown, flatten_nested
from starmart.sources.json_files import scan_nested_json

SERIES_KEY = ("country_code", "indicator_code")
OBSERVATION_KEY = (*SERIES_KEY, "year")

# Source JSON keys and their column names at each nesting level: country, series, year entry.
JSON_KEYS = (
    ("Country Code", "Country Name", "Indicators"),
    ("Indicator Code", "Indicator Name", "Years"),
    ("Year", "Indicator Value for Year"),
)
RECORD_FIELDS = (
    ("country_code", "country_name", "indicators"),
    ("indicator_code", "indicator_name", "year_entries"),
    ("year_text", "value_text"),
)


def _build_nested_schema(
    field_names: Sequence[Sequence[str]], year_type: str, value_type: str
) -> StructType:
    country_fields, series_fields, (year_field, value_field) = field_names
    schema = StructType().add(year_field, year_type).add(value_field, value_type)
    for code_field, name_field, array_field in (series_fields, country_fields):
        parent = StructType().add(code_field, "string").add(name_field, "string")
        schema = parent.add(array_field, ArrayType(schema))
    return schema


# Read leaf fields as strings to accept both JSON numbers and JSON strings.
JSON_SCHEMA = _build_nested_schema(JSON_KEYS, "string", "string")
TYPED_JSON_SCHEMA = _build_nested_schema(JSON_KEYS, "integer", "double")
RECORD_SCHEMA = _build_nested_schema(RECORD_FIELDS, "string", "string")


def rename_record_fields(
    df: DataFrame, source: StructType, target: StructType
) -> DataFrame:
    """Rename and cast `source` fields to `target` at every depth. Other columns pass through."""
    field_pairs = zip(source, target, strict=True)
    renamed = (
        col(old.name).cast(new.dataType).alias(new.name) for old, new in field_pairs
    )
    passthrough_columns = [name for name in df.columns if name not in source.names]
    return df.select(*passthrough_columns, *renamed)


def read_records(
    spark: SparkSession, path: str, lines: bool = False, extra_key: str | None = None
) -> DataFrame:
    """Read country records from JSON arrays or JSON Lines, plus any `extra_key` as a string."""
    schema = (
        StructType([*JSON_SCHEMA]).add(extra_key, "string")
        if extra_key
        else JSON_SCHEMA
    )
    records = scan_nested_json(spark, path, schema, lines)
    return rename_record_fields(records, JSON_SCHEMA, RECORD_SCHEMA)


def explode_series(records: DataFrame) -> DataFrame:
    """Explode `indicators` into one row per series, with its `series_position` in the record."""
    return flatten_nested(records, "indicators", "series_position")


def year_entries(records: DataFrame) -> DataFrame:
    """Return one row per year entry, with parsed `year` and `value` (null if invalid)."""
    entries = flatten_nested(explode_series(records), "year_entries", "entry_position")
    return parse_entries(entries)


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add parsed `year` and `value` columns, each null if parsing fails."""
    return with_columns_no_pushdown(entries, _parsed_entry_columns())


def extract_observations(records: DataFrame) -> DataFrame:
    """Return year entries with a non-null observation key and value, including duplicates."""
    return year_entries(records).filter(all_not_null([*OBSERVATION_KEY, "value"]))


def extract_observed_series(records: DataFrame) -> DataFrame:
    """Return series with a valid observation. The check short-circuits on the first match."""
    return explode_series(records).filter(all_not_null(SERIES_KEY) & _has_valid_entry())


@cache
def _parsed_entry_columns() -> Mapping[str, Column]:
    return {
        "year": parse_truncated_int(col("year_text")),
        "value": parse_double(col("value_text")),
    }


@cache
def _has_valid_entry() -> Column:
    def is_valid(entry: Column) -> Column:
        value = parse_double(entry["value_text"])
        year = parse_truncated_int(entry["year_text"])
        return value.isNotNull() & year.isNotNull()

    return exists("year_entries", is_valid)
