"""Parse archived indicator files stored as raw text, which may be truncated or malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, posexplode, when

from starmart.operators.reshape import with_columns_no_pushdown, flatten_nested
from starmart.plans.indicators.records import (
    JSON_SCHEMA,
    RECORD_SCHEMA,
    parse_entries,
    rename_record_fields,
    explode_series,
)
from starmart.session import materialize
from starmart.sources.json_files import json_array_size, parse_json_array

ENTRY_COLUMNS = (
    "file_id",
    "country_code",
    "country_name",
    "indicator_code",
    "indicator_name",
    "year",
    "value",
)


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file once into `records`, retaining `file_text` only for malformed files."""
    parsed = with_columns_no_pushdown(
        files, {"records": parse_json_array(col("file_text"), JSON_SCHEMA)}
    )
    malformed_text = when(isnull("records"), col("file_text"))
    return materialize(parsed.withColumn("file_text", malformed_text), "parsed-files")


def scan_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per non-null year entry, with `file_id` and record/series/entry positions.

    Malformed files are skipped entirely, including any valid records before the parse error.
    """
    exploded = parsed.select(
        "file_id", posexplode("records").alias("record_position", "record")
    )
    records = exploded.select("file_id", "record_position", "record.*")
    series = explode_series(rename_record_fields(records, JSON_SCHEMA, RECORD_SCHEMA))
    return parse_entries(
        flatten_nested(series, "year_entries", "entry_position", keep_nulls=False)
    )


def find_malformed_files(parsed: DataFrame) -> DataFrame:
    """Return the files that `parse_files` could not parse, with their full text and a `reason`."""
    text = col("file_text")
    reason = when(json_array_size(text).isNull(), "not_one_json_array").otherwise(
        "other_nesting"
    )
    return parsed.filter(isnull("records")).drop("records").withColumn("reason", reason)
