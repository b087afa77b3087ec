"""Indicator star schema: country and indicator dimensions and the yearly fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from starmart.functions.text import empty_to_null, pad_to_width
from starmart.operators.columns import all_not_null
from starmart.operators.constraints import count_cast_failures
from starmart.operators.reshape import build_dimension
from starmart.plans.build import Build, Share, unshared
from starmart.plans.indicators.records import (
    OBSERVATION_KEY,
    SERIES_KEY,
    extract_observed_series,
    year_entries,
)
from starmart.plans.schema import DIM_COUNTRY, DIM_INDICATOR, FACT_INDICATOR_VALUE


def padded_country_code() -> Column:
    """Pad `country_code` to the fixed width used by the country dimension."""
    return pad_to_width(
        col("country_code"), DIM_COUNTRY.field("country_code").max_length
    )


def get_countries(records: DataFrame) -> DataFrame:
    """Return the distinct codes and names of countries that have an observation."""
    return _distinct_countries(extract_observed_series(records))


def indicators(records: DataFrame) -> DataFrame:
    """Return the distinct codes and names of indicators that have an observation."""
    return _distinct_indicators(extract_observed_series(records))


def build_indicators(records: DataFrame, share: Share = unshared) -> Build:
    """Build the indicator fact table and its two dimensions.

    An otherwise valid entry with an unparseable year counts as a cast failure.
    """
    entries = year_entries(records).filter(
        all_not_null([*SERIES_KEY, "year_text", "value"])
    )
    entries = share(
        entries.select(*OBSERVATION_KEY, "value", "country_name", "indicator_name")
    )
    observations = entries.filter(col("year").isNotNull())
    # Reuse materialized entries to avoid a second scan; lazy entries would all be parsed again.
    dimension_source = (
        extract_observed_series(records) if share is unshared else observations
    )
    tables = {
        DIM_COUNTRY: _distinct_countries(dimension_source),
        DIM_INDICATOR: _distinct_indicators(dimension_source),
        FACT_INDICATOR_VALUE: observations.select(*OBSERVATION_KEY, "value"),
    }
    failure_conditions = {(FACT_INDICATOR_VALUE.name, "year"): isnull("year")}
    return Build(tables, count_cast_failures(entries, failure_conditions))


def audit_entries(records: DataFrame) -> DataFrame:
    """Count the kept and rejected year entries in each drop, by rejection reason."""
    outcome = (
        when(isnull("country_code"), "no_country")
        .when(isnull("indicator_code"), "no_indicator")
        .when(isnull("year_text"), "no_year")
        .when(empty_to_null(col("value_text")).isNull(), "no_value")
        .when(isnull("value"), "bad_value")
        .when(isnull("year"), "bad_year")
        .otherwise("kept")
    )
    return (
        year_entries(records)
        .groupBy("drop_date", outcome.alias("outcome"))
        .agg(
            count("*").alias("entry_count"),
            count_distinct("row_id").alias("record_count"),
        )
    )


def _distinct_countries(df: DataFrame) -> DataFrame:
    padded = df.withColumn("country_code", padded_country_code())
    return build_dimension(padded, ["country_code", "country_name"])


def _distinct_indicators(df: DataFrame) -> DataFrame:
    return build_dimension(df, ["indicator_code", "indicator_name"])
