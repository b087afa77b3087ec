"""Export current values in the source's nested JSON format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from starmart.operators.joins import join_lookup
from starmart.plans.indicators.records import (
    RECORD_SCHEMA,
    SERIES_KEY,
    TYPED_JSON_SCHEMA,
    rename_record_fields,
    explode_series,
)
from starmart.session import checkpoint


def nest_values(
    values: DataFrame, records: DataFrame, series_per_record: int = 50
) -> DataFrame:
    """Nest current values into country records, keeping each series together and sorted by year.

    To bound record size, a country's series are hashed into buckets of about `series_per_record`,
    with one record per bucket. Each code uses its lexicographically smallest name in `records`.
    """
    names = explode_series(records).dropna(subset=list(SERIES_KEY))
    countries = names.groupBy("country_code").agg(
        F.min("country_name").alias("country_name"),
        ceil(count("*") / series_per_record).alias("record_count"),
    )
    indicators = names.groupBy("indicator_code").agg(
        F.min("indicator_name").alias("indicator_name")
    )

    entries = sort_array(collect_list(struct("year", "value")))
    series = values.groupBy(*SERIES_KEY).agg(entries.alias("year_entries"))
    enriched = join_lookup(series, checkpoint(countries), ["country_code"])
    enriched = join_lookup(enriched, checkpoint(indicators), ["indicator_code"])

    bucket = pmod(xxhash64("indicator_code"), "record_count").alias("record")
    series_list = collect_list(
        struct("indicator_code", "indicator_name", "year_entries")
    )
    grouped = enriched.groupBy("country_code", "country_name", bucket)
    return grouped.agg(sort_array(series_list).alias("indicators")).drop("record")


def write_records(nested: DataFrame, path: str) -> None:
    """Write records as JSON Lines, which Spark can split, with numeric years and values."""
    rename_record_fields(nested, RECORD_SCHEMA, TYPED_JSON_SCHEMA).write.json(
        path, ignoreNullFields=False
    )


def summarize_series(records: DataFrame) -> DataFrame:
    """Return one row per series with its names, years in stored order, and first/last values."""
    years = col("year_entries.year_text")
    values = col("year_entries.value_text")
    return explode_series(records).select(
        *SERIES_KEY,
        "country_name",
        "indicator_name",
        array_join(years, ",").alias("year_list"),
        try_element_at(values, lit(1)).try_cast("double").alias("first_value"),
        try_element_at(values, lit(-1)).try_cast("double").alias("last_value"),
    )
