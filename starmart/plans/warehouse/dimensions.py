"""Dimension churn metrics and attribute conflict resolution across all batches."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
    when,
    zeroifnull,
)

from starmart.functions.dates import date_literal
from starmart.operators.constraints import violates_row_rule
from starmart.operators.reshape import union_all
from starmart.operators.tables import TableSpec, finalize_table
from starmart.parallel import map_concurrently
from starmart.plans.banking.cleaning import clean_contacts
from starmart.plans.indicators.records import extract_observed_series
from starmart.plans.indicators.star import padded_country_code
from starmart.plans.loans.sheet import filter_rows_with_measures
from starmart.plans.schema import (
    DIM_BANKING_CLIENT,
    DIM_COUNTRY,
    DIM_INDICATOR,
    DIM_SCHOOL,
)
from starmart.session import checkpoint
from starmart.sources.store import store

# Maps each dimension to its source rows, including their ingestion metadata columns.
DimensionSources = Mapping[TableSpec, DataFrame]


def get_dimension_sources(
    contacts: DataFrame, sheet: DataFrame, records: DataFrame
) -> DimensionSources:
    """Return the source rows for each dimension, before deduplication."""
    series = extract_observed_series(records)
    return {
        DIM_COUNTRY: series.withColumn("country_code", padded_country_code()),
        DIM_INDICATOR: series,
        DIM_SCHOOL: filter_rows_with_measures(sheet),
        DIM_BANKING_CLIENT: clean_contacts(contacts),
    }


def compute_dimension_churn(
    sources: DimensionSources, rejected_dates: Iterable[date]
) -> DataFrame:
    """Count the rows built, added, kept and removed per dimension and batch that has rows for it.

    A reload overwrites whole tables, so a delivery missing half the schools is valid and silently
    removes them. Rows are compared on all columns except the surrogate key against `previous_drop`,
    the latest earlier accepted batch with rows for the dimension. A batch that is not `accepted`
    changes nothing; its counts show what it would have changed.
    """
    is_accepted = ~col("drop_date").isin([date_literal(day) for day in rejected_dates])
    last_seen_counts = union_all(
        _count_by_last_seen(df, spec, is_accepted) for spec, df in sources.items()
    )
    batch_counts = last_seen_counts.groupBy("table_name", "drop_date").agg(
        F.sum("count").alias("built_rows"),
        F.max("last_seen").alias("last_seen"),
        max_by("count", "last_seen").alias("seen_then"),
    )
    baseline = when(is_accepted, struct("drop_date", "built_rows"))
    baseline = F.max(baseline).over(_prior_batches_window(["table_name"]))
    baseline_date = baseline["drop_date"]
    retained_count = when(
        col("last_seen") == baseline_date, col("seen_then")
    ).otherwise(0)
    return batch_counts.select(
        "table_name",
        "drop_date",
        is_accepted.alias("accepted"),
        baseline_date.alias("previous_drop"),
        "built_rows",
        (col("built_rows") - retained_count).alias("added_rows"),
        retained_count.alias("kept_rows"),
        (zeroifnull(baseline["built_rows"]) - retained_count).alias("removed_rows"),
    )


def resolve_conflicts(
    spark: SparkSession, sources: DimensionSources, target: str
) -> DataFrame:
    """Write the dimensions under `target` with one record per key and return the resolved conflicts.

    A code with two names blocks the daily reload. This job prefers records that satisfy the table's
    constraints, then the most frequent, then the most recently ingested.
    """

    def resolve_dimension(spec: TableSpec) -> DataFrame:
        (key,) = spec.unique_key
        golden_records = checkpoint(_select_golden_records(sources[spec], spec))
        store(
            finalize_table(golden_records.select(key, "description.*"), spec),
            f"{target}/{spec.name}",
        )
        return golden_records.filter(col("descriptions") > 1).select(
            lit(spec.name).alias("table_name"),
            col(key).alias("key_text"),
            to_json("description").alias("chosen"),
            "descriptions",
            "chosen_mentions",
            "all_mentions",
        )

    specs_with_attributes = [
        spec for spec in sources if len(spec.fields) > len(spec.unique_key)
    ]
    return union_all(map_concurrently(spark, resolve_dimension, specs_with_attributes))


def _select_golden_records(df: DataFrame, spec: TableSpec) -> DataFrame:
    attributes = [
        field.name for field in spec.fields if field.name not in spec.unique_key
    ]
    candidates = df.groupBy(*spec.unique_key, *attributes).agg(
        count("*").alias("mentions"), F.max("row_id").alias("last_row")
    )
    priority = struct(~violates_row_rule(spec), "mentions", "last_row", *attributes)
    return candidates.groupBy(*spec.unique_key).agg(
        max_by(struct(*attributes), priority).alias("description"),
        count("*").alias("descriptions"),
        max_by("mentions", priority).alias("chosen_mentions"),
        F.sum("mentions").alias("all_mentions"),
    )


def _prior_batches_window(partition_columns: list[str]) -> WindowSpec:
    window = Window.partitionBy(*partition_columns).orderBy("drop_date")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _count_by_last_seen(
    df: DataFrame, spec: TableSpec, is_accepted: Column
) -> DataFrame:
    """Count each batch's distinct rows by `last_seen`, the last prior accepted batch they were in."""
    attributes = [field.name for field in spec.fields]
    # After `distinct`, each window partition has at most one row per day.
    last_seen = F.max(when(is_accepted, col("drop_date"))).over(
        _prior_batches_window(attributes)
    )
    return (
        df.select("drop_date", *attributes)
        .distinct()
        .select(
            lit(spec.name).alias("table_name"),
            "drop_date",
            last_seen.alias("last_seen"),
        )
        .groupBy("table_name", "drop_date", "last_seen")
        .count()
    )
