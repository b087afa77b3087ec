"""Resolve duplicate, revised and late records to one value per country, indicator and year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag

from starmart.operators.versions import get_latest_records
from starmart.plans.indicators.records import OBSERVATION_KEY, extract_observations
from starmart.plans.schema import FACT_INDICATOR_VALUE
from starmart.sources.landing import list_drop_dates, filter_by_drop_date
from starmart.sources.store import KeyedTable

# Order by source timestamp, breaking ties by arrival order and then position within the record.
RECORD_RECENCY = ("written_at", "row_id")
RECENCY = (*RECORD_RECENCY, "series_position", "entry_position")


def get_latest_observations(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest observation per country, indicator, year and any `extra_keys`."""
    key = (*OBSERVATION_KEY, *extra_keys)
    latest = get_latest_records(
        extract_observations(records).select(*key, *RECENCY, "value"), key, RECENCY
    )
    return latest.select(*key, "value", *RECORD_RECENCY)


def compute_current_values(records: DataFrame) -> DataFrame:
    """Compute current values in one pass, equivalent to merging `records` into `CurrentValues`."""
    return get_latest_observations(records).select(*OBSERVATION_KEY, "value")


class CurrentValues:
    """Persisted current values. Batch merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            f"{FACT_INDICATOR_VALUE.schema}, written_at timestamp_ntz, row_id bigint"
        )
        path = f"{root}/current_indicator_value"
        self.table = KeyedTable(spark, path, OBSERVATION_KEY, RECORD_RECENCY, schema)

    def catch_up(self, records: DataFrame) -> None:
        """Merge the batches in `records` that have not been merged yet."""
        for drop_date in list_drop_dates(records):
            self.merge(filter_by_drop_date(records, drop_date), drop_date)

    def merge(self, records: DataFrame, drop_date: date) -> None:
        """Upsert one batch. Late records may add years but never overwrite newer values."""
        self.table.upsert(get_latest_observations(records), drop_date.isoformat())

    def read(self) -> DataFrame:
        """Return the current values, with `source_row_id` identifying each source record."""
        source_row_id = col("row_id").alias("source_row_id")
        return self.table.read().select(*OBSERVATION_KEY, "value", source_row_id)


def build_revision_log(records: DataFrame) -> DataFrame:
    """Return changes between batches. `is_stale` flags a new value written before the old one."""
    window = Window.partitionBy(*OBSERVATION_KEY).orderBy("drop_date")
    is_stale = col("written_at") < lag("written_at").over(window)
    with_previous = get_latest_observations(records, "drop_date").select(
        *OBSERVATION_KEY,
        "drop_date",
        lag("drop_date").over(window).alias("previous_drop"),
        lag("value").over(window).alias("old_value"),
        col("value").alias("new_value"),
        is_stale.eqNullSafe(True).alias("is_stale"),
    )
    return with_previous.filter(col("old_value") != col("new_value"))
