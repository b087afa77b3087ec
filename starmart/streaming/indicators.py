"""Streaming job for incoming indicator files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import all_not_null
from starmart.operators.versions import get_latest_records
from starmart.plans.indicators.archive import (
    find_malformed_files,
    parse_files,
    scan_entries,
)
from starmart.plans.indicators.records import OBSERVATION_KEY
from starmart.plans.schema import FACT_INDICATOR_VALUE
from starmart.session import scratch_scope
from starmart.sources.landing import FILE_SCHEMA
from starmart.sources.store import KeyedTable, StoredTable
from starmart.streaming.job import StreamJob, format_batch_label

QUARANTINE_SCHEMA = f"{FILE_SCHEMA}, reason string"
SOURCE_ORDER_COLUMNS = (
    "file_id",
    "record_position",
    "series_position",
    "entry_position",
)


class IndicatorFiles(StreamJob):
    """Upsert the value from the latest file for each country, indicator and year.

    The target table keeps the row with the highest `file_id`, so files may arrive in any order and
    the job is stateless. Malformed files are quarantined without stopping the stream.
    """

    arrival_schema = FILE_SCHEMA

    def __init__(self, spark: SparkSession, arrivals: str, target: str):
        super().__init__(spark, arrivals, target)
        schema = f"{FACT_INDICATOR_VALUE.schema}, file_id bigint"
        self.values = KeyedTable(
            spark, f"{target}/values", OBSERVATION_KEY, ["file_id"], schema
        )
        self.quarantine = StoredTable(spark, f"{target}/quarantine", QUARANTINE_SCHEMA)

    @scratch_scope()
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        parsed_df = parse_files(batch_df)
        self.quarantine.append(find_malformed_files(parsed_df), label)
        entries_df = scan_entries(parsed_df).filter(
            all_not_null([*OBSERVATION_KEY, "value"])
        )
        entries_df = entries_df.select(*OBSERVATION_KEY, "value", *SOURCE_ORDER_COLUMNS)
        latest_df = get_latest_records(
            entries_df, OBSERVATION_KEY, SOURCE_ORDER_COLUMNS
        )
        self.values.upsert(
            latest_df.select(*OBSERVATION_KEY, "value", "file_id"), label
        )

    def result(self) -> DataFrame:
        return self.values.read()
