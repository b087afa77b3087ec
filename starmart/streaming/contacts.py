"""Streaming jobs for incoming bank contacts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, unix_date

from starmart.functions.dates import truncate_to_hour
from starmart.operators.conversion import conversion_columns, conversion_counts
from starmart.operators.copies import flag_possible_duplicates
from starmart.operators.reshape import union_all
from starmart.parallel import map_concurrently
from starmart.plans.banking.cleaning import (
    CONTACTS_SCHEMA,
    SOURCE_FIELDS,
    clean_contacts,
)
from starmart.plans.banking.quality import find_invalid_contacts, is_invalid
from starmart.plans.schema import CAMPAIGN_COLUMNS, SEGMENT_COLUMNS
from starmart.session import scratch_scope
from starmart.sources.store import StoredTable
from starmart.streaming.job import RunningTotals, StreamJob, format_batch_label

# A contact is late if it was written more than this long before the start of its drop date.
LATENESS_THRESHOLD = timedelta(hours=24)


class CampaignIngest(StreamJob):
    """Append valid contacts to the campaign fact table and quarantine invalid ones."""

    arrival_schema = CONTACTS_SCHEMA

    def __init__(self, spark: SparkSession, arrivals: str, target: str):
        super().__init__(spark, arrivals, target)
        valid_df, invalid_df = self._split(self.no_arrivals())
        self.fact = StoredTable(
            spark, f"{target}/fact_banking_campaign", valid_df.schema
        )
        self.quarantine = StoredTable(spark, f"{target}/quarantine", invalid_df.schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        outputs = dict(zip((self.fact, self.quarantine), self._split(batch_df)))
        label = format_batch_label(batch_id)
        map_concurrently(
            self.spark, lambda table: table.append(outputs[table], label), outputs
        )

    def result(self) -> DataFrame:
        return self.fact.read()

    @staticmethod
    def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid_df = clean_contacts(df.filter(~is_invalid()))
        return valid_df.select(
            "row_id", "drop_date", *CAMPAIGN_COLUMNS
        ), find_invalid_contacts(df)


class MarketingMetrics(RunningTotals):
    """Maintain conversion metrics by job and marital status."""

    arrival_schema = CONTACTS_SCHEMA
    key = SEGMENT_COLUMNS

    def transform(self, df: DataFrame) -> DataFrame:
        cleaned_df = clean_contacts(df).dropna(subset=list(self.key))
        return cleaned_df.groupBy(*self.key).agg(*conversion_counts())

    def result(self) -> DataFrame:
        return self.totals.read().select(*self.key, *conversion_columns())


class HourlyConversion(RunningTotals):
    """Maintain conversion metrics by event hour and channel, updating past hours for late data."""

    arrival_schema = CONTACTS_SCHEMA
    key = ("hour_start", "contact")

    def transform(self, df: DataFrame) -> DataFrame:
        written_at = col("written_at")
        is_late = written_at < col("drop_date").cast("timestamp_ntz") - lit(
            LATENESS_THRESHOLD
        )
        return (
            clean_contacts(df.filter(written_at.isNotNull()))
            .withColumn("hour_start", truncate_to_hour(written_at))
            .groupBy(*self.key)
            .agg(*conversion_counts(), count_if(is_late).alias("late_contacts"))
        )

    def result(self) -> DataFrame:
        return self.totals.read().select(
            *self.key, *conversion_columns(), "late_contacts"
        )


class ContactDedup(StreamJob):
    """Deduplicate contacts, regardless of how often or how late they are redelivered.

    The stored contacts are the job's only state. Each batch is checked against stored contacts in
    its `written_at` date range and those with a null date. Only rows whose hash marks them as
    possible duplicates are shuffled and compared.
    """

    arrival_schema = CONTACTS_SCHEMA
    identity = ("written_at", *SOURCE_FIELDS)

    def __init__(self, spark: SparkSession, arrivals: str, target: str):
        super().__init__(spark, arrivals, target)
        schema = self.transform(self.no_arrivals()).schema
        self.contacts = StoredTable(spark, f"{target}/distinct_contacts", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        day = unix_date(col("written_at").cast("date"))
        return df.select(*self.identity, day.alias("written_day"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        if not self.contacts.has(label):
            with scratch_scope():
                self.contacts.append(self._first_arrivals(batch_df), label)

    def result(self) -> DataFrame:
        return self.contacts.read().select(*self.identity)

    def _first_arrivals(self, batch_df: DataFrame) -> DataFrame:
        day, is_stored, maybe_duplicate = map(
            col, ("written_day", "is_stored", "may_repeat")
        )
        first_day, last_day = batch_df.agg(F.min(day), F.max(day)).first()
        stored_df = self.contacts.read().filter(
            day.between(first_day, last_day) | day.isNull()
        )
        combined_df = batch_df.withColumn("is_stored", lit(False)).unionByName(
            stored_df.withColumn("is_stored", lit(True))
        )
        flagged_df = flag_possible_duplicates(combined_df, self.identity, "may_repeat")
        unique_df = flagged_df.filter(~maybe_duplicate)
        candidate_groups = flagged_df.filter(maybe_duplicate).groupBy(*batch_df.columns)
        deduplicated_df = candidate_groups.agg(bool_or(is_stored).alias("is_stored"))
        # Write undated contacts to separate files so that later batches can skip the dated files.
        dfs = (
            unique_df.filter(day.isNotNull()),
            unique_df.filter(day.isNull()),
            deduplicated_df,
        )
        return union_all(df.filter(~is_stored).select(*batch_df.columns) for df in dfs)
