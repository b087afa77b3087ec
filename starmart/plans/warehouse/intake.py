"""Ingestion of deliveries into the landing tables, which feed the reports and incremental jobs.

The warehouse holds only the latest accepted daily batch. The landing tables retain every batch as
received, valid or not, to support history tracking, audits and models.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, octet_length, sha2, zeroifnull

from starmart.functions.dates import date_literal
from starmart.operators.columns import named
from starmart.operators.ordering import add_row_number
from starmart.parallel import map_concurrently
from starmart.plans.banking.cleaning import SOURCE_FIELDS
from starmart.plans.loans.sheet import to_landing
from starmart.plans.warehouse.delivery import Delivery
from starmart.session import scratch_scope
from starmart.sources.files import read_texts
from starmart.sources.landing import FILE_TABLES, ROW_TABLES, get_landing_path
from starmart.sources.paths import is_committed
from starmart.sources.store import StoredTable

# Each day has a reserved ID range, so later rows get higher IDs without looking up existing ones.
ROW_IDS_PER_DAY = 10**13


@scratch_scope()
def land_records(
    spark: SparkSession,
    delivery: Delivery,
    data_dir: str,
    time_column: str | None = None,
) -> None:
    """Append one day's records to the row tables as a new partition.

    Already committed partitions are skipped. `time_column` is the CSV header or JSON key holding
    the time the source wrote each record, as an ISO timestamp in UTC. It is stored as `written_at`,
    which is null if the timestamp is missing or cannot be parsed.
    """
    drop_date = delivery.drop_date

    def land_subject(subject: str) -> None:
        partition_path = (
            f"{get_landing_path(data_dir, ROW_TABLES[subject])}/drop_date={drop_date}"
        )
        if is_committed(spark, partition_path):
            return
        records = _with_written_at(
            delivery.read(spark, subject, time_column), time_column
        )
        records = _to_landing_schema(records, subject)
        with_row_ids = add_row_number(
            records, "row_id", start=drop_date.toordinal() * ROW_IDS_PER_DAY
        )
        with_row_ids.select("row_id", *records.columns).write.parquet(
            partition_path, "append"
        )

    map_concurrently(spark, land_subject, delivery.subjects)


@scratch_scope()
def land_files(
    spark: SparkSession,
    subject: str,
    path: str,
    data_dir: str,
    academic_year: str | None = None,
) -> None:
    """Append new or changed files at `path` to a subject's file table, unparsed.

    A corrected file is stored alongside its earlier version, with a higher `file_id`. Use this to
    ingest archives, where the layout varies by file. Loan sheets do not include their academic
    year, so they require `academic_year`.
    """
    if (subject == "loans") != (academic_year is not None):
        raise ValueError("Loan files, and only they, need an academic year")
    table_path = get_landing_path(data_dir, FILE_TABLES[subject])
    files = read_texts(spark, path)
    if is_committed(spark, table_path):
        existing = spark.read.parquet(table_path)
        max_file_id = existing.agg(F.max("file_id")).first()[0] or 0
        changed = _find_changed_files(
            _with_checksum(files), _with_checksum(existing), ["file_name"], "file_id"
        )
        files = changed.select(*files.columns).withColumn(
            "file_id", col("file_id") + max_file_id
        )
    if academic_year is not None:
        files = files.withColumn("academic_year", lit(academic_year))
    files.write.parquet(table_path, "append")


class FileArchive:
    """Full version history of the files at paths that sources reuse from day to day."""

    KEY = ("source", "path")
    SCHEMA = (
        "source string, path string, version_no int, landed_on date, byte_count bigint, "
        "checksum string, file_text string"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, f"{root}/file_versions", self.SCHEMA)

    def land(self, files: DataFrame, landing_date: date) -> None:
        """Archive new or changed `files`, given one `file_text` per `source` and `path`.

        Reverting to older content counts as a change. Landing the same files again adds no rows.
        """
        changed = _find_changed_files(
            _with_checksum(files), self.table.read(), self.KEY, "version_no"
        )
        versions = changed.select(
            *self.KEY,
            (zeroifnull("last_version") + 1).alias("version_no"),
            date_literal(landing_date).alias("landed_on"),
            octet_length("file_text").cast("bigint").alias("byte_count"),
            "checksum",
            "file_text",
        )
        self.table.append(versions, f"run-{self.table.next_load_number()}")

    def versions(self) -> DataFrame:
        """Return metadata for all archived versions, flagging each path's latest as `is_current`."""
        versions = self.table.read().drop("file_text")
        latest = versions.groupBy(*self.KEY).agg(
            F.max("version_no").alias("last_version")
        )
        is_current = col("version_no") == col("last_version")
        return versions.join(latest, list(self.KEY)).select(
            *versions.columns, is_current.alias("is_current")
        )


def _with_checksum(files: DataFrame) -> DataFrame:
    return files.withColumn("checksum", sha2("file_text", 256))


def _find_changed_files(
    files: DataFrame, existing: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return `files` that are new or differ from their key's latest version, with `last_version`."""
    latest = existing.groupBy(*keys).agg(
        F.max(version_column).alias("last_version"),
        max_by("checksum", version_column).alias("last_checksum"),
    )
    return files.join(latest, list(keys), "left").filter(
        "checksum IS DISTINCT FROM last_checksum"
    )


def _with_written_at(records: DataFrame, time_column: str | None) -> DataFrame:
    if time_column is None:
        return records.withColumn("written_at", lit(None).cast("timestamp_ntz"))
    records = records.withColumn(
        time_column, named(time_column).try_cast("timestamp_ntz")
    )
    return records.withColumnRenamed(time_column, "written_at")


def _to_landing_schema(records: DataFrame, subject: str) -> DataFrame:
    if subject == "bank":
        return records.select("written_at", *SOURCE_FIELDS)
    if subject == "loans":
        return to_landing(records)
    return records.select("written_at", *records.drop("written_at").columns)
