"""Landing tables: raw source data stored as Parquet in a single directory.

Row tables hold records split into string fields, plus `row_id`, `drop_date` (the date of the daily
delivery, or drop) and the source's `written_at`. File tables hold one unparsed file per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmart.functions.dates import date_literal
from starmart.parallel import prefetch
from starmart.sources.store import StoredTable

Prepared = TypeVar("Prepared")

# Landing table names by domain.
ROW_TABLES = {
    "bank": "bank_contacts",
    "loans": "loan_sheets",
    "indicators": "country_records",
}
FILE_TABLES = {
    "bank": "bank_files",
    "loans": "loan_files",
    "indicators": "indicator_files",
}

INGESTION_COLUMNS = ("row_id", "drop_date", "written_at")
INGESTION_SCHEMA = "row_id bigint, drop_date date, written_at timestamp_ntz"
FILE_SCHEMA = "file_id bigint, file_name string, file_text string"


def get_landing_path(data_dir: str, table: str) -> str:
    """Return a landing table's path: a single file or a directory partitioned by `drop_date`."""
    return f"{data_dir}/{table}.parquet"


def read_landing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all rows of a landing table."""
    return spark.read.parquet(get_landing_path(data_dir, table))


def list_drop_dates(df: DataFrame) -> list[date]:
    """Return the distinct drop dates in ascending order."""
    return sorted(
        drop_date for (drop_date,) in df.select("drop_date").distinct().collect()
    )


def filter_by_drop_date(df: DataFrame, drop_date: date) -> DataFrame:
    """Return the rows for one drop date. The predicate is pushed down to the Parquet scan."""
    return df.filter(col("drop_date") == date_literal(drop_date))


def iter_pending_drops(
    df: DataFrame, target_table: StoredTable, prepare: Callable[[DataFrame], Prepared]
) -> Iterator[tuple[date, Prepared]]:
    """Yield the date and `prepare` result of each drop not yet in `target_table`, oldest first."""
    loaded_labels = {load.label for load in target_table.loads()}
    pending_dates = [
        day for day in list_drop_dates(df) if day.isoformat() not in loaded_labels
    ]

    def prepare_drop(drop_date: date) -> Prepared:
        return prepare(filter_by_drop_date(df, drop_date))

    for drop_date, future in prefetch(df.sparkSession, prepare_drop, pending_dates):
        yield drop_date, future.result()


def in_latest_drop(df: DataFrame) -> Column:
    """Return a predicate that matches rows from the latest drop."""
    latest_date = df.agg(F.max("drop_date")).first()[0]
    return col("drop_date") == date_literal(latest_date) if latest_date else lit(False)
