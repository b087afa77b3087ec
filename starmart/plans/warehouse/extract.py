"""Manifest of delivered files, with each file's record count and whether it can be loaded."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_size, col, isnull, lit, when

from starmart.operators.reshape import union_all
from starmart.plans.banking.archive import clean_header
from starmart.plans.banking.cleaning import HEADER_OF
from starmart.plans.loans.sheet import SCHOOL_HEADERS
from starmart.sources.csv_files import parse_header, extract_records
from starmart.sources.json_files import json_array_size


def build_file_manifest(
    bank_files: DataFrame, loan_files: DataFrame, indicator_files: DataFrame
) -> DataFrame:
    """Return one manifest row per file in the three file tables.

    Files are validated independently, so one file's result cannot mask another's. The status is the
    first match among `malformed`, `missing_columns`, `empty` and `ok`.
    """
    file_text = col("file_text")
    return union_all(
        [
            _build_csv_manifest(
                bank_files, "bank", clean_header(file_text), HEADER_OF.values()
            ),
            _build_csv_manifest(
                loan_files, "loan", parse_header(file_text), SCHOOL_HEADERS
            ),
            _build_manifest(
                indicator_files, "indicator", json_array_size(file_text), lit(False)
            ),
        ]
    )


def _build_csv_manifest(
    files: DataFrame, source: str, header: Column, required_columns: Iterable[str]
) -> DataFrame:
    record_count = when(
        col("header").isNotNull(), array_size(extract_records(col("file_text")))
    )
    missing = array_except(lit(list(required_columns)), "header")
    return _build_manifest(
        files.withColumn("header", header),
        source,
        record_count,
        array_size(missing) > 0,
    )


def _build_manifest(
    files: DataFrame, source: str, record_count: Column, has_missing_columns: Column
) -> DataFrame:
    status = (
        when(isnull("record_count"), "malformed")
        .when(has_missing_columns, "missing_columns")
        .when(col("record_count") == 0, "empty")
        .otherwise("ok")
    )
    return files.withColumn("record_count", record_count.cast("bigint")).select(
        lit(source).alias("source"),
        "file_id",
        "file_name",
        status.alias("status"),
        "record_count",
    )
