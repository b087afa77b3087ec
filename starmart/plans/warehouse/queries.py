"""Jobs spanning all three subject areas, run over all batches in a directory of landing tables.

Jobs that persist output write under `target`, or under a new path in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.reshape import union_all
from starmart.plans.banking.cleaning import SOURCE_FIELDS
from starmart.plans.banking.star import build_banking
from starmart.plans.indicators.star import build_indicators
from starmart.plans.loans.sheet import from_landing
from starmart.plans.loans.star import build_loans
from starmart.plans.schema import SCHOOL_COLUMNS
from starmart.plans.warehouse import dimensions, validation
from starmart.plans.warehouse.column_types import infer_column_types
from starmart.plans.warehouse.condensed import build_condensed_tables
from starmart.plans.warehouse.extract import build_file_manifest
from starmart.plans.warehouse.key_counts import estimate_key_counts
from starmart.session import checkpoint, resolve_output_path
from starmart.sources.csv_files import missing_to_null
from starmart.sources.landing import FILE_TABLES, ROW_TABLES, read_landing
from starmart.sources.store import store


def source_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a manifest that counts each delivered file's records and flags the unusable files."""
    files = (read_landing(spark, data_dir, table) for table in FILE_TABLES.values())
    return store(
        build_file_manifest(*files), resolve_output_path(spark, target, "file_manifest")
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the types inferred per file for each CSV column and the leading zeros they would lose."""
    bank_files, loan_files = (
        read_landing(spark, data_dir, FILE_TABLES[name]) for name in ("bank", "loans")
    )
    return infer_column_types(bank_files, loan_files)


def dimension_conflict_resolution(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Select a golden record for each school, country and indicator with conflicting attributes."""
    sources = dimensions.get_dimension_sources(*_read_sources(spark, data_dir))
    return dimensions.resolve_conflicts(
        spark, sources, resolve_output_path(spark, target, "resolved")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in required columns that would make a load fail."""
    return validation.not_null_report(
        build_condensed_tables(*_read_sources(spark, data_dir))
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that exceed their column's maximum length."""
    return validation.length_report(
        build_condensed_tables(*_read_sources(spark, data_dir))
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fact rows that are orphaned once invalid rows are excluded."""
    loans = build_loans(
        from_landing(read_landing(spark, data_dir, "loan_sheets")), checkpoint
    )
    indicators = build_indicators(read_landing(spark, data_dir, "country_records"))
    return validation.orphan_report(spark, {**loans.tables, **indicators.tables})


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct profiles, schools and indicator keys per batch and overall."""
    return estimate_key_counts(*_read_sources(spark, data_dir))


def _read_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    contacts, loan_rows, records = (
        read_landing(spark, data_dir, name) for name in ROW_TABLES.values()
    )
    return contacts, from_landing(loan_rows), records
