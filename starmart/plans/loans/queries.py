"""Student loan jobs that read from a directory of landing tables.

Jobs that persist output write under `target`, or by default a new path in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.tables import finalize_table
from starmart.plans.loans import archive, export, incremental, reports, star
from starmart.plans.loans.identity import resolve_school_identities
from starmart.plans.loans.sheet import from_landing
from starmart.plans.schema import DIM_SCHOOL, FACT_STUDENT_LOAN
from starmart.session import make_unique_path, resolve_output_path
from starmart.sources.landing import read_landing
from starmart.sources.store import store


def fact_student_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly loan fact table from all drops, before validation."""
    return finalize_table(
        star.to_fact_rows(_read_school_quarters(spark, data_dir)), FACT_STUDENT_LOAN
    )


def dim_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the school dimension from all drops, before validation."""
    return finalize_table(
        star.get_schools(_read_loan_sheets(spark, data_dir)), DIM_SCHOOL
    )


def dim_school_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest row per school across drops, keeping surrogate keys stable."""
    schools = incremental.CurrentSchools(
        spark, resolve_output_path(spark, target, "current_schools")
    )
    schools.catch_up(_read_loan_sheets(spark, data_dir))
    return schools.read()


def dim_school_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each school's name, type and address."""
    history = incremental.school_history(_read_loan_sheets(spark, data_dir))
    return store(history, resolve_output_path(spark, target, "school_history"))


def fact_student_loan_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert restated sheets into the fact table without a full reload or double counting."""
    loans = incremental.RestatedLoans(
        spark, resolve_output_path(spark, target, "restated_loans")
    )
    loans.catch_up(_read_loan_sheets(spark, data_dir))
    return loans.fact.read()


def loan_csv_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the numeric measures of all archived sheets to long format."""
    return archive.unpivot_cells(_files(spark, data_dir))


def loan_archive_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the quarterly fact table for earlier academic years from the archived sheets."""
    loan_archive = archive.LoanArchive(
        spark, resolve_output_path(spark, target, "loan_archive")
    )
    loan_archive.backfill(_files(spark, data_dir))
    return loan_archive.fact.read()


def loan_sheet_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export a cleaned wide sheet as CSV, one row per school id, and read it back."""
    path = make_unique_path(resolve_output_path(spark, target, "loan_sheet"))
    export.write_sheet(_read_school_quarters(spark, data_dir), path)
    return export.read_exported_sheet(spark, path)


def loan_cell_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for all cells, including amounts excluded during reshaping."""
    return reports.reconcile_cells(_read_loan_sheets(spark, data_dir))


def loan_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loan volume and payout ratio by state, school type and quarter, with subtotals."""
    return reports.build_state_rollup(_read_school_quarters(spark, data_dir))


def loan_top_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten schools by loan volume in each state."""
    return reports.get_top_schools(_read_school_quarters(spark, data_dir))


def loan_quarter_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's quarterly growth, running totals and undisbursed balance."""
    return reports.compute_quarterly_progress(_read_school_quarters(spark, data_dir))


def loan_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's volume and growth across the archived and current academic years."""
    archived_fact = archive.build_yearly_fact(_files(spark, data_dir))
    current_fact = star.to_fact_rows(
        star.get_latest_quarters(_read_loan_sheets(spark, data_dir))
    )
    return reports.compute_yearly_trend(current_fact.unionByName(archived_fact))


def school_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group school ids linked by mergers, name changes or typos."""
    return resolve_school_identities(_read_loan_sheets(spark, data_dir))


def loan_institution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan volume per institution, combining the ids of merged and renamed schools."""
    groups = school_identity_groups(spark, data_dir)
    return reports.compute_institution_totals(
        _read_school_quarters(spark, data_dir), groups
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "loan_files")


def _read_loan_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_landing(read_landing(spark, data_dir, "loan_sheets"))


def _read_school_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.aggregate_school_quarters(_read_loan_sheets(spark, data_dir))
