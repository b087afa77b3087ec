"""Banking jobs that read from a directory of landing tables.

Jobs that persist output write under `target`, which defaults to a new path in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.conversion import get_top_segments
from starmart.operators.tables import finalize_table
from starmart.plans.banking import archive, quality, reports, star
from starmart.plans.banking.cleaning import (
    CLEAN_COLUMNS,
    clean_contacts,
    stage_contacts,
)
from starmart.plans.banking.clusters import cluster_contacts
from starmart.plans.banking.features import build_client_features
from starmart.plans.banking.imputation import impute_education
from starmart.plans.banking.information import rank_by_mutual_information
from starmart.plans.banking.propensity import score_latest_drop
from starmart.plans.schema import (
    CAMPAIGN_COLUMNS,
    DIM_BANKING_CLIENT,
    FACT_BANKING_CAMPAIGN,
    SEGMENT_COLUMNS,
)
from starmart.session import resolve_output_path
from starmart.sources.landing import read_landing
from starmart.sources.store import store


def banking_clean(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean all raw contacts and stage them for downstream processing."""
    cleaned_df = _read_cleaned_contacts(spark, data_dir).select(
        "row_id", *CLEAN_COLUMNS
    )
    return stage_contacts(
        cleaned_df, resolve_output_path(spark, target, "clean_contacts")
    )


def report_marketing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contacts, subscriptions and conversion rate by job and marital status."""
    return star.build_marketing_report(_read_cleaned_contacts(spark, data_dir))


def best_converting_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job and marital status segment with the highest conversion rate."""
    return get_top_segments(report_marketing_metrics(spark, data_dir), SEGMENT_COLUMNS)


def dim_banking_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension from all batches, before validation."""
    return finalize_table(
        star.get_client_profiles(_read_cleaned_contacts(spark, data_dir)),
        DIM_BANKING_CLIENT,
    )


def fact_banking_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign fact table from all batches, before validation."""
    return finalize_table(
        _read_cleaned_contacts(spark, data_dir).select(*CAMPAIGN_COLUMNS),
        FACT_BANKING_CAMPAIGN,
    )


def campaign_client_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's client key and the other fact columns the daily load leaves null."""
    linked_df = star.link_clients(
        _read_cleaned_contacts(spark, data_dir), dim_banking_client(spark, data_dir)
    )
    return linked_df.select(
        "row_id", "client_skey", "contact_date", *star.RESERVED_SOURCES
    )


def campaign_star_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally load new batches into the client dimension and campaign fact table."""
    star_schema = star.IncrementalStarSchema(
        spark, resolve_output_path(spark, target, "banking_star")
    )
    star_schema.catch_up(_read_raw_contacts(spark, data_dir))
    return star_schema.contacts.read().select(
        "row_id",
        "drop_date",
        "campaign_skey",
        "client_skey",
        "contact_date",
        "subscribed",
    )


def client_feature_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row of balance, loan, contact and response features per client profile."""
    features_df = build_client_features(_read_raw_contacts(spark, data_dir))
    return store(features_df, resolve_output_path(spark, target, "client_features"))


def bank_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all archived bank files into a common schema, using each file's own header."""
    return archive.scan_contacts(_files(spark, data_dir))


def bank_header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header in the archived bank files and how the load handles it."""
    return archive.build_header_inventory(_files(spark, data_dir))


def campaign_archive_conform(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write archived contacts in the campaign fact schema, using defaults for omitted fields."""
    fact_df = archive.conform_to_fact(_files(spark, data_dir))
    stored_df = store(fact_df, resolve_output_path(spark, target, "campaign_archive"))
    return stored_df.select("file_id", *CAMPAIGN_COLUMNS)


def bank_rejected_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine contacts that would fail load validation and list their field errors."""
    invalid_df = quality.find_invalid_contacts(_read_raw_contacts(spark, data_dir))
    return quality.list_field_errors(
        store(invalid_df, resolve_output_path(spark, target, "rejected_contacts"))
    )


def bank_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the cleaning rules silently replace in each batch."""
    return quality.audit_cleaning(_read_raw_contacts(spark, data_dir))


def bank_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count, length range and mode of every raw field."""
    return quality.profile_columns(_read_raw_contacts(spark, data_dir))


def bank_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants that split a category in reports, with the most frequent spelling."""
    return quality.find_spelling_variants(_read_raw_contacts(spark, data_dir))


def bank_drop_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between each batch and the previous one."""
    return quality.compute_category_drift(_read_raw_contacts(spark, data_dir))


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion for every combination of job, marital status, education and channel."""
    return reports.cube(_read_cleaned_contacts(spark, data_dir))


def conversion_by_month_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report seasonality: volume, conversion and median call duration by month and channel."""
    return reports.conversion_by_month_and_channel(
        _read_cleaned_contacts(spark, data_dir)
    )


def conversion_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion by job and attempt count to show diminishing returns from further calls."""
    return reports.by_attempt(_read_cleaned_contacts(spark, data_dir))


def conversion_by_previous_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion and lift by the previous campaign's outcome and recency."""
    return reports.by_previous_outcome(_read_cleaned_contacts(spark, data_dir))


def conversion_by_balance_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion by exact account balance decile."""
    return reports.by_balance_decile(_read_cleaned_contacts(spark, data_dir))


def conversion_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contact fields by their mutual information with the subscription outcome."""
    return rank_by_mutual_information(_read_cleaned_contacts(spark, data_dir))


def segment_confidence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by the Wilson lower bound of their conversion rate."""
    return reports.rank_by_wilson_bound(_read_cleaned_contacts(spark, data_dir))


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of balance and call duration per segment."""
    return reports.estimate_segment_quantiles(_read_cleaned_contacts(spark, data_dir))


def frequent_client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles with a high share of contacts, a sign of over-calling or default form values."""
    return reports.find_frequent_profiles(_read_cleaned_contacts(spark, data_dir))


def subscription_propensity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a propensity model on earlier batches and score the latest batch for targeting."""
    return score_latest_drop(
        _read_raw_contacts(spark, data_dir),
        resolve_output_path(spark, target, "propensity"),
    )


def education_imputation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Impute education for contacts where it is unknown."""
    return impute_education(
        _read_cleaned_contacts(spark, data_dir),
        resolve_output_path(spark, target, "education"),
    )


def contact_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster contacts into six behavioural segments."""
    return cluster_contacts(
        _read_cleaned_contacts(spark, data_dir),
        resolve_output_path(spark, target, "segments"),
    )


def _read_raw_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "bank_contacts")


def _read_cleaned_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_contacts(_read_raw_contacts(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "bank_files")
