"""Country indicator jobs that read from a directory of landing tables.

Jobs that persist output write under `target`, or under a new path in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.tables import finalize_table
from starmart.plans.indicators import archive, current, export, reports, star
from starmart.plans.indicators.records import extract_observations, read_records
from starmart.plans.schema import DIM_COUNTRY, DIM_INDICATOR, FACT_INDICATOR_VALUE
from starmart.session import make_unique_path, resolve_output_path
from starmart.sources.landing import read_landing
from starmart.sources.store import store


def fact_indicator_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid yearly value across all batches, including duplicates."""
    return finalize_table(
        extract_observations(_read_country_records(spark, data_dir)),
        FACT_INDICATOR_VALUE,
    )


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from all batches, without validation."""
    return finalize_table(
        star.get_countries(_read_country_records(spark, data_dir)), DIM_COUNTRY
    )


def dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indicator dimension from all batches, without validation."""
    return finalize_table(
        star.indicators(_read_country_records(spark, data_dir)), DIM_INDICATOR
    )


def indicator_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all nested year entries as kept or dropped, with the reason for dropping them."""
    return star.audit_entries(_read_country_records(spark, data_dir))


def indicator_json_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the year entries of all archived JSON files and write a table of malformed files."""
    files = archive.parse_files(read_landing(spark, data_dir, "indicator_files"))
    malformed = archive.find_malformed_files(files).select(
        "file_id", "file_name", "reason"
    )
    store(malformed, resolve_output_path(spark, target, "malformed_indicator_files"))
    return archive.scan_entries(files).select(*archive.ENTRY_COLUMNS)


def indicator_value_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge duplicate, revised and late batches into one stored value per series and year."""
    values = current.CurrentValues(
        spark, resolve_output_path(spark, target, "indicator_values")
    )
    values.catch_up(_read_country_records(spark, data_dir))
    return values.read()


def indicator_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published values that were revised by a later batch."""
    return current.build_revision_log(_read_country_records(spark, data_dir))


def indicator_json_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the current values as nested JSON, then read them back and summarize each series."""
    records = _read_country_records(spark, data_dir)
    path = make_unique_path(resolve_output_path(spark, target, "indicator_records"))
    export.write_records(
        export.nest_values(current.compute_current_values(records), records), path
    )
    return export.summarize_series(read_records(spark, path, lines=True))


def indicator_country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the headline indicators by country and year, and add output per capita."""
    return reports.build_country_year_panel(_read_current_values(spark, data_dir))


def indicator_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by their latest value for each indicator."""
    return reports.rank_countries(_read_current_values(spark, data_dir))


def indicator_world_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global range, median and population-weighted mean per indicator and year."""
    return reports.build_world_summary(_read_current_values(spark, data_dir))


def indicator_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change and five-year moving average for each series."""
    return reports.compute_yearly_change(_read_current_values(spark, data_dir))


def indicator_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the missing years within each series."""
    return reports.fill_gaps(_read_current_values(spark, data_dir))


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness metrics for each indicator."""
    return reports.compute_coverage(_read_current_values(spark, data_dir))


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's correlation with the headline indicators."""
    return reports.compute_headline_correlation(_read_current_values(spark, data_dir))


def indicator_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers within each series, such as unit errors and spurious zeros."""
    return reports.find_outliers(_read_current_values(spark, data_dir))


def indicator_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and forecast the next year."""
    return reports.forecast_trend(_read_current_values(spark, data_dir))


def _read_country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "country_records")


def _read_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.compute_current_values(_read_country_records(spark, data_dir))
