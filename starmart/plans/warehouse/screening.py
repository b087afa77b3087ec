"""Validation of raw CSV deliveries before they are passed to the daily reload."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from starmart.parallel import map_concurrently
from starmart.plans.banking.cleaning import as_contacts, clean_contacts
from starmart.plans.loans.sheet import as_sheet, has_value_without_quarter
from starmart.plans.loans.star import aggregate_school_quarters
from starmart.sources.csv_files import HAS_EXTRA_FIELDS, scan_csv_permissive

logger = logging.getLogger(__name__)

SCREENING_SCHEMA = (
    "status string, record_count bigint, surplus_records bigint, fact_rows bigint, "
    "amount_total decimal(28,2)"
)


@dataclass(frozen=True)
class ScreeningResult:
    """A delivery's validation status, plus its fact row count and total amount if it is `readable`.

    The failure statuses are `surplus_cells` (extra fields), `no_quarter` (a loan value whose header
    has no quarter) and `bad_layout` (missing or empty files, or missing or inconsistent headers).
    """

    status: str
    record_count: int | None = None
    surplus_records: int | None = None
    fact_rows: int | None = None
    amount_total: Decimal | None = None


def screen_deliveries(
    spark: SparkSession, deliveries: Iterable[tuple[str, str]]
) -> list[ScreeningResult]:
    """Validate each (subject, path) pair, where the subject is "bank" or "loans".

    An invalid delivery does not block the others.
    """
    return map_concurrently(
        spark, lambda delivery: _screen_delivery(spark, *delivery), deliveries
    )


def _screen_delivery(spark: SparkSession, subject: str, path: str) -> ScreeningResult:
    rename_columns = {"bank": as_contacts, "loans": as_sheet}[subject]
    try:
        flagged_records = rename_columns(scan_csv_permissive(spark, path))
    except (OSError, ValueError) as error:
        logger.warning("Cannot read %s: %s", path, error)
        return ScreeningResult("bad_layout")

    records = flagged_records.drop(HAS_EXTRA_FIELDS)
    missing_quarter = (
        has_value_without_quarter(records.columns) if subject == "loans" else lit(False)
    )
    counts = flagged_records.agg(
        count("*"), count_if(HAS_EXTRA_FIELDS), count_if(missing_quarter)
    )
    record_count, surplus_count, missing_quarter_count = counts.first()
    if surplus_count or missing_quarter_count:
        return ScreeningResult(
            "surplus_cells" if surplus_count else "no_quarter",
            record_count,
            surplus_count,
        )
    fact_totals = (
        _extract_amounts(records, subject).agg(count("*"), F.sum("amount")).first()
    )
    return ScreeningResult("readable", record_count, surplus_count, *fact_totals)


def _extract_amounts(records: DataFrame, subject: str) -> DataFrame:
    """Return the balance or loan amount for each row of the subject's fact table."""
    if subject == "bank":
        return clean_contacts(records).select(col("balance").alias("amount"))
    quarters = aggregate_school_quarters(records, shuffle_once=True)
    return quarters.select(col("loan_amount_usd").alias("amount"))
