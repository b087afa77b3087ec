"""Conversion rates over a nullable boolean flag, where null means unanswered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_last, sqrt, when

from starmart.functions.numbers import safe_divide

COUNT_COLUMNS = ("total_contacts", "total_subscribed", "answered")
RATE_DECIMALS = 10


def conversion_counts(flag: str = "subscribed") -> list[Column]:
    """Build counts of all rows, true flags and non-null flags. Unlike rates, these are additive."""
    counts = (F.count("*"), count_if(flag), F.count(flag))
    return [count.alias(name) for count, name in zip(counts, COUNT_COLUMNS)]


def rollup_conversion_counts() -> list[Column]:
    """Build aggregates that roll `conversion_counts` up to a coarser grain."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def conversion_columns() -> list[Column]:
    """Build the report columns. Unanswered rows count as contacts but do not affect the rate."""
    rate = F.round(safe_divide("total_subscribed", "answered"), RATE_DECIMALS)
    return [
        col("total_contacts"),
        col("total_subscribed"),
        rate.alias("conversion_rate"),
    ]


def conversion_metrics(
    df: DataFrame, keys: Sequence[str], flag: str = "subscribed"
) -> DataFrame:
    """Compute contacts, subscriptions and conversion rate per group, excluding null keys."""
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(*conversion_counts(flag))
    return counts.select(*keys, *conversion_columns())


def get_top_segments(
    report: DataFrame, keys: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the top `limit` groups by conversion rate, breaking ties by ascending keys."""
    return report.orderBy(desc_nulls_last("conversion_rate"), *keys).limit(limit)


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds.

    The lower bound is exactly 0 if no trial succeeded, and the upper is exactly 1 if all did.
    """
    centre = successes + z * z / 2
    margin = z * sqrt(safe_divide(successes, trials) * (trials - successes) + z * z / 4)
    low = when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    high = when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return low, high
