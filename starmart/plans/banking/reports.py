"""Conversion reports over cleaned contacts.

Each report pre-aggregates to additive counts, so only counts are shuffled regardless of segment
size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    month,
    percentile_approx,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.dates import date_literal
from starmart.functions.numbers import safe_divide
from starmart.operators.conversion import (
    conversion_columns,
    conversion_counts,
    rollup_conversion_counts,
    wilson_interval,
)
from starmart.operators.ordering import (
    add_running_totals,
    add_exclusive_prefix_sum,
    add_row_number,
)
from starmart.plans.banking.cleaning import FALLBACK_DATE
from starmart.plans.schema import PROFILE_COLUMNS, SEGMENT_COLUMNS
from starmart.session import checkpoint

CUBE_DIMENSIONS = ("job", "marital", "education", "contact")
PERCENTILES = (25, 50, 75, 90, 99)


def cube(cleaned_df: DataFrame) -> DataFrame:
    """Compute conversion for every grouping set of job, marital status, education and channel.

    `rolled_up` is a bitmask of the rolled-up dimensions, with job as the highest bit. The cube's
    16x row expansion applies only to the pre-aggregated counts, not to individual contacts.
    """
    counts_df = (
        _filter_reportable_contacts(cleaned_df)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*conversion_counts())
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube_df = counts_df.cube(*CUBE_DIMENSIONS).agg(
        grouping_id, *rollup_conversion_counts()
    )
    return cube_df.select("rolled_up", *CUBE_DIMENSIONS, *conversion_columns())


def contact_month() -> Column:
    """Return the month of a cleaned contact, or 0 if its source date was invalid."""
    is_fallback_date = col("contact_date") == date_literal(FALLBACK_DATE)
    return when(is_fallback_date, 0).otherwise(month("contact_date"))


def conversion_by_month_and_channel(cleaned_df: DataFrame) -> DataFrame:
    """Compute volume, conversion and exact median call duration. Month 0 holds invalid dates."""
    group_columns = ["month_n", "contact"]
    histogram_df = checkpoint(
        cleaned_df.withColumn("month_n", contact_month())
        .groupBy(*group_columns, "duration")
        .agg(*conversion_counts(), count("duration").alias("timed"))
    )
    midpoint_offset = 2 * col("timed_so_far") - col("timed_overall")
    duration = col("duration").cast("double")
    lower, upper = (
        F.min(when(condition, duration))
        for condition in (midpoint_offset >= 0, midpoint_offset > 0)
    )
    channel_stats_df = (
        add_running_totals(histogram_df, group_columns, "duration", ["timed"])
        .groupBy(*group_columns)
        .agg(
            *rollup_conversion_counts(), ((lower + upper) / 2).alias("median_duration")
        )
    )
    # Small enough to broadcast: at most 13 rows.
    monthly_totals_df = histogram_df.groupBy("month_n").agg(
        F.sum("total_contacts").alias("month_contacts")
    )
    return channel_stats_df.join(broadcast(monthly_totals_df), "month_n").select(
        *group_columns,
        *conversion_columns(),
        safe_divide("total_contacts", "month_contacts").alias("share_of_month"),
        "median_duration",
    )


def by_attempt(cleaned_df: DataFrame) -> DataFrame:
    """Compute conversion by job and attempt count, and the cumulative shares kept by each cap."""
    histogram_df = checkpoint(
        cleaned_df.filter(col("campaign") >= 1)
        .groupBy("job", "campaign")
        .agg(*conversion_counts(), zeroifnull(F.sum("duration")).alias("talk_seconds"))
    )
    count_columns = ["total_contacts", "total_subscribed"]
    return add_running_totals(histogram_df, ["job"], "campaign", count_columns).select(
        "job",
        "campaign",
        *conversion_columns(),
        "talk_seconds",
        safe_divide("total_contacts_so_far", "total_contacts_overall").alias(
            "contacts_kept"
        ),
        safe_divide("total_subscribed_so_far", "total_subscribed_overall").alias(
            "subscriptions_kept"
        ),
    )


def by_previous_outcome(cleaned_df: DataFrame) -> DataFrame:
    """Compute conversion and lift over the overall rate by previous campaign outcome and recency."""
    days = col("pdays")
    recency = (
        when(days.isNull(), "unknown")
        .when(days < 0, "never")
        .when(days < 90, "0-89")
        .when(days < 180, "90-179")
        .when(days < 365, "180-364")
        .otherwise("365+")
    )
    rate = safe_divide("total_subscribed", "answered")
    counts_df = cleaned_df.groupBy("poutcome", recency.alias("recency")).agg(
        *conversion_counts()
    )
    counts_df = checkpoint(counts_df)
    overall_rate = counts_df.agg(*rollup_conversion_counts()).select(rate).scalar()
    return counts_df.select(
        "poutcome",
        "recency",
        *conversion_columns(),
        safe_divide(rate, overall_rate).alias("lift"),
    )


def by_balance_decile(cleaned_df: DataFrame) -> DataFrame:
    """Compute conversion by exact account balance decile. Equal balances share a decile."""
    histogram_df = (
        cleaned_df.dropna(subset="balance").groupBy("balance").agg(*conversion_counts())
    )
    cumulative_df, total_contacts = add_exclusive_prefix_sum(
        histogram_df, "balance", "total_contacts", "poorer"
    )
    decile_index = call_function("div", 10 * col("poorer"), lit(max(total_contacts, 1)))
    return (
        cumulative_df.groupBy((decile_index + 1).cast("int").alias("decile"))
        .agg(
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
            *rollup_conversion_counts(),
        )
        .select("decile", "min_balance", "max_balance", *conversion_columns())
    )


def rank_by_wilson_bound(cleaned_df: DataFrame, z: float = 1.96) -> DataFrame:
    """Rank segments by the Wilson lower bound of their conversion rate to penalise small samples."""
    lower_bound, upper_bound = wilson_interval(
        col("total_subscribed"), col("answered"), z
    )
    segments_df = (
        _filter_reportable_contacts(cleaned_df)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(*conversion_counts())
        .filter(col("answered") > 0)
        .select(*SEGMENT_COLUMNS, "answered", "total_subscribed")
        .withColumns({"rate_low": lower_bound, "rate_high": upper_bound})
    )
    return add_row_number(
        segments_df, "segment_rank", [desc("rate_low"), *SEGMENT_COLUMNS]
    )


def estimate_segment_quantiles(
    cleaned_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate balance and duration percentiles per segment (relative rank error <= 1/`accuracy`)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "estimates"
            ),
        )
        for name in ("balance", "duration")
    ]
    segments_df = (
        _filter_reportable_contacts(cleaned_df)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(array(*sketches).alias("sketches"))
    )
    measures_df = segments_df.select(*SEGMENT_COLUMNS, inline("sketches"))
    estimates_df = measures_df.select(
        "*", posexplode("estimates").alias("position", "estimate")
    )
    percentile = get(lit(list(percentiles)), "position").alias("percent")
    return estimates_df.select(
        *SEGMENT_COLUMNS, "measure", percentile, "value_count", "estimate"
    )


def find_frequent_profiles(
    cleaned_df: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Return profiles that account for at least 1/`support_denominator` of all contacts.

    Profile cardinality plateaus as the data grows, so exact partial aggregation costs no more than
    a sketch would.
    """
    total_contacts = cleaned_df.agg(count("*")).scalar()
    counts_df = cleaned_df.groupBy(*PROFILE_COLUMNS).agg(
        count("*").alias("approx_contacts")
    )
    return counts_df.filter(
        col("approx_contacts") * support_denominator >= total_contacts
    )


def _filter_reportable_contacts(cleaned_df: DataFrame) -> DataFrame:
    """Keep contacts with a non-null marital status, which marketing report segments require."""
    return cleaned_df.filter(col("marital").isNotNull())
