"""Feature table with one row per client profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from starmart.functions.numbers import safe_divide
from starmart.functions.text import parse_boolean
from starmart.operators.conversion import conversion_columns, conversion_counts
from starmart.operators.ordering import add_row_number
from starmart.plans.banking.cleaning import UNKNOWN_GROUP, clean_contacts
from starmart.plans.schema import PROFILE_COLUMNS

# Number of pseudo-observations at the overall conversion rate added to each profile.
SMOOTHING_WEIGHT = 20


def clean_with_loan_flags(raw_df: DataFrame) -> DataFrame:
    """Clean contacts, keeping the two loan fields that the warehouse drops as boolean flags."""
    flags = {
        "has_home_loan": parse_boolean(col("housing")),
        "has_personal_loan": parse_boolean(col("loan")),
    }
    return clean_contacts(raw_df, flags)


def build_client_features(raw_df: DataFrame) -> DataFrame:
    """Aggregate balance, loan, contact history and response features per client profile.

    Surrogate keys match the client dimension. `smoothed_rate` shrinks the rate of profiles with few
    known outcomes toward the overall rate. Both it and `conversion_rate` derive from the label, so
    avoid target leakage by building the table from batches older than the evaluation data.
    """
    feature_exprs = {
        "mean_balance": safe_divide(F.sum("balance"), count("balance")),
        "min_balance": F.min("balance"),
        "max_balance": F.max("balance"),
        "overdrawn_share": _fraction_true(col("balance") < 0),
        "home_loan_share": _fraction_true(col("has_home_loan")),
        "personal_loan_share": _fraction_true(col("has_personal_loan")),
        "mean_duration": avg("duration"),
        "mean_attempts": avg("campaign"),
        "unknown_channel_share": _fraction_true(col("contact") == UNKNOWN_GROUP),
        "contacted_before_share": _fraction_true(col("previous") > 0),
        "previous_success_share": _fraction_true(col("poutcome") == "success"),
        "mean_days_since_campaign": avg(when(col("pdays") >= 0, col("pdays"))),
        "first_drop": F.min("drop_date"),
        "last_drop": F.max("drop_date"),
    }
    profiles_df = (
        clean_with_loan_flags(raw_df)
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            *conversion_counts(),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
    )
    keyed_df = add_row_number(profiles_df, "client_skey", PROFILE_COLUMNS)
    overall_rate = keyed_df.agg(
        safe_divide(F.sum("total_subscribed"), F.sum("answered"))
    ).scalar()
    smoothed_rate = safe_divide(
        col("total_subscribed") + SMOOTHING_WEIGHT * overall_rate,
        col("answered") + SMOOTHING_WEIGHT,
    )
    return keyed_df.select(
        "client_skey",
        *PROFILE_COLUMNS,
        *conversion_columns(),
        smoothed_rate.alias("smoothed_rate"),
        *feature_exprs,
    )


def _fraction_true(condition: Column) -> Column:
    """Return the fraction of rows where `condition` is true, ignoring nulls."""
    return avg(condition.cast("int"))
