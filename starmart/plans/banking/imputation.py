"""Impute unknown education values using the mode of similar contacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, floor, struct

from starmart.functions.numbers import signed_log
from starmart.operators.joins import join_lookup, estimate_size_in_bytes
from starmart.plans.banking.cleaning import UNKNOWN_GROUP
from starmart.session import checkpoint
from starmart.sources.landing import in_latest_drop
from starmart.sources.store import store

# (grouping columns, minimum sample size), ordered from most to least specific.
PEER_GROUPS = (
    (("job", "age_band", "balance_band"), 300),
    (("job", "age_band"), 100),
    (("job",), 1),
)


def impute_education(cleaned_df: DataFrame, target: str) -> DataFrame:
    """Predict education where it is unknown and, to measure accuracy, for the whole latest batch.

    Trains on earlier batches only. Writes the `predictions` and `quality` tables under `target`.
    """
    is_latest = in_latest_drop(cleaned_df)
    is_known = col("education") != UNKNOWN_GROUP
    predicted_df = predict_education(
        cleaned_df.filter(is_known & ~is_latest),
        cleaned_df.filter(~is_known | is_latest),
    )
    stored_df = store(
        predicted_df.select("row_id", "education", "predicted_education"),
        f"{target}/predictions",
    )
    is_correct = col("education").eqNullSafe(col("predicted_education"))
    metrics_df = stored_df.filter(is_known).agg(
        count("*").alias("known_rows"), avg(is_correct.cast("int")).alias("accuracy")
    )
    store(metrics_df, f"{target}/quality")
    return stored_df


def predict_education(train_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
    """Add `predicted_education`, the mode of the most specific peer group with enough samples.

    The model is a set of frequency tables, so it trains in one pass and supports any cardinality.
    """
    finest_columns, _ = PEER_GROUPS[0]
    counts_df = checkpoint(
        _with_bands(train_df).groupBy(*finest_columns, "education").count()
    )
    # Each lookup table is a rollup of the counts, so one size estimate bounds them all.
    max_lookup_bytes = estimate_size_in_bytes(counts_df)
    predicted_df = _with_bands(contacts_df)
    candidate_columns = []
    for group_columns, min_samples in PEER_GROUPS:
        candidate_columns.append(f"guess_{len(candidate_columns)}")
        modes_df = _get_education_mode(counts_df, group_columns).filter(
            col("examples") >= min_samples
        )
        lookup_df = modes_df.select(
            *group_columns, col("education").alias(candidate_columns[-1])
        )
        predicted_df = join_lookup(
            predicted_df, lookup_df, group_columns, max_lookup_bytes
        )
    overall_mode = _get_education_mode(counts_df, []).select("education").scalar()
    return predicted_df.select(
        *contacts_df.columns,
        coalesce(*candidate_columns, overall_mode).alias("predicted_education"),
    )


def _with_bands(contacts_df: DataFrame) -> DataFrame:
    return contacts_df.withColumns(
        {
            "age_band": floor(col("age") / 10),
            "balance_band": floor(signed_log(col("balance")) / 2),
        }
    )


def _get_education_mode(
    counts_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return each group's education mode and sample size. Ties resolve to the smallest value."""
    totals_df = counts_df.groupBy(*group_columns, "education").agg(
        F.sum("count").alias("count")
    )
    mode = F.min(struct(-col("count"), "education"))["education"]
    return totals_df.groupBy(*group_columns).agg(
        mode.alias("education"), F.sum("count").alias("examples")
    )
