"""Data quality checks for raw contacts: validation, cleaning audit, profiling and drift."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collate,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.dates import date_literal
from starmart.functions.text import exceeds_length, is_unknown, strip_whitespace
from starmart.operators.copies import flag_possible_duplicates
from starmart.operators.reshape import value_counts
from starmart.plans.banking.cleaning import (
    CATEGORY_COLUMNS,
    FALLBACK_DATE,
    SOURCE_FIELDS,
    cleaning_rules,
    is_unparseable,
    get_source_field,
)
from starmart.plans.schema import DIM_BANKING_CLIENT, FACT_BANKING_CAMPAIGN
from starmart.session import checkpoint, create_literal_df

CATEGORY_FIELDS = ("job", "marital", "education", "contact", "poutcome", "y")


@cache
def _error_reasons() -> Mapping[str, Column]:
    """Map raw fields to an error reason expression (null if valid), derived from the table specs."""
    reasons = {}
    for field in (
        *DIM_BANKING_CLIENT.loaded_fields,
        *FACT_BANKING_CAMPAIGN.loaded_fields,
    ):
        source_field = get_source_field(field.name)
        if source_field not in SOURCE_FIELDS:
            continue
        if field.max_length:
            reason = when(
                exceeds_length(col(source_field), field.max_length), "too_long"
            )
        else:
            reason = when(is_unparseable(field.name), "unreadable")
        if field.required and source_field not in CATEGORY_COLUMNS:
            reason = reason.when(isnull(source_field), "missing")
        reasons[source_field] = reason
    return reasons


def is_invalid() -> Column:
    """Return whether a raw contact has any field that is missing, unparseable or too long."""
    return coalesce(*_error_reasons().values()).isNotNull()


def find_invalid_contacts(raw_df: DataFrame) -> DataFrame:
    """Return the full raw rows that would fail load validation, with their errors in `faults`."""
    error_structs = [
        struct(
            lit(field).alias("field_name"),
            reason.alias("reason"),
            col(field).alias("raw_value"),
        )
        for field, reason in _error_reasons().items()
    ]
    errors = F.filter(array(*error_structs), lambda error: error["reason"].isNotNull())
    return raw_df.filter(is_invalid()).withColumn("faults", errors)


def list_field_errors(invalid_df: DataFrame) -> DataFrame:
    """Explode `find_invalid_contacts` output to one row per error, for reporting to the source."""
    errors_df = invalid_df.select("row_id", "drop_date", inline("faults"))
    return errors_df.select("row_id", "field_name", "drop_date", "reason", "raw_value")


def audit_cleaning(raw_df: DataFrame) -> DataFrame:
    """Count the rows changed by each cleaning rule and the duplicates of earlier rows, per batch."""
    rules = cleaning_rules()
    rule_counts_df = raw_df.groupBy("drop_date").agg(
        count("*").alias("total_rows"),
        *(
            count_if(is_unknown(col(name))).alias(f"{name}_filled")
            for name in CATEGORY_COLUMNS
        ),
        count_if(rules["contact_date"] == date_literal(FALLBACK_DATE)).alias(
            "fallback_dates"
        ),
        count_if(rules["subscribed"].isNull()).alias("null_outcomes"),
        count_if(isnull("marital")).alias("unreported"),
    )
    # Count first occurrences instead of ranking duplicates, so partial aggregation combines them
    # before the shuffle. Rows known to be unique are also combined, into one count per batch.
    dedup_columns = ("written_at", *SOURCE_FIELDS)
    may_be_duplicate = col("may_repeat")
    dedup_key = when(may_be_duplicate, struct(*dedup_columns))
    first_occurrences_df = (
        flag_possible_duplicates(raw_df, dedup_columns, "may_repeat")
        .groupBy(may_be_duplicate, dedup_key, when(~may_be_duplicate, col("drop_date")))
        .agg(
            min_by("drop_date", "row_id").alias("drop_date"),
            count("row_id").alias("rows"),
        )
        .groupBy("drop_date")
        .agg(
            F.sum(when(may_be_duplicate, 1).otherwise(col("rows"))).alias(
                "first_arrivals"
            )
        )
    )
    return (
        rule_counts_df.join(first_occurrences_df, "drop_date", "left")
        .withColumn("repeated_rows", col("total_rows") - zeroifnull("first_arrivals"))
        .drop("first_arrivals")
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile each source field: null, unknown and distinct counts, length range and mode."""
    value = col("value")
    row_count = col("row_count")

    def count_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, row_count)))

    # Add a placeholder row per field so every field is reported even when the input is empty.
    counts_df = value_counts(raw_df, SOURCE_FIELDS)
    placeholder_rows = ({"field_name": name} for name in SOURCE_FIELDS)
    counts_df = counts_df.unionByName(
        create_literal_df(raw_df.sparkSession, placeholder_rows, counts_df.schema)
    )
    mode_struct = F.min(when(value.isNotNull(), struct(-row_count, value)))
    return counts_df.groupBy("field_name").agg(
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "unknown").alias("unknown_count"),
        count(value).alias("distinct_count"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        mode_struct["value"].alias("top_value"),
        zeroifnull(F.max(when(value.isNotNull(), row_count))).alias("top_count"),
    )


def find_spelling_variants(raw_df: DataFrame) -> DataFrame:
    """Find category values that differ from a more frequent one only in case, accents or padding.

    Reports compare strings exactly, so each variant splits a segment. Matching uses Unicode
    collation, which also treats composed and decomposed characters as equal.
    """
    collated_value = collate(strip_whitespace(col("value")), "UNICODE_CI_AI")
    spellings_df = checkpoint(
        value_counts(raw_df, CATEGORY_FIELDS).dropna(subset="value")
    )
    spellings_df = spellings_df.withColumn("word", collated_value)
    mode = F.min(struct(-col("row_count"), "value"))["value"]
    canonical_df = spellings_df.groupBy("field_name", "word").agg(
        mode.alias("usual_value"), F.max("row_count").alias("usual_rows")
    )
    return (
        spellings_df.join(canonical_df, ["field_name", "word"])
        .filter(col("value") != col("usual_value"))
        .select("field_name", "value", "row_count", "usual_value", "usual_rows")
    )


def compute_category_drift(raw_df: DataFrame) -> DataFrame:
    """Compute the total variation distance between consecutive batches per categorical field."""
    current_share = col("share")
    previous_share = col("previous_share")
    share = col("row_count") / col("drop_rows")
    is_current = col("counted_drop") == col("drop_date")
    counts_df = checkpoint(value_counts(raw_df, CATEGORY_FIELDS, by=["drop_date"]))
    return (
        counts_df.withColumnRenamed("drop_date", "counted_drop")
        .join(broadcast(_pair_consecutive_batches(counts_df)), "counted_drop")
        .groupBy("drop_date", "field_name", "previous_drop", "value")
        .agg(
            F.sum(when(is_current, share)).alias("share"),
            F.sum(when(~is_current, share)).alias("previous_share"),
        )
        .groupBy("drop_date", "field_name", "previous_drop")
        .agg(
            (
                F.sum(F.abs(zeroifnull(current_share) - zeroifnull(previous_share))) / 2
            ).alias("distance"),
            count_if(previous_share.isNull()).alias("new_values"),
            count_if(current_share.isNull()).alias("lost_values"),
        )
    )


def _pair_consecutive_batches(counts_df: DataFrame) -> DataFrame:
    """Return one row per batch in each consecutive pair: at most two small rows per calendar day."""
    single_field_df = counts_df.filter(col("field_name") == CATEGORY_FIELDS[0])
    batch_sizes = dict(single_field_df.groupBy("drop_date").sum("row_count").collect())
    pair_rows = (
        {
            "drop_date": current_date,
            "previous_drop": previous_date,
            "counted_drop": batch_date,
            "drop_rows": batch_sizes[batch_date],
        }
        for previous_date, current_date in pairwise(sorted(batch_sizes))
        for batch_date in (previous_date, current_date)
    )
    schema = "drop_date date, previous_drop date, counted_drop date, drop_rows bigint"
    return create_literal_df(counts_df.sparkSession, pair_rows, schema)
