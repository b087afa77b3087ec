"""Mutual information between each contact field and the subscription outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    log2,
    struct,
    try_divide,
    zeroifnull,
)

from starmart.operators.conversion import conversion_counts, rollup_conversion_counts
from starmart.operators.ordering import add_exclusive_prefix_sum, add_row_number
from starmart.operators.reshape import stack
from starmart.plans.banking.cleaning import INTEGER_COLUMNS
from starmart.plans.banking.reports import contact_month
from starmart.plans.schema import MONEY_TYPE
from starmart.session import materialize

CATEGORICAL_FIELDS = (
    "job",
    "marital",
    "education",
    "default",
    "contact",
    "poutcome",
    "month",
)
NUMERIC_FIELDS = (*INTEGER_COLUMNS, "balance")


def rank_by_mutual_information(cleaned_df: DataFrame) -> DataFrame:
    """Rank fields by their mutual information with the subscription outcome, in bits.

    Categorical fields get one bin per value. Numeric fields are binned into deciles, with equal
    values in the same bin. Nulls always get their own bin. Contacts without an outcome are
    excluded. The input is scanned once and aggregated to counts per field and value.
    """
    null_label = lit(None).cast("string")
    null_number = lit(None).cast(MONEY_TYPE)
    field_exprs = {
        name: (col(name).cast("string"), null_number) for name in CATEGORICAL_FIELDS
    }
    field_exprs |= {
        name: (null_label, col(name).cast(MONEY_TYPE)) for name in NUMERIC_FIELDS
    }
    unpivot_rows = [
        {"field_name": lit(name), "label": label, "number": number}
        for name, (label, number) in field_exprs.items()
    ]
    answered_df = cleaned_df.dropna(subset="subscribed").withColumn(
        "month", contact_month()
    )
    counts_df = stack(answered_df, ["subscribed"], unpivot_rows).groupBy(
        "field_name", "label", "number"
    )
    counts_df = materialize(counts_df.agg(*conversion_counts()), "field-values")

    bins_df = counts_df.filter(isnull("number")).unionByName(
        _assign_deciles(counts_df.dropna(subset="number"))
    )
    bins_df = bins_df.groupBy("field_name", "label").agg(*rollup_conversion_counts())
    single_field_df = counts_df.filter(col("field_name") == CATEGORICAL_FIELDS[0])
    positives, total = single_field_df.agg(
        F.sum("total_subscribed"), F.sum("answered")
    ).first()

    def compute_mi_term(joint_count: Column, outcome_total: int) -> Column:
        lift = try_divide(joint_count / col("answered") * total, lit(outcome_total))
        return zeroifnull(F.sum(joint_count * log2(lift))) / F.sum("answered")

    subscribed, positives, total = col("total_subscribed"), positives or 0, total or 0
    mutual_info = compute_mi_term(subscribed, positives) + compute_mi_term(
        col("answered") - subscribed, total - positives
    )
    scores_df = bins_df.groupBy("field_name").agg(
        count("*").alias("class_count"),
        F.round(mutual_info, 9).alias("information_bits"),
    )
    ranked_df = add_row_number(
        scores_df, "field_rank", [desc("information_bits"), "field_name"]
    )
    return ranked_df.withColumn("field_rank", col("field_rank").cast("int"))


def _assign_deciles(numbers: DataFrame) -> DataFrame:
    """Label values with a per-field decile (0-9), by the share of contacts with a smaller value."""
    cumulative_df = numbers.withColumn("place", struct("field_name", "number"))
    cumulative_df, _ = add_exclusive_prefix_sum(
        cumulative_df, "place", "answered", "below"
    )
    # Small enough to broadcast: one row per numeric field.
    field_stats_df = cumulative_df.groupBy("field_name").agg(
        F.min("below").alias("first"), F.sum("answered").alias("valued")
    )
    decile_index = expr("10 * (below - first) DIV valued").cast("string")
    binned_df = cumulative_df.join(broadcast(field_stats_df), "field_name").withColumn(
        "label", decile_index
    )
    return binned_df.select(*numbers.columns)
