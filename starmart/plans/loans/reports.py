"""Loan reports: control totals from raw cells and volumes from `aggregate_school_quarters`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnull,
    lag,
    lit,
    row_number,
    when,
    zeroifnull,
)

from starmart.functions.numbers import safe_divide
from starmart.operators.columns import named, all_not_null
from starmart.operators.reshape import stack
from starmart.operators.sums import exact_sums
from starmart.plans.loans.sheet import (
    FACT_METRICS,
    LANDING_PREFIXES,
    QUARTERS,
    to_decimal_text,
)
from starmart.plans.schema import SCHOOL_COLUMNS
from starmart.session import checkpoint

AMOUNT_COLUMNS = ("loan_amount_usd", "disbursement_amount_usd")
ROLLUP_LEVELS = ("state_code", "school_type", "quarter_n")


def reconcile_cells(sheet: DataFrame) -> DataFrame:
    """Count and sum cells by drop, metric, quarter and outcome (kept, or the exclusion reason)."""
    row_specs = [
        {
            "metric": lit(prefix),
            "quarter_n": lit(quarter),
            "cell": named(f"{metric} Q{quarter}"),
        }
        for metric, prefix in LANDING_PREFIXES.items()
        for quarter in QUARTERS
    ]
    cell = col("cell")
    flagged = sheet.withColumn("described", all_not_null(SCHOOL_COLUMNS))
    cells = stack(flagged, ["drop_date", "described"], row_specs).withColumn(
        "figure", to_decimal_text(cell)
    )
    outcome = (
        when(
            ~col("metric").isin(
                [LANDING_PREFIXES[fact_metric] for fact_metric in FACT_METRICS]
            ),
            "excluded",
        )
        .when(cell.isNull(), "blank")
        .when(isnull("figure"), "not_numeric")
        .when(~col("described"), "no_school")
        .otherwise("kept")
    )
    keys = ["drop_date", "metric", "quarter_n", "outcome"]
    return exact_sums(cells.withColumn("outcome", outcome), keys, ["figure"]).select(
        *keys,
        col("row_count").alias("cell_count"),
        col("figure").try_cast("decimal(30,2)").alias("total"),
    )


def build_state_rollup(quarters: DataFrame) -> DataFrame:
    """Roll up school count, volume and payout ratio by state, school type and quarter.

    `depth` is the number of levels a row is grouped by, so 0 is the grand total.
    """
    depth = len(ROLLUP_LEVELS) - bit_count(grouping_id())
    totals = quarters.rollup(*ROLLUP_LEVELS).agg(
        depth.alias("depth"),
        count_distinct("ope_id").alias("school_count"),
        *_amount_sums(),
    )
    return totals.select(
        "depth", *ROLLUP_LEVELS, "school_count", *AMOUNT_COLUMNS, _payout_ratio()
    )


def get_top_schools(quarters: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's `top_n` schools by loan volume, with their share of the state total.

    Spark keeps only each task's top schools before the shuffle. State totals are aggregated
    separately, because a sum over the same window would need every school of a state in one task.
    """
    volumes = checkpoint(
        quarters.dropna(subset="loan_amount_usd")
        .groupBy("state_code", "ope_id")
        .agg(
            F.min("school_name").alias("school_name"),
            F.sum("loan_amount_usd").alias("loan_amount_usd"),
        )
    )
    rank_window = Window.partitionBy("state_code").orderBy(
        desc("loan_amount_usd"), "ope_id"
    )
    ranked = volumes.withColumn("state_rank", row_number().over(rank_window))
    state_totals = volumes.groupBy("state_code").agg(
        F.sum("loan_amount_usd").alias("state_total")
    )
    share = safe_divide("loan_amount_usd", "state_total").alias("state_share")
    return (
        ranked.filter(col("state_rank") <= top_n)
        .join(state_totals, "state_code")
        .select(
            "state_code",
            "state_rank",
            "ope_id",
            "school_name",
            "loan_amount_usd",
            share,
        )
    )


def compute_quarterly_progress(quarters: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter growth, running totals and undisbursed balance per school."""
    totals = quarters.groupBy("ope_id", "quarter_n").agg(*_amount_sums())
    quarter_window = Window.partitionBy("ope_id").orderBy("quarter_n")
    amount = col("loan_amount_usd")
    is_consecutive = lag("quarter_n").over(quarter_window) == col("quarter_n") - 1
    previous_amount = when(is_consecutive, lag(amount).over(quarter_window))
    granted, paid = (
        zeroifnull(F.sum(name).over(quarter_window)) for name in AMOUNT_COLUMNS
    )
    running_totals = {
        "granted_to_date": granted,
        "paid_to_date": paid,
        "undisbursed": granted - paid,
    }
    return totals.select(
        "ope_id",
        "quarter_n",
        amount,
        safe_divide(amount - previous_amount, previous_amount).alias("growth"),
        *(
            total.try_cast("decimal(28,2)").alias(name)
            for name, total in running_totals.items()
        ),
    )


def compute_yearly_trend(fact: DataFrame) -> DataFrame:
    """Compute each school's volume per academic year and growth since its previous reported year.

    `quarter_count` distinguishes a real decline from a year with incomplete data.
    """
    yearly_totals = fact.groupBy("ope_id", "academic_year").agg(
        count_distinct("quarter_n").alias("quarter_count"), *_amount_sums()
    )
    year_window = Window.partitionBy("ope_id").orderBy("academic_year")
    previous_amount = lag("loan_amount_usd").over(year_window)
    return yearly_totals.select(
        "*",
        lag("academic_year").over(year_window).alias("previous_year"),
        safe_divide(col("loan_amount_usd") - previous_amount, previous_amount).alias(
            "growth"
        ),
    )


def compute_institution_totals(quarters: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute volume and payout ratio for each `resolve_school_identities` group with loan data."""
    school_totals = quarters.groupBy("ope_id").agg(*_amount_sums())
    totals = (
        school_totals.join(groups, "ope_id")
        .groupBy("group_id", "group_size")
        .agg(count("*").alias("reporting_ids"), *_amount_sums())
    )
    return totals.select("*", _payout_ratio())


def _amount_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in AMOUNT_COLUMNS]


def _payout_ratio() -> Column:
    return safe_divide("disbursement_amount_usd", "loan_amount_usd").alias(
        "payout_ratio"
    )
