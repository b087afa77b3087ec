"""Checks for constraints that Parquet does not enforce: not-null, max length and unique keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from starmart.functions.text import exceeds_length
from starmart.operators.columns import any_of, all_not_null
from starmart.operators.joins import join_lookup
from starmart.operators.tables import TableSpec
from starmart.session import checkpoint

BROKEN_RULES = "broken_rules"
# If present, this column weights each row in the null and length violation counts.
ROW_COUNT_COLUMN = "_copies"

# A (table name, column name) pair.
ColumnId = tuple[str, str]


def build_column_report(
    df: DataFrame, metrics: Mapping[ColumnId, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of named metrics per column in a single pass, even if `df` is empty."""
    report_rows = [
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            *(value.alias(name) for name, value in column_metrics.items()),
        )
        for (table, column), column_metrics in metrics.items()
    ]
    return df.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def count_nulls(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count checked rows and nulls for each required column."""
    metrics = {
        (spec.name, field.name): {
            "checked_rows": _count_matching_rows(df, lit(True)),
            "bad_rows": _count_matching_rows(df, isnull(field.name)),
        }
        for field in spec.loaded_fields
        if field.required
    }
    return build_column_report(df, metrics)


def count_length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report the limit, maximum observed length and violation count per length-limited column."""
    metrics = {
        (spec.name, field.name): {
            "max_allowed": lit(field.max_length),
            "longest": F.max(length(field.name)),
            "bad_rows": _count_matching_rows(
                df, exceeds_length(col(field.name), field.max_length)
            ),
        }
        for field in spec.loaded_fields
        if field.max_length
    }
    return build_column_report(df, metrics)


def count_cast_failures(
    df: DataFrame, failure_conditions: Mapping[ColumnId, Column]
) -> DataFrame:
    """Count the source values that could not be cast to each column's type."""
    metrics = {
        column: {"bad_values": count_if(failed)}
        for column, failed in failure_conditions.items()
    }
    return build_column_report(df, metrics)


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicated unique-key values with their `row_count`, ignoring keys with a null."""
    counts = df.groupBy(*spec.unique_key).agg(count("*").alias("row_count"))
    return counts.filter((col("row_count") > 1) & all_not_null(spec.unique_key))


def summarize_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute one summary row of `table_name`, `built_rows` and `broken_rules` in a single pass."""
    key_aggs, table_aggs = _summary_aggregates(spec)
    return df.groupBy(*spec.unique_key).agg(*key_aggs).agg(*table_aggs)


def violates_row_rule(spec: TableSpec) -> Column:
    """Return a condition that is true when a row violates a not-null or max-length rule."""
    return any_of(_row_rules(spec).values()).eqNullSafe(True)


def with_broken_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `broken_rules`, empty for valid rows. Every row with a duplicated key is flagged."""
    rules = _row_rules(spec)
    flagged_df = df
    if spec.unique_key:
        flagged_df = join_lookup(
            df, checkpoint(find_duplicate_keys(df, spec)), spec.unique_key
        )
        rules[_unique_rule_name(spec)] = col("row_count").isNotNull()
    return flagged_df.select(
        *df.columns, _violated_rule_names(rules).alias(BROKEN_RULES)
    )


def split_by_rules(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows. Invalid rows include `broken_rules`."""
    validated_df = with_broken_rules(df, spec)
    is_valid = size(BROKEN_RULES) == 0
    return validated_df.filter(is_valid).drop(BROKEN_RULES), validated_df.filter(
        ~is_valid
    )


def _count_matching_rows(df: DataFrame, condition: Column) -> Column:
    weight = col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else lit(1)
    return zeroifnull(F.sum(when(condition, weight)))


@cache
def _summary_aggregates(spec: TableSpec) -> tuple[list[Column], list[Column]]:
    """Build the aggregates that flag violations per unique key, and their table-level rollup."""
    key_aggs = [count("*").alias("_rows")]
    violations = {}
    for index, (rule, is_violated) in enumerate(_row_rules(spec).items()):
        key_aggs.append(bool_or(is_violated).alias(f"_broken_{index}"))
        violations[rule] = bool_or(f"_broken_{index}")
    if spec.unique_key:
        violations[_unique_rule_name(spec)] = bool_or(
            (col("_rows") > 1) & all_not_null(spec.unique_key)
        )
    table_aggs = [
        lit(spec.name).alias("table_name"),
        zeroifnull(F.sum("_rows")).alias("built_rows"),
        _violated_rule_names(violations).alias(BROKEN_RULES),
    ]
    return key_aggs, table_aggs


def _row_rules(spec: TableSpec) -> dict[str, Column]:
    """Map each row-level rule name to its violation condition."""
    rules = {}
    for field in spec.loaded_fields:
        if field.required:
            rules[f"not_null({field.name})"] = isnull(field.name)
        if field.max_length:
            rules[f"max_length({field.name})"] = exceeds_length(
                col(field.name), field.max_length
            )
    return rules


def _unique_rule_name(spec: TableSpec) -> str:
    return f"unique({', '.join(spec.unique_key)})"


def _violated_rule_names(rules: Mapping[str, Column]) -> Column:
    names = array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    return array_compact(names.cast("array<string>"))
