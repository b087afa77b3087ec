"""Reshape DataFrames between wide, long and nested formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    posexplode,
    struct,
    try_sum,
    when,
)

from starmart.operators.columns import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def stack(
    df: DataFrame,
    id_columns: Sequence[str],
    projections: Iterable[Mapping[str, Column]],
) -> DataFrame:
    """Expand each row into one row per entry of `projections`, without a shuffle.

    All projections must define the same output columns.
    """
    structs = [
        struct(*(value.alias(name) for name, value in projection.items()))
        for projection in projections
    ]
    return df.select(*map(named, id_columns), inline(array(*structs)))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive `columns`, preventing pushdown of downstream filters on them.

    With `withColumns`, the optimizer would inline each expression into every filter that uses it.
    """
    return stack(df, [name for name in df.columns if name not in columns], [columns])


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    values: Sequence[str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot the `values` columns to long format, casting to string and keeping nulls."""
    string_columns = [named(name).cast("string").alias(name) for name in values]
    return df.unpivot(
        [named(name) for name in id_columns], string_columns, name_column, value_column
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    outputs: Mapping[str, tuple[object, str]],
) -> DataFrame:
    """Pivot to wide format in one aggregation; `DataFrame.pivot` would shuffle twice.

    `outputs` maps each output column to the `pivot_column` value to match and the column to sum.
    A sum is null if it has no non-null inputs or overflows.
    """
    sums = [
        try_sum(when(col(pivot_column) == pivot_value, col(value_column))).alias(name)
        for name, (pivot_value, value_column) in outputs.items()
    ]
    return df.groupBy(*keys).agg(*sums)


def flatten_nested(
    df: DataFrame, array_column: str, position_column: str, keep_nulls: bool = True
) -> DataFrame:
    """Explode an array of structs into the parent columns, `position_column` and struct fields.

    Null and empty arrays produce no rows. With `keep_nulls`, a null element produces a row of null
    fields.
    """
    parent_columns = [name for name in df.columns if name != array_column]
    elements = df.select(
        *parent_columns, posexplode(array_column).alias(position_column, "_element")
    )
    if not keep_nulls:
        elements = elements.filter(col("_element").isNotNull())
    return elements.select(*parent_columns, position_column, "_element.*")


def build_dimension(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Select distinct `attributes`. A key with conflicting attributes keeps one row per variant."""
    return df.select(*attributes).distinct()


def value_counts(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` per `field_name` and `value` in a single scan, including nulls."""
    long_df = unpivot(df, by, fields, "field_name", "value")
    return long_df.groupBy(*by, "field_name", "value").agg(
        count("*").alias("row_count")
    )
