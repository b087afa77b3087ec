"""Constraint validation across all tables, and a load that quarantines invalid rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_if, lit

from starmart.functions.text import pad_to_width
from starmart.operators.constraints import (
    count_length_violations,
    count_nulls,
    find_duplicate_keys,
    split_by_rules,
)
from starmart.operators.reshape import union_all, value_counts
from starmart.operators.tables import TableSpec, finalize_table
from starmart.parallel import map_concurrently
from starmart.plans.schema import FOREIGN_KEYS
from starmart.session import checkpoint
from starmart.sources.store import store

Tables = Mapping[TableSpec, DataFrame]


def not_null_report(tables: Tables) -> DataFrame:
    """Count the nulls in each required column."""
    return union_all(
        count_nulls(df, spec)
        for spec, df in tables.items()
        if any(field.required for field in spec.loaded_fields)
    )


def length_report(tables: Tables) -> DataFrame:
    """Count the length violations in each column that has a maximum length."""
    return union_all(
        count_length_violations(df, spec)
        for spec, df in tables.items()
        if any(field.max_length for field in spec.loaded_fields)
    )


def unique_report(tables: Tables) -> DataFrame:
    """Report duplicate unique-key values, with the key columns joined by `|`.

    Dimensions whose key covers every column are already deduplicated, so they are not scanned.
    """

    def report_duplicates(spec: TableSpec) -> DataFrame:
        key_text = concat_ws(
            "|", *(col(name).cast("string") for name in spec.unique_key)
        )
        return find_duplicate_keys(tables[spec], spec).select(
            lit(spec.name).alias("table_name"), key_text.alias("key_text"), "row_count"
        )

    specs_to_check = [
        spec for spec in tables if 0 < len(spec.unique_key) < len(spec.fields)
    ]
    return union_all(map(report_duplicates, specs_to_check))


def orphan_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report foreign keys in valid fact rows that match no valid dimension row, with row counts.

    Each fact table is aggregated to per-key counts in one scan before joining to its dimensions.
    """

    def get_valid_keys(spec: TableSpec) -> DataFrame:
        df = checkpoint(tables[spec]) if spec.unique_key else tables[spec]
        valid_df, _ = split_by_rules(df, spec)
        if spec in FOREIGN_KEYS:
            return checkpoint(value_counts(valid_df, list(FOREIGN_KEYS[spec])))
        return valid_df

    specs = [
        spec
        for fact, references in FOREIGN_KEYS.items()
        for spec in (fact, *references.values())
    ]
    valid_keys = dict(zip(specs, map_concurrently(spark, get_valid_keys, specs)))

    def find_orphaned_keys(
        fact: TableSpec, column: str, dimension: TableSpec
    ) -> DataFrame:
        field = dimension.field(column)
        join_key = (
            pad_to_width(col("value"), field.max_length)
            if field.fixed_width
            else col("value")
        )
        counts_df = valid_keys[fact].filter(col("field_name") == column)
        return counts_df.join(
            valid_keys[dimension], join_key == col(column), "left_anti"
        ).select(
            lit(fact.name).alias("table_name"),
            col("field_name").alias("column_name"),
            col("value").alias("missing_key"),
            col("row_count").alias("fact_rows"),
        )

    return union_all(
        find_orphaned_keys(fact, column, dimension)
        for fact, references in FOREIGN_KEYS.items()
        for column, dimension in references.items()
    )


def load_with_quarantine(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Overwrite `accepted/<table>` with valid rows and `quarantine/<table>` with invalid rows.

    Tables are validated independently. Surrogate keys are assigned before the split, so quarantined
    rows can be fixed and reloaded. Returns each table's built row count, along with the loaded and
    quarantined counts read back from storage.
    """

    def load_table(spec: TableSpec) -> DataFrame:
        built_df = finalize_table(tables[spec], spec)
        if not spec.surrogate_key:
            built_df = checkpoint(built_df)
        valid_df, invalid_df = split_by_rules(built_df, spec)
        dfs_by_metric = {
            "built_rows": built_df,
            "loaded_rows": store(valid_df, f"{target}/accepted/{spec.name}"),
            "quarantined_rows": store(invalid_df, f"{target}/quarantine/{spec.name}"),
        }
        tagged_df = union_all(
            df.select(lit(name).alias("mark")) for name, df in dfs_by_metric.items()
        )
        return tagged_df.agg(
            lit(spec.name).alias("table_name"),
            *(count_if(col("mark") == name).alias(name) for name in dfs_by_metric),
        )

    return union_all(map_concurrently(spark, load_table, tables))
