"""Helpers for referencing, validating, renaming and dropping columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a condition that is true when all the named columns are non-null."""
    return all_of(named(name).isNotNull() for name in names)


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing every missing column."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing columns {missing}; found {df.columns}")
    return df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising if any is missing. `DataFrame.drop` alone would hide schema drift."""
    return require_columns(df, names).drop(*names)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace dots with underscores."""
    return df.toDF(*(name.lower().replace(".", "_") for name in df.columns))


def sanitize_sink_columns(df: DataFrame) -> DataFrame:
    """Make column names database-safe: remove double quotes and replace dots with underscores."""
    replacements = str.maketrans({'"': None, ".": "_"})
    return df.toDF(*(name.translate(replacements) for name in df.columns))
