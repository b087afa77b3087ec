"""Column helpers for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression wherever it appears in a lambda, so splitting a text inside
    one would take time quadratic in its length.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]
