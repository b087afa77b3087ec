"""Table definitions and helpers that conform DataFrames to them, as a database insert would."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starmart.operators.ordering import add_row_number


@dataclass(frozen=True)
class Field:
    """A column definition.

    `default` applies when a load omits the column, never to an explicit null. A `reserved` column
    is part of the schema but is not populated by the daily load.
    """

    name: str
    dtype: str = "string"
    required: bool = False
    max_length: int | None = None
    fixed_width: bool = False
    default: bool | int | None = None
    reserved: bool = False

    def default_value(self) -> Column:
        """Return the typed default used when a load omits this column."""
        return lit(self.default).cast(self.dtype)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    `surrogate_key` is an extra first column that numbers the rows from 1 by `key_order`, so that
    keys are deterministic for a given input.
    """

    name: str
    fields: tuple[Field, ...]
    surrogate_key: str | None = None
    key_order: tuple[str, ...] = ()
    unique_key: tuple[str, ...] = ()

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        """The fields in storage order, including the surrogate key."""
        key_fields = (
            [Field(self.surrogate_key, "bigint", required=True)]
            if self.surrogate_key
            else []
        )
        return (*key_fields, *self.fields)

    @property
    def loaded_fields(self) -> tuple[Field, ...]:
        """The fields loaded from the source and therefore subject to validation."""
        return tuple(field for field in self.fields if not field.reserved)

    @property
    def schema(self) -> str:
        """The stored schema as a Spark DDL string."""
        return ", ".join(
            f"`{field.name}` {field.dtype}" for field in self.stored_fields
        )

    def field(self, name: str) -> Field:
        """Look up a field by name."""
        return {field.name: field for field in self.stored_fields}[name]


def conform_to_spec(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `keep`, then the spec's columns in declared order and type, defaulting missing ones."""
    input_columns = set(df.columns)

    def cast_or_default(field: Field) -> Column:
        if field.name in input_columns:
            return col(field.name).cast(field.dtype)
        return field.default_value()

    return df.select(
        *keep,
        *(cast_or_default(field).alias(field.name) for field in spec.stored_fields),
    )


def finalize_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Assign surrogate keys, if declared, and conform `df` to the table schema."""
    if spec.surrogate_key:
        df = add_row_number(df, spec.surrogate_key, spec.key_order)
    return conform_to_spec(df, spec)
