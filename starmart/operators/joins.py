"""Join helpers for null-safe lookups and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from starmart.operators.columns import all_of
from starmart.session import checkpoint

BROADCAST_BYTES = 64 << 20

# Upper bounds on hash table memory per row and per field, excluding variable-length data.
ROW_OVERHEAD_BYTES = 48
FIELD_BYTES = 24

SALT_COLUMN = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def add_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    aggregates: Mapping[str, Column],
    transform_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to a single task.

    Groups are aggregated map-side and joined back with a salted join, replicated once for each
    hash bucket of `salt_columns` in the group. `transform_groups` may filter or extend the
    aggregated groups first. Rows of a group it removes are dropped, as are rows with a null key.
    """
    salted_df = df.withColumn(
        SALT_COLUMN,
        pmod(xxhash64(*salt_columns), _get_shuffle_partitions(df)).cast("int"),
    )
    agg_exprs = (value.alias(name) for name, value in aggregates.items())
    groups = salted_df.groupBy(*keys).agg(
        collect_set(SALT_COLUMN).alias(SALT_COLUMN), *agg_exprs
    )
    if transform_groups:
        groups = transform_groups(groups)
    return salted_df.join(
        groups.withColumn(SALT_COLUMN, explode(SALT_COLUMN)), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return an upper bound on the memory a flat DataFrame needs as the build side of a join."""
    fields = df.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError(f"Cannot measure nested columns: {df.dtypes}")
    variable_sizes = [
        zeroifnull(octet_length(field.name))
        for field in fields
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    fixed_size = lit(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(fields)).cast("bigint")
    return df.agg(F.sum(sum(variable_sizes, fixed_size))).first()[0] or 0


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join `lookup_df`, which has at most one row per key, onto `df`. The join is null-safe.

    The lookup size is estimated unless `lookup_bytes` gives an upper bound. A small lookup is
    broadcast. Otherwise both sides are shuffled, with each hot key salted across several tasks.
    """
    if lookup_bytes is None:
        lookup_bytes = estimate_size_in_bytes(lookup_df)
    if lookup_bytes <= BROADCAST_BYTES:
        return join_null_safe(df, broadcast(lookup_df), keys, "left")
    return _salted_lookup_join(df, lookup_df, keys)


def _salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join with one salt per shuffle partition a key fills, replicating its lookup row per salt."""
    num_partitions = _get_shuffle_partitions(df)
    key_hash = xxhash64(*keys)
    key_sizes = df.groupBy(key_hash.alias("_hash")).count()
    rows_per_partition = key_sizes.agg(F.sum("count") / num_partitions + 1).scalar()
    key_sizes = key_sizes.select(
        "_hash", ceil(col("count") / rows_per_partition).alias("_slices")
    )
    # Safe to broadcast: there are fewer than `num_partitions` hot keys, with two numbers each.
    hot_keys = broadcast(checkpoint(key_sizes.filter(col("_slices") > 1)))
    num_salts = coalesce("_slices", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined_df = side.join(hot_keys, key_hash == col("_hash"), "left")
        return joined_df.withColumn("_slice", salt).drop("_hash", "_slices", "_origin")

    salted_df = add_salt(
        df.withColumn("_origin", spark_partition_id()), col("_origin") % num_salts
    )
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted_df, replicated_df, [*keys, "_slice"], "left").drop(
        "_slice"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
