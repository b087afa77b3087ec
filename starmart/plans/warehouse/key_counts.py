"""Cheap estimates of key cardinality in the sources, for sizing a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    xxhash64,
)

from starmart.functions.dates import format_iso_date
from starmart.operators.reshape import stack, union_all
from starmart.plans.banking.cleaning import get_source_field
from starmart.plans.indicators.records import (
    OBSERVATION_KEY,
    SERIES_KEY,
    extract_observations,
)
from starmart.plans.schema import PROFILE_COLUMNS

# 2^14 registers take 16 kB and have a standard error below 1%.
HLL_LG_CONFIG_K = 14


def estimate_key_counts(
    contacts: DataFrame, sheets: DataFrame, records: DataFrame
) -> DataFrame:
    """Count rows and estimate distinct keys per `key_kind`, for each batch and for `all` batches.

    Each source is scanned once to build a HyperLogLog sketch per batch. The overall estimate is the
    union of those sketches, which avoids a second scan and a shuffle of the keys.
    """
    sketches = union_all(
        [
            _build_sketches(
                contacts,
                client_profile=[get_source_field(name) for name in PROFILE_COLUMNS],
            ),
            _build_sketches(sheets.dropna(subset="ope_id"), school=["ope_id"]),
            _build_sketches(
                extract_observations(records),
                series=SERIES_KEY,
                observation=OBSERVATION_KEY,
            ),
        ]
    )
    scopes = array(format_iso_date(col("drop_date")), lit("all"))
    return (
        sketches.withColumn("scope", explode(scopes))
        .groupBy("key_kind", "scope")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def _build_sketches(df: DataFrame, **keys: Sequence[str]) -> DataFrame:
    sketches = [
        hll_sketch_agg(_hash_key(key), HLL_LG_CONFIG_K).alias(kind)
        for kind, key in keys.items()
    ]
    per_batch = df.groupBy("drop_date").agg(count("*").alias("row_count"), *sketches)
    row_exprs = [{"key_kind": lit(kind), "sketch": col(kind)} for kind in keys]
    return stack(per_batch, ["drop_date", "row_count"], row_exprs)


def _hash_key(key_columns: Sequence[str]) -> Column:
    """Hash the key columns together with their null flags.

    `xxhash64` skips nulls, so the flags are needed to distinguish (a, null) from (null, a).
    """
    return xxhash64(*key_columns, *(isnull(name) for name in key_columns))
