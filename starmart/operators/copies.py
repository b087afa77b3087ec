"""Candidate duplicate detection for wide tables, without shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from starmart.session import materialize

# Maximum number of 64-bit words in the Bloom filter, regardless of table size.
FILTER_WORDS = 1 << 20
BITS_PER_HASH = 3


def flag_possible_duplicates(
    df: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Add a flag that is false only for rows unique on `columns`, treating nulls as equal.

    Only row hashes are shuffled, and duplicate hashes are broadcast as a Bloom filter. False
    positives are possible and increase as the filter fills, so the caller must still compare the
    flagged rows. `df` is scanned twice.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*columns))
    word_index = _word(col("_hash"))
    bitmask = _bits(col("_hash"))
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    words = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    bloom_filter = broadcast(materialize(words, "repeated-hashes"))
    joined_df = hashed_df.join(bloom_filter, word_index == col("_word"), "left")
    is_candidate = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined_df.withColumn(name, is_candidate).drop("_hash", "_word", "_bits")


def _word(row_hash: Column) -> Column:
    return shiftright(row_hash, 32).bitwiseAND(FILTER_WORDS - 1)


def _bits(row_hash: Column) -> Column:
    """Build a 64-bit mask, using the hash's lowest 6-bit groups as bit positions."""
    positions = (
        shiftright(row_hash, 6 * n).bitwiseAND(63) for n in range(BITS_PER_HASH)
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(Column.bitwiseOR, bits)
