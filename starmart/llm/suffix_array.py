"""Distributed suffix array and longest common prefix (LCP) array over sequences stored as rows.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993) and discarded from later passes once
their rank is final (Dementiev et al., 2008). Only irreducible LCP values, which cannot be derived
from the previous position, are computed directly, for O(n log n) total comparisons (Kärkkäinen,
Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).

A suffix's *rank* is an array of lexicographic names, where name `k` identifies its first `2**k`
symbols. Names are assigned in sorted order, so ranks sort in the same order as their suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
    zip_with,
)

from starmart.operators.joins import add_group_aggregates
from starmart.operators.ordering import add_row_number
from starmart.operators.reshape import union_all
from starmart.session import frees_scratch, materialize

POSITION_KEY = ["sequence", "position"]
SUFFIXES_PER_BLOCK = 1 << 14


@frees_scratch
def suffix_array(symbols: DataFrame) -> DataFrame:
    """Return the suffix array `index` and `lcp` of the suffix starting at each position.

    `symbols` must have one `symbol` per `sequence` and `position`, with no nulls and consecutive
    positions within each sequence. `index` is the zero-based sort order, with ties broken by
    sequence. `lcp` is the length of the prefix shared with the previous suffix in that order.
    The number of passes is logarithmic in the length of the longest repeat.
    """
    position_window = Window.partitionBy("sequence").orderBy("position")
    length = (
        F.max("position").over(Window.partitionBy("sequence")) - col("position") + 1
    )
    preceding = lag("symbol").over(position_window).alias("preceding")
    suffixes = symbols.select(
        *POSITION_KEY, "symbol", length.alias("length"), preceding
    )
    indexed_df = add_row_number(
        _rank_suffixes(suffixes), "index", ["rank", "sequence"], start=0
    )
    return _with_lcp(indexed_df).select(*POSITION_KEY, "index", "lcp")


def find_longest_earlier_matches(
    suffixes: DataFrame, block: int = SUFFIXES_PER_BLOCK
) -> DataFrame:
    """Return `match`, the length of the longest substring at each position that occurs earlier.

    This longest previous factor is the depth of the deepest LCP interval in which the suffix is not
    the earliest. Intervals are resolved bottom-up within blocks of `block` suffixes. The few that
    cross a boundary are deferred to the next level, whose blocks are `block` times as wide.
    Positions where a symbol first occurs are omitted.
    """
    n_suffixes = suffixes.agg(count("*")).first()[0]
    pending_df = suffixes.select(
        "index",
        *POSITION_KEY,
        col("lcp").cast("long"),
        lit(None).cast("long").alias("match"),
    )
    resolved_dfs, block_size = [], block
    while True:
        is_last_level = block_size >= n_suffixes
        blocks = pending_df.groupBy(expr(f"index DIV {block_size}"))
        level_df = blocks.applyInArrow(
            lambda table: _resolve_lcp_intervals(table, is_last_level),
            pending_df.schema,
        )
        level_df = materialize(level_df, "earlier-matches")
        resolved_dfs.append(level_df.filter("match > 0"))
        if is_last_level:
            return union_all(resolved_dfs).select(*POSITION_KEY, "match")
        pending_df = level_df.filter("match IS NULL")
        block_size = block_size * block


def _resolve_lcp_intervals(suffixes: pa.Table, is_last_level: bool) -> pa.Table:
    """Set `match` for each suffix whose neighbour with the larger LCP occurs earlier in the input.

    No longer match is possible, so that neighbour replaces the suffix in later comparisons. `lcp`
    is updated for the unresolved suffixes.
    """
    suffixes = suffixes.sort_by("index")
    position_order = pc.sort_indices(
        suffixes, [(name, "ascending") for name in POSITION_KEY]
    )
    positions = np.argsort(position_order.to_numpy()).tolist()
    lcps = suffixes["lcp"].to_pylist()
    matches = [None] * len(suffixes)
    stack = []
    if is_last_level:
        positions.append(len(suffixes))
        lcps.append(0)
    for row, position in enumerate(positions):
        while stack:
            top = stack[-1]
            left_position = positions[stack[-2]] if len(stack) > 1 else positions[top]
            matches_left = left_position < positions[top] and lcps[top] >= lcps[row]
            matches_right = position < positions[top] and lcps[row] >= lcps[top]
            if not (matches_left or matches_right):
                break
            lcps[row], matches[stack.pop()] = sorted((lcps[top], lcps[row]))
        stack.append(row)
    result = suffixes.select(["index", *POSITION_KEY])
    result = result.append_column("lcp", pa.array(lcps[: len(suffixes)], pa.int64()))
    return result.append_column("match", pa.array(matches, pa.int64()))


def _rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling. Only equal suffixes share a rank."""
    sequence_window = Window.partitionBy("sequence")
    unranked_df = suffixes.withColumn("rank", array().cast("array<long>"))
    ranked_df = _refine_ranks(unranked_df, ["symbol"], 1).drop("symbol")
    width = 1
    resolved_dfs = []
    while True:
        next_rank = lead("rank", width).over(sequence_window.orderBy("position"))
        columns = {
            "following": coalesce(next_rank, array()),
            "is_needed": F.max("is_tied").over(sequence_window),
        }
        ranked_df = materialize(ranked_df.withColumns(columns), "suffix-ranks")
        resolved_dfs.append(ranked_df.filter("NOT is_needed"))
        tied_df = ranked_df.filter("is_tied")
        if tied_df.isEmpty():
            return union_all(resolved_dfs).select(
                *POSITION_KEY, "rank", "length", "preceding"
            )
        width *= 2
        refined_df = _refine_ranks(tied_df, ["name", "following"], width)
        ranked_df = refined_df.unionByName(
            ranked_df.filter("is_needed AND NOT is_tied")
        )


def _refine_ranks(suffixes: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Extend each rank with a name for its `width`-symbol prefix, as identified by `keys`."""

    def assign_prefix_names(prefixes: DataFrame) -> DataFrame:
        named_df = prefixes.orderBy(*keys).withColumn(
            "new_name", monotonically_increasing_id()
        )
        # The names depend on sampled range partition bounds, so they must never be recomputed.
        return materialize(named_df, "prefix-names")

    is_tied = (count("*") > 1) & (F.max("length") > width)
    suffixes = suffixes.drop("is_tied")
    named_df = add_group_aggregates(
        suffixes, keys, POSITION_KEY, {"is_tied": is_tied}, assign_prefix_names
    )
    rank = array_append("rank", col("new_name"))
    return named_df.withColumns({"rank": rank, "name": col("new_name")}).drop(
        "new_name"
    )


def _common_prefix_width(rank: Column, other_rank: Column) -> Column:
    """Return the LCP of two distinct suffixes rounded down to a power of two, or 0 if none."""
    first_difference = array_position(
        zip_with(rank, other_rank, lambda a, b: a != b), True
    )
    return shiftright(F.pow(2, first_difference).cast("long"), 2)


def _with_lcp(indexed_df: DataFrame) -> DataFrame:
    suffix = struct(*POSITION_KEY, "rank", "length", "preceding")
    predecessors = indexed_df.select(
        (col("index") + 1).alias("index"), suffix.alias("other")
    )
    pairs = indexed_df.join(predecessors, "index", "left")
    width = _common_prefix_width(col("rank"), col("other.rank"))
    min_length = least("length", "other.length")
    trivial_lcp = (
        when(col("other").isNull(), 0)
        .when(col("rank") == col("other.rank"), col("length"))
        .when((width <= 1) | (width == min_length), width)
    )
    pairs = pairs.withColumn("evident", trivial_lcp)

    # Adjacent suffixes preceded by the same symbol are also adjacent one position earlier, where
    # their LCP is one greater.
    is_reducible = coalesce(col("preceding") == col("other.preceding"), lit(False))
    steps = explode(sequence(width, least(2 * width - 1, min_length))).alias("step")
    probes = pairs.filter(col("evident").isNull() & ~is_reducible).select(
        "index",
        struct(*POSITION_KEY).alias("own"),
        struct("other.sequence", "other.position").alias("other"),
        steps,
    )
    for side in ("own", "other"):
        join_keys = {
            "sequence": col(side).sequence,
            "position": col(side).position + col("step"),
        }
        symbols = indexed_df.select(
            *POSITION_KEY, col("rank")[0].alias(f"{side}_symbol")
        )
        probes = probes.withColumns(join_keys).join(symbols, POSITION_KEY, "left")
    is_mismatch = coalesce(col("own_symbol") != col("other_symbol"), lit(True))
    irreducible_lcps = (
        probes.filter(is_mismatch).groupBy("index").agg(F.min("step").alias("measured"))
    )

    # position + lcp never decreases within a sequence, so a running max fills in reducible values.
    known_end = col("position") + coalesce("evident", "measured")
    end = F.max(known_end).over(Window.partitionBy("sequence").orderBy("position"))
    return pairs.join(irreducible_lcps, "index", "left").withColumn(
        "lcp", end - col("position")
    )
