"""Best-fit packing of tokenised pieces into training sequences, using minimum bin slack.

The method is from Gupta and Ho (1999), with each bin seeded by the longest remaining piece as in
Fleszar and Hindi (2002). Pieces of equal length are interchangeable, so the whole corpus is planned
from its length histogram, whose size is bounded by the sequence length. Spark then ranks the
pieces and joins them to the plan to get each one's sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from starmart.llm.tokenization import SEQUENCE_TOKENS
from starmart.operators.ordering import add_row_number
from starmart.session import create_literal_df, materialize

SLOT_SCHEMA = """
    length long, first_rank long, end_rank long, per_sequence long,
    first_sequence long, first_offset long"""


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id`, consecutive from 0, and an `offset` in that sequence.

    `pieces` must have `doc_id`, `piece` and `length`; other columns are preserved. Duplicate rows
    are each packed. Pieces of equal length are assigned in order of `doc_id` (nulls first) and
    `piece`. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    row = struct("*").alias("row")
    row_id = monotonically_increasing_id().alias("ticket")
    pieces = pieces.drop("sequence_id", "offset")
    pieces = materialize(pieces.select(row_id, "length", row), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    # Safe to broadcast: the plan has a few rows per length, regardless of the number of pieces.
    slots = broadcast(
        create_literal_df(
            pieces.sparkSession, _assign_slots(histogram, capacity), SLOT_SCHEMA
        )
    )
    # Sort only the keys, so the token ids are shuffled once and never spilled.
    keys = pieces.select("ticket", "length", "row.doc_id", "row.piece")
    ranked = add_row_number(keys, "rank", ["length", "doc_id", "piece"], start=0)
    assignments = ranked.join(slots, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    assignments = pieces.drop("length").join(assignments.hint("shuffle_hash"), "ticket")
    return assignments.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its pieces' `doc_ids` and `lengths`.

    Pieces are ordered by offset. A trainer can use `lengths` to mask attention across pieces.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    A minimum-slack pattern stays optimal while enough pieces remain, so it is applied to as many
    bins as possible at once. That leaves too few pieces of some length to repeat it, which bounds
    the iterations by the capacity instead of by the number of pieces.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        pattern = solve_subset_sum(remaining, capacity - max_length)
        remaining[max_length] += 1
        pattern[max_length] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Select the lengths with the largest sum up to `max_sum`, preferring those listed first.

    Uses a bitset in which bit `s` is set if a subset of the pieces seen so far sums to `s`.
    """
    reachable, mask = 1, (2 << max_sum) - 1
    steps = []
    for length, count in length_counts.items():
        for _ in range(min(count, max_sum // length)):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """Yield the sequence and offset assignment for each range of pieces, ranked by length."""
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    next_sequence = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + count * num_bins,
                "per_sequence": count,
                "first_sequence": next_sequence,
                "first_offset": offset,
            }
            next_rank[length] += count * num_bins
            offset += count * length
        next_sequence += num_bins
