"""Benchmark decontamination: find and remove passages of test items in training documents.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. The hashes of all benchmark windows (word n-grams) are broadcast as an index. Every
document window is looked up in it, and each hit is verified word by word, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    length,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from starmart.llm.batches import (
    Columns,
    annotate,
    to_binary_array,
    to_list_array,
    sanitize_utf8_text,
)
from starmart.llm.words import (
    ALPHANUMERIC,
    WordBatch,
    hash_windows,
    positions_within_groups,
    find_runs,
    split_words,
)
from starmart.operators.ordering import add_exclusive_prefix_sum
from starmart.session import materialize

WINDOW_WORDS = 10
# A shard's index is about seven times the size of its items.
SHARD_BYTES = 32 << 20
ITEM_OVERHEAD_BYTES = 32
SLOTS_PER_WINDOW = 16

SCAN_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>,
    spans array<struct<start: int, end: int, first_word: int, last_word: int>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    keep_text: bool = True,
) -> DataFrame:
    """Annotate each document with its overlap with the items (`item_id`, `text`) of `benchmark`.

    A window is `window_words` consecutive words of an item, or all words of a shorter item. A
    document word is a hit if it lies in an occurrence of a window. The added columns are `n_words`,
    `n_hit`, `item_ids` (distinct, as sorted strings) and `spans`, the runs of hit words with their
    offsets in code points. Setting `keep_text=False` drops `text` from the result, which is faster.

    Rows are processed independently, so duplicate rows and null ids pass through. A null text has
    no words. An item without words matches nothing; one without an id produces hits but is omitted
    from `item_ids`. The benchmark size is computed up front. If it exceeds `shard_bytes`, the
    benchmark is broadcast in shards of that size, with one pass over the corpus per shard.
    """
    scanned = None
    shards = list(_iter_shards(benchmark, shard_bytes))
    for shard in shards:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _index(shard.toArrow(), window_words)
        )
        scan = partial(
            annotate, schema=SCAN_SCHEMA, keep_text=keep_text or shard is not shards[-1]
        )
        if scanned is None:
            scanned = scan(docs, partial(_scan_batch, broadcast_index, False))
        else:
            previous_scan = scanned.withColumn("_earlier", struct("spans", "item_ids"))
            previous_scan = materialize(previous_scan, "contamination")
            scanned = scan(previous_scan, partial(_scan_batch, broadcast_index, True))
            scanned = scanned.withColumn(
                "item_ids", concat("item_ids", "_earlier.item_ids")
            )
            scanned = scanned.drop("_earlier")
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    return scanned.withColumn("item_ids", item_ids)


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows of `docs` with no hits. `options` are passed to `find_contamination`."""
    rows = docs.select("text", struct("*").alias("row"))
    return (
        find_contamination(rows, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return all rows of `docs` with contaminated spans removed from `text`."""
    rows = docs.select("text", struct("*").alias("row"))
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", length("text"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring("text", start + 1, end - start)
    )
    clean_text = when(col("n_hit") > 0, array_join(clean_segments, "")).otherwise(
        col("row.text")
    )
    scanned = find_contamination(rows, benchmark, **options)
    return scanned.select(col("row").withField("text", clean_text).alias("row")).select(
        "row.*"
    )


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Yield the benchmark items in shards that exceed `shard_bytes` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), sanitize_utf8_text()
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + ITEM_OVERHEAD_BYTES
    items = items.filter(col("text").isNotNull()).withColumn("size", item_bytes)
    if (items.agg(F.sum("size")).first()[0] or 0) <= shard_bytes:
        yield items
        return
    items, total_bytes = add_exclusive_prefix_sum(
        items.distinct(), "text", "size", "before"
    )
    for start in range(0, total_bytes, shard_bytes):
        yield items.filter(col("before").between(start, start + shard_bytes - 1))


def _split_and_hash_words(texts: pa.Array) -> tuple[WordBatch, np.ndarray]:
    words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
    return words, words.hashes()


def _index(items: pa.Table, window_words: int) -> SimpleNamespace:
    """Build an index with the items' words and one hash table of distinct windows per width."""
    words, hashes = _split_and_hash_words(items["text"].combine_chunks())
    item_indices = words.owners
    remaining = words.remaining
    widths = np.minimum(words.counts, window_words)[item_indices]
    tables = []
    for width in np.unique(widths).tolist():
        starts = np.flatnonzero((widths == width) & (remaining >= width))
        keys = hash_windows(hashes, remaining, width)[starts]
        order = np.lexsort(
            [words.ids[starts + offset] for offset in range(width)] + [keys]
        )
        starts, keys = starts[order], keys[order]
        differs = [
            np.diff(words.ids[starts + offset], prepend=-1) != 0
            for offset in range(width)
        ]
        distinct_indices = np.flatnonzero(np.any(differs, axis=0))
        occupied = np.zeros(
            1 << (SLOTS_PER_WINDOW * len(distinct_indices) // 2).bit_length(), bool
        )
        occupied[keys & np.uint64(len(occupied) - 1)] = True
        postings, item_bounds, canonical_windows = _build_posting_lists(
            item_indices[starts], distinct_indices
        )
        table = SimpleNamespace(
            width=width,
            occupied=occupied,
            keys=keys[distinct_indices],
            starts=starts[distinct_indices].astype(np.int32),
            item_bounds=item_bounds,
            items=postings,
            alike=canonical_windows,
        )
        tables.append(table)
    item_ids = items["item_id"].combine_chunks()
    return SimpleNamespace(
        vocabulary=words.vocabulary, ids=words.ids, item_ids=item_ids, tables=tables
    )


def _build_posting_lists(
    item_indices: np.ndarray, group_starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each window's deduplicated posting list, its bounds, and its canonical window.

    `item_indices` holds the item of every occurrence, grouped by window and ascending within each
    group; `group_starts` holds the group offsets. The canonical window is the first one with the
    same posting list. All windows of a passage quoted by many items therefore share one list, which
    is read only once per document.
    """
    is_new = np.diff(item_indices, prepend=-1) != 0
    is_new[group_starts] = True
    items = item_indices[is_new].astype(np.int32)
    bounds = np.append(np.cumsum(is_new)[group_starts] - 1, len(items))
    list_ids = to_binary_array(items, bounds).dictionary_encode().indices.to_numpy()
    canonical_windows = np.unique(list_ids, return_index=True)[1][list_ids]
    return items, bounds.astype(np.int32), canonical_windows.astype(np.int32)


def _find_window_occurrences(
    words: WordBatch, hashes: np.ndarray, index: SimpleNamespace, table: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word's position and the window index for each match against `table`."""
    remaining = words.remaining
    keys = hash_windows(hashes, remaining, table.width)
    is_candidate = table.occupied[keys & np.uint64(len(table.occupied) - 1)]
    starts = np.flatnonzero(is_candidate & (remaining >= table.width))
    low, high = (
        np.searchsorted(table.keys, keys[starts], side) for side in ("left", "right")
    )
    starts, windows = np.repeat(starts, high - low), np.repeat(
        low, high - low
    ) + positions_within_groups(high - low)
    for offset in range(table.width):
        doc_words = words.vocabulary.take(words.ids[starts + offset])
        item_words = index.vocabulary.take(index.ids[table.starts[windows] + offset])
        is_match = pc.equal(doc_words, item_words).to_numpy(zero_copy_only=False)
        starts, windows = starts[is_match], windows[is_match]
    return starts, windows


def _scan_batch(shared: Broadcast, has_earlier: bool, docs: pa.RecordBatch) -> Columns:
    index = shared.value
    words, hashes = _split_and_hash_words(docs["text"])
    doc_indices = words.owners
    coverage_deltas = np.zeros(len(hashes) + 1, np.int32)
    doc_item_pairs = [np.empty(0, np.int64)]
    for table in index.tables:
        starts, windows = _find_window_occurrences(words, hashes, index, table)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + table.width] -= 1
        hits = np.unique(doc_indices[starts] << 32 | table.alike[windows])
        hit_docs, windows = np.divmod(hits, 1 << 32)
        posting_starts = table.item_bounds[windows]
        counts = table.item_bounds[windows + 1] - posting_starts
        items = table.items[
            np.repeat(posting_starts, counts) + positions_within_groups(counts)
        ]
        doc_item_pairs.append(np.repeat(hit_docs, counts) << 32 | items)
    if has_earlier:
        spans = docs["_earlier"].field("spans")
        doc_starts = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
        coverage_deltas[
            doc_starts + spans.flatten().field("first_word").to_numpy()
        ] += 1
        coverage_deltas[
            doc_starts + spans.flatten().field("last_word").to_numpy() + 1
        ] -= 1

    is_hit = np.cumsum(coverage_deltas[:-1]) > 0
    first, last = find_runs(is_hit, words.bounds)
    word_offsets = [
        (endpoint - words.bounds[doc_indices[first]]).astype(np.int32)
        for endpoint in (first, last)
    ]
    spans = pa.StructArray.from_arrays(
        words.character_spans(first, last).flatten() + word_offsets,
        ["start", "end", "first_word", "last_word"],
    )
    hit_docs, items = np.divmod(np.unique(np.concatenate(doc_item_pairs)), 1 << 32)
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(doc_indices[is_hit], minlength=len(docs)),
        "item_ids": to_list_array(index.item_ids.take(items), hit_docs, len(docs)),
        "spans": to_list_array(spans, doc_indices[first], len(docs)),
    }
