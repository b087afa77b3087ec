"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import decontamination, queries
from starmart.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from starmart.llm.sql import BENCHMARK_OVERLAP
from starmart.session import create_literal_df
from tests.helpers import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, words

RNG = random.Random(4)
LONG = " ".join(words(RNG, 30))
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, LONG[:90]),
    (9, LONG[:90]),
    (2, "Née à Paris?"),
    (None, "no id here"),
]
BENCHMARK_ITEMS += [(3, None), (4, "?!"), (5, "a b " * 8)]
ROWS = [
    (1, f"Émile wrote: {LONG.upper().replace(' ', ', ')}!"),
    (2, " ".join(LONG.split()[:9])),
    (3, " ".join(LONG.split()[9:18])),
    (4, "Elle est Née_à-PARIS, dit-on. NÉE À PARIS. née à paris"),
    (5, "There is no id here"),
    *((n, " ".join(RNG.choices(["a b", "a b a b", "b"], k=9))) for n in range(10, 40)),
    *EDGE_CASE_ROWS,
]


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(text):
    tokens = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in (
        (item_id, split(item)) for item_id, item in BENCHMARK_ITEMS if split(item)
    ):
        width = min(len(item), 10)
        ngrams = {tuple(item[n : n + width]) for n in range(len(item) - width + 1)}
        for start in (
            n for n in range(len(tokens)) if tuple(tokens[n : n + width]) in ngrams
        ):
            hit_positions |= set(range(start, start + width))
            item_ids.add(item_id)
    return len(tokens), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.fixture(scope="module")
def items(spark):
    rows = ({"item_id": item_id, "text": text} for item_id, text in BENCHMARK_ITEMS)
    return create_literal_df(spark, rows, "item_id bigint, text string")


def assert_expected_contamination(df):
    expected = [
        (doc_id, *compute_expected_contamination(text)) for doc_id, text in ROWS
    ]
    assert_rows(df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_matches_are_independent_of_broadcast_shard_count(corpus, items, shard_bytes):
    result = find_contamination(corpus(ROWS), items, shard_bytes=shard_bytes)
    assert "Exchange" not in get_physical_plan(result)
    assert_expected_contamination(result)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_keep_text_false_drops_text_column(corpus, items, shard_bytes):
    result = find_contamination(
        corpus(ROWS), items, shard_bytes=shard_bytes, keep_text=False
    )
    assert "text" not in result.columns
    assert_expected_contamination(result)


def test_items_sharing_a_passage_are_listed_once_per_document():
    passage = " ".join(f"word{n}" for n in range(200))
    item_ids = [str(n) for n in range(300)]
    items_table = pa.table(
        {"item_id": item_ids, "text": [f"{passage} {n}" for n in item_ids]}
    )
    broadcast = SimpleNamespace(value=decontamination._index(items_table, 10))
    tracemalloc.start()
    result = decontamination._scan_batch(
        broadcast, False, pa.record_batch({"text": [passage] * 50})
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result["item_ids"].to_pylist() == [item_ids] * 50
    assert peak_bytes < 8 << 20


def test_hash_collisions_do_not_affect_matches(corpus, items, monkeypatch):
    original_hash = decontamination.hash_windows
    monkeypatch.setattr(
        decontamination,
        "hash_windows",
        lambda *args: original_hash(*args) % np.uint64(16),
    )
    assert_expected_contamination(find_contamination(corpus(ROWS), items))


def test_removes_contaminated_spans_or_documents(corpus, items):
    docs_df = corpus([*ROWS[:4], (6, None)])
    redacted_df = remove_contaminated_spans(docs_df, items)
    expected = [
        (1, "Émile wrote: !"),
        *ROWS[1:3],
        (4, "Elle est , dit-on. NÉE À PARIS. "),
        (6, None),
    ]
    assert redacted_df.columns == docs_df.columns
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    uncontaminated_df = remove_contaminated_documents(docs_df, items).select(
        "doc_id", "spans"
    )
    assert_rows(uncontaminated_df, [(2, "spans"), (3, "spans"), (6, "spans")])


def test_empty_tables(corpus, items):
    assert find_contamination(corpus([]), items).isEmpty()
    assert find_contamination(corpus(ROWS[:1]), items.limit(0)).first().n_hit == 0


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir), BENCHMARK_OVERLAP, sample_dir
    )
