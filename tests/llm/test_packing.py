"""Test that sequence packing round-trips exactly and fills each bin optimally."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries, tokenization
from starmart.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from starmart.llm.tokenization import BatchEncoder, tokenize_pieces
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_table


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_chunks(rows, tokenizer_path, eos_id, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequence_tokens(packed_df):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    end_offsets = defaultdict(int)
    for chunk in (
        packed_df.select("sequence_id", "offset", "length").orderBy("offset").collect()
    ):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    return list(end_offsets.values())


def test_sample_corpus_packs_near_optimally(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    chunks = compute_expected_chunks(rows, get_tokenizer_path(), 0, 2048)
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*c[:4], zlib.crc32(c[4])) for c in chunks],
    )
    sizes = count_sequence_tokens(packed_df)
    assert max(sizes) <= 2048 and len(sizes) <= 1.005 * sum(sizes) / 2048 + 1


def test_packing_round_trips_edge_case_rows(corpus):
    rng = random.Random(5)
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(rng, rng.choice([1, 1, 9, 40]))) for n in range(200)),
    ]
    expected = list(compute_expected_chunks(rows, path, 50256, 256))
    packed_df = pack_pieces(tokenize_pieces(corpus(rows), path, 50256, 256), 256)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert max(count_sequence_tokens(packed_df)) <= 256
    unpacked = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        unpacked.update(zip(sequence.doc_ids, (chunk.tobytes() for chunk in chunks)))
    assert unpacked == Counter((chunk[0], chunk[4]) for chunk in expected)


def test_encoding_by_word_matches_whole_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_CACHED_WORDS", 900)
    rng = random.Random(6)
    fragments = [
        *" \t\n\r\v\x1c\x85\u00a0\u2003",
        "It",
        "'s",
        "ΣΑΣ",
        "İ",
        "e",
        "\u0301",
        "12",
        "!?",
        "😀",
    ]
    fragments += [" ", " ", "<|endoftext|>", "日本"]
    encoder = BatchEncoder(Tokenizer.from_file(get_tokenizer_path()).to_str())
    for count in (200, 200, 200, 0):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(20)))
                for _ in range(count)
            ),
        ]
        texts = pa.array(texts, pa.string())
        for actual, expected in zip(
            encoder.encode_by_word(texts), encoder.encode_whole(texts)
        ):
            assert actual.tolist() == expected.tolist()


def test_subset_sum_matches_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        lengths, capacity = [rng.randint(1, 30) for _ in range(8)], rng.randrange(70)
        subset_sums = (
            sum(subset) for size in range(9) for subset in combinations(lengths, size)
        )
        selected = solve_subset_sum(Counter(lengths), capacity)
        assert selected <= Counter(lengths)
        assert sum(selected.elements()) == max(
            total for total in subset_sums if total <= capacity
        )


def test_bin_plan_stays_small_for_billions_of_chunks():
    rng = random.Random(8)
    histogram = {length: rng.randrange(10**9 // length) for length in range(1, 513)}
    plan = list(plan_bins(histogram, 512))
    packed_counts = Counter()
    for pattern, num_bins in plan:
        packed_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram) and len(plan) < 4 * 512


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )
