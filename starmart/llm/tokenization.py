"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.llm.batches import (
    CHUNK_BYTES,
    Columns,
    to_binary_array,
    select_id_and_text,
    map_batches,
)
from starmart.llm.words import (
    NON_SPACE,
    counts_to_bounds,
    positions_within_groups,
    split_words,
)

SEQUENCE_TOKENS = 2048
ID_DTYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.uint32())

# Encoding by word does one cache lookup per chunk, so larger chunks amortize the cost.
WORD_CHUNK_BYTES = 6 << 20
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_BYTES = 64 << 20
TEXTS_PER_CALL = 4096

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Encode each text, append `eos_token_id`, and split the ids into pieces of up to `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Null text is treated as empty and yields only `eos_token_id`.
    Rows are encoded independently, including duplicates and null ids. `tokenizer_path` points to a
    `tokenizers` JSON file, which is read on the driver and broadcast to the executors.

    `by_word` encodes each distinct word only once, which is several times faster. It produces the
    same ids only if the tokenizer splits on whitespace and discards it.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(definition=definition, encoder=None)
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        # Python workers reuse broadcast values across tasks, which preserves the encoder's cache.
        state = broadcast_state.value
        state.encoder = state.encoder or BatchEncoder(state.definition)
        encode = state.encoder.encode_by_word if by_word else state.encoder.encode_whole
        ids, bounds = encode(chunk["text"])
        ids = np.insert(ids.astype(ID_DTYPE, copy=False), bounds[1:], eos_token_id)
        token_counts = np.diff(bounds) + 1
        piece_counts = -(-token_counts // max_tokens)
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = positions_within_groups(piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": to_binary_array(ids, counts_to_bounds(lengths)),
        }

    chunk_bytes = WORD_CHUNK_BYTES if by_word else CHUNK_BYTES
    return map_batches(
        select_id_and_text(docs), tokenize_chunk, PIECE_SCHEMA, chunk_bytes
    )


class BatchEncoder:
    """A tokenizer wrapper that encodes texts into a flat array of token ids and per-text bounds."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cached_words = pa.array([], pa.large_string())
        self.cached_ids = pa.array([], ID_LIST_TYPE)

    def encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full, bypassing the word cache."""
        id_lists = self._encode(texts.fill_null(""))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word, calling the tokenizer only on cache misses.

        Entries are never evicted, since a full cache already holds the common words.
        """
        words = split_words(texts, NON_SPACE)
        cache_indices = (
            pc.index_in(words.vocabulary, self.cached_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.cached_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.vocabulary.take(cache_misses)
        id_lookup = pa.concat_arrays([self.cached_ids, self._encode(new_words)])
        cache_bytes = id_lookup.nbytes + self.cached_words.nbytes + new_words.nbytes
        if len(id_lookup) <= MAX_CACHED_WORDS and cache_bytes <= MAX_CACHED_BYTES:
            self.cached_words = pa.concat_arrays([self.cached_words, new_words])
            self.cached_ids = id_lookup
        id_lists = id_lookup.take(cache_indices[words.ids])
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[words.bounds]

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], ID_LIST_TYPE)]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = (
                texts.slice(start, TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        return pa.concat_arrays(parts)
