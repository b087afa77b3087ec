"""Vectorized word splitting and hashing for batches of texts, with no per-word Python overhead."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of word bytes. All separators are ASCII, so multi-byte characters are never split.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Common non-ASCII punctuation, which stays attached to adjacent words after splitting.
WIDE_PUNCTUATION = "¡¿«»‹›‘’‚“”„–—…·•、。，！？：；\u00a0"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Text `i` contains words `bounds[i]:bounds[i + 1]`.

    `ids` index into `vocabulary`, the distinct words. `starts` and `ends` are offsets into `data`,
    the concatenated UTF-8 bytes of all texts, where text `i` begins at `offsets[i]`.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    @property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.ids))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]

    def frequencies(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the occurrences of each vocabulary entry among the words in `selection`."""
        return np.bincount(self.ids[selection], minlength=len(self.vocabulary))

    def character_spans(self, first: np.ndarray, last: np.ndarray) -> pa.StructArray:
        """Convert word ranges to `start` and exclusive `end` code point offsets in their text."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_char_offsets(
            self.offsets[np.searchsorted(self.bounds, first, "right") - 1]
        )
        fields = [
            to_char_offsets(self.starts[first]) - text_starts,
            to_char_offsets(self.ends[last]) - text_starts,
        ]
        return pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], ["start", "end"]
        )


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `strings` and their offsets. Null is treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values, splitting runs at `bounds`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group, given consecutive group sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def split_words(texts: pa.Array, word_bytes: bytes) -> WordBatch:
    """Split each text into maximal runs of `word_bytes`. Null text yields no words."""
    data, offsets = flatten_to_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    starts, inclusive_ends = find_runs(in_word, offsets)
    ends = inclusive_ends + 1
    buffers = [
        None,
        pa.py_buffer(counts_to_bounds(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    ids = encoded.indices.to_numpy()
    bounds = np.searchsorted(starts, offsets)
    return WordBatch(encoded.dictionary, ids, bounds, starts, ends, data, offsets)


def normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and trim the surrounding non-ASCII punctuation."""
    return pc.utf8_trim(pc.utf8_lower(vocabulary), WIDE_PUNCTUATION)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group of consecutive `values`, modulo 2**64. Groups may be empty."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = flatten_to_bytes(strings)
    return mix64(
        group_sums(
            mix64(positions_within_groups(np.diff(offsets)) << 8 | data), offsets
        )
    )


def hash_windows(hashes: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width`-word window starting at each word, truncated at the end of its text."""
    windows = np.zeros(len(hashes), np.uint64)
    for offset, weight in enumerate(mix64(np.arange(min(width, len(hashes)))) | 1):
        n_windows = len(hashes) - offset
        term = hashes[offset:] * weight
        term[remaining[:n_windows] <= offset] = 0
        windows[:n_windows] += term
    return mix64(windows)


def is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each key."""
    mask = np.zeros(len(keys), bool)
    mask[np.unique(keys, return_index=True)[1]] = True
    return mask
