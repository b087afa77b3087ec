"""Text shingling, MinHash signatures, and exact Jaccard similarity within small groups."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.words import (
    NON_SPACE,
    counts_to_bounds,
    group_sums,
    hash_windows,
    mix64,
    split_words,
)

SIGNATURE_SIZE = 128
SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Flattened sets of 64-bit shingle hashes. Set `i` is `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        halves = [
            group_sums(values, self.bounds)
            for values in (self.hashes, mix64(self.hashes))
        ]
        return np.stack(halves, axis=1)

    def signatures(self) -> np.ndarray:
        """Return each set's MinHash signature, with one 32-bit value per fixed permutation."""
        min_hashes = np.zeros((SIGNATURE_SIZE, len(self.sizes)), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        permuted = np.empty_like(self.hashes)
        for row, multiplier in zip(min_hashes, mix64(np.arange(SIGNATURE_SIZE)) | 1):
            np.multiply(self.hashes, multiplier, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, self.bounds[non_empty])
        return mix64(min_hashes.T).astype(np.uint32, order="C")

    def links(self, threshold: Fraction) -> np.ndarray:
        """Return the adjacency matrix of sets with Jaccard similarity of at least `threshold`."""
        sizes = self.sizes
        order = np.argsort(self.hashes)
        is_duplicate = np.diff(self.hashes[order]) == 0
        equals_prev = np.append(False, is_duplicate)
        equals_next = np.append(is_duplicate, False)
        is_shared = (equals_prev | equals_next)[: len(order)]
        rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
        columns = np.cumsum(~equals_prev[: len(order)][is_shared]) - 1

        intersection = np.zeros((len(sizes), len(sizes)), np.int64)
        block_bounds = np.flatnonzero(
            np.diff(columns // SHINGLES_PER_PRODUCT, prepend=-1, append=-1)
        )
        for start, end in pairwise(block_bounds):
            block_columns = columns[start:end] - columns[start]
            incidence = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
            incidence[rows[start:end], block_columns] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        union = sizes[:, None] + sizes - intersection
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of `width`-word shingles after lowercasing ASCII letters.

    A shorter text yields one shingle of all its words. Null or blank text yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts), NON_SPACE)
    remaining, counts = words.remaining, words.counts
    is_start = remaining >= np.repeat(np.minimum(counts, width), counts)
    hashes = hash_windows(words.hashes(), remaining, width)[is_start]
    bounds = counts_to_bounds(is_start)[words.bounds]
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return ShingleSets(hashes[is_first[:-1]], counts_to_bounds(is_first)[bounds])


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. `adjacency` must be symmetric."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        min_roots = np.minimum(min_roots, roots)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
