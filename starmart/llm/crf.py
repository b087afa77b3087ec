"""A linear-chain conditional random field with two tags: outside (0) and inside (1) a span.

Based on Lafferty, McCallum and Pereira (2001). Features are hashes of each word and of its byte
prefixes and suffix, so that unseen inflections of a known word are still recognised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.optimization import dot, minimize
from starmart.llm.words import (
    WordBatch,
    flatten_to_bytes,
    normalize_words,
    mix64,
    positions_within_groups,
)

NUM_BUCKETS = 1 << 20
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
SUFFIX_BYTES = 3
REG_PARAM = 0.1
MAX_ITERATIONS = 40
MAX_LOG_POTENTIAL = 30.0
PRIOR_LOG_ODDS = -6.0

# The state before a text's first word. It can be the source of a transition, but never the target.
START_STATE = 2
NUM_TRANSITIONS = 3 * 2


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF span tagger.

    `weights` are the feature weights for the inside tag. `transitions[a, b]` scores the transition
    from `a` (a tag or `START_STATE`) to tag `b`.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return each word's marginal probability of being inside a span, given its whole text."""
        scores = self.weights[
            extract_word_features(words.vocabulary) % NUM_BUCKETS
        ].sum(axis=0, dtype=float)
        return forward_backward(
            scores[words.ids], _text_start_mask(words), self.transitions
        )[0]


def extract_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one column of feature hashes per word: the full word, its prefixes, then its suffix."""
    data, offsets = flatten_to_bytes(normalize_words(vocabulary))
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = np.diff(offsets)

    def cumulative_hash(positions: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(mix64(positions << 8 | data)))

    positions = positions_within_groups(lengths)
    forward = cumulative_hash(positions)
    backward = cumulative_hash(positions - np.repeat(lengths, lengths))
    prefix_ends = (np.minimum(starts + size, ends) for size in PREFIX_BYTES)
    features = [forward[stop] - forward[starts] for stop in (ends, *prefix_ends)]
    features.append(backward[ends] - backward[np.maximum(ends - SUFFIX_BYTES, starts)])
    return mix64(
        np.stack(features) + np.arange(len(features), dtype=np.uint64)[:, None]
    )


def fit_tagger(examples: list[tuple[WordBatch, np.ndarray]]) -> CrfTagger:
    """Fit a tagger by L2-regularised maximum likelihood on batches with one binary tag per word."""
    features = [
        extract_word_features(words.vocabulary) % NUM_BUCKETS for words, _ in examples
    ]
    is_used = np.zeros(NUM_BUCKETS, bool)
    for buckets in features:
        is_used[buckets] = True
    bucket_to_index = np.cumsum(is_used) - 1
    chunks = [
        (
            bucket_to_index[buckets],
            words.ids,
            _text_start_mask(words),
            tags.astype(np.int64),
        )
        for buckets, (words, tags) in zip(features, examples)
    ]
    initial_params = np.append([0, PRIOR_LOG_ODDS] * 3, np.zeros(is_used.sum()))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[:NUM_TRANSITIONS].reshape(3, 2)
        weights = params[NUM_TRANSITIONS:]
        gradient = REG_PARAM * (params - initial_params)
        loss = dot(gradient, params - initial_params) / 2
        for feature_ids, word_ids, start_mask, tags in chunks:
            scores = weights[feature_ids].sum(axis=0)[word_ids]
            marginals, expected_counts, log_partition = forward_backward(
                scores, start_mask, transitions
            )
            previous_states = np.where(start_mask, START_STATE, np.roll(tags, 1))
            observed_counts = np.bincount(
                2 * previous_states + tags, minlength=NUM_TRANSITIONS
            )
            loss += (
                log_partition
                - dot(scores, tags)
                - observed_counts @ transitions.ravel()
            )
            errors = np.tile(
                np.bincount(word_ids, marginals - tags, feature_ids.shape[1]),
                len(feature_ids),
            )
            gradient[:NUM_TRANSITIONS] += expected_counts.ravel() - observed_counts
            gradient[NUM_TRANSITIONS:] += np.bincount(
                feature_ids.ravel(), errors, len(weights)
            )
        return loss, gradient

    fitted_params = minimize(objective, initial_params, MAX_ITERATIONS)
    weights = np.zeros(NUM_BUCKETS, np.float32)
    weights[is_used] = fitted_params[NUM_TRANSITIONS:]
    return CrfTagger(weights, fitted_params[:NUM_TRANSITIONS].reshape(3, 2))


def forward_backward(
    scores: np.ndarray, start_mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run exact inference on a batch of texts; `start_mask` marks the first word of each.

    Returns the probability of the inside tag for each word, the expected count of each transition,
    and the sum of the texts' log partition functions.

    Each word has a 2 x 2 matrix of potentials indexed by previous and current tag. For the first
    word of a text the rows are equal, which makes it independent of the preceding text, so all
    texts can be processed as one chain.
    """
    if not len(scores):
        return scores, np.zeros((3, 2)), 0.0
    scores = scores.astype(float)
    transition_potentials = np.exp(_clip_log_potentials(transitions))
    factors = np.empty((2, 2, len(scores)))
    factors[...] = transition_potentials[:START_STATE, :, None]
    factors[..., start_mask] = transition_potentials[START_STATE, :, None]
    factors[:, 1] *= np.exp(_clip_log_potentials(scores))

    forward_messages = _compute_messages(factors)
    backward_messages = _compute_messages(factors.transpose(1, 0, 2)[..., ::-1])[
        :, ::-1
    ]
    factors *= forward_messages[:, None]
    log_partition = np.log(factors.sum(axis=(0, 1))).sum()
    log_partition += np.maximum(scores - MAX_LOG_POTENTIAL, 0).sum()
    factors *= backward_messages
    factors /= factors.sum(axis=(0, 1))
    start_counts = factors[..., start_mask].sum(axis=2)
    expected_counts = np.vstack(
        [factors.sum(axis=2) - start_counts, start_counts.sum(axis=0)]
    )
    return factors[0, 1] + factors[1, 1], expected_counts, log_partition


def _compute_messages(factors: np.ndarray) -> np.ndarray:
    """Return the normalised incoming message for each factor in a chain; the first is uniform.

    Multiplies adjacent factors pairwise and recurses on the half-length chain. The total work is
    linear, and takes a logarithmic number of array operations instead of a loop over the words.
    """
    messages = np.full(factors.shape[1:], 0.5)
    if factors.shape[2] > 1:
        even, odd = factors[..., ::2], factors[..., 1::2]
        paired_even = even[..., : odd.shape[2]]
        products = even.copy()
        products[..., : odd.shape[2]] = (
            paired_even[:, :1] * odd[0] + paired_even[:, 1:] * odd[1]
        )
        products /= products.sum(axis=(0, 1))
        messages[:, ::2] = incoming = _compute_messages(products)
        outgoing = (incoming[:, None, : odd.shape[2]] * paired_even).sum(axis=0)
        messages[:, 1::2] = outgoing / outgoing.sum(axis=0)
    return messages


def _clip_log_potentials(log_potentials: np.ndarray) -> np.ndarray:
    return np.clip(log_potentials, -MAX_LOG_POTENTIAL, MAX_LOG_POTENTIAL)


def _text_start_mask(words: WordBatch) -> np.ndarray:
    mask = np.zeros(len(words.ids) + 1, bool)
    mask[words.bounds] = True
    return mask[:-1]
