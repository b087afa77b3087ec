"""A weakly supervised quality classifier, trained without manual labels.

Overlapping heuristic rules vote on every document, and a label model estimates their accuracies.
Its posterior probabilities are the soft labels for a linear model over hashed word features. That
model uses more of the text than the rules do, and scores a corpus many times faster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from starmart.llm.batches import (
    CHUNK_BYTES,
    annotate,
    sample_texts,
    iter_text_chunks,
    sanitize_utf8_text,
)
from starmart.llm.label_model import fit_label_model
from starmart.llm.optimization import dot, logistic_loss, minimize, sigmoid
from starmart.llm.quality_rules import (
    MIN_QUALITY,
    RULES,
    QualityRule,
    compute_rule_votes,
)
from starmart.llm.words import (
    NON_SPACE,
    flatten_to_bytes,
    hash_strings,
    hash_windows,
    is_first_occurrence,
    mix64,
    split_words,
)

TRAINING_BYTES = 6 << 20
NUM_BUCKETS = 1 << 16
MAX_ITERATIONS = 60
REG_PARAM = 0.02
# Smoothing term added to each text's word count, so very short texts score near the prior.
PRIOR_WORDS = 4

SCORER_SCHEMA = "weights binary, bias double"

# ASCII character classes; a word's shape is the set of classes it contains.
CHARACTER_CLASSES = (
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"#*$%&|<>",
    b"-+=/\\_~^@",
    b"()[]{}\"'`",
)
CHARACTER_CLASS_BITS = np.array(
    [
        sum((byte in chars) << bit for bit, chars in enumerate(CHARACTER_CLASSES))
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityScorer:
    """A linear model: the log odds of high quality are `bias` plus the mean per-word `weights`."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        buckets, text_indices, word_counts = _extract_features(texts)
        weight_sums = np.bincount(
            text_indices, self.weights[buckets].sum(axis=0), len(texts)
        )
        return sigmoid(self.bias + weight_sums / (word_counts + PRIOR_WORDS)) * (
            word_counts > 0
        )


def train_quality_scorer(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    training_bytes: int = TRAINING_BYTES,
) -> QualityScorer:
    """Estimate rule accuracies on all `docs`, then fit a scorer to the resulting soft labels.

    The scorer is fitted in one task, on a sample of at most `training_bytes` of distinct texts.
    """
    texts = docs.select(sanitize_utf8_text())
    label_model = fit_label_model(compute_rule_votes(texts, [], rules), len(rules))
    sample = compute_rule_votes(
        sample_texts(texts, training_bytes), ["text"], rules
    ).filter("n_words > 0")
    sample = sample.select("text", label_model.quality(col("votes")).alias("target"))
    prior_log_odds = float(np.log(label_model.shares[0] / label_model.shares[1:].sum()))
    sorted_sample = sample.repartition(1).sortWithinPartitions("text")
    model_rows = sorted_sample.mapInArrow(
        partial(_fit_logistic_regression, prior_log_odds), SCORER_SCHEMA
    ).collect()
    if not model_rows:
        return QualityScorer(np.zeros(NUM_BUCKETS, np.float32), prior_log_odds)
    return QualityScorer(
        np.frombuffer(model_rows[0].weights, np.float32), model_rows[0].bias
    )


def score_quality(docs: DataFrame, scorer: QualityScorer) -> DataFrame:
    """Add a `quality` score from 0 to 1 that depends only on each row's full text.

    A null or blank text scores 0. Duplicate rows and null ids are preserved.
    """
    return annotate(
        docs, lambda chunk: {"quality": scorer.score(chunk["text"])}, "quality double"
    )


def remove_low_quality(
    docs: DataFrame, scorer: QualityScorer, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_quality`."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), scorer)
    return scored.filter(col("quality") >= min_quality).select("row.*")


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's three feature buckets, each word's text index, and per-text word counts.

    The buckets encode the word itself, its shape, and whether it repeats earlier text.
    """
    words = split_words(texts, NON_SPACE)
    text_indices = words.owners
    vocabulary = words.vocabulary
    data, offsets = flatten_to_bytes(vocabulary)
    shapes = np.bitwise_or.reduceat(CHARACTER_CLASS_BITS[data], offsets[:-1])
    for has_case in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title):
        shapes = 2 * shapes + has_case(vocabulary).to_numpy(zero_copy_only=False)

    word_hashes = hash_strings(pc.ascii_lower(vocabulary))[words.ids]
    salted_hashes = word_hashes + mix64(text_indices)
    repeats_previous_word = np.diff(salted_hashes, prepend=np.uint64(0)) == 0
    repeats_trigram = ~is_first_occurrence(
        hash_windows(salted_hashes, words.remaining, 3)
    )
    repetition_hashes = mix64(-1 - np.arange(4))[
        2 * repeats_previous_word + repeats_trigram
    ]
    buckets = (
        np.stack([word_hashes, mix64(shapes)[words.ids], repetition_hashes])
        % NUM_BUCKETS
    )
    return buckets.astype(np.int64), text_indices, words.counts


def _fit_logistic_regression(
    prior_log_odds: float, sample: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit a logistic regression on soft labels, with L2 regularisation towards the prior."""
    initial_params = np.append(np.zeros(NUM_BUCKETS), prior_log_odds)
    blocks = [
        (*_build_frequency_matrix(chunk["text"]), chunk["target"].to_numpy())
        for batch in sample
        for chunk in iter_text_chunks(batch, CHUNK_BYTES)
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        gradient = REG_PARAM * (params - initial_params)
        total_loss = dot(gradient, params - initial_params) / 2
        for rows, buckets, frequencies, targets in blocks:
            log_odds = params[-1] + np.bincount(
                rows, frequencies * params[buckets], len(targets)
            )
            losses, errors = logistic_loss(log_odds, targets)
            total_loss += losses.sum()
            gradient[:-1] += np.bincount(
                buckets, frequencies * errors[rows], NUM_BUCKETS
            )
            gradient[-1] += errors.sum()
        return total_loss, gradient

    fitted_params = minimize(objective, initial_params, MAX_ITERATIONS)
    weights = fitted_params[:-1].astype(np.float32)
    yield pa.record_batch({"weights": [weights.tobytes()], "bias": fitted_params[-1:]})


def _build_frequency_matrix(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-bucket frequency matrix in COO format: rows, columns and values."""
    buckets, text_indices, word_counts = _extract_features(texts)
    flat_indices, occurrences = np.unique(
        text_indices * NUM_BUCKETS + buckets, return_counts=True
    )
    rows, columns = np.divmod(flat_indices, NUM_BUCKETS)
    return rows, columns, occurrences / (word_counts[rows] + PRIOR_WORDS)
