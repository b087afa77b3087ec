"""Language identification for documents that may mix several languages.

A word's likelihood under a language is computed from its byte n-grams. Each document is modelled as
a mixture of languages, with weights estimated by expectation-maximisation. Starting from the best
single language, others are added greedily while the log-likelihood gain exceeds a penalty.
The approach follows Lui, Lau and Baldwin (TACL 2014).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.llm.batches import (
    CHUNK_BYTES,
    Columns,
    annotate,
    to_list_array,
    iter_text_chunks,
    sanitize_utf8_text,
)
from starmart.llm.words import (
    ALPHANUMERIC,
    counts_to_bounds,
    flatten_to_bytes,
    normalize_words,
    positions_within_groups,
    split_words,
)

UNDETERMINED = "und"
# The model has 2 ** BUCKET_BITS float32 values per language, so 64 MB at most.
MAX_LANGUAGES = 256
BUCKET_BITS = 16
MAX_NGRAM_ORDER = 4
# Knuth's multiplier for hashing 32-bit keys.
HASH_MULTIPLIER = np.uint32(2654435761)
# Interpolation weight of the all-language background in each language's n-gram distribution.
SMOOTHING = 0.01
# Floor on a word's likelihood relative to its best language, since it may be a name or a loanword.
LOANWORD_LIKELIHOOD = 1e-3

MAX_ITERATIONS = 50
TOLERANCE = 1e-3
# Each added language must raise the log-likelihood of n words by FIXED + log(n) / 2 + n * PER_WORD.
PENALTY_FIXED = 6.0
PENALTY_PER_WORD = 0.02

RESULT_SCHEMA = """
    language string, language_score double,
    languages array<struct<language: string, share: double>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-gram buckets, with one row per language in `languages`."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> Columns:
        """Compute the columns added by `identify_languages` for a batch of texts."""
        labels = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        valid_indices = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if len(valid_indices) and self.languages:
            words = split_words(texts.take(valid_indices), ALPHANUMERIC)
            likelihoods = self._likelihoods(words.vocabulary).take(words.ids, axis=1)
            mixtures, scores[valid_indices] = select_mixtures(likelihoods, words.counts)
            shares[valid_indices, :-1] = mixtures.T

        text_indices, language_indices = np.nonzero(shares)
        order = np.lexsort([-shares[text_indices, language_indices], text_indices])
        text_indices = text_indices[order]
        language_indices = language_indices[order]
        fields = [
            labels.take(language_indices),
            pa.array(shares[text_indices, language_indices]),
        ]
        primary_indices = np.where(
            shares.any(axis=1), shares.argmax(axis=1), len(self.languages)
        )
        return {
            "language": labels.take(primary_indices),
            "language_score": scores,
            "languages": to_list_array(
                pa.StructArray.from_arrays(fields, ["language", "share"]),
                text_indices,
                len(texts),
            ),
        }

    def _likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's likelihood under each language, relative to its best language."""
        buckets, counts = _hash_ngrams(vocabulary)
        starts = counts_to_bounds(counts)[:-1]
        byte_log_probs = (
            row.take(buckets).sum(axis=0) for row in self.log_probabilities
        )
        word_log_probs = np.stack(
            [np.add.reduceat(row, starts) for row in byte_log_probs]
        )
        # Every byte appears in n-grams of all orders, so rescale to avoid overcounting it.
        return np.exp(
            (word_log_probs - word_log_probs.max(axis=0)) / MAX_NGRAM_ORDER
        ) + np.float32(LOANWORD_LIKELIHOOD)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of each full `text`, grouped by `lang`.

    Rows with a null in either column are ignored, and duplicate rows are counted every time.
    Raises ValueError if there are more than MAX_LANGUAGES distinct labels.
    """
    labelled_docs = docs.select(
        sanitize_utf8_text(), col("lang").cast("string").alias("lang")
    ).dropna()
    labels = labelled_docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} distinct values")
    languages = tuple(sorted(label for (label,) in labels))
    shape = (len(languages), 1 << BUCKET_BITS)

    def count_partition_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_chunks(batch, 4 * CHUNK_BYTES)
        ):
            for language in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                totals[languages.index(language.as_py())] += _count_ngrams(texts)
        cells = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": cells, "count": totals.ravel()[cells].astype(np.int64)}
        )

    cell_counts = (
        labelled_docs.mapInArrow(count_partition_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    language_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background_probs = (language_probs.sum(axis=0) + 1 / shape[1]) / (
        len(languages) + 1
    )
    smoothed_probs = (1 - SMOOTHING) * language_probs + SMOOTHING * background_probs
    return LanguageModel(languages, np.log(smoothed_probs).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the primary `language`, its `language_score`, and `languages` by descending share.

    The score, from 0 to 1, is the primary language's share, discounted by the probability that the
    text is in none of the selected languages. Ties are broken by label sort order. A text that is
    null or has no letters gets "und" with score 0, as does every text if the model has no languages.
    Each row is classified independently on its full text; duplicate rows and null ids pass through.
    """
    chunk_bytes = 8 * CHUNK_BYTES // max(len(model.languages), 8)
    return annotate(
        docs, lambda chunk: model.identify(chunk["text"]), RESULT_SCHEMA, chunk_bytes
    )


def select_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select languages greedily and return the mixture weights (one column per text) and scores.

    `likelihoods` has a row per language and a column per word; text `i` has `counts[i] > 0` words.
    """
    starts = counts_to_bounds(counts)[:-1]
    text_indices = np.arange(len(counts))
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), starts, axis=1, dtype=float
    )
    mixtures = np.zeros(monolingual_loglik.shape)
    best_loglik = monolingual_loglik.max(axis=0)
    mixtures[monolingual_loglik.argmax(axis=0), text_indices] = 1
    posterior = np.exp(monolingual_loglik - best_loglik)

    # The mixture of all languages ranks the candidates and gives an upper bound on the gain.
    full_mixtures, upper_bound = fit_mixtures(
        likelihoods, counts, np.ones(monolingual_loglik.shape, bool)
    )
    penalty = PENALTY_FIXED + np.log(counts) / 2 + PENALTY_PER_WORD * counts
    is_active = upper_bound - best_loglik > penalty
    while is_active.any():
        allowed = mixtures > 0
        allowed[np.where(allowed, -1, full_mixtures).argmax(axis=0), text_indices] = (
            True
        )
        active_likelihoods = likelihoods[:, np.repeat(is_active, counts)]
        new_mixtures, new_loglik = fit_mixtures(
            active_likelihoods, counts[is_active], allowed[:, is_active]
        )
        is_better = new_loglik - best_loglik[is_active] > penalty[is_active]
        is_active[is_active] = is_better
        mixtures[:, is_active], best_loglik[is_active] = (
            new_mixtures[:, is_better],
            new_loglik[is_better],
        )
        is_active &= upper_bound - best_loglik > penalty
    confidence = (posterior * (mixtures > 0)).sum(axis=0) / posterior.sum(axis=0)
    return mixtures, np.minimum(mixtures.max(axis=0) * confidence, 1)


def fit_mixtures(
    likelihoods: np.ndarray, counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture of `allowed` languages by EM; return weights and log-likelihoods.

    Each text stops iterating as soon as its own weights converge, independently of the others.
    """
    mixtures = allowed / allowed.sum(axis=0)
    log_likelihoods = np.zeros(len(counts))
    active = np.arange(len(counts))
    for iterations_left in reversed(range(MAX_ITERATIONS)):
        starts = counts_to_bounds(counts)[:-1]
        joint = np.repeat(mixtures[:, active].astype(np.float32), counts, axis=1)
        joint *= likelihoods
        totals = joint.sum(axis=0)
        joint /= totals
        updated = np.add.reduceat(joint, starts, axis=1) / counts
        is_unconverged = np.abs(updated - mixtures[:, active]).max(axis=0) > TOLERANCE
        mixtures[:, active] = updated / updated.sum(axis=0)
        log_likelihoods[active] = np.add.reduceat(np.log(totals), starts, dtype=float)
        if not (iterations_left and is_unconverged.any()):
            return mixtures, log_likelihoods
        if not is_unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(is_unconverged, counts), axis=1
            )
            active = active[is_unconverged]
            counts = counts[is_unconverged]


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams that end at each byte of each word, including a trailing space.

    Returns the bucket indices, with one row per n-gram order, and the number of columns per word.
    """
    data, offsets = flatten_to_bytes(normalize_words(vocabulary))
    counts = np.diff(offsets) + 1
    padded = np.insert(data, offsets[1:], ord(" ")).astype(np.uint32)
    positions = positions_within_groups(counts)
    ngrams = np.zeros(len(padded), np.uint32)
    bucket_rows = []
    for lag in range(MAX_NGRAM_ORDER):
        ngrams = ngrams << 8 | np.where(
            positions >= lag, np.roll(padded, lag), ord(" ")
        )
        bucket_rows.append(ngrams * HASH_MULTIPLIER >> 32 - BUCKET_BITS)
    return np.stack(bucket_rows).astype(np.intp), counts


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    words = split_words(texts, ALPHANUMERIC)
    buckets, counts = _hash_ngrams(words.vocabulary)
    weights = np.repeat(words.frequencies().astype(float), counts)
    return sum(np.bincount(row, weights, 1 << BUCKET_BITS) for row in buckets)
