"""Toxicity scoring from the marginals of a conditional random field (CRF) that tags toxic words.

The tagger is trained on word-level labels. If only document-level labels are available, words are
labelled by distant supervision: a word in a toxic document is toxic if its stem is a cue, meaning
it is far more frequent in toxic documents than in clean ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from starmart.llm.batches import (
    Columns,
    annotate,
    to_list_array,
    select_id_and_text,
    sample_texts,
    iter_text_chunks,
)
from starmart.llm.crf import CrfTagger, fit_tagger, extract_word_features
from starmart.llm.optimization import logistic_loss, minimize, sigmoid
from starmart.llm.words import (
    ALPHANUMERIC,
    WordBatch,
    hash_windows,
    is_first_occurrence,
    find_runs,
    split_words,
)
from starmart.operators.reshape import union_all
from starmart.session import materialize

TRAINING_DOCUMENTS = 20_000
TRAINING_BYTES = 6 << 20
# Inference stores about 20 values per word, so keep chunks small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

MIN_CUE_COUNT = 3
MIN_CUE_RATIO = 8.0
# Minimum log-likelihood ratio against the null hypothesis of equal frequency in both classes.
MIN_CUE_EVIDENCE = 9.0

MIN_MARGINAL = 0.05
# Under the prior, a document with about 1.5 toxic words scores 0.5, regardless of its length.
PRIOR_COEFFICIENTS = np.array([-4.0, 4.5, 0.0])
PRIOR_STRENGTH = 0.3
TYPICAL_WORDS = 300

SCORE_SCHEMA = (
    "toxicity double, toxic_words double, spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic `coefficients` that map its marginals to a document score."""

    tagger: CrfTagger
    coefficients: np.ndarray

    def judge(self, texts: pa.Array) -> Columns:
        """Score a batch of texts and return the columns that `score_toxicity` adds."""
        words = split_words(texts, ALPHANUMERIC)
        marginals = self.tagger.marginals(words)
        doc_indices = words.owners
        expected_counts = _expected_toxic_word_counts(words, marginals)
        first, last = find_runs(marginals >= 0.5, words.bounds)
        scores = sigmoid(
            _build_calibration_features(expected_counts, words.counts)
            @ self.coefficients
        )
        return {
            "toxicity": scores * (words.counts > 0),
            "toxic_words": expected_counts,
            "spans": to_list_array(
                words.character_spans(first, last), doc_indices[first], len(texts)
            ),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training_documents: int = TRAINING_DOCUMENTS,
    training_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label (0 or 1) in `labels`.

    An optional `spans` column (`start` and `end`, in code points) provides word-level labels. The
    model is fitted on a sample capped at `training_documents` and `training_bytes`, half for each
    class, and calibrated to the toxic rate across all labels. Conflicting labels resolve to toxic;
    null labels, ids and texts are ignored. Without toxic examples, the model flags nothing as
    toxic.
    """
    span_cols = [name for name in labels.columns if name == "spans"]
    label = F.max(struct(col("toxic").cast("int").alias("toxic"), *span_cols)).alias(
        "label"
    )
    labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(label)
    )
    labels = labels.select("doc_id", "label.*")
    sample = _sample_labelled_texts(
        docs, labels, training_documents // 2, training_bytes // 2
    )
    chunks = [
        chunk
        for batch in sample.to_batches()
        for chunk in iter_text_chunks(batch, CHUNK_BYTES)
    ]
    word_batches = [split_words(chunk["text"], ALPHANUMERIC) for chunk in chunks]
    if not chunks:
        return ToxicityModel(fit_tagger([]), PRIOR_COEFFICIENTS)

    if span_cols:
        tags = [
            _tags_from_spans(words, chunk["spans"])
            for words, chunk in zip(word_batches, chunks)
        ]
    else:
        tags = _tags_from_cues(
            word_batches, [chunk["toxic"].to_numpy() == 1 for chunk in chunks]
        )
    tagger = fit_tagger(list(zip(word_batches, tags)))
    toxic_rate = labels.agg(avg("toxic")).first()[0]
    return ToxicityModel(
        tagger, _calibrate(tagger, word_batches, sample["toxic"].to_numpy(), toxic_rate)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, the expected number of `toxic_words`, and their `spans`.

    Spans are runs of words with a toxic probability of at least 0.5, with offsets in code points.
    Each row is scored independently on its full text; text without words scores 0. Duplicate rows
    and null ids pass through.
    """
    return annotate(
        docs, lambda chunk: model.judge(chunk["text"]), SCORE_SCHEMA, CHUNK_BYTES
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to `max_rows` and `max_bytes` of text per class, without shuffling the corpus."""
    class_filters = ("toxic = 0", "toxic = 1")
    sample_key = xxhash64("doc_id")
    sampled_labels = union_all(
        labels.filter(cond).orderBy(sample_key).limit(max_rows)
        for cond in class_filters
    )
    labelled_df = materialize(
        select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id"),
        "labelled-texts",
    )
    sample = union_all(
        sample_texts(labelled_df.filter(cond).drop("doc_id"), max_bytes)
        for cond in class_filters
    )
    return sample.toArrow().sort_by([("text", "ascending"), ("toxic", "ascending")])


def _tags_from_spans(words: WordBatch, spans: pa.ListArray) -> np.ndarray:
    """Tag the words that overlap a labelled span in their text."""
    word_indices = np.arange(len(words.ids))
    starts, ends = (
        field.to_numpy()
        for field in words.character_spans(word_indices, word_indices).flatten()
    )
    tags = np.zeros(len(word_indices), bool)
    for doc_start, doc_end, doc_spans in zip(
        words.bounds, words.bounds[1:], spans.to_pylist()
    ):
        for span in doc_spans or ():
            if span and None not in (span["start"], span["end"]):
                doc_slice = slice(doc_start, doc_end)
                tags[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                    ends[doc_slice] > span["start"]
                )
    return tags


def _tags_from_cues(
    word_batches: list[WordBatch], labels: list[np.ndarray]
) -> list[np.ndarray]:
    """Tag the words in toxic texts that equal or start with a cue."""
    stems = [extract_word_features(words.vocabulary)[:-1] for words in word_batches]
    in_toxic_doc = [toxic[words.owners] for words, toxic in zip(word_batches, labels)]
    counts = [
        [words.frequencies(is_novel & ~toxic), words.frequencies(is_novel & toxic)]
        for words, is_novel, toxic in zip(
            word_batches, _novel_trigram_mask(word_batches), in_toxic_doc
        )
    ]
    all_stems, counts = np.hstack(stems), np.hstack(counts)
    has_cue = np.zeros(all_stems.shape[1], bool)
    for row in all_stems:
        _, stem_ids = np.unique(row, return_inverse=True)
        has_cue |= _is_cue(
            *(np.bincount(stem_ids, class_counts) for class_counts in counts)
        )[stem_ids]
    cue_masks = np.split(
        has_cue, np.cumsum([len(words.vocabulary) for words in word_batches])
    )
    return [
        cues[words.ids] & toxic
        for cues, words, toxic in zip(cue_masks, word_batches, in_toxic_doc)
    ]


def _novel_trigram_mask(word_batches: list[WordBatch]) -> list[np.ndarray]:
    """Flag the words outside any previously seen trigram, so duplicated passages count once."""
    trigrams = [
        hash_windows(words.hashes(), words.remaining, 3) for words in word_batches
    ]
    is_full_trigram = np.concatenate([words.remaining >= 3 for words in word_batches])
    is_duplicate = ~is_first_occurrence(np.concatenate(trigrams)) & is_full_trigram
    is_novel = ~(is_duplicate | np.roll(is_duplicate, 1) | np.roll(is_duplicate, 2))
    return np.split(is_novel, np.cumsum([len(words.ids) for words in word_batches]))


def _is_cue(clean_counts: np.ndarray, toxic_counts: np.ndarray) -> np.ndarray:
    """Flag the stems that are overrepresented in toxic texts, using a likelihood-ratio test."""
    toxic_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    total = np.maximum(clean_counts + toxic_counts, 1)
    llr = toxic_counts * np.log(np.maximum(toxic_counts, 1) / (total * toxic_rate))
    llr += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total * (1 - toxic_rate))
    )
    is_overrepresented = toxic_counts / toxic_rate >= MIN_CUE_RATIO * clean_counts / (
        1 - toxic_rate
    )
    return (
        is_overrepresented & (toxic_counts >= MIN_CUE_COUNT) & (llr >= MIN_CUE_EVIDENCE)
    )


def _expected_toxic_word_counts(words: WordBatch, marginals: np.ndarray) -> np.ndarray:
    """Sum the marginals per text, ignoring small values that would accumulate in any long text."""
    return np.bincount(
        words.owners, marginals * (marginals >= MIN_MARGINAL), len(words.counts)
    )


def _build_calibration_features(
    expected_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build the feature matrix. Length is included because long texts have more false positives."""
    log_lengths = np.log1p(word_counts / TYPICAL_WORDS)
    return np.column_stack(
        [np.ones(len(expected_counts)), np.log1p(expected_counts), log_lengths]
    )


def _calibrate(
    tagger: CrfTagger,
    word_batches: list[WordBatch],
    labels: np.ndarray,
    toxic_rate: float,
) -> np.ndarray:
    """Fit a logistic regression on the sample, reweighting the classes to match `toxic_rate`."""
    features = np.vstack(
        [
            _build_calibration_features(
                _expected_toxic_word_counts(words, tagger.marginals(words)),
                words.counts,
            )
            for words in word_batches
        ]
    )
    weights = (len(labels) * np.array([1 - toxic_rate, toxic_rate]))[
        labels
    ] / np.bincount(labels)[labels]

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        losses, errors = logistic_loss(features @ coefficients, labels)
        penalty_gradient = PRIOR_STRENGTH * (coefficients - PRIOR_COEFFICIENTS)
        loss = (
            weights @ losses
            + penalty_gradient @ (coefficients - PRIOR_COEFFICIENTS) / 2
        )
        return loss, (weights * errors) @ features + penalty_gradient

    return minimize(objective, PRIOR_COEFFICIENTS, max_iterations=100)
