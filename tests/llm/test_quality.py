"""Test text metrics against a Python reference and both quality filters against true labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from starmart.llm import queries
from starmart.llm.label_model import fit_label_model
from starmart.llm.quality_classifier import score_quality, train_quality_scorer
from starmart.llm.quality_rules import compute_rule_votes, evaluate_quality_rules
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_table

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_python_reference(corpus):
    rng = random.Random(9)
    fragments = [
        "a b c d ",
        "a b c d ",
        "É# ",
        "\n",
        " \n",
        "\r\n",
        "<😀>\t",
        "x\u00a0y\v",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(300)
    ]
    # Boundary case: exactly 30% of the words are repeated.
    rows += [(300, "r " * 9 + " ".join(map(str, range(21)))), *EDGE_CASE_ROWS]
    result_df = evaluate_quality_rules(corpus(rows))
    assert_rows(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(n, *compute_expected_metrics(text)) for n, text in rows],
    )
    assert result_df.where("kept AND base_failed OR kept IS NULL").isEmpty()


def test_rule_votes_need_no_python_udf_or_shuffle(corpus):
    plan = get_physical_plan(compute_rule_votes(corpus([(1, "a")]), ["doc_id"]))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.6])
    labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = labels[:, None] * np.where(rng.random((len(labels), 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = spark.createDataFrame(
        pa.table({"votes": votes.tolist(), "truth": labels})
    )
    model = fit_label_model(votes_df, 5)
    assert np.allclose(model.accuracies[0], accuracies, atol=0.03)
    is_correct_df = votes_df.select(
        (model.quality(col("votes")) > 0.5) == (col("truth") == 1)
    )
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == (labels == 1))
    assert is_correct_df.toArrow()[0].to_numpy().mean() > majority_vote_accuracy


def compute_retention_rates(result_df, sample_dir):
    """Return retention rates for bad and good documents. Neither filter trains on the labels."""
    kept_by_id = dict(result_df.select("doc_id", "kept").collect())
    labels = [
        row for row in read_table(sample_dir, "labels") if row["doc_id"] in kept_by_id
    ]
    return [
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == q])
        for q in (0, 1)
    ]


def test_rules_filter_low_quality_documents(spark, sample_dir):
    result_df = queries.rule_verdicts(spark, sample_dir).where("NOT base_failed")
    bad_retention, good_retention = compute_retention_rates(result_df, sample_dir)
    assert bad_retention <= 0.05 and good_retention >= 0.99


def test_classifier_filters_low_quality_documents(spark, sample_dir):
    bad_retention, good_retention = compute_retention_rates(
        queries.quality_scores(spark, sample_dir), sample_dir
    )
    assert bad_retention <= 0.05 and good_retention >= 0.99


def test_classifier_rejects_only_blank_rows_in_clean_corpus(corpus):
    rng = random.Random(10)
    docs_df = corpus(
        [
            *((n, generate_text(rng, rng.randrange(3, 200))) for n in range(200)),
            *EDGE_CASE_ROWS,
        ]
    )
    scored = score_quality(
        docs_df, train_quality_scorer(docs_df, training_bytes=60_000)
    ).collect()
    assert len(scored) == 200 + len(EDGE_CASE_ROWS)
    for row in scored:
        assert 0.5 < row.quality <= 1 if (row.text or "").strip() else row.quality == 0


def test_rules_handle_empty_corpus(corpus):
    assert evaluate_quality_rules(corpus([])).isEmpty()
