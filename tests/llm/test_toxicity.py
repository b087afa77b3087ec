"""Test the CRF against brute-force enumeration and toxicity scoring on held-out documents.

The insults in the synthetic corpus are nonsense words made up for the test.
"""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.crf import START_STATE, forward_backward
from starmart.llm.toxicity import score_toxicity, train_toxicity_model
from starmart.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_table

LABELLED_SCHEMA = (
    "doc_id int, text string, toxic int, spans array<struct<start: int, end: int>>"
)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = [5, 1, 8, 2, 3]
    scores = 3 * rng.normal(size=sum(lengths))
    transitions = 2 * rng.normal(size=(3, 2))
    marginals = []
    transition_counts = np.zeros((3, 2))
    log_partition = 0.0
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product((0, 1), repeat=len(sequence_scores))))
        previous_tags = np.column_stack(
            [np.full(len(paths), START_STATE), paths[:, :-1]]
        )
        weights = np.exp(
            paths @ sequence_scores + transitions[previous_tags, paths].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        marginals.extend(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (previous_tags, paths),
            (weights / weights.sum())[:, None],
        )
    start_mask = np.concatenate([np.arange(length) == 0 for length in lengths])
    actual = forward_backward(scores, start_mask, transitions)
    assert all(map(np.allclose, actual, (marginals, transition_counts, log_partition)))


def generate_labelled_examples(rng):
    for n in range(120):
        prefix = generate_text(rng, 20)
        insult = rng.choice(["zorgle", "zorgling", "Zorglish"])
        span = {"start": len(prefix) + 1, "end": len(prefix) + len(insult) + 8}
        text = f"{prefix} {insult} quixby {generate_text(rng, 20)}"
        yield (
            {"text": prefix, "toxic": 0}
            if n % 3
            else {"text": text, "toxic": 1, "spans": [span]}
        )
    yield from [
        {"text": None, "toxic": 1},
        {"text": "?", "toxic": 1},
        {"text": "ba", "toxic": None},
    ]


@pytest.mark.parametrize(
    "unknown", [[], ["spans"]], ids=["word labels", "document labels"]
)
def test_span_offsets_use_code_points(spark, corpus, unknown):
    rng = random.Random(11)
    examples = (
        {"doc_id": n, **example}
        for n, example in enumerate(generate_labelled_examples(rng))
    )
    labelled_df = create_literal_df(spark, examples, LABELLED_SCHEMA)
    model = train_toxicity_model(
        labelled_df, labelled_df.union(labelled_df).drop(*unknown)
    )
    long_text = (
        f"😀 é {generate_text(rng, 50_000)} ZORGLES quixby, {generate_text(rng, 5)}"
    )
    rows = [(1, long_text), (2, "Bade zorgle quixby!"), *EDGE_CASE_ROWS]
    scored = score_toxicity(corpus(rows), model).collect()
    assert [long_text[start:end] for start, end in scored[0].spans] == [
        "ZORGLES quixby"
    ]
    assert scored[1].spans == [(5, 18)] and scored[1].toxicity > 0.8
    assert all(0 <= row.toxicity < 0.3 and not row.spans for row in scored[2:])
    assert len(scored) == len(rows) and scored[2].toxicity == 0


def test_empty_training_set_flags_nothing_as_toxic(spark, corpus):
    model = train_toxicity_model(
        corpus([]), create_literal_df(spark, [], LABELLED_SCHEMA)
    )
    assert (
        score_toxicity(corpus(EDGE_CASE_ROWS), model)
        .filter("toxicity >= 0.3")
        .isEmpty()
    )
    assert score_toxicity(corpus([]), model).isEmpty()


def test_held_out_f1_score_meets_threshold(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")}
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((0, 1)) + pairs.count((1, 0)))
        >= 0.8
    )
