"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import chosen_path, queries
from starmart.llm.batches import to_binary_array
from starmart.llm.near_duplicates import find_near_duplicates
from starmart.llm.shingles import SIGNATURE_SIZE, build_shingle_sets
from starmart.session import create_literal_df
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_numbered_words,
    read_table,
    shingles,
    words,
)


def cluster_brute_force(rows, threshold):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and None not in (left_id, right_id):
            if overlap >= threshold * (len(left) + len(right) - overlap):
                merged = clusters[left_id] | clusters[right_id]
                clusters |= dict.fromkeys(merged, merged)
    roots = {doc_id: min(cluster) for doc_id, cluster in clusters.items()}
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def make_edge_case_texts():
    rng = random.Random(1)

    def replace_random_words(original, num_edits):
        edited = list(original)
        for index in rng.sample(range(len(edited)), num_edits):
            edited[index] = f"edit{rng.random()}"
        return " ".join(edited)

    cluster_words = words(rng, 200)
    borderline_words = words(rng, 70)
    passage = " ".join(words(rng, 60))
    texts = [replace_random_words(cluster_words, rng.randrange(6)) for _ in range(150)]
    texts += [replace_random_words(borderline_words, 1) for _ in range(60)]
    texts += [f"{passage} {' '.join(words(rng, 12))}" for _ in range(60)]
    texts += [
        make_numbered_words("chain", 6 * step, 6 * step + 104) for step in range(12)
    ]
    # Pairs sharing 85 and 84 of 100 shingles: at and just below the threshold.
    texts += [make_numbered_words("at", 0, 104), make_numbered_words("at", 0, 89)]
    texts += [make_numbered_words("below", 0, 104), make_numbered_words("below", 0, 88)]
    texts += [
        "Two  WORDS",
        "two\nwords",
        "two words more",
        "É",
        "é",
        "a " * 5,
        "a " * 50,
        "",
        " ",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("uncoalesced")
def test_large_clusters_chains_and_edge_cases_match_brute_force(corpus):
    rows = [
        *enumerate(make_edge_case_texts()),
        *EDGE_CASE_ROWS,
        (900, "É"),
        (900, "two words"),
        (None, "é"),
    ]
    result_df = find_near_duplicates(
        corpus(rows), 0.85, leaf_size=4, block_bytes=64 << 10
    )
    assert_rows(result_df, cluster_brute_force(rows, Fraction(85, 100)))


def test_duplicate_anchored_in_unrelated_group_keeps_external_edges(
    spark, corpus, monkeypatch
):
    passage = make_numbered_words("passage", 0, 40)
    body = make_numbered_words("body", 0, 80)
    rows = [(n, f"{passage} {body} ending{n}") for n in range(3)]
    rows += [
        (n, f"{passage} {make_numbered_words(f'own{n}x', 0, 12)}")
        for n in range(10, 40)
    ]
    # Document 2 is anchored in the large group of unrelated documents, so it is an outlier
    # both there and in the group with its near-duplicates, documents 0 and 1.
    groups = [range(10, 40), [2, *range(10, 40)], [0, 1, 2], *[[0, 1]] * 20]
    members = [
        {"group": n, "doc_id": doc_id, "size": len(group)}
        for n, group in enumerate(groups)
        for doc_id in group
    ]
    candidates_df = create_literal_df(
        spark, members, "group long, doc_id long, size long"
    )
    monkeypatch.setattr(
        "starmart.llm.near_duplicates.candidate_groups", lambda *_: candidates_df
    )
    result_df = find_near_duplicates(corpus(rows), 0.85, block_bytes=16 << 10)
    assert_rows(result_df, cluster_brute_force(rows, Fraction(85, 100)))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert_rows(
        queries.near_duplicates(spark, sample_dir),
        cluster_brute_force(rows, Fraction(85, 100)),
    )


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_pairs_at_threshold_meet_target_recall(threshold):
    num_pairs = 1000
    forest = chosen_path.plan_forest(threshold, 0.99)
    sizes = (104, round(100 * threshold) + 4)
    texts = pa.array(
        [
            make_numbered_words(f"p{n}w", 0, size)
            for n in range(num_pairs)
            for size in sizes
        ]
    )
    signatures = build_shingle_sets(texts, 5).signatures()
    columns = {
        "doc_id": np.arange(2 * num_pairs),
        "signature": to_binary_array(
            signatures, SIGNATURE_SIZE * np.arange(2 * num_pairs + 1)
        ),
        "nodes": [list(range(forest.trees))] * (2 * num_pairs),
    }
    assignments = chosen_path.descend(
        forest.branching, sum(chosen_path.STRIDES), pa.record_batch(columns)
    )
    nodes_by_doc = defaultdict(set)
    for node, doc_id in zip(
        assignments["node"].tolist(), assignments["doc_id"].to_pylist()
    ):
        nodes_by_doc[doc_id].add(node)
    assert (
        sum(
            bool(nodes_by_doc[2 * n] & nodes_by_doc[2 * n + 1])
            for n in range(num_pairs)
        )
        >= 0.98 * num_pairs
    )
    assert not nodes_by_doc[0] & nodes_by_doc[2]
