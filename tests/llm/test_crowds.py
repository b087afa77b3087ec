"""Test that probes cover all edges of loose members and that templated pages need few probes."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from starmart.llm.crowds import select_probes, compute_reaches
from starmart.session import create_literal_df
from tests.llm.corpora import make_numbered_words, shingles

TEMPLATE = make_numbered_words("template", 0, 89)
MEMBER_SCHEMA = """
    core long, doc_id long, is_loose boolean, text string, n_shingles long, fingerprint string"""


def get_probe_ids(spark, rows, loose_ids, threshold):
    members = [
        {
            "core": 0,
            "doc_id": doc_id,
            "is_loose": doc_id in loose_ids,
            "text": text,
            "n_shingles": len(shingles(text)),
            "fingerprint": text,
        }
        for doc_id, text in rows
    ]
    df = create_literal_df(spark, members, MEMBER_SCHEMA)
    reaches_df = compute_reaches(
        df.select("doc_id", "text"), df.drop("text"), 5, threshold
    )
    result = select_probes(
        df.select("core", "doc_id", "is_loose").distinct(), reaches_df
    )
    return {row.doc_id for row in result.collect() if row.is_probe}


def test_template_is_only_probe_for_pages_exactly_at_threshold(spark):
    # Each page has the template's 85 shingles and 15 unique ones.
    pages = [
        (n, f"{TEMPLATE} {make_numbered_words(f'own{n}x', 0, 15)}")
        for n in range(1, 200)
    ]
    loose_ids = {doc_id for doc_id, _ in pages}
    assert get_probe_ids(spark, [(0, TEMPLATE), *pages], loose_ids, 0.85) == {0}
    assert get_probe_ids(spark, pages, loose_ids - {1}, 0.85) == set()


def test_selects_probe_for_member_without_reach_and_loose_member_with_negative_reach(
    spark,
):
    members = [{"core": 0, "doc_id": n, "is_loose": n == 1} for n in range(2)]
    reaches = [{"doc_id": 1, "n_shingles": 100, "reach": -20}]
    result = select_probes(
        create_literal_df(spark, members, "core long, doc_id long, is_loose boolean"),
        create_literal_df(spark, reaches, "doc_id long, n_shingles long, reach long"),
    )
    assert any(row.is_probe for row in result.collect())


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_probes_cover_all_edges_of_loose_members(spark, threshold):
    rng = random.Random(4)

    def generate_page():
        suffix = make_numbered_words(f"own{rng.randrange(2000)}x", 0, rng.randrange(40))
        return f"{make_numbered_words('template', rng.randrange(12), 89)} {suffix}"

    # Ten ids have two texts each.
    rows = [(n % 290, generate_page()) for n in range(300)]
    loose_ids = {
        doc_id for doc_id, text in rows if len(text.split()) > 92 or rng.random() < 0.1
    }
    probe_ids = get_probe_ids(spark, rows, loose_ids, threshold)

    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        {left_id, right_id}
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    loose_edges = [edge for edge in edges if edge & loose_ids]
    assert loose_edges and all(edge & probe_ids for edge in loose_edges)
    assert len(probe_ids) < len(loose_ids)
