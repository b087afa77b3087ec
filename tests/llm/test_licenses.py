"""Test license detection against brute-force template matching. Copyright holders are fictional."""

import random
import re

import pytest

from starmart.llm import queries
from starmart.llm.license_templates import PROPRIETARY, TEMPLATES
from starmart.llm.licenses import compute_band_count, prepare_templates, scan_licenses
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, read_table, words

BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: * Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. * Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
    {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
    OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL EXAMPLE LTD BE LIABLE FOR
    ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
    NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
    BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
    STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def test_detects_each_template_at_any_offset_and_excludes_similar_licenses(corpus):
    rng = random.Random(15)
    cases = [
        (name, text, rng.randrange(70)) for name, text in TEMPLATES for _ in range(2)
    ]
    rows = [
        (
            n,
            f"{generate_text(rng, offset)}\n# {text.upper().replace(' ', '\n# ', 2)} {generate_text(rng, 9)}",
        )
        for n, (_, text, offset) in enumerate(cases)
    ]
    result = scan_licenses(corpus(rows))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )
    assert_rows(
        result.select("doc_id", "licenses"),
        [(n, [case[0]]) for n, case in enumerate(cases)],
    )


def test_distinguishes_untitled_bsd_variants_and_matches_full_span(corpus):
    third_clause = """
        * Neither the name of Example Ltd nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission."""
    cases = [
        ("BSD-2-Clause", BSD_TEXT.format("")),
        ("BSD-3-Clause", BSD_TEXT.format(third_clause)),
    ]
    result = scan_licenses(corpus([(n, text) for n, (_, text) in enumerate(cases)]))
    assert_rows(
        result.selectExpr("doc_id", "inline(matches)").drop("containment"),
        [
            (n, 0, len(re.findall(r"\w+", text)), name)
            for n, (name, text) in enumerate(cases)
        ],
    )


def compute_max_containment(text, template):
    tokens = text.split()
    shingles = [" ".join(tokens[n : n + 3]) for n in range(len(tokens) - 2)]
    windows = (
        shingles[n : n + 2 * template.stride]
        for n in range(0, len(tokens), template.stride)
    )
    return max(len({*window} & {*template.shingles}) for window in windows) / len(
        template.shingles
    )


def test_modified_templates_match_iff_containment_meets_threshold(corpus):
    rng = random.Random(16)
    templates = [
        (f"L{size}", " ".join(f"t{size}w{n}" for n in range(size))) for size in (12, 40)
    ]
    rows = []
    for doc_id in range(150):
        tokens = rng.choice(templates)[1].split()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randrange(2)] = words(rng, rng.choice([1, 3, 60]))
        rows.append((doc_id, " ".join(words(rng, rng.randrange(90)) + tokens)))
    expected = [
        (doc_id, template.license, containment)
        for doc_id, text in rows
        for template in prepare_templates(templates, 0.8)
        if (containment := compute_max_containment(text, template)) >= 0.8
    ]
    matches_df = scan_licenses(corpus(rows), templates).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_rows(matches_df.select("doc_id", "license", "containment"), expected)
    assert 30 < len(expected) < 120


def test_handles_edge_case_rows(corpus):
    long_text = f"{generate_text(random.Random(17), 50_000)} © Example Ltd. All rights reserved."
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, "CC BY-SA 4.0"),
        (2, "Under the MIT license"),
        (3, "all rights"),
    ]
    by_id = {row.doc_id: row for row in scan_licenses(corpus(rows)).collect()}
    assert set(by_id) == {doc_id for doc_id, _ in rows}
    assert by_id.pop(1).matches == [(50_002, 50_005, PROPRIETARY, 1.0)]
    assert by_id.pop(2).licenses == ["CC-BY-SA-4.0", "MIT"]
    assert all(row.licenses == row.matches == [] for row in by_id.values())
    assert scan_licenses(corpus([])).isEmpty()


def test_lsh_band_count_meets_target_collision_probability():
    for template in prepare_templates(TEMPLATES, 0.8):
        similarity = template.least_similarity
        assert (1 - similarity**2) ** compute_band_count(similarity, 0.999) <= 0.001
    with pytest.raises(ValueError, match="fewer than 3 words"):
        prepare_templates([("X", "too short")], 0.8)


def test_detects_license_notices_in_sample_corpus(spark, sample_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        PROPRIETARY: "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        (
            row["doc_id"],
            [name for name, notice in notices.items() if notice in row["text"]],
        )
        for row in read_table(sample_dir, "documents")
    ]
    assert_rows(queries.license_matches(spark, sample_dir).drop("matches"), expected)
