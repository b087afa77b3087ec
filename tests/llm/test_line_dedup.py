"""Test the suffix array against a naive sort and line deduplication against brute force."""

import os
import random
from collections import Counter

import pytest

from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.suffix_array import find_longest_earlier_matches, suffix_array
from starmart.session import create_literal_df
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


@pytest.mark.usefixtures("uncoalesced")
def test_computes_suffix_order_lcp_and_longest_earlier_matches(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aab", k=rng.randrange(1, 14))) for _ in range(40)]
    texts += ["a" * 13, "abcabcabcabd", "abcabcabcabe", "abcabcabcabd", "z"]
    suffixes = sorted(
        (text[pos:], n, pos) for n, text in enumerate(texts) for pos in range(len(text))
    )
    symbols = (
        {"sequence": n, "position": pos, "symbol": suffix[0]}
        for suffix, n, pos in suffixes
    )
    suffix_df = suffix_array(
        create_literal_df(spark, symbols, "sequence int, position int, symbol string")
    )
    lcps = [
        0,
        *(
            common_prefix_length(prev[0], curr[0])
            for prev, curr in zip(suffixes, suffixes[1:])
        ),
    ]
    assert_rows(
        suffix_df,
        [(n, pos, index, lcps[index]) for index, (_, n, pos) in enumerate(suffixes)],
    )

    def get_longest_match_length(suffix):
        return max(
            (
                common_prefix_length(suffix[0], other[0])
                for other in suffixes
                if other[1:] < suffix[1:]
            ),
            default=0,
        )

    matches = [(*suffix[1:], get_longest_match_length(suffix)) for suffix in suffixes]
    assert_rows(
        find_longest_earlier_matches(suffix_df, block=8),
        [row for row in matches if row[2]],
    )


def find_short_runs(text, min_chars):
    lines = [
        line
        for raw_line in (text or "").split("\n")
        if (line := raw_line.strip(" \t\r\v\f"))
    ]
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            if sum(map(len, lines[start:end])) >= min_chars:
                break
            if len(" ".join(lines[start:end]).encode().split()) > 1:
                yield tuple(lines[start:end])


def deduplicate_lines_brute_force(rows, min_chars, min_documents=20):
    occurrences, results = {}, {}
    doc_frequency = Counter(
        run for _, text in set(rows) for run in set(find_short_runs(text, min_chars))
    )
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        raw_lines = (text or "").split("\n")
        line_numbers = [
            n for n, line in enumerate(raw_lines) if line.strip(" \t\r\v\f")
        ]
        lines, duplicates = [
            raw_lines[n].strip(" \t\r\v\f") for n in line_numbers
        ], set()
        for start, line in enumerate(lines):
            earlier = occurrences.setdefault(line, [])
            run_length = max(
                (
                    common_prefix_length(lines[start:], other[pos:])
                    for other, pos in earlier
                ),
                default=0,
            )
            if sum(map(len, lines[start : start + run_length])) >= min_chars:
                duplicates |= set(range(start, start + run_length))
            for end in range(start + 1, start + run_length + 1):
                if doc_frequency[tuple(lines[start:end])] >= min_documents:
                    duplicates |= set(range(start, end))
            earlier.append((lines, start))
        ends = {
            pos: (
                line_numbers[pos + 1]
                if pos + 1 in duplicates
                else line_numbers[pos] + 1
            )
            for pos in duplicates
        }
        removed = {n for pos in duplicates for n in range(line_numbers[pos], ends[pos])}
        deduplicated_text = "\n".join(
            line for n, line in enumerate(raw_lines) if n not in removed
        )
        results[doc_id, text] = (doc_id, text and deduplicated_text, len(removed))
    return [results[row] for row in rows]


def test_deduplicates_runs_that_meet_min_length(corpus):
    rng = random.Random(3)
    notice = "Subscribe to our weekly letter"
    menu = "Home\nNews\n\nSport\nContact"
    rows = [
        (1, f"{menu}\nFirst story\n{notice}\nYes."),
        (2, f"Yes.\nSecond story\n{menu}\n\nThe end"),
        (3, f"  {notice}\r\nYes.\nThird story\nHome\nNews"),
        (4, f"{menu}\nFirst story\n{notice}\nYes."),
        (5, "echo\n" * 9),
        (None, notice),
        *EDGE_CASE_ROWS,
    ]
    choices = ["a", "bb", "cccccc", "dddddddddd", "e" * 25, "", " "]
    rows += [
        (n, "\n".join(rng.choices(choices, k=rng.randrange(12))))
        for n in range(10, 150)
    ]
    result = remove_repeated_lines(corpus(rows), min_chars=20)
    assert_rows(
        result.select("doc_id", "text", "n_removed_lines"),
        deduplicate_lines_brute_force(rows, 20),
    )

    by_id = {
        row.doc_id: row for row in result.filter("doc_id BETWEEN 1 AND 5").collect()
    }
    assert [by_id[n].text for n in (2, 3, 4, 5)] == [
        "Yes.\nSecond story\n\nThe end",
        "Third story\nHome\nNews",
        "",
        "echo\n",
    ]
    assert by_id[1].text == rows[0][1] and by_id[1].variant == "variant"
    assert by_id[2].removed_runs == [(2, 6)]


def test_deduplicates_short_runs_with_high_document_frequency(corpus):
    # Each case is (synthetic run of lines, document frequency, whether duplicates are removed).
    cases = [
        ("Subscribe to our weekly letter", 300, True),
        ("Read more", 20, True),
        ("Home\n\nNews\nSport", 20, True),
        ("Thanks for reading", 19, False),
        ("Yes.", 300, False),
    ]
    rows, expected = [], []
    for run, doc_frequency, should_deduplicate in cases:
        for occurrence in range(doc_frequency):
            n, is_removed = len(rows), should_deduplicate and occurrence > 0
            rows.append((n, f"Story {n}\n{run}\nEnd {n}"))
            expected.append((n, f"Story {n}\nEnd {n}") if is_removed else rows[-1])
    # Neither repeats within a document nor duplicate rows increase the document frequency.
    repetitive_doc = (1000, "\n".join(f"Verse {n}\nLa la la" for n in range(30)))
    unchanged = [repetitive_doc, *(row for row in rows if "Thanks" in row[1])]
    result = remove_repeated_lines(corpus(rows + unchanged))
    assert_rows(result.select("doc_id", "text"), expected + unchanged)
