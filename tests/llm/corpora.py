"""Synthetic text generators and edge-case rows that every operator must handle."""

import random
import re

import pyarrow.parquet as pq

SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()
COLLIDING_COLUMN_NAMES = (
    "row",
    "doc",
    "variant",
    "_salt",
    "size",
    "weight",
    "root",
    "votes",
    "length",
    "position",
    "quality",
    "n_words",
    "spans",
    "language",
    "removed_runs",
)


def words(rng, n_words, syllables=SYLLABLES):
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng, n_words, syllables=SYLLABLES):
    """Generate `n_words` random words, with ten words per sentence and three sentences per line."""
    tokens = words(rng, n_words, syllables)
    sentences = [
        " ".join(tokens[n : n + 10]).capitalize() + "." for n in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def shingles(text):
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


_rng = random.Random(0)
_DUPLICATE_TEXT = generate_text(_rng, 40)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "😀 İ ß e\u0301\u00a0x\u2003y\x00z"),
    (-5, generate_text(_rng, 60_000)),
    (-6, "x" * 50_000),
    (-7, _DUPLICATE_TEXT),
    (-7, _DUPLICATE_TEXT),
    (None, generate_text(_rng, 30)),
    (None, None),
]
