"""Licence scanning: retrieve templates with MinHash LSH over text windows, then verify containment.

Texts are compared as sets of three-word shingles, ignoring case and punctuation. Windows overlap
by half, with one width per template size, so every occurrence fits entirely in some window. Each
window is filtered to the shingles that occur in a template of that size. This drops no matches,
raises the window's similarity to those templates, and avoids hashing or shuffling ordinary prose.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.expressions import bind_once
from starmart.llm.license_templates import TEMPLATES
from starmart.operators.joins import join_null_safe
from starmart.session import create_literal_df

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
RECALL = 0.999
HASHES_PER_BAND = 2
# Maximum length of an occurrence relative to its template, allowing for filled-in names and dates.
STRETCH = 1.25
# Limits the size of all broadcast tables.
MAX_TEMPLATE_CHARS = 2 << 20

WORD_PATTERN = r"[\p{L}\p{N}]+"
TEMPLATE_SCHEMA = (
    "template int, license string, shingles array<string>, stride int, required int"
)
MATCHES_TYPE = "array<struct<start_word: int, end_word: int, license: string, containment: double>>"


@dataclass(frozen=True)
class LicenseTemplate:
    """A shingled template. Matching takes `required` of its shingles in a `2 * stride` window."""

    template: int
    license: str
    shingles: list[str]
    stride: int
    required: int

    @property
    def least_similarity(self) -> float:
        """The worst-case Jaccard similarity: a full window with only `required` shared shingles."""
        return self.required / (2 * self.stride + len(self.shingles) - self.required)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    recall: float = RECALL,
) -> DataFrame:
    """Return one row per `doc_id`, with its sorted `licenses` and the supporting `matches`.

    `templates` are (licence, text) pairs. A template matches if a window contains `min_containment`
    of its shingles, and is then retrieved with probability at least `recall`. Each match reports
    its exact containment and zero-based, end-exclusive word span. Only a template's highest-scoring
    match is reported (the earliest on ties), and it is dropped if a higher-scoring match overlaps
    it. The score is the number of matched shingles minus the number of missing ones.

    Null or empty texts have no licence. Rows with the same id, including null, are treated as one
    document with the matches of all its texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepared = prepare_templates(templates, min_containment)
    num_bands = _aggregate_by_stride(
        prepared, max, lambda t: compute_band_count(t.least_similarity, recall)
    )
    templates_df = create_literal_df(spark, map(asdict, prepared), TEMPLATE_SCHEMA)
    lsh_index = templates_df.select("template", _band_keys(num_bands))

    windows = _find_candidate_windows(docs, prepared)
    band_matches = windows.select("*", _band_keys(num_bands)).join(
        broadcast(lsh_index), "band"
    )
    candidates = band_matches.select(
        "doc_id", "variant", "template", "found"
    ).distinct()
    candidates = candidates.join(broadcast(templates_df), "template")

    shared_count = size(array_intersect("shingles", "found.shingle"))
    positions = F.filter(
        "found", lambda hit: array_contains("shingles", hit.shingle)
    ).position
    # Containment alone would rank BSD-3-Clause with a name filled in below its two-clause subset.
    score = (2 * shared_count - size("shingles")).alias("lead")
    match = struct(
        struct(score, (shared_count / size("shingles")).alias("containment")).alias(
            "merit"
        ),
        (-array_min(positions)).alias("earliness"),
        array_min(positions).alias("start_word"),
        (array_max(positions) + SHINGLE_WORDS).alias("end_word"),
        "license",
        "variant",
    )
    verified = candidates.filter(shared_count >= col("required"))
    best_matches = verified.groupBy("doc_id", "template").agg(
        F.max(match).alias("match")
    )
    matches = best_matches.groupBy("doc_id").agg(collect_list("match").alias("matches"))
    matches = matches.withColumn(
        "matches", _resolve_overlapping_matches(col("matches"))
    )

    matches_or_empty = coalesce("matches", array().cast(MATCHES_TYPE))
    licenses = sort_array(array_distinct(matches_or_empty.license))
    scanned = join_null_safe(
        docs.select("doc_id").distinct(), matches, ["doc_id"], "left"
    )
    return scanned.select(
        "doc_id", licenses.alias("licenses"), matches_or_empty.alias("matches")
    )


def prepare_templates(
    templates: Sequence[tuple[str, str]], min_containment: float
) -> list[LicenseTemplate]:
    """Shingle each template and compute its window stride and required shingle count."""
    if (
        not 0
        < sum(len(name) + len(text) for name, text in templates)
        <= MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"The templates must have from 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    prepared = []
    for template_id, (name, text) in enumerate(templates):
        words = re.findall(r"[^\W_]+", text.lower())
        starts = range(len(words) - SHINGLE_WORDS + 1)
        if not starts:
            raise ValueError(
                f"A template of {name} has fewer than {SHINGLE_WORDS} words"
            )
        shingles = sorted(
            {" ".join(words[start : start + SHINGLE_WORDS]) for start in starts}
        )
        stride = 1 << (ceil(STRETCH * len(starts)) - 1).bit_length()
        required = ceil(Fraction(str(min_containment)) * len(shingles))
        prepared.append(LicenseTemplate(template_id, name, shingles, stride, required))
    return prepared


def compute_band_count(similarity: float, recall: float) -> int:
    """Return the LSH band count for sets of this similarity to collide with probability `recall`."""
    return ceil(log(1 - recall) / log(1 - similarity**HASHES_PER_BAND))


def _aggregate_by_stride(
    templates: Sequence[LicenseTemplate],
    agg_fn: Callable,
    value_fn: Callable[[LicenseTemplate], int],
) -> Column:
    """Aggregate `value_fn` over the templates of each stride, and look up each row's `stride`."""
    strides = sorted({template.stride for template in templates})
    values = [
        agg_fn(value_fn(t) for t in templates if t.stride == stride)
        for stride in strides
    ]
    return map_from_arrays(lit(strides), lit(values))[col("stride")]


def _is_in(value: Column, choices: Iterable[str]) -> Column:
    return value.isin(sorted(set(choices)))


def _find_candidate_windows(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return the windows with enough template shingles to match, listing the hits in `found`."""
    shingle_strides = sorted(
        {(shingle, t.stride) for t in templates for shingle in t.shingles}
    )

    def extract_candidate_shingles(words: Column) -> Column:
        def build_shingle(word: Column, position: Column) -> Column:
            may_match = _is_in(
                word, (shingle.split()[0] for shingle, _ in shingle_strides)
            )
            next_word = get(words, position + 1)
            may_match &= _is_in(
                next_word, (shingle.split()[1] for shingle, _ in shingle_strides)
            )
            shingle = concat_ws(" ", F.slice(words, position + 1, SHINGLE_WORDS)).alias(
                "shingle"
            )
            return when(may_match, struct(position.alias("position"), shingle))

        return array_compact(transform(words, build_shingle))

    # Lowercase each word separately so most of the text takes the ASCII fast path in lower().
    words = transform(
        regexp_extract_all("text", lit(WORD_PATTERN), 0), lambda word: lower(word)
    )
    texts = docs.select("doc_id", xxhash64("text").alias("variant"), "text")
    hits = texts.select(
        "doc_id", "variant", inline(bind_once(words, extract_candidate_shingles))
    )
    rows = (
        {"shingle": shingle, "stride": stride} for shingle, stride in shingle_strides
    )
    hits = hits.join(
        broadcast(
            create_literal_df(docs.sparkSession, rows, "shingle string, stride int")
        ),
        "shingle",
    )

    last_window = expr("position DIV stride")
    window_hits = hits.withColumn(
        "window", explode(array(last_window - 1, last_window))
    )
    sorted_hits = sort_array(collect_set(struct("position", "shingle")))
    windows = window_hits.groupBy("doc_id", "variant", "stride", "window").agg(
        sorted_hits.alias("found")
    )
    min_required = _aggregate_by_stride(
        templates, min, lambda template: template.required
    )
    windows = windows.withColumn("shingles", array_distinct("found.shingle"))
    return windows.filter(size("shingles") >= min_required)


def _band_keys(num_bands: Column) -> Column:
    """Explode the MinHash signature of `shingles` into one key per LSH band."""

    def hash_band(band: Column) -> Column:
        def compute_minhash(row: int) -> Column:
            hashes = transform(
                "shingles", lambda shingle: xxhash64(band, lit(row), shingle)
            )
            return array_min(hashes)

        return xxhash64("stride", *map(compute_minhash, range(HASHES_PER_BAND)))

    return explode(transform(sequence(lit(1), num_bands), hash_band)).alias("band")


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-scoring match, and sort the rest by position."""

    def supersedes(other: Column, match: Column) -> Column:
        overlaps = (other.start_word < match.end_word) & (
            match.start_word < other.end_word
        )
        return (other.variant == match.variant) & overlaps & (other.merit > match.merit)

    def to_output_struct(match: Column) -> Column:
        return struct(
            match.start_word, match.end_word, match.license, match.merit.containment
        )

    best_matches = F.filter(
        matches, lambda match: ~exists(matches, lambda other: supersedes(other, match))
    )
    return sort_array(transform(best_matches, to_output_struct)).cast(MATCHES_TYPE)
