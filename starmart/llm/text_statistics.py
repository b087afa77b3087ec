"""Text statistics computed with built-in Spark functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    coalesce,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.expressions import bind_once

REPEAT_DOUBLINGS = 3
REPEAT_WINDOW = 2**REPEAT_DOUBLINGS

# The characters matched by \s in Spark regular expressions.
WHITESPACE_CHARS = " \t\n\v\f\r"
SYMBOL_PATTERN = "[#*$%&|<>]"
SENTENCE_END_PATTERN = "[.!?。！？]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\s]"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. Null is treated as empty.

    - `n_words`, `n_distinct_words`: words, delimited by ASCII whitespace.
    - `word_chars`: code points in those words.
    - `n_non_letters`, `n_capitals`, `n_symbols`, `n_sentence_marks`: characters of each class.
    - `n_odd_starts`: words that follow a space and start with a non-letter.
    - `n_lines`: non-blank lines; `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words in a repeated eight-word window, including its first occurrence.

    Words and windows are compared by their 64-bit hashes.
    """
    text = coalesce(text, lit(""))
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE_CHARS)) != ""
    )
    parts = struct(
        transform(words, lambda word: xxhash64(word)).alias("words"),
        lines.alias("lines"),
        # Prose is mostly lowercase letters and spaces, so stripping them leaves much less text for
        # the other patterns to scan.
        regexp_replace(text, r"[\p{Ll} ]+", "").alias("rest"),
    )

    def build_counts(parts: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return regexp_count(parts.rest, lit(pattern))

        counts = {
            "n_words": size(parts.words),
            "n_distinct_words": size(array_distinct(parts.words)),
            "word_chars": length(replace(text, lit(" "))) - count_matches(r"\s"),
            "n_non_letters": count_matches(NON_LETTER_PATTERN),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_sentence_marks": count_matches(SENTENCE_END_PATTERN),
            "n_odd_starts": regexp_count(text, lit(f" {NON_LETTER_PATTERN}")),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": bind_once(
                _window_hashes(parts.words), _count_repeated_words
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return bind_once(parts, build_counts)


def _window_hashes(hashes: Column) -> Column:
    """Combine word hashes into sliding window hashes, doubling the window width at each step."""

    def merge_windows(windows: Column, width: int) -> Column:
        count = greatest(size(windows) - width, lit(0))
        left = F.slice(windows, 1, count)
        right = F.slice(windows, width + 1, count)
        return zip_with(left, right, lambda a, b: xxhash64(a, b))

    for step in range(REPEAT_DOUBLINGS):
        hashes = bind_once(hashes, lambda windows: merge_windows(windows, 2**step))
    return hashes


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, skipping the sort if there are none."""
    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    count = _count_covered_words(
        bind_once(sort_array(indexed_windows), _duplicate_window_starts)
    )
    return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)


def _duplicate_window_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = get(ordered, index - 1)
        next_entry = get(ordered, index + 1)
        return (entry.window == prev_entry.window) | (entry.window == next_entry.window)

    return sort_array(F.filter(ordered, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at `starts`, which must be sorted ascending."""

    def make_state(total: Column, last_start: Column) -> Column:
        return struct(total.alias("total"), last_start.alias("last"))

    def add_window(acc: Column, start: Column) -> Column:
        return make_state(
            acc.total + least(start - acc.last, lit(REPEAT_WINDOW)), start
        )

    return aggregate(starts, make_state(lit(0), lit(-REPEAT_WINDOW)), add_window).total
