"""Line deduplication: use a suffix array to remove later occurrences of repeated runs of lines.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so
sequences are split at unique lines and only the distinct remaining sequences are sorted. In the
suffix array, all occurrences of a run lie in one interval, within which the common prefixes are at
least as long as the run. The earliest occurrence in each interval is kept, and the others are
duplicates.

A short run can repeat by chance, so it counts as boilerplate only if it occurs in many documents.
These runs are found from the document frequency of each short line and pair of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    inline,
    lead,
    length,
    lit,
    md5,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.expressions import bind_once
from starmart.llm.suffix_array import (
    POSITION_KEY,
    find_longest_earlier_matches,
    suffix_array,
)
from starmart.operators.joins import add_group_aggregates
from starmart.session import frees_scratch, materialize

MIN_RUN_CHARS = 50
# A shorter multi-word run counts as boilerplate if it occurs in at least this many documents.
MIN_RUN_DOCUMENTS = 20
LINE_PADDING = " \t\r\v\f"
MAX_ID = (1 << 63) - 1

DOCUMENT_KEY = ["doc", "variant"]


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_RUN_CHARS,
    min_documents: int = MIN_RUN_DOCUMENTS,
) -> DataFrame:
    """Deduplicate long or frequent runs of lines in `text`, keeping the first occurrence.

    A long run has at least `min_chars` characters. A frequent run has at least two words, however
    short, and occurs in at least `min_documents` documents. Words are split on ASCII whitespace.

    Occurrences are ordered by document id, then by position. A run may be one long line or many
    short ones, so a lone "Yes." is kept but a repeated menu is removed. Lines are split on line
    feeds and trimmed before they are compared or measured. Blank lines neither count towards nor
    interrupt a run, and are removed only when inside a removed run.

    Adds `removed_runs`, the zero-based `first_line` and `last_line` of each maximal removed run,
    and `n_removed_lines`. Every row is returned, even if no lines remain; a null text stays null.
    Rows with the same id and text are treated as one document and get the same result. Null ids
    sort last, and different texts with the same id are ordered by hash.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("doc")
    row = struct("*").alias("row")
    docs = docs.drop("removed_runs", "n_removed_lines")
    docs = docs.select(doc_id, xxhash64("text").alias("variant"), row)

    removed_runs = col("removed_runs")
    deduped_text = when(
        removed_runs.isNotNull(), _remove_runs(col("row.text"), removed_runs)
    )
    runs_or_empty = coalesce(removed_runs, array())
    removed_line_count = aggregate(
        runs_or_empty,
        lit(0),
        lambda total, run: total + run.last_line - run.first_line + 1,
    )
    # Use a shuffle hash join to avoid sorting the texts.
    runs = _runs_to_remove(docs, min_chars, min_documents).hint("shuffle_hash")
    deduped_docs = docs.join(runs, DOCUMENT_KEY, "left").select(
        col("row").withField("text", coalesce(deduped_text, "row.text")).alias("row"),
        runs_or_empty.alias("removed_runs"),
        removed_line_count.alias("n_removed_lines"),
    )
    return deduped_docs.select("row.*", "removed_runs", "n_removed_lines")


@frees_scratch
def _runs_to_remove(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    sequences = _find_repeated_sequences(_explode_lines(docs))
    duplicates = _find_duplicate_sequences(sequences)
    distinct_sequences = materialize(
        sequences.join(duplicates, "sequence", "anti"), "distinct-stretches"
    )
    matches = find_longest_earlier_matches(
        suffix_array(distinct_sequences)
    ).unionByName(duplicates)
    frequent_runs = _find_frequent_duplicates(
        _extract_short_runs(sequences, min_chars), min_documents
    )
    return _merge_overlapping_runs(
        _find_long_duplicates(sequences, matches, min_chars).unionByName(frequent_runs)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return non-blank lines with their `position` among them, `line` number, hash and length."""

    def to_line_struct(text: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("line"), btrim(text, lit(LINE_PADDING)).alias("text")
        )

    lines = F.filter(
        transform(split("row.text", "\n"), to_line_struct), lambda line: line.text != ""
    )
    lines = docs.select(
        *DOCUMENT_KEY, posexplode(lines).alias("position", "found")
    ).select(
        *DOCUMENT_KEY,
        "position",
        "found.line",
        unhex(md5("found.text")).alias("symbol"),
        length("found.text").alias("chars"),
        col("found.text").rlike(r"\s").alias("is_phrase"),
    )
    return materialize(lines, "lines")


def _find_repeated_sequences(lines: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, grouping consecutive ones into a `sequence`."""
    location_hash = xxhash64(*DOCUMENT_KEY, "position")
    repeated_lines = add_group_aggregates(
        lines,
        ["symbol"],
        DOCUMENT_KEY,
        {"is_repeated": F.min(location_hash) != F.max(location_hash)},
        lambda symbols: symbols.filter("is_repeated"),
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")
    island_id = (col("position") - row_number().over(doc_window)).alias("stretch")
    sequence_key = struct(*DOCUMENT_KEY, island_id).alias("sequence")
    cumulative_chars = F.sum("chars").over(doc_window).alias("chars_so_far")
    sequences = repeated_lines.distinct().select(
        sequence_key,
        "position",
        "line",
        "symbol",
        "chars",
        "is_phrase",
        cumulative_chars,
    )
    return materialize(sequences, "repeated-lines")


def _find_duplicate_sequences(sequences: DataFrame) -> DataFrame:
    """Return each exact duplicate of an earlier sequence as a full-length `match`.

    Suffix-sorting these would add no information, and their suffixes would tie until the last pass.
    """
    symbols = sort_array(collect_list(struct("position", "symbol"))).symbol
    summaries = sequences.groupBy("sequence").agg(
        F.min("position").alias("position"),
        count("*").alias("match"),
        symbols.alias("symbols"),
    )
    content_hash = array(*(xxhash64(lit(seed), "symbols") for seed in range(2)))
    summaries = summaries.select(*POSITION_KEY, "match", content_hash.alias("content"))
    with_first = add_group_aggregates(
        summaries, ["content"], ["sequence"], {"first": F.min("sequence")}
    )
    return materialize(
        with_first.filter("sequence > first").select(*POSITION_KEY, "match"),
        "copied-stretches",
    )


def _find_long_duplicates(
    sequences: DataFrame, matches: DataFrame, min_chars: int
) -> DataFrame:
    """Return the position and line ranges of matches with at least `min_chars` characters."""
    last_position = (col("position") + col("match") - 1).alias("last")
    starts = sequences.join(matches, POSITION_KEY).select(
        *POSITION_KEY,
        last_position,
        col("line").alias("first_line"),
        (col("chars_so_far") - col("chars")).alias("chars_before"),
    )
    ends = sequences.selectExpr(
        "sequence", "position AS last", "line AS last_line", "chars_so_far"
    )
    duplicates = starts.join(ends, ["sequence", "last"])
    duplicates = duplicates.filter(
        col("chars_so_far") - col("chars_before") >= min_chars
    )
    return duplicates.select(
        "sequence.*", "position", "last", "first_line", "last_line"
    )


def _extract_short_runs(sequences: DataFrame, min_chars: int) -> DataFrame:
    """Return the multi-word lines and adjacent line pairs shorter than `min_chars` characters.

    A short run of three or more lines is covered by its pairs, which occur wherever the run does.
    """
    line = struct("position", "line", "symbol", "chars")
    next_line = lead(line).over(Window.partitionBy("sequence").orderBy("position"))
    lines = sequences.filter(col("chars") < min_chars).withColumn("next", next_line)
    single_line = struct(
        col("symbol").alias("content"),
        col("position").alias("last"),
        col("line").alias("last_line"),
    )
    line_pair = struct(
        concat("symbol", "next.symbol").alias("content"),
        col("next.position").alias("last"),
        col("next.line").alias("last_line"),
    )
    is_pair = col("next.position") == col("position") + 1
    is_pair &= col("chars") + col("next.chars") < min_chars
    candidates = array_compact(
        array(when(col("is_phrase"), single_line), when(is_pair, line_pair))
    )
    runs = lines.select("sequence.*", "position", "line", inline(candidates))
    return materialize(runs.withColumnRenamed("line", "first_line"), "short-runs")


def _find_frequent_duplicates(runs: DataFrame, min_documents: int) -> DataFrame:
    """Return all but the first occurrence of each run found in at least `min_documents` documents."""
    location = struct(*DOCUMENT_KEY, "position")
    first_per_doc = runs.groupBy("content", *DOCUMENT_KEY).agg(
        F.min("position").alias("position")
    )
    doc_counts = first_per_doc.groupBy("content").agg(
        count("*").alias("n"), F.min(location).alias("first")
    )
    frequent_runs = doc_counts.filter(col("n") >= min_documents)
    duplicates = add_group_aggregates(
        runs,
        ["content"],
        DOCUMENT_KEY,
        {},
        lambda contents: contents.join(frequent_runs, "content"),
    )
    duplicates = duplicates.filter(location > col("first"))
    return duplicates.select(
        *DOCUMENT_KEY, "stretch", "position", "last", "first_line", "last_line"
    )


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate runs into a sorted array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = duplicates.withColumn("opens", col("position") > prev_max_end + 1)
    runs = flagged.withColumn("run", count_if("opens").over(doc_window)).groupBy(
        *DOCUMENT_KEY, "run"
    )
    runs = runs.agg(
        F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")
    )
    sorted_runs = sort_array(collect_list(struct("first_line", "last_line")))
    return runs.groupBy(*DOCUMENT_KEY).agg(sorted_runs.alias("removed_runs"))


def _remove_runs(text: Column, runs: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run.last_line + 1), 0)
        ends = array_append(runs.first_line, size(lines))
        gaps = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return flatten(gaps)

    return array_join(bind_once(split(text, "\n"), get_remaining_lines), "\n")
