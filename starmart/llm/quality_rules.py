"""Weakly supervised quality filtering: rules vote or abstain, and a label model weights the votes.

A document does not have to pass every rule. A negative vote from a rule that often disagrees with
the others carries little weight, while a few from rules that usually agree reject the document.
All text processing runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, when

from starmart.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from starmart.llm.text_statistics import text_statistics
from starmart.session import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_QUALITY = 0.5


@dataclass(frozen=True)
class QualityRule:
    """A labelling function that thresholds `signal`, a SQL expression over the text statistics.

    Votes good at or below `good_up_to` and bad above `bad_above`. Abstains in between or on null.
    """

    name: str
    signal: str
    good_up_to: float
    bad_above: float


# Denominators are floored at 10 words or 50 characters so one unusual word cannot skew short texts.
RULES = (
    QualityRule("symbols", "n_symbols / greatest(n_words, 10)", 0.05, 0.2),
    QualityRule("non-letters", "n_non_letters / greatest(word_chars, 50)", 0.1, 0.2),
    QualityRule("odd words", "n_odd_starts / greatest(n_words, 10)", 0.1, 0.25),
    QualityRule("shouting", "n_capitals / greatest(word_chars, 50)", 0.15, 0.35),
    QualityRule("punctuation", "n_sentence_marks / greatest(n_words, 10)", 0.3, 0.8),
    QualityRule(
        "repeated passages",
        "IF(n_words >= 20, n_repeat_words / n_words, NULL)",
        0.1,
        0.3,
    ),
    QualityRule(
        "repeated lines", "IF(n_lines >= 4, n_dup_lines / n_lines, NULL)", 0.2, 0.5
    ),
    QualityRule(
        "few words",
        "IF(n_words >= 10, 1 - log(n_words, n_distinct_words), NULL)",
        0.15,
        0.24,
    ),
    QualityRule(
        "word length",
        "IF(n_words >= 10, abs(log2(word_chars / n_words / 5)), NULL)",
        0.4,
        1.3,
    ),
)


def compute_rule_votes(
    docs: DataFrame, keep_cols: Sequence[str], rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return `keep_cols`, the statistics of `text`, and a `votes` array with one vote per rule."""

    def build_vote(rule: QualityRule) -> Column:
        signal = expr(rule.signal)
        vote = when(signal <= rule.good_up_to, GOOD).when(signal > rule.bad_above, BAD)
        return when(col("n_words") > 0, vote.otherwise(ABSTAIN)).otherwise(ABSTAIN)

    # Emit the statistics from a generator so the optimizer cannot inline them into every rule.
    stats_df = docs.select(*keep_cols, inline(array(text_statistics(col("text")))))
    return stats_df.withColumn("votes", array(*map(build_vote, rules)))


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = MIN_QUALITY,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, the text statistics, `votes`, `quality`, `base_failed` and `kept` per row.

    `quality` is the probability that a document is good, given rule accuracies estimated from all
    rows. A document is kept if it reaches `min_quality` and passes the base check: at least
    `min_words` words, with at most `max_repeat_percent` of them in repeated windows.

    Null or blank text has no words, so all rules abstain and it fails the base check. Duplicate
    rows are each counted, null ids pass through, and other columns are ignored.
    """
    votes_df = materialize(compute_rule_votes(docs, ["doc_id"], rules), "rule-votes")
    quality = fit_label_model(votes_df, len(rules)).quality(col("votes"))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | is_repetitive
    scored_df = votes_df.withColumns({"quality": quality, "base_failed": base_failed})
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )
