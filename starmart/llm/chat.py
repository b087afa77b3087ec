"""Chat formatting: deduplicate cumulative conversation snapshots, then apply a chat template.

Chat logs often store a conversation again after every exchange, under a new id. Each turn gets a
rolling hash of the conversation prefix ending at that turn. A conversation whose final hash matches
a proper prefix of another is a snapshot, and an anti-join removes it. Only built-ins are used.

Turns are split into size-limited *parts*, so no task holds an arbitrarily long conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    md5,
    replace,
    sort_array,
    struct,
    transform,
    try_add,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.expressions import bind_once
from starmart.session import materialize

TURNS_PER_PART = 16384
UNKNOWN_ROLE = "unknown"
HASH_COLUMNS = ("high", "low")
PREFIX_KEY = ["n_turns", *HASH_COLUMNS]
PART_KEY = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `opening`, its role, `separator`, its text, `closing` and `gap`."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation that is not a prefix of another.

    `turns` has `conv_id`, `turn`, `role` and `text`. Conversations are compared by their roles and
    texts ordered by `turn`; the turn numbers themselves are not compared. Among exact duplicates,
    the conversation with the smallest id is kept.

    Returns `conv_id`, `part`, the conversation's `n_turns` and `n_copies`, `text`, and
    `loss_spans`: the code point offsets of the trained role's texts, including the closing marker.
    Part `p` starts at turn number `p * part_turns`, so a typical conversation is a single row.

    Duplicate rows count once. Distinct rows with the same `turn` are all kept, ordered by hash, and
    a null `turn` sorts first. A null role defaults to "unknown" and a null text to an empty string.
    Rows with a null `conv_id` are dropped. Template markers inside a role or text are escaped with
    a space, so that a message cannot inject another turn. Other columns are ignored.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        expr(f"greatest(turn, 0) DIV {part_turns}").alias("part"),
        struct(
            "turn", _hash_turn(role, text), role.alias("role"), text.alias("text")
        ).alias("said"),
    )
    digests = turns.select(*PART_KEY, "said.turn", "said.digest").distinct()
    non_prefix_parts = _find_non_prefix_parts(materialize(digests, "turn-digests"))
    parts = turns.groupBy(*PART_KEY).agg(sort_array(collect_set("said")).alias("said"))
    rendered = inline(array(_render_turns(F.col("said"), template)))
    return parts.join(non_prefix_parts, PART_KEY).select(
        *PART_KEY, "n_turns", "n_copies", rendered
    )


def _hash_turn(role: Column, text: Column) -> Column:
    return unhex(md5(concat_ws(":", length(role), role, text))).alias("digest")


def _find_non_prefix_parts(digests: DataFrame) -> DataFrame:
    """Return the parts of each deduplicated conversation that is not a prefix of another.

    The 128-bit hash of a prefix is the XOR of its turns' hashes, each salted with its position.
    XORing out the last turn's hash gives the hash of the preceding prefix.
    """
    numbered = _cumulative_aggregate(
        digests.withColumn("n_turns", lit(1)), ["n_turns"], F.sum, try_add
    )
    turn_hashes = {col: xxhash64(lit(col), "n_turns", "digest") for col in HASH_COLUMNS}
    prefixes = _cumulative_aggregate(
        numbered.withColumns(turn_hashes),
        HASH_COLUMNS,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    prefixes = materialize(prefixes, "turn-prefixes")
    proper_prefixes = prefixes.select(
        (F.col("n_turns") - 1).alias("n_turns"),
        *(F.col(col).bitwiseXOR(turn_hashes[col]).alias(col) for col in HASH_COLUMNS),
    )
    conversations = prefixes.groupBy("conv_id").agg(
        F.max(struct(*PREFIX_KEY)).alias("whole"), collect_set("part").alias("parts")
    )
    deduped = conversations.groupBy(
        *(F.col("whole")[col].alias(col) for col in PREFIX_KEY)
    ).agg(
        F.min(struct("conv_id", "parts")).alias("first"), count("*").alias("n_copies")
    )
    non_prefixes = deduped.join(proper_prefixes.distinct(), PREFIX_KEY, "anti")
    return non_prefixes.select(
        "first.conv_id", explode("first.parts").alias("part"), "n_turns", "n_copies"
    )


def _cumulative_aggregate(
    turns: DataFrame,
    cols: Sequence[str],
    agg_fn: Callable[[str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace `cols` with running aggregates per conversation, within and then across parts."""
    turn_window = Window.partitionBy(*PART_KEY).orderBy("turn", "digest")
    part_window = Window.partitionBy("conv_id").orderBy("part")
    part_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    part_totals = turns.groupBy(*PART_KEY).agg(
        *(agg_fn(col).alias(col) for col in cols)
    )
    prior_totals = struct(
        *(zeroifnull(agg_fn(col).over(part_window)).alias(col) for col in cols)
    )
    running = {
        col: merge_fn(F.col("carried")[col], agg_fn(col).over(turn_window))
        for col in cols
    }
    joined = turns.join(
        part_totals.select(*PART_KEY, prior_totals.alias("carried")), PART_KEY
    )
    return joined.withColumns(running).drop("carried")


def _escape_template_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in filter(str.strip, (template.opening, template.closing)):
        text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Render an array of turns as a struct of `text` and `loss_spans`."""

    def format_turn(turn: Column) -> Column:
        role = _escape_template_markers(turn.role, template)
        text = _escape_template_markers(turn.text, template)
        return struct(
            concat(lit(template.opening), role, lit(template.separator)).alias("head"),
            concat(text, lit(template.closing)).alias("body"),
            (turn.role == template.trained_role).alias("is_trained"),
        )

    def build_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.offset + length(turn.head)
        end = start + length(turn.body)
        new_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        return build_state(
            end + len(template.gap),
            when(turn.is_trained, new_spans).otherwise(acc.spans),
        )

    def build_transcript(formatted: Column) -> Column:
        texts = transform(
            formatted, lambda turn: concat(turn.head, turn.body, lit(template.gap))
        )
        initial_state = build_state(
            lit(0), array().cast("array<struct<start: int, end: int>>")
        )
        spans = aggregate(formatted, initial_state, accumulate_spans).spans
        return struct(array_join(texts, "").alias("text"), spans.alias("loss_spans"))

    return bind_once(transform(turns, format_turn), build_transcript)
