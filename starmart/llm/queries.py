"""Corpus processing jobs, each applying one operator to full tables in `data_dir`.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id,
text) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from starmart.llm.chat import format_conversations
from starmart.llm.decontamination import find_contamination
from starmart.llm.language_id import identify_languages, train_language_model
from starmart.llm.licenses import scan_licenses
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_duplicates import find_near_duplicates
from starmart.llm.packing import pack_pieces
from starmart.llm.quality_classifier import score_quality, train_quality_scorer
from starmart.llm.quality_rules import MIN_QUALITY, evaluate_quality_rules
from starmart.llm.tokenization import tokenize_pieces
from starmart.llm.toxicity import score_toxicity, train_toxicity_model
from starmart.sources.landing import read_landing

NEAR_DUPLICATE_THRESHOLD = 0.85
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained only on weak labels."""
    docs = _read_documents(spark, data_dir)
    quality = col("quality")
    return score_quality(docs, train_quality_scorer(docs)).select(
        "doc_id", quality.alias("score"), (quality >= MIN_QUALITY).alias("kept")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 25% from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    labels = read_landing(spark, data_dir, "labels").filter(~held_out)
    toxicity = col("toxicity")
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity.alias("score"),
        (toxicity >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping those that are snapshots of a longer one."""
    return format_conversations(read_landing(spark, data_dir, "conversations"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, holding out 20% from training."""
    held_out = _in_fold(0, of=5)
    model = train_language_model(
        read_landing(spark, data_dir, "documents").filter(~held_out)
    )
    return identify_languages(_read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
        "languages",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    benchmark = read_landing(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, keep_text=False
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic statistics and the result of the weighted quality rules."""
    return evaluate_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses mentioned in each document and their positions."""
    return scan_licenses(_read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of every document piece."""
    pieces = build_training_pieces(_read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into pieces of token ids. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_pieces(docs, path, END_OF_DOCUMENT_ID, by_word=True)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` deterministically hashes to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
