"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. `sf_dir` contains the `documents` and `benchmark` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from starmart.llm.decontamination import remove_contaminated_documents
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_duplicates import remove_near_duplicates
from starmart.llm.packing import pack_pieces
from starmart.llm.quality_classifier import remove_low_quality, train_quality_scorer
from starmart.llm.queries import build_training_pieces
from starmart.session import materialize
from starmart.sources.landing import read_landing


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and filter out low-quality, null and blank texts."""
    return remove_low_quality(docs, train_quality_scorer(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line runs (keeping the first), drop emptied documents and update `n_chars`."""
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_changed = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    filtered = deduped.filter(~is_changed | col("text").rlike(r"\S"))
    return filtered.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an entire benchmark item or any of its word 10-grams."""
    return remove_contaminated_documents(docs, read_landing(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document piece with its token ids and its position in a training sequence."""
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet."""
    docs = read_landing(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
