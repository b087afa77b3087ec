"""Test the pipeline on a synthetic corpus that exercises all five stages."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starmart.session import materialize
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    words,
)


def write_tables(data_dir, rows, benchmark_texts):
    texts = [text for _, text in rows]
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [len(text) if text else None for text in texts], pa.int64()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in COLLIDING_COLUMN_NAMES
        },
    }
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, "str"),
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(18)
    clean = {n: generate_text(rng, 150) for n in range(60)}
    clean[60], benchmark_text = " ".join(words(rng, 300)) + ".", generate_text(rng, 25)
    low_quality = {
        n: " ".join(f"{word}$$$" for word in words(rng, 100)) for n in range(100, 112)
    }
    cases = {
        200: clean[0],
        201: f"{clean[1].splitlines()[2]}\nBade kilo.",
        300: f"{clean[60]} Mu.",
        400: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    data_dir = write_tables(
        tmp_path,
        [*(clean | low_quality | cases).items(), *EDGE_CASE_ROWS],
        [benchmark_text],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    remaining_ids = {row.doc_id for row in docs_df.collect()}

    removed_ids_by_stage = [{*low_quality, -1, -2, -3}, {200}, {300}, {400}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows, remaining_ids = docs_df.collect(), remaining_ids - removed_ids
        assert (
            docs_df.dtypes == input_dtypes
            and {row.doc_id for row in rows} == remaining_ids
        ), name
    assert len(rows) == len(remaining_ids)
    assert all(
        row.n_chars == len(row.text) and row[3:] == COLLIDING_COLUMN_NAMES
        for row in rows
    )
    texts = {row.doc_id: row.text for row in rows}
    assert texts[201] == "Bade kilo." and all(texts[n] == clean[n] for n in clean)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, [], []))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
