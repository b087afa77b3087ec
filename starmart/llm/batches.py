"""Vectorized corpus processing in size-limited Arrow chunks, and size-limited sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
# Minimum size counted for each row, which also caps the number of rows per chunk.
MIN_ROW_BYTES = 256

Columns = Mapping[str, object]


def sanitize_utf8_text() -> Column:
    """Return the `text` column with any malformed UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), sanitize_utf8_text())


def iter_text_chunks(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices whose `text` size exceeds `chunk_bytes` by at most one row."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    chunk_ids = (
        np.cumsum(np.maximum(sizes, MIN_ROW_BYTES), dtype=np.int64) // chunk_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each Arrow batch to `schema` with `work`. Batches with `text` are chunked by size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    has_text = "text" in df.columns

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch, chunk_bytes) if has_text else [batch]:
                yield pa.RecordBatch.from_pydict(work(chunk), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def annotate(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    keep_text: bool = True,
) -> DataFrame:
    """Add the columns in `schema` by applying `work` to each chunk of `docs`, without a shuffle.

    Spark cannot prune columns returned from Python, so only `keep_text=False` avoids copying `text`
    back to the JVM.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    docs = docs.drop(*added_schema.names).withColumn("text", sanitize_utf8_text())
    drop_cols = [] if keep_text else ["text"]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch, chunk_bytes):
                results = pa.RecordBatch.from_pydict(work(chunk), arrow_schema)
                passthrough = chunk.drop_columns(drop_cols)
                names = passthrough.schema.names + arrow_schema.names
                yield pa.RecordBatch.from_arrays(
                    passthrough.columns + results.columns, names
                )

    return docs.mapInArrow(
        process_partition,
        StructType(docs.drop(*drop_cols).schema.fields + added_schema.fields),
    )


def sample_texts(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Deterministically sample rows with distinct, non-empty texts totaling at most `max_bytes`.

    Texts are selected in hash order, so duplicates count once. Among rows with the same text, the
    one whose other columns sort first is kept.
    """
    size = greatest(octet_length("text"), lit(MIN_ROW_BYTES))
    eligible = docs.where(octet_length("text").between(1, max_bytes // 8))
    hashes = eligible.select(
        xxhash64("text").alias("draw"), size.alias("size")
    ).distinct()
    bottom_k = hashes.orderBy("draw").limit(max_bytes // MIN_ROW_BYTES).toArrow()
    selected = bottom_k["draw"].to_numpy()[
        np.cumsum(bottom_k["size"].to_numpy()) <= max_bytes
    ]
    is_sampled = xxhash64("text") <= int(selected[-1]) if len(selected) else lit(False)
    sample = eligible.where(is_sampled).select("text", struct("*").alias("row"))
    return (
        sample.groupBy(xxhash64("text")).agg(F.min("row").alias("row")).select("row.*")
    )


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values` into `n_rows` lists by `row_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose row `i` holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
