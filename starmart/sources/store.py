"""Parquet tables with atomic overwrite, append and upsert.

Each write goes to a new subdirectory, called a *load*, which becomes visible only after Spark
commits it with a `_SUCCESS` marker. A failed write therefore leaves existing data readable, a job
can read the table it is overwriting, and nothing is ever deleted. Tables assume a single writer.

The Parquet files of superseded loads can be expired. Their `_SUCCESS` markers must be retained,
since they record which drops and batches were applied.

Streaming jobs write a load every minute, so after the first hundred, loads are grouped into
*generation* directories of a hundred each and indexed by label under `_labels`. As a result, no
write has to list all loads.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when
from pyspark.sql.types import StructType

from starmart.operators.versions import get_latest_records
from starmart.session import create_literal_df
from starmart.sources.paths import is_committed, list_folder, make_dirs, get_size_bytes

logger = logging.getLogger(__name__)

FULL, ADDED = "full", "added"
LABEL_PATTERN = r"[A-Za-z0-9.-]+"
DIGEST_LENGTH = 64
LOAD_DIR_PATTERN = re.compile(rf".*/(\d+)_({FULL}|{ADDED})_({LABEL_PATTERN})_\w+")
GENERATION_DIR_PATTERN = re.compile(r".*/generation-\d+")


@dataclass(frozen=True, order=True)
class Load:
    """Metadata for one write. `label` identifies its data, such as a drop date or batch number."""

    number: int
    kind: str
    label: str
    path: str


class StoredTable:
    """A table made up of its latest full load and any later incremental loads."""

    LOADS_PER_GENERATION = 100

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        return list(self._committed(self._started_loads()))[::-1]

    def live_loads(self) -> list[Load]:
        """Return the loads in the current snapshot, oldest first."""
        live = []
        for load in self._committed(self._started_loads()):
            live.append(load)
            if load.kind == FULL:
                break
        return live[::-1]

    def next_load_number(self) -> int:
        """Return the sequence number for the next load."""
        return next((load.number for load in self._started_loads()), 0) + 1

    def has(self, label: str) -> bool:
        """Return whether a load with this label was ever committed."""
        root_loads = _parse_load_paths(list_folder(self.spark, self.path))
        index_entries = _parse_load_paths(
            list_folder(self.spark, f"{self.path}/_labels/of-{label}")
        )
        load_dirs = [load.path for load in root_loads if load.label == label]
        load_dirs += [
            self._folder(entry.number, entry.path.rpartition("/")[2])
            for entry in index_entries
        ]
        return any(is_committed(self.spark, load_dir) for load_dir in load_dirs)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read_paths([load.path for load in self.live_loads()])

    def row_count(self) -> int:
        """Return the number of rows in the table."""
        return self.read().count() if self.live_loads() else 0

    def replace(self, df: DataFrame, label: str = "all") -> None:
        """Overwrite the table with `df`."""
        self._write(df, FULL, label)

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df` idempotently: the call is a no-op if `label` is already committed."""
        if not self.has(label):
            self._write(df, ADDED, label)

    def _started_loads(self) -> Iterator[Load]:
        """Yield all loads, committed or not, newest first. Generations are listed lazily."""
        entries = list_folder(self.spark, self.path)
        for generation in sorted(
            filter(GENERATION_DIR_PATTERN.fullmatch, entries), reverse=True
        ):
            yield from _parse_load_paths(list_folder(self.spark, generation))
        yield from _parse_load_paths(entries)

    def _folder(self, number: int, name: str) -> str:
        if generation := number // self.LOADS_PER_GENERATION:
            return f"{self.path}/generation-{generation:08d}/{name}"
        return f"{self.path}/{name}"

    def _committed(self, loads: Iterable[Load]) -> Iterator[Load]:
        return (load for load in loads if is_committed(self.spark, load.path))

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*paths)
        if self.schema is None:
            raise FileNotFoundError(f"Nothing was ever loaded into {self.path}")
        return create_literal_df(self.spark, [], self.schema)

    def _write(
        self, df: DataFrame, kind: str, label: str, split_by: str | None = None
    ) -> None:
        if not re.fullmatch(LABEL_PATTERN, label):
            raise ValueError(f"A load label must match {LABEL_PATTERN}, got {label!r}")
        number = self.next_load_number()
        # The random suffix prevents a retry from colliding with an attempt that is still running.
        name = f"{number:08d}_{kind}_{label}_{uuid.uuid4().hex[:8]}"
        load_dir = self._folder(number, name)
        if number >= self.LOADS_PER_GENERATION:
            make_dirs(self.spark, f"{self.path}/_labels/of-{label}/{name}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(load_dir, partitionBy=split_by)
        logger.info("Stored %s", load_dir)


class KeyedTable(StoredTable):
    """A merge-on-read table that keeps the latest row per `key`, ordered by the `recency` columns.

    To avoid rewriting a large table for a small change, an upsert writes only the changed rows and
    `read` deduplicates them. The table is compacted once the pending changes are as large as the
    base load, or numerous enough to slow down reads.
    """

    MAX_PENDING_LOADS = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        recency_columns: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.recency = recency_columns

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        paths = [load.path for load in self.live_loads()]
        df = self._read_paths(paths)
        return get_latest_records(df, self.key, self.recency) if len(paths) > 1 else df

    def read_unmerged(self) -> DataFrame:
        """Read without deduplicating, which avoids a shuffle but may include superseded rows."""
        return super().read()

    def upsert(self, changes_df: DataFrame, label: str) -> None:
        """Upsert `changes_df` (at most one row per key) unless `label` is already committed."""
        if self.has(label):
            return
        paths = [load.path for load in self.live_loads()]
        if paths and self._rewrite_is_due(paths):
            # Each load has at most one row per key, so map-side deduplication is not worth a sort.
            merged_df = changes_df.unionByName(self._read_paths(paths)).repartition(
                *self.key
            )
            self._write(
                get_latest_records(merged_df, self.key, self.recency), FULL, label
            )
        else:
            self._write(changes_df, ADDED, label)

    def _rewrite_is_due(self, paths: Sequence[str]) -> bool:
        base_size, *pending_sizes = (get_size_bytes(self.spark, path) for path in paths)
        return (
            len(pending_sizes) >= self.MAX_PENDING_LOADS
            or sum(pending_sizes) >= base_size
        )


class PartitionedTable(StoredTable):
    """A table partitioned by `column` that supports dynamic partition overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.column = column

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        latest_paths = {
            path.rpartition("/")[2]: path
            for load in self.live_loads()
            for path in list_folder(self.spark, load.path)
        }
        return self._read_paths(
            [latest_paths[name] for name in latest_paths if name.startswith("part=")]
        )

    def replace_partitions(self, df: DataFrame, label: str = "some") -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged."""
        # Name each partition directory after its value, or a hash if it is unsafe or too long.
        value = col(self.column).cast("string")
        is_path_safe = value.rlike(rf"\A{LABEL_PATTERN}\z") & (
            length(value) < DIGEST_LENGTH
        )
        partition_value = when(is_path_safe, value).otherwise(sha2(value, 256))
        self._write(
            df.withColumn("part", partition_value), ADDED, label, split_by="part"
        )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _parse_load_paths(paths: Iterable[str]) -> list[Load]:
    """Parse load directory paths into `Load` objects, newest first, ignoring other paths."""
    matches = filter(None, map(LOAD_DIR_PATTERN.fullmatch, paths))
    return sorted(
        (Load(int(match[1]), match[2], match[3], match[0]) for match in matches),
        reverse=True,
    )
