"""Base classes for streaming jobs with a file source, a checkpoint and an idempotent sink.

On restart, Spark replays the unfinished batch with the same id and the same rows. Each write is
labelled with that id and happens at most once, so no row is lost or duplicated.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starmart.session import create_literal_df
from starmart.sources.store import KeyedTable, StoredTable

# For state that grows with the data: keep it off-heap and checkpoint only the changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric costs a lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from `arrivals` and write under `target`.

    The checkpoint is also stored under `target`, because batch ids are only meaningful for the
    outputs they were written to. No job sets a watermark, so late data is never dropped.
    """

    arrival_schema: str
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, arrivals: str, target: str):
        self.spark = spark
        self.arrivals = arrivals
        self.target = target

    def start(
        self, files_per_batch: int | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        With a trigger `interval`, such as "1 minute", the query runs until stopped. Otherwise, it
        stops after processing the currently available files.
        """
        reader = self.spark.readStream.schema(self.arrival_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_default_settings(self.spark, self.settings):
            return (
                self.transform(reader.parquet(self.arrivals))
                .writeStream.outputMode("update")
                .foreachBatch(self.write_batch)
                .option("checkpointLocation", f"{self.target}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(files_per_batch).awaitTermination()

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally; these may be stateful."""
        return df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform`'s output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output as written so far."""

    def no_arrivals(self) -> DataFrame:
        """Return an empty input batch, used to derive the output schemas."""
        return create_literal_df(self.spark, [], self.arrival_schema)


class RunningTotals(StreamJob):
    """A job whose `transform` aggregates by `key`. Each batch upserts only the changed groups."""

    key: Sequence[str]

    def __init__(self, spark: SparkSession, arrivals: str, target: str):
        super().__init__(spark, arrivals, target)
        schema = _with_batch_id(self.transform(self.no_arrivals()), 0).schema
        self.totals = KeyedTable(
            spark, f"{target}/totals", self.key, ["batch_id"], schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not replay_if_stored(self.totals, batch_df, batch_id):
            self.totals.upsert(
                _with_batch_id(batch_df, batch_id), format_batch_label(batch_id)
            )


def format_batch_label(batch_id: int) -> str:
    """Return the label that identifies a micro-batch's writes."""
    return f"batch-{batch_id}"


def replay_if_stored(table: StoredTable, batch_df: DataFrame, batch_id: int) -> bool:
    """If a stateful batch was already written, replay it to the noop sink and return True.

    Spark commits a batch's state only when the batch is fully evaluated.
    """
    is_stored = table.has(format_batch_label(batch_id))
    if is_stored:
        batch_df.write.format("noop").mode("append").save()
    return is_stored


def _with_batch_id(batch_df: DataFrame, batch_id: int) -> DataFrame:
    return batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that the user has not set; a stream copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
