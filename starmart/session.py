"""Session set-up, and the folder that the cluster shares for checkpoints and scratch tables."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import UTC, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from starmart.sources.paths import resolve_hadoop_path, get_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TINY_TABLE_BYTES = 256 << 10

# These only tune the jobs; results are the same in any session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Spark frees its own checkpoint files once no DataFrame uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression dominates the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every drop and batch runs the same plans; their compiled code should outlive one of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Landing text compresses well and is costly to parse, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}

# The tables that `materialize` has made within the innermost `scratch_scope`.
_scratch_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch_tables"
)
_scratch_compression: ContextVar[str | None] = ContextVar(
    "scratch_compression", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Without `master`, the one given to spark-submit applies."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        return context.getCheckpointDir()
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def make_unique_path(folder: str) -> str:
    """A path in `folder` that no other run uses. Such paths sort by the time they were made."""
    return f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder."""
    return make_unique_path(f"{get_shared_dir(spark).rstrip('/')}/starmart/{purpose}")


def resolve_output_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Where a job stores `name`: below the caller's `target`, or else in a new scratch path."""
    return f"{target}/{name}" if target else make_scratch_path(spark, name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into the shared folder, where losing an executor cannot change them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str = "intermediate") -> DataFrame:
    """Compute `rows` once into a Parquet table in the shared folder and return it as read back.

    Unlike a checkpoint, the table is compressed, has a known size, and lets each reader skip the
    columns and row groups it does not need. A tiny one is read as a single partition, which spares
    the last passes of an iterative job their shuffles.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, purpose)
    rows.write.parquet(path, compression=_scratch_compression.get())
    _scratch_tables.get([]).append((spark, path))
    table = spark.read.schema(rows.schema).parquet(path)
    return (
        table.coalesce(1) if get_size_bytes(spark, path) <= TINY_TABLE_BYTES else table
    )


@contextmanager
def scratch_scope(compression: str | None = None) -> Iterator[None]:
    """Delete the tables that `materialize` makes within this block, once it has succeeded.

    They are written with the Parquet codec `compression`, or else with the session's.
    """
    made = []
    token = _scratch_tables.set(made)
    compression_token = _scratch_compression.set(compression)
    try:
        yield
    finally:
        _scratch_compression.reset(compression_token)
        _scratch_tables.reset(token)
    for spark, table in made:
        file_system, path = resolve_hadoop_path(spark, table)
        file_system.delete(path, True)


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator materialize its result and then delete the tables it made on the way."""

    @wraps(operator)
    def run(*arguments, **options) -> DataFrame:
        caller = copy_context()
        with scratch_scope():
            rows = operator(*arguments, **options)
            return caller.run(materialize, rows, operator.__name__.strip("_"))

    return run


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """A handful of bookkeeping rows as a DataFrame, without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    parsed = from_json(lit(json.dumps(rows, default=str)), ArrayType(schema))
    # The constant filter lets the optimizer drop an empty table from unions and joins.
    return (
        spark.range(1, numPartitions=1).filter(lit(bool(rows))).select(inline(parsed))
    )
