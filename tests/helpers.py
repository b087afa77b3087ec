"""Test helpers for order-independent result comparison and query inspection."""

import math
import uuid
from contextlib import suppress
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError


def _sort_key(row):
    """Sort by exact values first so that floating-point error cannot reorder rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    null_mask = [value is None for value in row]
    return exact_values, null_mask, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected and type(actual) is type(expected)


def assert_rows(df, expected):
    """Assert that `df` has exactly the `expected` rows, including duplicates, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows(df, rows)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_rows(spark, action):
    """Run `action` and return the number of shuffle records written by each stage of its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    store = jvm_sc.statusStore()
    stages = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # A long session may evict skipped stages at any time. All executed stages must be present.
        with suppress(Py4JJavaError):
            stages.append(store.lastStageAttempt(stage_id))
    n_completed = sum(stage.status().name() == "COMPLETE" for stage in stages)
    assert n_completed == sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return [stage.shuffleWriteRecords() for stage in stages]
