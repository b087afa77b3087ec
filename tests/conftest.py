"""Shared fixtures for the Spark session and landing table directories."""

import os

import pytest

from starmart.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A zone with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Landing tables with realistic structure and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small landing tables that cover many edge cases."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty landing tables."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def run_on(spark, tmp_path_factory):
    """Run a job on landing tables containing only the given rows, with ids assigned in order."""

    def run_job(job, **tables):
        tables_with_ids = {
            name: [{**row, "row_id": n, "file_id": n} for n, row in enumerate(rows, 1)]
            for name, rows in tables.items()
        }
        return job(
            spark, odd_tables.write(tmp_path_factory.mktemp("given"), tables_with_ids)
        )

    return run_job


@pytest.fixture
def uncoalesced(spark, monkeypatch):
    """Disable coalescing of small shuffle partitions to mimic execution on large data."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    monkeypatch.setattr("starmart.session.TINY_TABLE_BYTES", 0)
    yield
    spark.conf.unset(config_key)
