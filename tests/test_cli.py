"""Test the CLI using the shared test Spark session."""

import shlex

import pytest

from starmart import cli
from tests import odd_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line):
        return cli.main(shlex.split(command_line)), capsys.readouterr().out

    return run_command


def test_run_writes_job_output(run, spark, odd_dir, tmp_path):
    assert run(f"run check_types --data {odd_dir} --output {tmp_path}/out")[0] == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 12
    run(f"run dim_school_history --data {odd_dir} --target {tmp_path}/kept")
    assert (tmp_path / "kept" / "school_history").is_dir()


def test_stream_processes_available_files(run, spark, tmp_path):
    odd_tables.write_rows(
        tmp_path / "in" / "1.parquet", "bank_contacts", [odd_tables.make_contact(1)]
    )
    run(f"stream campaign_ingest --arrivals {tmp_path}/in --target {tmp_path}/out")
    job = cli.STREAMS["campaign_ingest"](spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert job.result().count() == 1


def test_prints_ddl_and_job_list(run):
    _, ddl = run("ddl")
    assert ddl.count('CREATE TABLE "ml".') == 8
    assert (
        '"subscribed" BOOLEAN DEFAULT FALSE NOT NULL' in ddl
        and '"country_code" CHAR(3)' in ddl
    )
    assert 'UNIQUE ("age", "job", "marital", "education", "default")' in ddl
    assert "best_converting_segment: The job and marital" in run("jobs")[1]
