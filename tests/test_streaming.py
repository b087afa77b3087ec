"""Test that streaming jobs match their batch equivalents regardless of batching and restarts."""

import random
from collections import Counter
from datetime import datetime, time, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans.banking import queries as banking
from starmart.plans.indicators import queries as indicators
from starmart.plans.loans.sql import MEASURE_CELLS, MEASURE_SUMS
from starmart.plans.schema import CAMPAIGN_COLUMNS
from starmart.streaming.contacts import (
    CampaignIngest,
    ContactDedup,
    HourlyConversion,
    MarketingMetrics,
)
from starmart.streaming.indicators import IndicatorFiles
from starmart.streaming.loans import LoanTotals
from tests import odd_tables
from tests.helpers import assert_rows, run_sql

TABLES = odd_tables.generate_tables()


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that streams an edge-case table in four randomized micro-batches.

    The job crashes once between the write and the commit, then restarts.
    """

    def run_job(job_class, table_name):
        class CrashingJob(job_class):
            def write_batch(self, batch_df, batch_id):
                super().write_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise RuntimeError("stopped before the commit")

        rows = random.Random(5).sample(TABLES[table_name], len(TABLES[table_name]))
        for part in range(4):
            odd_tables.write_rows(
                tmp_path / "arrivals" / f"{part}.parquet", table_name, rows[part::4]
            )
        job_args = (spark, f"{tmp_path}/arrivals", f"{tmp_path}/output")
        assert_rows(job_class(*job_args).result(), [])
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            CrashingJob(*job_args).catch_up(files_per_batch=1)
        job = job_class(*job_args)
        job.catch_up(files_per_batch=1)
        return job

    return run_job


def test_every_contact_is_ingested_or_quarantined_once(spark, odd_dir, feed):
    job = feed(CampaignIngest, "bank_contacts")
    rejected_ids_df = (
        banking.bank_rejected_rows(spark, odd_dir).select("row_id").distinct()
    )
    valid_df = banking.banking_clean(spark, odd_dir).join(
        rejected_ids_df, "row_id", "left_anti"
    )
    assert_rows(
        job.result().drop("drop_date"),
        valid_df.select("row_id", *CAMPAIGN_COLUMNS).collect(),
    )
    assert_rows(job.quarantine.read().select("row_id"), rejected_ids_df.collect())


def test_streaming_report_matches_batch_report(spark, odd_dir, feed):
    expected = banking.report_marketing_metrics(spark, odd_dir).collect()
    assert_rows(feed(MarketingMetrics, "bank_contacts").result(), expected)


def test_deduplicates_across_batches_and_restarts(feed, tmp_path):
    rows = TABLES["bank_contacts"]
    distinct_keys = {tuple(row[name] for name in ContactDedup.identity) for row in rows}
    assert len(distinct_keys) < len(rows)
    assert_rows(feed(ContactDedup, "bank_contacts").result(), distinct_keys)
    assert (tmp_path / "output/checkpoint/offsets/0").exists()
    assert not (tmp_path / "output/checkpoint/state").exists()


def test_dedup_handles_late_rows_null_timestamps_and_hash_collisions(spark, tmp_path):
    old_ts = datetime(2020, 1, 1, 23, 59)
    new_ts = datetime(2025, 6, 1)
    # Spark's hash skips nulls, so contacts that differ only by swapping a value and a null collide.
    batches = [
        [(old_ts, "a", None), (None, "a", None), (old_ts, "a", None)],
        [(new_ts, "a", None), (new_ts, None, "a")],
        [(None, "a", None), (None, "A", None)],
        [(old_ts, "a", None), (old_ts, None, "a"), (new_ts, None, "a")],
    ]
    job = ContactDedup(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    columns = ("written_at", "job", "marital")
    for batch_id, batch in enumerate(batches):
        rows = [
            odd_tables.make_contact(batch_id) | dict(zip(columns, values))
            for values in batch
        ]
        odd_tables.write_rows(
            tmp_path / "in" / f"{batch_id}.parquet", "bank_contacts", rows
        )
        job.catch_up()
    assert_rows(
        job.result().select(*columns), {values for batch in batches for values in batch}
    )
    assert not (tmp_path / "out/checkpoint/state").exists()


def test_late_rows_update_their_event_time_window(feed):
    contacts, conversions, responses, late_counts = (Counter() for _ in range(4))
    for row in filter(lambda row: row["written_at"], TABLES["bank_contacts"]):
        channel = (
            "unknown_group" if row["contact"] in (None, "unknown") else row["contact"]
        )
        key = (row["written_at"].replace(minute=0, second=0, microsecond=0), channel)
        contacts[key] += 1
        conversions[key] += row["y"] == "yes"
        responses[key] += row["y"] in ("yes", "no")
        late_counts[key] += datetime.combine(row["drop_date"], time()) - row[
            "written_at"
        ] > timedelta(1)
    rates = {key: conversions[key] / count for key, count in responses.items() if count}
    expected = [
        (*key, contacts[key], conversions[key], rates.get(key), late_counts[key])
        for key in contacts
    ]
    assert_rows(feed(HourlyConversion, "bank_contacts").result(), expected)


def test_loan_totals_are_independent_of_batching(odd_dir, feed):
    columns = f"ope_id, quarter_n, count(DISTINCT row_id), {MEASURE_SUMS}"
    batch_sql = f"SELECT {columns} FROM ({MEASURE_CELLS}) GROUP BY 1, 2"
    assert_rows(
        feed(LoanTotals, "loan_sheets").result(), run_sql(batch_sql, odd_dir)[1]
    )


def test_latest_file_takes_precedence_regardless_of_arrival_order(spark, odd_dir, feed):
    # The table is a single Parquet row group, so entries are returned in source text order.
    entries = indicators.indicator_json_scan(spark, odd_dir).collect()
    entries.sort(key=lambda entry: entry.file_id)
    records = [
        (e.country_code, e.indicator_code, e.year, e.value, e.file_id) for e in entries
    ]
    latest_by_key = {record[:3]: record for record in records if None not in record}
    job = feed(IndicatorFiles, "indicator_files")
    assert_rows(job.result(), latest_by_key.values())
    quarantined_ids = [row.file_id for row in job.quarantine.read().collect()]
    assert quarantined_ids and len(quarantined_ids) == len(
        set(quarantined_ids) - {e.file_id for e in entries}
    )
