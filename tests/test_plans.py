"""Test physical plan properties that cannot be verified from results on small datasets."""

import inspect
import re

import pytest

from starmart.cli import JOBS
from starmart.plans.banking import queries as banking
from starmart.plans.indicators import queries as indicators
from starmart.plans.loans import queries as loans
from starmart.plans.loans.sheet import from_landing
from starmart.plans.warehouse import queries as warehouse
from starmart.plans.warehouse.condensed import summarize_sources
from starmart.sources.landing import ROW_TABLES, read_landing
from tests.helpers import get_physical_plan

REPORT_JOBS = [
    job for job in JOBS.values() if "target" not in inspect.signature(job).parameters
]


def get_scanned_columns(frame):
    return re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)", get_physical_plan(frame))[1]
    )


def landing_scans(frame):
    """Return the sorted landing table names, one per scan in the physical plan."""
    leaves = frame._jdf.queryExecution().sparkPlan().collectLeaves()
    root_paths = (
        leaves.apply(i).relation().location().rootPaths() for i in range(leaves.size())
    )
    return sorted(
        re.findall(
            r"(\w+)\.parquet", " ".join(paths.toString() for paths in root_paths)
        )
    )


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_global_windows(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    # Only the one-row partial results of a global aggregate may be shuffled to a single partition.
    exchange_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(re.search(r"Aggregate\(keys?=\[\]", node) for node in exchange_inputs)


def test_marketing_report_prunes_columns_and_shuffles_partial_counts_once(
    spark, odd_dir
):
    report_df = banking.report_marketing_metrics(spark, odd_dir)
    assert get_scanned_columns(report_df) == ["job", "marital", "y"]
    assert get_physical_plan(report_df).count(
        "Exchange"
    ) == 1 and "partial_count" in get_physical_plan(report_df)


@pytest.mark.parametrize(
    "job",
    [banking.bank_csv_scan, loans.loan_csv_unpivot, indicators.fact_indicator_value],
)
def test_parsing_and_flattening_do_not_shuffle(spark, odd_dir, job):
    assert "Exchange" not in get_physical_plan(job(spark, odd_dir))


def test_panel_filters_indicators_before_exploding_years(spark, odd_dir):
    plan = get_physical_plan(indicators.indicator_country_year_panel(spark, odd_dir))
    explode_offset = re.search(r"Generate posexplode\(year_entries", plan).start()
    assert "ECO.OUTPUT" in plan[explode_offset:]


def test_null_and_length_checks_scan_each_source_once(spark, odd_dir):
    contacts_df, sheets_df, records_df = (
        read_landing(spark, odd_dir, name) for name in ROW_TABLES.values()
    )
    summaries = summarize_sources(contacts_df, from_landing(sheets_df), records_df)
    assert list(map(landing_scans, summaries)) == [
        [name] for name in ROW_TABLES.values()
    ]
    for check in (warehouse.check_not_null, warehouse.check_lengths):
        assert landing_scans(check(spark, odd_dir)) == []
