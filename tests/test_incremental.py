"""Test recovery, idempotency and side outputs of jobs that persist tables between runs."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import date_add

from starmart.plans.banking import queries as banking
from starmart.plans.banking import sql as banking_sql
from starmart.plans.banking.cleaning import clean_contacts
from starmart.plans.banking.star import IncrementalStarSchema, get_client_profiles
from starmart.plans.indicators import queries as indicators
from starmart.plans.indicators import sql as indicator_sql
from starmart.plans.indicators.current import CurrentValues, compute_current_values
from starmart.plans.indicators.export import nest_values, write_records
from starmart.plans.indicators.records import extract_observations, read_records
from starmart.plans.loans import sql as loan_sql
from starmart.plans.loans.archive import LoanArchive
from starmart.plans.loans.incremental import CurrentSchools, RestatedLoans
from starmart.plans.loans.sheet import from_landing
from starmart.session import create_literal_df
from starmart.sources.landing import FILE_SCHEMA, read_landing, filter_by_drop_date
from starmart.sources.store import StoredTable
from tests import odd_tables
from tests.helpers import assert_matches_sql, assert_rows
from tests.odd_tables import DROP_DATES, make_loan_row


def test_star_schema_recovers_from_failure_between_dim_and_fact_writes(
    spark, odd_dir, tmp_path
):
    raw_df = read_landing(spark, odd_dir, "bank_contacts")
    star = IncrementalStarSchema(spark, f"{tmp_path}/banking_star")
    star.catch_up(filter_by_drop_date(raw_df, DROP_DATES[0]))
    star.add_profiles(
        get_client_profiles(clean_contacts(filter_by_drop_date(raw_df, DROP_DATES[1]))),
        DROP_DATES[1],
    )
    for _ in range(2):
        fact_df = banking.campaign_star_append(spark, odd_dir, str(tmp_path))
        assert_matches_sql(fact_df, banking_sql.APPENDED_CONTACTS, odd_dir)


def test_school_upsert_ignores_replayed_rows(spark, odd_dir, tmp_path):
    sheet_df = from_landing(read_landing(spark, odd_dir, "loan_sheets"))
    schools = CurrentSchools(spark, str(tmp_path))
    schools.catch_up(filter_by_drop_date(sheet_df, DROP_DATES[0]))
    schools.catch_up(sheet_df)
    replayed_df = filter_by_drop_date(sheet_df, DROP_DATES[0]).withColumn(
        "drop_date", date_add("drop_date", 9)
    )
    schools.catch_up(replayed_df)
    assert_matches_sql(schools.read(), loan_sql.CURRENT_SCHOOLS, odd_dir)


def test_current_values_are_independent_of_load_order(spark, odd_dir, tmp_path):
    records_df = read_landing(spark, odd_dir, "country_records")
    for drop_date in (DROP_DATES[2], DROP_DATES[0], DROP_DATES[2]):
        CurrentValues(spark, str(tmp_path)).catch_up(
            filter_by_drop_date(records_df, drop_date)
        )
    current_values = CurrentValues(spark, str(tmp_path))
    current_values.catch_up(records_df)
    assert_matches_sql(current_values.read(), indicator_sql.CURRENT_VALUES, odd_dir)


def test_restated_loans_count_restatements_and_quarantine_invalid_rows(spark, tmp_path):
    rows = [
        make_loan_row(1),
        make_loan_row(2, DROP_DATES[1], recipients_q1="11"),
        make_loan_row(3, DROP_DATES[2], recipients_q1="11.0"),
        make_loan_row(4, DROP_DATES[1], ope_id="002", recipients_q1="-"),
        make_loan_row(5, DROP_DATES[2], ope_id="003"),
        make_loan_row(6, DROP_DATES[2], ope_id="003", zip_code="1"),
    ]
    data_dir = odd_tables.write(tmp_path / "data", {"loan_sheets": rows})
    loans = RestatedLoans(spark, f"{tmp_path}/loans")
    for _ in range(2):
        loans.catch_up(from_landing(read_landing(spark, data_dir, "loan_sheets")))
    fact_df = loans.fact.read().select(
        "recipients_n", "first_drop", "changed_drop", "restatements"
    )
    assert_rows(fact_df, [(11, DROP_DATES[0], DROP_DATES[1], 1)])
    duplicate_key_row = (
        "003",
        DROP_DATES[2],
        ["unique(ope_id, academic_year, quarter_n)"],
    )
    assert_rows(
        loans.set_aside.read().select("ope_id", "drop_date", "broken_rules"),
        [
            ("002", DROP_DATES[1], ["not_null(recipients_n)"]),
            duplicate_key_row,
            duplicate_key_row,
        ],
    )


def test_backfill_lists_rejected_files_and_reloads_one_year(spark, tmp_path):
    def make_files_df(*files):
        rows = (
            {
                "file_id": n,
                "file_name": f"{n}.csv",
                "academic_year": year,
                "file_text": text,
            }
            for n, year, text in files
        )
        return create_literal_df(spark, rows, f"{FILE_SCHEMA}, academic_year string")

    csv_prefix = "OPE ID,School,State,Zip Code,School Type,Loan Amount (USD) Q5,Total\n"
    csv_prefix += "07,Elm,MA,1,Public,"
    archive = LoanArchive(spark, str(tmp_path))
    archive.backfill(
        make_files_df(
            (1, "2006", csv_prefix + "0.004,none"),
            (2, "2006", csv_prefix + "0.001,"),
            (3, "2006", csv_prefix.replace("Zip Code", "Zip") + "9,"),
            (4, "2007", csv_prefix + "2,"),
            (5, "2007", csv_prefix + "9,$9"),
        )
    )
    rejected = [(3, "missing_school_column"), (5, "figure_without_quarter")]
    assert_rows(archive.rejected_files().select("file_id", "reason"), rejected)
    archive.backfill(
        make_files_df((4, "2007", csv_prefix + "2,"), (5, "2007", csv_prefix + "9,"))
    )
    assert_rows(archive.rejected_files().select("file_id", "reason"), rejected[:1])
    assert_rows(
        archive.fact.read().select(
            "academic_year", "ope_id", "quarter_n", "loan_amount_usd"
        ),
        [("2006", "07", 5, Decimal("0.01")), ("2007", "07", 5, Decimal(11))],
    )


@pytest.mark.parametrize("series_per_record", [5, 10_000])
def test_json_export_round_trips_current_values(
    spark, odd_dir, tmp_path, series_per_record
):
    records_df = read_landing(spark, odd_dir, "country_records")
    values_df = compute_current_values(records_df)
    write_records(
        nest_values(values_df, records_df, series_per_record), f"{tmp_path}/export"
    )
    exported_df = read_records(spark, f"{tmp_path}/export", lines=True)
    flattened_df = extract_observations(exported_df).select(values_df.columns)
    assert sorted(flattened_df.collect()) == sorted(values_df.collect())
    country_count = values_df.select("country_code").distinct().count()
    assert (exported_df.count() > country_count) == (series_per_record == 5)


def test_invalid_contacts_are_quarantined_with_all_raw_columns(
    spark, odd_dir, tmp_path
):
    rejected_df = banking.bank_rejected_rows(spark, odd_dir, str(tmp_path))
    raw_df = read_landing(spark, odd_dir, "bank_contacts")
    quarantine_df = StoredTable(spark, f"{tmp_path}/rejected_contacts").read()
    assert_rows(
        quarantine_df.drop("faults"),
        raw_df.join(rejected_df, "row_id", "left_semi").collect(),
    )


def test_malformed_json_files_are_reported(spark, tmp_path):
    # Synthetic files: valid, truncated, and with an unexpected nested schema.
    texts = ["[]", '[{"Country Code": "AAA"}', '[{"Indicators": 5}]']
    files = [
        {"file_id": n, "file_name": f"{n}", "file_text": text}
        for n, text in enumerate(texts)
    ]
    data_dir = odd_tables.write(tmp_path / "data", {"indicator_files": files})
    assert_rows(indicators.indicator_json_scan(spark, data_dir, str(tmp_path)), [])
    report_df = StoredTable(spark, f"{tmp_path}/malformed_indicator_files").read()
    assert_rows(report_df, [(1, "1", "not_one_json_array"), (2, "2", "other_nesting")])
