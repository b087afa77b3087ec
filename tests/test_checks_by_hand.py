"""Test data quality checks on synthetic rows with known errors against hand-computed results."""

from starmart.plans.warehouse import queries as warehouse
from tests.helpers import assert_rows
from tests.odd_tables import make_contact, make_country_record, make_loan_row

INVALID_CONTACT = make_contact(0, age="old", y=None, contact="c" * 21, marital="m" * 16)
TABLES = {
    "bank_contacts": [make_contact(0), INVALID_CONTACT, INVALID_CONTACT],
    "loan_sheets": [
        make_loan_row(0),
        make_loan_row(0, school_name="Birch"),
        make_loan_row(0, ope_id="002", zip_code="z" * 11),
    ],
    "country_records": [
        make_country_record(
            0, {2000: 1, 2001: 2, "FY": 3}, country_code="CC", country_name=None
        ),
        make_country_record(0, {2000: 1}),
    ],
}


def test_checks_deduplicate_dimension_rows_but_not_fact_rows(run_on):
    null_violations = [
        ("dim_banking_client", "age", 2, 1),
        ("fact_banking_campaign", "subscribed", 3, 2),
    ]
    null_violations += [("dim_country", "country_name", 2, 1)]
    assert_rows(
        run_on(warehouse.check_not_null, **TABLES).filter("bad_rows > 0"),
        null_violations,
    )
    length_violations = [
        ("dim_banking_client", "marital", 15, 16, 1),
        ("report_marketing_metrics", "marital", 15, 16, 1),
        ("fact_banking_campaign", "contact", 20, 21, 2),
        ("dim_school", "zip_code", 10, 11, 1),
    ]
    assert_rows(
        run_on(warehouse.check_lengths, **TABLES).filter("bad_rows > 0"),
        length_violations,
    )


def test_archive_manifest_and_inferred_column_types(run_on):
    header = "OPE ID,School,State,Zip Code,School Type\n"
    texts = {
        "bank_files": [""],
        "loan_files": [header, f'{header}001,"a\nb"\n\n02.5\n', "OPE ID\n003\nx\n"],
        "indicator_files": ["[{}, null]", "[{}"],
    }
    files = {table: [{"file_text": text} for text in texts[table]] for table in texts}
    manifest = [
        ("bank", 1, "malformed", None),
        ("loan", 1, "empty", 0),
        ("loan", 2, "ok", 2),
    ]
    manifest += [("loan", 3, "missing_columns", 2), ("indicator", 1, "ok", 2)]
    manifest += [("indicator", 2, "malformed", None)]
    assert_rows(run_on(warehouse.source_extract, **files).drop("file_name"), manifest)
    types_df = run_on(warehouse.csv_column_types, **files).filter(
        "column_name = 'OPE ID'"
    )
    assert_rows(types_df, [("loan", "OPE ID", 2, 0, 0, 1, 1, 2)])
