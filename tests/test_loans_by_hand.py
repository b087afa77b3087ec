"""Test loan jobs on small synthetic sheets against hand-computed results."""

from datetime import datetime
from decimal import Decimal

from starmart.plans.loans import queries as loans
from tests.helpers import assert_rows
from tests.odd_tables import DROP_DATES, make_loan_row


def line(ope_id="001", loan="10", paid="10", **overrides):
    amounts = {"loan_amount_usd_q1": loan, "disbursement_amount_usd_q1": paid}
    return make_loan_row(0, ope_id=ope_id, **amounts, **overrides)


def to_decimals(*amounts):
    return [None if amount is None else Decimal(amount) for amount in amounts]


def test_rollup_counts_distinct_schools_and_avoids_division_by_zero(run_on):
    rows = [line("1", "100", "50"), line("1", "300", None, school_type="Private")]
    rows += [line("2", "0", "5", state_code="TX")]
    rollup_df = run_on(loans.loan_state_rollup, loan_sheets=rows)
    expected = [
        (0, None, None, None, 2, *to_decimals(400, 55), 0.1375),
        (1, "MA", None, None, 1, *to_decimals(400, 50), 0.125),
        (1, "TX", None, None, 1, *to_decimals(0, 5), None),
        (2, "MA", "Private", None, 1, *to_decimals(300, None), None),
        (3, "MA", "Private", 1, 1, *to_decimals(300, None), None),
    ]
    assert_rows(rollup_df.filter("school_type IS DISTINCT FROM 'Public'"), expected)


def test_top_ten_schools_breaks_ties_by_lowest_id(run_on):
    rows = [line(f"{number:02d}", "5") for number in range(11)]
    rows += [
        line("10", "45", school_name="Aa"),
        line("20", None),
        line("30", "0", state_code="TX"),
    ]
    expected = [("MA", n + 2, f"{n:02d}", "Alder", Decimal(5), 0.05) for n in range(9)]
    expected += [
        ("MA", 1, "10", "Aa", Decimal(50), 0.5),
        ("TX", 1, "30", "Alder", Decimal(0), None),
    ]
    assert_rows(run_on(loans.loan_top_schools, loan_sheets=rows), expected)


def test_quarterly_growth_requires_consecutive_quarters(run_on):
    rows = [line("1", "100", "120", loan_amount_usd_q2="150", loan_amount_usd_q4="50")]
    rows += [line("2", "0", None, loan_amount_usd_q2="8", recipients_q3="1")]
    expected = [
        ("1", 1, Decimal(100), None, *to_decimals(100, 120, -20)),
        ("1", 2, Decimal(150), 0.5, *to_decimals(250, 120, 130)),
        ("1", 4, Decimal(50), None, *to_decimals(300, 120, 180)),
        ("2", 1, Decimal(0), None, *to_decimals(0, 0, 0)),
        ("2", 2, Decimal(8), None, *to_decimals(8, 0, 8)),
        ("2", 3, None, None, *to_decimals(8, 0, 8)),
    ]
    assert_rows(run_on(loans.loan_quarter_progress, loan_sheets=rows), expected)


def test_redelivered_sheets_do_not_inflate_yearly_growth(run_on):
    csv_text = "OPE ID,School,State,Zip Code,School Type,Loan Amount (USD) Q1\n"
    csv_text += "1,a,b,c,d,$100\n2,a,b,c,d,$100\n"
    rows = [line("1", "100", drop_date=day) for day in DROP_DATES]
    # The second school is restated, then redelivered with a null disbursement amount.
    rows += [line("2", "100"), line("2", "150", drop_date=DROP_DATES[1])]
    rows += [line("2", "999", None, drop_date=DROP_DATES[2])]
    archive_files = [{"file_text": csv_text, "academic_year": "2008-2009"}]
    trend_df = run_on(
        loans.loan_yearly_trend, loan_sheets=rows, loan_files=archive_files
    )
    current_df = trend_df.filter("previous_year = '2008-2009'").select(
        "ope_id", "loan_amount_usd", "growth"
    )
    assert_rows(current_df, [("1", Decimal(100), 0.0), ("2", Decimal(150), 0.5)])


def test_schools_linked_by_id_or_name_resolve_to_one_institution(run_on):
    schools = [
        ("3", "Alder"),
        ("2", " ALDER "),
        ("2", "Birch"),
        ("1", "birch"),
        ("4", " "),
        ("5", " "),
    ]
    rows = [line(ope_id, "10", "5", school_name=name) for ope_id, name in schools]
    expected_groups = [
        ("1", "1", 3),
        ("2", "1", 3),
        ("3", "1", 3),
        ("4", "4", 1),
        ("5", "5", 1),
    ]
    assert_rows(run_on(loans.school_identity_groups, loan_sheets=rows), expected_groups)
    totals_df = run_on(loans.loan_institution_totals, loan_sheets=rows).filter(
        "group_id = '1'"
    )
    assert_rows(totals_df, [("1", 3, 3, *to_decimals(40, 20), 0.5)])


def test_export_sums_by_school_id_and_preserves_nulls(run_on):
    rows = [
        line(loan="$1,000.505", paid=None),
        line(loan="2", paid="-", school_name="Birch"),
    ]
    export_df = run_on(loans.loan_sheet_export, loan_sheets=rows)
    assert_rows(export_df, [("001", 20, 20, Decimal("1002.51"), *[None] * 13)])


def test_late_arriving_row_is_ordered_by_event_time(run_on):
    t1, t2, t3 = (datetime(2025, 3, day) for day in (1, 2, 3))
    updates = [
        ("Alder", t1, DROP_DATES[0]),
        ("Alder", t3, DROP_DATES[0]),
        ("Birch", t2, DROP_DATES[1]),
    ]
    rows = [
        line(school_name=name, written_at=ts, drop_date=day)
        for name, ts, day in updates
    ]
    history_df = run_on(loans.dim_school_history, loan_sheets=rows)
    periods_df = history_df.select(
        "version_no", "school_name", "valid_from", "valid_to"
    )
    expected = [(1, "Alder", t1, t2), (2, "Birch", t2, t3), (3, "Alder", t3, None)]
    assert_rows(periods_df, expected)
    current_df = run_on(loans.dim_school_upsert, loan_sheets=rows)
    assert_rows(
        current_df.select("school_skey", "school_name", "source_row_id"),
        [(1, "Alder", 2)],
    )
    dim_school_df = run_on(loans.dim_school, loan_sheets=rows)
    assert_rows(
        dim_school_df.select("school_skey", "school_name"), [(1, "Alder"), (2, "Birch")]
    )
