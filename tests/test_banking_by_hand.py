"""Test banking jobs on small synthetic datasets against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from starmart.plans.banking import queries as banking
from tests.helpers import assert_rows
from tests.odd_tables import DROP_DATES, make_contact

UNKNOWN = "unknown_group"


@pytest.fixture
def on(run_on):
    """Return a function that runs a job on valid contacts with the named fields overridden."""

    def run_job(job, fields, *rows):
        contacts = [
            make_contact(0, **dict(zip(fields.split(), row, strict=True)))
            for row in rows
        ]
        return run_on(job, bank_contacts=contacts)

    return run_job


def test_invalid_response_counts_as_contact_but_is_excluded_from_rate(on):
    rows = [("a", "m", "yes"), ("a", "m", "no"), ("a", "m", "YES"), (None, "m", None)]
    rows += [("b", None, "yes"), ("B", "m", "yes"), ("B", "m", "no")]
    expected = [
        ("B", "m", 2, 1, 0.5),
        ("a", "m", 3, 1, 0.5),
        (UNKNOWN, "m", 1, 0, None),
    ]
    assert_rows(on(banking.report_marketing_metrics, "job marital y", *rows), expected)
    assert_rows(
        on(banking.best_converting_segment, "job marital y", *rows), expected[:1]
    )


def test_cube_flags_rolled_up_dimensions(on):
    rows = [("a", "m", "yes"), ("b", "m", "no"), ("b", "m", "no"), ("a", None, "yes")]
    cube_df = on(banking.conversion_cube, "job marital y", *rows)
    expected = [
        (7, "a", None, None, None, 1, 1, 1.0),
        (7, "b", None, None, None, 2, 0, 0.0),
        (10, None, "m", None, "mobile", 3, 1, 0.3333333333),
        (15, None, None, None, None, 3, 1, 0.3333333333),
    ]
    assert_rows(cube_df.filter("rolled_up IN (7, 10, 15)"), expected)


def test_monthly_report_handles_even_count_medians_and_invalid_dates(on):
    rows = [("5", "jan", "a", seconds) for seconds in ("10", "20", "35", "900", "3m")]
    rows += [("5", "JAN", "b", None), ("29", "feb", "a", "7")]
    report_df = on(
        banking.conversion_by_month_channel,
        "contact_day contact_month contact duration",
        *rows
    )
    expected = [(1, "a", 5, 0, 0.0, 5 / 6, 27.5), (1, "b", 1, 0, 0.0, 1 / 6, None)]
    assert_rows(report_df, [*expected, (0, "a", 1, 0, 0.0, 1.0, 7.0)])


def test_cumulative_shares_by_attempt(on):
    rows = [("a", "1", "yes", "10"), ("a", "1", "no", "5"), ("a", "+3", "yes", None)]
    rows += [("a", "0", "yes", "1"), ("a", "2x", "yes", "1"), ("b", "2", "no", "4")]
    expected = [("a", 1, 2, 1, 0.5, 15, 2 / 3, 0.5), ("a", 3, 1, 1, 1.0, 0, 1.0, 1.0)]
    expected += [("b", 2, 1, 0, 0.0, 4, 1.0, None)]
    assert_rows(
        on(banking.conversion_by_attempt, "job campaign y duration", *rows), expected
    )


def test_recency_buckets_and_lift(on):
    rows = [
        ("-1", "no"),
        ("0", "yes"),
        ("89", "no"),
        ("90", "no"),
        ("364", None),
        ("365", None),
    ]
    report_df = on(
        banking.conversion_by_previous_outcome, "pdays y", *rows, ("never", None)
    )
    expected = [
        ("never", 1, 0.0),
        ("0-89", 2, 2.0),
        ("90-179", 1, 0.0),
        ("180-364", 1, None),
    ]
    expected += [("365+", 1, None), ("unknown", 1, None)]
    assert_rows(report_df.select("recency", "total_contacts", "lift"), expected)
    assert on(banking.conversion_by_previous_outcome, "y", ("no",)).first().lift is None


def test_tied_balances_share_a_decile_and_empty_deciles_are_omitted(on):
    rows = [
        ("-5", "no"),
        ("0", "yes"),
        ("0.00", "no"),
        ("0.004", None),
        ("7", "yes"),
        ("$9", "yes"),
    ]
    low = Decimal(-5)
    zero = Decimal(0)
    high = Decimal(7)
    expected = [
        (1, low, low, 1, 0, 0.0),
        (3, zero, zero, 3, 1, 0.5),
        (9, high, high, 1, 1, 1.0),
    ]
    assert_rows(on(banking.conversion_by_balance_decile, "balance y", *rows), expected)


def test_wilson_interval_at_zero_and_full_conversion(on):
    rows = [
        ("b", "yes"),
        ("a", "yes"),
        ("c", "yes"),
        ("c", "yes"),
        ("d", "no"),
        ("e", None),
    ]
    ranking_df = on(banking.segment_confidence_ranking, "job y", *rows)
    # If all n contacts subscribe, the lower bound is n / (n + z^2).
    # If none do, the upper bound is 1 minus that value.
    expected = [
        ("c", 2 / 5.8416, 1.0, 1),
        ("a", 1 / 4.8416, 1.0, 2),
        ("b", 1 / 4.8416, 1.0, 3),
    ]
    expected += [("d", 0.0, 3.8416 / 4.8416, 4)]
    assert_rows(
        ranking_df.select("job", "rate_low", "rate_high", "segment_rank"), expected
    )


def test_perfect_predictor_has_one_bit_of_mutual_information(on):
    rows = [
        ("a", "1", "yes"),
        ("a", "2", "yes"),
        ("b", "2", "no"),
        ("b", None, "no"),
        ("c", "9", ""),
    ]
    ranking_df = on(banking.conversion_driver_ranking, "job age y", *rows)
    expected = [
        ("job", 2, 1.0, 1),
        ("age", 3, 0.5, 2),
        ("balance", 1, 0.0, 3),
        ("previous", 1, 0.0, 13),
    ]
    assert_rows(ranking_df.filter("field_rank NOT BETWEEN 4 AND 12"), expected)


def test_frequent_profile_min_support_is_one_in_500(on):
    rows = [("30",)] * 1496 + [(None,)] * 3 + [("31",)]
    profiles_df = on(banking.frequent_client_profiles, "age", *rows)
    assert_rows(profiles_df.select("age", "approx_contacts"), [(30, 1496), (None, 3)])


def test_drift_is_measured_against_previous_drop_date(on):
    rows = [
        (DROP_DATES[0], "a"),
        (DROP_DATES[0], "b"),
        (DROP_DATES[1], "a"),
        *[(DROP_DATES[1], None)] * 3,
        (DROP_DATES[2], "A"),
    ]
    drift_df = on(banking.bank_drop_drift, "drop_date job", *rows).filter(
        "distance > 0"
    )
    assert_rows(
        drift_df,
        [
            (DROP_DATES[1], "job", DROP_DATES[0], 0.75, 1, 1),
            (DROP_DATES[2], "job", DROP_DATES[1], 1.0, 1, 2),
        ],
    )


def test_column_profile_handles_tied_mode_and_all_null_column(on):
    rows = [(job, None) for job in ("unknown", "b", "b", "😀", "😀", None)]
    profile_df = on(banking.bank_column_profile, "job y", *rows).filter(
        "field_name IN ('job', 'y')"
    )
    assert_rows(
        profile_df,
        [("job", 1, 1, 3, 1, 7, "b", 2), ("y", 6, 0, 0, None, None, None, 0)],
    )


def test_audit_detects_duplicates_across_drop_dates(on):
    dirty_values = ("unknown", "31", "apr", "1", None)
    rows = [
        (DROP_DATES[0], *dirty_values),
        (DROP_DATES[0], "a", "1", "may", "no", "m"),
        (DROP_DATES[1], *dirty_values),
    ]
    audit_df = on(
        banking.bank_cleaning_audit,
        "drop_date job contact_day contact_month y marital",
        *rows
    )
    assert_rows(
        audit_df,
        [
            (DROP_DATES[0], 2, 1, 0, 0, 2, 1, 1, 1, 0),
            (DROP_DATES[1], 1, 1, 0, 0, 1, 1, 1, 1, 1),
        ],
    )


def test_rejected_rows_report_each_invalid_field_and_reason(on):
    rows = [("41", "m" * 15, "no"), (None, "m" * 16, "YES")]
    rejected_df = on(banking.bank_rejected_rows, "age marital y", *rows).drop(
        "drop_date"
    )
    expected = [(2, "age", "missing", None), (2, "marital", "too_long", "m" * 16)]
    assert_rows(rejected_df, [*expected, (2, "y", "unreadable", "YES")])


def test_cleaned_values_surrogate_keys_and_foreign_keys(on):
    fields = "drop_date age credit_default balance campaign"
    rows = [
        (DROP_DATES[0], " 041", " YES ", "0.005", "40000"),
        (DROP_DATES[1], "x", "?", "1,000", "-1"),
    ]
    cleaned_df = on(banking.banking_clean, fields, *rows)
    expected = [
        (41, True, Decimal("0.01"), date(1900, 5, 5)),
        (None, None, None, date(1900, 5, 5)),
    ]
    assert_rows(
        cleaned_df.select("age", "default", "balance", "contact_date"), expected
    )
    clients_df = on(banking.dim_banking_client, fields, *rows, *rows)
    assert_rows(clients_df.select("client_skey", "age"), [(1, None), (2, 41)])
    fact_df = on(banking.fact_banking_campaign, fields, *rows)
    assert_rows(fact_df.select("campaign_skey", "campaign"), [(1, -1), (2, 40000)])
    linked_df = on(banking.campaign_client_link, fields, *rows)
    assert_rows(
        linked_df.select("row_id", "client_skey", "campaign_contacts"),
        [(1, 2, None), (2, 1, -1)],
    )
    appended_df = on(banking.campaign_star_append, fields, *rows)
    assert_rows(
        appended_df.select("row_id", "campaign_skey", "client_skey"),
        [(1, 1, 1), (2, 2, 2)],
    )


def test_profile_rate_is_smoothed_toward_global_rate(on):
    rows = [
        ("30", "yes", "-10"),
        ("30", "yes", "40"),
        ("40", "no", None),
        ("40", "no", None),
    ]
    features_df = on(banking.client_feature_table, "age y balance", *rows)
    metrics_df = features_df.select(
        "age", "smoothed_rate", "mean_balance", "overdrawn_share"
    )
    assert_rows(metrics_df, [(30, 12 / 22, 15.0, 0.5), (40, 10 / 22, None, None)])


def test_archive_header_inventory_and_missing_column_defaults(run_on):
    texts = ['Y,contact,"A.""b"""\nyes,,007\nmaybe\n', "balance,contact\r\n1.5,x\r\n"]
    files = {"bank_files": [{"file_text": text} for text in texts]}
    expected_headers = [
        ("Y", "y", "Y", "renamed", 1, 1),
        ('A."b"', 'a_"b"', "A_b", "extra", 1, 1),
    ]
    expected_headers += [
        (*["contact"] * 3, "loaded", 2, 1),
        (*["balance"] * 3, "loaded", 1, 2),
    ]
    assert_rows(run_on(banking.bank_header_inventory, **files), expected_headers)
    fact_df = run_on(banking.campaign_archive_conform, **files)
    expected = [(1, UNKNOWN, True), (1, UNKNOWN, None), (2, "x", False)]
    assert_rows(fact_df.select("file_id", "contact", "subscribed"), expected)
