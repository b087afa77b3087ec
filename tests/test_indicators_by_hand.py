"""Test indicator jobs on small synthetic series against hand-computed results."""

import pytest

from starmart.plans.indicators import queries as indicators
from tests.helpers import assert_rows
from tests.odd_tables import make_country_record

OUTPUT, RESIDENTS = "ECO.OUTPUT", "POP.RESIDENTS"


@pytest.fixture
def on(run_on):
    """Run a job on series given as (country code, indicator code, values by year) tuples."""

    def run_job(job, *series):
        records = [
            make_country_record(0, values, indicator=indicator, country_code=country)
            for country, indicator, values in series
        ]
        return run_on(job, country_records=records)

    return run_job


def test_panel_uses_latest_value_and_avoids_division_by_zero(on):
    series = [
        ("A", OUTPUT, {1: 99, 2: 8}),
        ("A", OUTPUT, {1: 10}),
        ("A", RESIDENTS, {1: 4, 2: 0}),
    ]
    panel_df = on(indicators.indicator_country_year_panel, *series, ("B", "X", {1: 1}))
    assert_rows(
        panel_df,
        [("A", 1, 10.0, 4.0, None, None, 2.5), ("A", 2, 8.0, 0.0, None, None, None)],
    )


def test_tied_countries_share_rank_and_next_rank_is_skipped(on):
    series = [
        ("A", "X", {2000: 9, 2004: 5}),
        ("B", "X", {2001: 5}),
        ("C", "X", {2004: -1}),
    ]
    expected = [("X", "A", 2004, 5.0, 1, 3, 0), ("X", "B", 2001, 5.0, 1, 3, 3)]
    expected += [("X", "C", 2004, -1.0, 3, 3, 0)]
    assert_rows(on(indicators.indicator_country_ranking, *series), expected)


def test_world_summary_weights_countries_by_latest_positive_population(on):
    series = [
        ("A", RESIDENTS, {1: 1, 2: 0, 3: 50}),
        ("B", RESIDENTS, {2: 3}),
        ("C", RESIDENTS, {3: 7}),
    ]
    series += [
        ("A", "X", {0: 4, 2: 10}),
        ("B", "X", {2: 20}),
        ("C", "X", {2: 90}),
        ("D", "X", {2: 0}),
    ]
    summary_df = on(indicators.indicator_world_summary, *series).filter(
        "indicator_code = 'X'"
    )
    expected = [
        ("X", 0, 1, 4.0, 4.0, 4.0, 0, None, None),
        ("X", 2, 4, 0.0, 15.0, 90.0, 2, 4.0, 17.5),
    ]
    assert_rows(summary_df, expected)


def test_yearly_change_requires_consecutive_years(on):
    changes_df = on(
        indicators.indicator_yearly_change, ("A", "X", {1: -2, 2: 0, 3: 5, 6: 1})
    )
    expected = [(1, -2.0, None, None, -2.0, 1), (2, 0.0, 2.0, 1.0, -1.0, 2)]
    expected += [(3, 5.0, 5.0, None, 1.0, 3), (6, 1.0, None, None, 2.0, 3)]
    assert_rows(changes_df.drop("country_code", "indicator_code"), expected)


def test_gap_fill_interpolates_observations_at_most_100_years_apart(on):
    filled_df = on(
        indicators.indicator_gap_fill, ("A", "X", {1900: 0, 2000: 50, 2101: 7})
    )
    expected = [(1900 + offset, offset / 2, 0.0, offset > 0) for offset in range(100)]
    expected += [(2000, 50.0, 50.0, False), (2101, 7.0, 7.0, False)]
    assert_rows(filled_df.drop("country_code", "indicator_code"), expected)


def test_coverage_deduplicates_observations(on):
    series = [
        ("A", "X", {1: 1, 5: 1}),
        ("A", "X", {5: 2}),
        ("B", "X", {2: 1, 3: 1}),
        ("C", "X", {4: 0}),
    ]
    assert_rows(
        on(indicators.indicator_coverage, *series), [("X", 3, 5, 1, 5, 1 / 3, 3, 2)]
    )


def test_correlation_is_numerically_stable_at_extreme_magnitudes(on):
    values_by_code = {
        OUTPUT: (1e200, 2e200, 3e200),
        "huge": (2e307, 4e307, 6e307),
        "tiny": (3e-200, 2e-200, 1e-200),
        "half": (1, 3, 2),
        "flat": (0, 0, 0),
        "short": (1, 2),
    }
    series = (
        ("A", code, dict(enumerate(values))) for code, values in values_by_code.items()
    )
    corr_df = on(indicators.indicator_correlation, *series).drop("headline_code")
    assert_rows(
        corr_df,
        [("huge", 3, 1.0), ("tiny", 3, -1.0), ("half", 3, 0.5), ("flat", 3, None)],
    )


def test_outlier_detection_interpolates_median_of_even_length_series(on):
    values_by_code = {
        "X": (1, 2, 3, 4, 5, 100),
        "short": (1, 2, 3, 900),
        "flat": (1, 1, 1, 1, 900),
    }
    series = (
        ("A", code, dict(enumerate(values))) for code, values in values_by_code.items()
    )
    expected = [("A", "X", 5, 100.0, 3.5, 1.5, 0.6745 * 96.5 / 1.5)]
    assert_rows(on(indicators.indicator_value_outliers, *series), expected)


def test_trend_forecast_handles_missing_years(on):
    series = [("A", "X", {2000: 1, 2001: 3, 2005: 11}), ("B", "X", {1: 4, 2: 4, 3: 4})]
    forecast_df = on(
        indicators.indicator_trend_forecast, *series, ("C", "X", {1: 1, 2: 2})
    )
    assert_rows(
        forecast_df, [("A", "X", 3, 2.0, 2006, 13.0), ("B", "X", 3, 0.0, 4, 4.0)]
    )


def test_entries_are_loaded_or_rejected_with_first_validation_error(on):
    entries = {
        "2001." + "9" * 30: "1e1",
        2002: "",
        "FY03": "1,000",
        "FY04": 1,
        2005: "nan",
    }
    series = [("AB", "X", entries), (None, "Y", {1: 1}), ("C", None, {1: "?"})]
    expected_audit = [
        ("kept", 1, 1),
        ("no_value", 1, 1),
        ("bad_value", 2, 1),
        ("bad_year", 1, 1),
    ]
    expected_audit += [("no_country", 1, 1), ("no_indicator", 1, 1)]
    assert_rows(
        on(indicators.indicator_entry_audit, *series).drop("drop_date"), expected_audit
    )
    assert_rows(on(indicators.fact_indicator_value, *series), [("AB", "X", 2001, 10.0)])
    assert_rows(on(indicators.dim_country, *series), [(1, "AB ", "Aland")])
    assert_rows(on(indicators.dim_indicator, *series), [(1, "X", "Example")])
