"""Test reports and audits on small inputs with hand-calculated expected results."""

import json
from datetime import date

import pytest

from blotter.quality.duplicates import deduplicate_with_counts
from blotter.registry import QUERIES
from tests.support import (
    assert_same_rows,
    to_datetime,
    make_df,
    make_incident,
    make_response,
    update,
    write_data_folder,
)

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query by name on the given inputs."""
    return lambda name, **inputs: QUERIES[name](
        spark, write_data_folder(tmp_path, **inputs)
    )


def make_daily_incidents(counts, **fields):
    return [
        make_incident(time=day, **fields)
        for day, count in counts.items()
        for _ in range(count)
    ]


def make_readings(series, *rows):
    columns = ("period_start", "published_on", "reading")
    return [
        {"reading_id": i, "series_name": series, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]


def test_sql_over_view_counts_rows_and_cases(run):
    incidents = [
        make_incident("a"),
        make_incident("a"),
        make_incident("b"),
        make_incident(None),
        make_incident("c", None),
    ]
    assert_same_rows(
        run("sql_over_view", incidents=incidents),
        [(date(2022, 1, 15), 3, 2), (None, 1, 1)],
    )


def test_cases_as_of_includes_updates_published_at_cutoff(run):
    updates = [
        update(1, "add", "corrected", "2023-05-01"),
        update(2, "correct", "corrected", "2023-07-01"),
        update(3, "withdraw", "corrected", "2023-07-01T00:00:01"),
        update(4, "add", "withdrawn", "2023-05-01"),
        update(5, "withdraw", "withdrawn", "2023-07-01"),
        update(6, "add", "later", "2023-07-02"),
    ]
    assert_same_rows(
        run("cases_as_of", incident_updates=updates).select("crime_id", "update_id"),
        [("corrected", 2)],
    )


def test_correction_flows_compare_initial_and_final_category(run):
    updates = [update(i, "add", case) for i, case in enumerate("abcd")] + [
        update(4, "correct", "a", category="Fraud"),
        update(5, "correct", "a"),
        update(6, "correct", "b", category="Fraud"),
        update(7, "withdraw", "c"),
        update(8, "correct", "never added"),
    ]
    flows = [
        ("kept", "Theft", 2, 0.5),
        ("moved", "Fraud", 1, 0.25),
        ("withdrawn", None, 1, 0.25),
    ]
    assert_same_rows(
        run("category_correction_flows", incident_updates=updates),
        [("Theft", *flow) for flow in flows],
    )


def test_default_time_audit_counts_placeholder_timestamps(run):
    counts_by_time = {
        "2022-03-01T00:00": 1,
        "2022-03-02T00:00": 2,
        "2022-03-02T12:00": 1,
        "2022-03-02T07:00": 1,
    }
    audit = run(
        "default_time_audit",
        incidents=make_daily_incidents({**counts_by_time, "2022-03-02T00:30": 1}),
    )
    assert_same_rows(audit, [(2022, "Theft", 6, 5, 1, 3, 1, 34.5)])


def test_dashboard_for_period_ranks_rows_within_each_panel(run):
    incidents = make_daily_incidents(
        {"2021-06-30": 9, "2021-07-01": 1, "2023-02-01": 9}
    )
    incidents += make_daily_incidents({"2023-01-31": 3}, crime_type=None, category=None)
    expected = [
        ("total", 1, None, None, None, 4, 1.0),
        ("category", 1, None, None, None, 3, 0.75),
        ("category", 2, "Theft", None, None, 1, 0.25),
        ("month", 1, None, date(2023, 1, 1), None, 3, 0.75),
        ("month", 2, None, date(2021, 7, 1), None, 1, 0.25),
        ("type", 1, None, None, None, 3, 0.75),
        ("type", 2, None, None, "Shoplifting", 1, 0.25),
    ]
    assert_same_rows(run("dashboard_for_period", incidents=incidents), expected)


def test_summer_peak_compares_daily_rates_and_handles_leap_years(run):
    peaks = run(
        "summer_peak_by_year",
        incidents=make_daily_incidents(
            {"2020-05-31": 2, "2020-06-01": 3, "2020-08-31": 1}
        ),
    )
    assert_same_rows(peaks, [(2020, 4, 2, 3, (4 / 92) / (2 / 274), True)])


def test_trend_zero_fills_months_with_only_other_categories(run):
    incidents = make_daily_incidents(
        {"2022-01-05": 1, "2022-03-05": 5}
    ) + make_daily_incidents({"2022-02-05": 3}, category="Fraud")
    expected = [(2022, "Theft", 3, 6, 2.0), (2022, "Fraud", 3, 3, 0.0)]
    assert_same_rows(run("within_year_trend", incidents=incidents), expected)
    matrix = [
        (2022, "Theft", 1, 0, 5, *[0] * 9, 6),
        (2022, "Fraud", 0, 3, *[0] * 10, 3),
    ]
    assert_same_rows(run("category_month_matrix", incidents=incidents), matrix)


def test_misdemeanors_are_identified_by_crime_type_text(run):
    types = [
        "VANDALISM/Misdemeanor",
        "Shoplifting misdemeanor",
        "Misdemeanor",
        "Vandalism/Felony",
        None,
    ]
    shares = run(
        "misdemeanor_share",
        incidents=[make_incident(crime_type=name) for name in types],
    )
    assert_same_rows(shares, [(2022, 5, 3, 1, 1, 0.6)])


def test_prior_year_to_date_includes_months_missing_from_current_year(run):
    changes = run(
        "year_over_year_change",
        incidents=make_daily_incidents(
            {"2021-01-09": 4, "2021-02-09": 2, "2022-02-09": 3}
        ),
    )
    assert_same_rows(
        changes.filter("offense_month >= '2022-01-01'"),
        [("Theft", FEBRUARY, 3, 2, 0.5, 3, 6)],
    )


def test_week_starts_on_monday(run):
    profile = run(
        "hour_weekday_profile",
        incidents=make_daily_incidents({"2022-01-03T00:59": 3, "2022-01-09T23:00": 1}),
    )
    assert profile.count() == 168
    assert_same_rows(
        profile.filter("share > 0"),
        [("Theft", 1, 0, 3, 0.75), ("Theft", 7, 23, 1, 0.25)],
    )


def test_spike_must_exceed_twice_the_prior_28_day_mean(run):
    daily_df = run(
        "daily_rolling_and_spikes",
        incidents=make_daily_incidents(
            {"2022-01-01": 70, "2022-01-29": 5, "2022-01-30": 9}
        ),
    )
    expected = [(70, 10.0, 0, True), (5, 5 / 7, 70, False), (9, 2.0, 5, True)]
    assert_same_rows(daily_df.drop("category", "offense_day"), expected)


def test_incidents_per_officer_uses_latest_revision_of_headcount_effective_at_month_start(
    run,
):
    effective_date = date(2022, 1, 2)
    officers = make_readings(
        "sworn_officers",
        (effective_date, MARCH, 4.0),
        (effective_date, FEBRUARY, 5.0),
        (MARCH, MARCH, None),
    )
    incidents = make_daily_incidents({"2022-01-20": 1, "2022-03-20": 2})
    expected = [(JANUARY, 1, None, None, None), (MARCH, 2, 4.0, effective_date, 0.5)]
    assert_same_rows(
        run("incidents_per_officer", incidents=incidents, city_indicators=officers),
        expected,
    )


def test_unemployment_correlation_detects_one_month_lag(run):
    rates = make_readings(
        "unemployment_rate",
        (JANUARY, MARCH, 5.0),
        (FEBRUARY, MARCH, 9.0),
        (MARCH, MARCH, 7.0),
    )
    incidents = make_daily_incidents(
        {"2022-01-09": 2, "2022-02-09": 1, "2022-03-09": 3, "2022-04-09": 2}
    )
    correlations = run(
        "unemployment_correlation", incidents=incidents, city_indicators=rates
    ).filter("lag_months < 3")
    assert_same_rows(
        correlations.drop("category"), [(0, 3, -0.5), (1, 3, 1.0), (2, 2, None)]
    )


def test_top_addresses_are_normalized_and_exclude_unknowns(run):
    addresses = ["1 Main St", " 1  MAIN ST", "3 Oak St", "2 Elm St", "UNKNOWN", None]
    top_addresses = run(
        "top_addresses_per_category",
        incidents=[make_incident(masked_address=address) for address in addresses],
    )
    expected = [
        (1, "1 MAIN ST", 2, 0.5),
        (2, "2 ELM ST", 1, 0.75),
        (3, "3 OAK ST", 1, 1.0),
    ]
    assert_same_rows(top_addresses.drop("category", "last_offense"), expected)


def test_confidence_and_lift_use_distinct_case_counts(run):
    types_by_case = {"a": "XXY", "b": "XYZ", "c": "X", "d": "X", "e": "Z"}
    incidents = [
        make_incident(case, crime_type=name)
        for case, types in types_by_case.items()
        for name in types
    ]
    expected = [("X", "Y", 2, 0.5, 1.25), ("Y", "X", 2, 1.0, 1.25)]
    assert_same_rows(run("type_cooccurrence_rules", incidents=incidents), expected)


def test_page_audit_reports_retries_overlaps_and_gaps(run):
    first_body, second_body = (
        json.dumps([{"crime_id": case} for case in cases]) for cases in ("ab", "bbc")
    )
    pages = [
        make_response(1, 0, first_body),
        make_response(2, 0, None, 500),
        make_response(3, 3, second_body),
        make_response(4, 4, "["),
    ]
    expected = [
        (0, 2, 1, 1, 2, 0, 0),
        (3, 1, 1, 3, 3, 1, 2),
        (4, 1, 0, None, None, None, 0),
    ]
    assert_same_rows(run("page_fetch_audit", api_pages=pages), expected)


def test_column_profiles_and_city_spellings(run):
    records = [{"city": city} for city in ("M", "M", "Marrowgat", None)]
    profile = run("snapshot_column_profile", incidents=records).filter(
        "column_name IN ('city', 'location')"
    )
    assert_same_rows(profile, [("city", 4, 3, 2, 9), ("location", 4, 0, None, None)])
    spellings = [
        ("M", "Marrowgate", True, 2),
        ("Marrowgat", "Marrowgat", False, 1),
        (None, None, False, 1),
    ]
    assert_same_rows(run("city_spelling_counts", raw_incidents=records), spellings)


def test_type_category_conflicts_counts_misclassified_rows(run):
    incidents = [
        make_incident(category=name) for name in ("Fraud", "Theft", "Theft", None)
    ] + [make_incident(crime_type="Other")]
    expected = [("Shoplifting", JANUARY, 2, "Fraud", "Theft", 2, 1)]
    assert_same_rows(run("type_category_conflicts", incidents=incidents), expected)


def test_reconciliation_counts_rows_ids_types_and_distinct_cases_separately(run):
    incidents = [
        make_incident("a"),
        make_incident("a"),
        make_incident("b", crime_type=None),
        make_incident(None, crime_type=None),
    ]
    monthly_df = run(
        "count_reconciliation", incidents=[*incidents, make_incident("a", "2022-02-01")]
    )
    assert_same_rows(monthly_df, [(JANUARY, 4, 3, 2, 2, 1), (FEBRUARY, 1, 1, 1, 1, 1)])


def test_deduplication_preserves_negative_zero(spark):
    (row,) = deduplicate_with_counts(
        make_df(spark, [make_incident(coord1=-0.0)] * 2)
    ).collect()
    assert (str(row.coord1), row.copies) == ("-0.0", 2)
