"""Test the models against brute-force reference implementations and held-out years."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from blotter.models import queries
from blotter.models.areas import cluster_areas
from blotter.models.categories import predict_categories
from blotter.models.fitting import fit_poisson
from blotter.models.forecasts import forecast_categories, forecast_cells
from blotter.models.seasonality import detect_level_shifts
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME
from blotter.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_df,
    make_incident,
    parametrize_datasets,
    select,
)


def daily_counts_in_full_years(data, key):
    """Return the full years and the daily counts in those years for each non-null value of `key`."""
    rows = select(
        data,
        f"""SELECT {key}, offense_date_datetime::DATE FROM incidents
            WHERE crime_id IS NOT NULL AND offense_date_datetime IS NOT NULL""",
    ).fetchall()
    totals = Counter(day.year for _, day in rows)
    years = sorted(year for year in totals if totals[year] >= max(totals.values()) / 2)
    counts = defaultdict(Counter)
    for value, day in rows:
        if value is not None and day.year in years:
            counts[value][day] += 1
    return years, counts


def count_by_month(daily_counts):
    return Counter((day.year, day.month) for day in daily_counts.elements())


@parametrize_datasets("medium", "awkward")
def test_median_polish_matches_brute_force(spark, data):
    years, counts = daily_counts_in_full_years(data, "category")
    cells = [(year, month) for year in years for month in range(1, 13)]
    expected = []
    for category, daily_counts in counts.items():
        monthly_counts = count_by_month(daily_counts)
        residuals, effects = {
            cell: float(monthly_counts[cell]) for cell in cells
        }, defaultdict(float)
        for year_or_month in [*years, *range(1, 13)] * 10:
            median_residual = median(
                residuals[cell] for cell in cells if year_or_month in cell
            )
            residuals = {
                cell: value - median_residual * (year_or_month in cell)
                for cell, value in residuals.items()
            }
            effects[year_or_month] += median_residual
        expected += [
            (
                category,
                *cell,
                monthly_counts[cell],
                effects[cell[0]],
                effects[cell[1]],
                residuals[cell],
            )
            for cell in cells
        ]
    assert_same_rows(queries.trend_season_median_polish(spark, data), expected)


@parametrize_datasets("small", "awkward")
def test_level_shifts_match_brute_force_in_exact_arithmetic(spark, data):
    def squared_error(segment):
        return sum(count * count for count in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    years, counts = daily_counts_in_full_years(data, CRIME_TYPE)
    months = [(year, month) for year in years for month in range(1, 13)]
    expected = []
    for crime_type, daily_counts in counts.items():
        series = list(map(count_by_month(daily_counts).__getitem__, months))
        k = min(
            range(6, len(months) - 5),
            key=lambda k: squared_error(series[:k]) + squared_error(series[k:]),
        )
        expected.append(
            (
                crime_type,
                date(*months[k], 1),
                float(np.mean(series[:k])),
                float(np.mean(series[k:])),
            )
        )
    assert_same_rows(queries.level_shifts(spark, data), expected)


def test_level_shifts_skip_sparse_years_and_break_ties_by_earliest_split(spark):
    constant_records = [
        make_incident(time=f"{year}-{month:02d}-01")
        for year in (2019, 2021)
        for month in range(1, 13)
    ]
    shifted_records = [
        make_incident(time=f"2021-{month:02d}-01", crime_type="Late")
        for month in range(1, 13)
    ]
    shifts = detect_level_shifts(
        make_df(
            spark,
            [*constant_records, *shifted_records, make_incident(time="2020-05-01")],
        )
    )
    assert_same_rows(
        shifts,
        [
            ("Shoplifting", date(2019, 7, 1), 1.0, 1.0),
            ("Late", date(2021, 1, 1), 0.0, 1.0),
        ],
    )


@parametrize_datasets("small", "medium", "awkward")
def test_calendar_effects_maximize_likelihood(spark, data):
    years, counts = daily_counts_in_full_years(data, "category")
    days = [
        day
        for year in years
        for n in range(366)
        if (day := date(year, 1, 1) + timedelta(n)).year == year
    ]
    features = {
        day: (
            1,
            (day - date(2022, 1, 1)).days / 365.25,
            day.weekday() > 4,
            6 <= day.month <= 8,
        )
        for day in days
    }
    design = np.array(list(features.values()), dtype=float)

    def has_enough_data(observed):
        combinations = Counter(features[day][2:] for day in observed)
        return len(combinations) == 4 and min(combinations.values()) >= 2

    rows = queries.calendar_effects_model(spark, data).collect()
    assert sorted(row.category for row in rows) == sorted(
        category for category in counts if has_enough_data(counts[category])
    )
    for category, total, *coefficients in rows:
        observed = np.array([counts[category][day] for day in days])
        assert total == observed.sum()
        assert design.T @ (observed - np.exp(design @ coefficients)) == pytest.approx(
            np.zeros(4), abs=1e-6
        )


def test_poisson_fit_converges_with_extreme_outlier():
    design = np.column_stack(
        [np.ones(1000), np.linspace(-4, 1, 1000), np.arange(1000) % 7 == 0]
    )
    counts = np.ones(1000)
    counts[994] = 1e9
    residuals = counts - np.exp(design @ fit_poisson(design, counts))
    assert design.T @ residuals == pytest.approx(np.zeros(3), abs=1e-2)


@parametrize_datasets("small", "medium", "large")
@pytest.mark.parametrize("forecast", [forecast_categories, forecast_cells])
def test_forecasts_outperform_prior_year_baseline(spark, data, forecast):
    rows = forecast(read_input(spark, data, "incidents")).collect()
    assert all(0 <= row.forecast_count < float("inf") for row in rows)
    error = sum(abs(row.forecast_count - row.actual_count) for row in rows)
    assert error < sum(abs(row.naive_count - row.actual_count) for row in rows)


@pytest.mark.parametrize("forecast", [forecast_categories, forecast_cells])
def test_forecasts_have_no_leakage_from_holdout_year(spark, medium_data, forecast):
    incidents = read_input(spark, medium_data, "incidents")
    is_training = F.year(OFFENSE_TIME) < 2022
    inflated_df = incidents.withColumn(
        "copy", explode(sequence(lit(1), when(is_training, 1).otherwise(5)))
    )
    expected = forecast(incidents.filter(is_training)).drop("actual_count")
    assert_same_rows(forecast(inflated_df).drop("actual_count"), expected.collect())


@pytest.mark.parametrize("forecast", [forecast_categories, forecast_cells])
def test_forecasts_are_robust_to_bulk_duplicates(spark, medium_data, forecast):
    duplicates_df = make_df(spark, [make_incident(time="2020-04-01")] * 9000)
    rows = forecast(
        read_input(spark, medium_data, "incidents").unionByName(duplicates_df)
    ).collect()
    error = sum(abs(row.forecast_count - row.actual_count) for row in rows)
    assert error < sum(abs(row.naive_count - row.actual_count) for row in rows)


def test_category_forecast_captures_seasonal_peak(spark):
    months = [
        f"{year}-{month:02d}-10" for year in range(2018, 2023) for month in range(1, 13)
    ]
    records = [
        make_incident(time=day, category="Fireworks")
        for day in months
        for _ in range(200 if "-07-" in day else 2)
    ]
    records += [make_incident(time=day) for day in months for _ in range(300)]
    rows = forecast_categories(make_df(spark, records)).collect()
    assert all(
        row.forecast_count == pytest.approx(row.actual_count, rel=0.1, abs=1)
        for row in rows
    )


def test_forecasts_train_on_low_volume_years_after_high_volume_year(spark):
    low_volume = [
        make_incident(time=f"{year}-{i % 12 + 1:02d}-10", coord1=38.2)
        for year in (2020, 2021)
        for i in range(120)
    ]
    high_volume = [
        make_incident(time=f"2019-{i % 12 + 1:02d}-10", category="Riot")
        for i in range(1200)
    ]
    incidents = make_df(spark, low_volume + high_volume)
    theft_forecast = (
        forecast_categories(incidents)
        .filter("category = 'Theft'")
        .agg(F.sum("forecast_count"))
        .first()[0]
    )
    assert theft_forecast == pytest.approx(120, rel=0.25)
    assert forecast_cells(incidents).filter(
        "cell_row = 7640"
    ).first().forecast_count == pytest.approx(120, rel=0.25)


def test_poisson_fit_raises_when_no_optimum_exists():
    design = np.column_stack([np.ones(4), [0, 0, 1, 1]])
    with pytest.raises(ArithmeticError):
        fit_poisson(design, np.array([5.0, 7.0, 0.0, 0.0]))


def test_forecasts_cover_exactly_the_keys_with_history(spark):
    records = [
        *[make_incident(time="2021-03-05")] * 4,
        *[make_incident(time="2022-03-31T23:59")] * 3,
        make_incident(time="1999-01-01", category="", coord1=38.2),
        make_incident(time="2022-01-01", category="New", coord1=38.3),
        make_incident(time="2021-03-01", category=None, coord1=None),
        make_incident(None, "2021-03-01"),
        make_incident(time=None),
    ]
    monthly_df = forecast_categories(make_df(spark, records))
    assert_same_rows(monthly_df.groupBy("category").count(), [("Theft", 12), ("", 12)])
    nonzero_df = monthly_df.filter("actual_count + naive_count > 0").drop(
        "forecast_count"
    )
    assert_same_rows(nonzero_df, [("Theft", date(2022, 3, 1), 3, 4)])
    assert_same_rows(
        forecast_cells(make_df(spark, records)),
        [(7620, -8840, 4.0, 3, 4), (7640, -8840, 0.0, 0, 0)],
    )


def test_category_classifier_trains_only_on_crime_type_text_from_earlier_years(spark):
    def make_records(crime_type, category, year=2021, copies=1):
        return [
            make_incident(None, year and f"{year}-01-01", crime_type, category=category)
        ] * copies

    records = [
        *make_records("Car Taken", "Vehicle", copies=2),
        *make_records(" CAR TAKEN ", "Theft"),
        *make_records("Shoplifting", "Theft", copies=5),
        *make_records("Shoplifting", "Fraud", 2022, copies=9),
        *make_records("Shoplifting", "Theft", 2023),
        *make_records("Attempted Car Takn", None, None),
        *make_records("", "Arson", 2022),
        *make_records(None, "Arson", copies=20),
    ]
    expected = [
        ("Car Taken", "Vehicle", 0, 0, 0),
        (" CAR TAKEN ", "Vehicle", 0, 0, 0),
        ("Shoplifting", "Theft", 0, 10, 1),
        ("Attempted Car Takn", "Vehicle", 1, 0, 0),
        ("", "Theft", 0, 1, 0),
    ]
    assert_same_rows(predict_categories(make_df(spark, records)), expected)
    assert_same_rows(
        predict_categories(make_df(spark, make_records("New", "Theft", 2022))),
        [("New", None, 0, 1, 0)],
    )


def test_category_classifier_is_accurate_on_holdout_data_and_unseen_types(
    spark, medium_data
):
    training_types_sql = "SELECT agency_crimetype_id FROM incidents WHERE year(offense_date_datetime) < 2022"
    seen_types = {
        crime_type
        for (crime_type,) in select(medium_data, training_types_sql).fetchall()
    }
    rows = queries.predict_category(spark, medium_data).collect()
    for eval_rows, min_accuracy in [
        (rows, 0.95),
        ([row for row in rows if row.crime_type not in seen_types], 0.85),
    ]:
        assert sum(row.test_hits for row in eval_rows) > min_accuracy * sum(
            row.test_rows for row in eval_rows
        )


@parametrize_datasets("small", "medium")
def test_areas_form_four_compact_clusters_regardless_of_row_order(spark, data):
    counts = select(
        data,
        """SELECT floor(200 * coord1), floor(200 * coord2), histogram(category) FROM incidents
           WHERE crime_id IS NOT NULL AND coord1 BETWEEN 37.9 AND 38.4 AND coord2 BETWEEN -44.5 AND -43.9
           GROUP BY ALL HAVING count(category) >= 10""",
    )
    counts = {row[:2]: Counter(row[2]) for row in counts.fetchall()}
    rows = queries.area_profile_clusters(spark, data).collect()
    assert {row[:2]: row.incident_count for row in rows} == {
        cell: histogram.total() for cell, histogram in counts.items()
    }

    categories = set().union(*counts.values())
    profiles = np.array(
        [
            [counts[row[:2]][name] / row.incident_count for name in categories]
            for row in rows
        ]
    )
    labels = np.array([row.cluster_no - 1 for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    distances = (
        (profiles[:, None] - [profiles[labels == i].mean(axis=0) for i in range(4)])
        ** 2
    ).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.squared_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert (distances.argmin(axis=1) != labels).mean() <= 0.05
    assert (
        assigned_distances.sum()
        <= 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert_same_rows(
        cluster_areas(read_input(spark, data, "incidents").repartition(7)), rows
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, kinds):
    categories = ["A"] * 40 + list("ABCD"[:kinds])
    records = [
        make_incident(coord1=38.0025 + i / 200, category=name)
        for i, name in enumerate(categories)
    ] * 10
    clusters = (
        cluster_areas(make_df(spark, records))
        .select("cluster_no", "squared_distance")
        .distinct()
    )
    assert_same_rows(clusters, [(i + 1, 0.0) for i in range(kinds)])


def test_clustering_separates_areas_differing_only_in_rarest_of_many_categories(spark):
    common = [f"Common {i}" for i in range(512)]
    records = [
        make_incident(coord1=38.0025 + i / 200, category=name)
        for i in range(8)
        for name in [*common, str(i % 4)]
    ]
    clusters = (
        cluster_areas(make_df(spark, records))
        .select(col("cell_row") % 4, "cluster_no")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster_no for row in clusters) == [1, 2, 3, 4]
