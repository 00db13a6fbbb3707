"""Validate the spatial analyses against brute-force results and the cluster scan against injected clusters."""

import itertools
import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from blotter.schemas import CRIME_TYPE, OFFENSE_TIME
from blotter.sources.inputs import read_input
from blotter.spatial.boxes import Proximity
from blotter.spatial.centers import fit_kmeans_centers
from blotter.spatial.emerging import detect_emerging_clusters
from blotter.spatial.grid import find_hotspots
from blotter.spatial.near_repeats import compute_repeat_rates, find_repeat_series
from blotter.spatial.queries import emerging_cluster_scan, recent_surge_scan
from tests.awkward import make_edge_case_inputs
from tests.support import (
    assert_same_rows,
    to_datetime,
    find_components_dfs,
    make_df,
    make_incident,
    distance_metres,
    parametrize_datasets,
    select,
)


def make_clustered_incidents(seed):
    """Generate incident clusters that share a time, location or case number, about one radius and one week apart."""
    rng, records = random.Random(seed), []
    for cluster_id in range(170):
        lat = 37.9 + rng.uniform(0, 0.012)
        lon = -44.5 + rng.uniform(0, 0.02)
        start = to_datetime("2022-03-01") + timedelta(days=rng.randrange(40))
        crime_type = rng.choice("AB")
        jitter_hours = rng.choice([0, 60])
        jitter_deg = rng.choice([0, 0.001])
        num_cases = rng.choice([1, 2, 50])
        for _ in range(rng.choice([1, 2, 8])):
            offense_time = start + timedelta(hours=rng.randint(0, jitter_hours))
            coords = {
                "coord1": lat + rng.uniform(0, jitter_deg),
                "coord2": lon + rng.uniform(0, jitter_deg),
            }
            records.append(
                make_incident(
                    f"{cluster_id}-{rng.randrange(num_cases)}",
                    offense_time,
                    crime_type,
                    **coords,
                )
            )
    return records


def filter_geolocated(records):
    def is_geolocated(record):
        fields = [
            record[name]
            for name in ("crime_id", CRIME_TYPE, OFFENSE_TIME, "coord1", "coord2")
        ]
        return (
            None not in fields
            and 37.9 <= record["coord1"] <= 38.4
            and -44.5 <= record["coord2"] <= -43.9
        )

    return list(filter(is_geolocated, records))


def are_close(a, b, proximity):
    return (
        a[CRIME_TYPE] == b[CRIME_TYPE]
        and a["crime_id"] != b["crime_id"]
        and abs(a[OFFENSE_TIME] - b[OFFENSE_TIME]) <= proximity.window
        and distance_metres(a, b) <= proximity.radius_metres
    )


parametrize_scenarios = pytest.mark.parametrize(
    ("records", "closeness"),
    [
        (make_edge_case_inputs()["incidents"], Proximity()),
        (make_clustered_incidents(1), Proximity()),
        (
            make_clustered_incidents(2),
            Proximity(radius_metres=120, window=timedelta(days=10)),
        ),
    ],
    ids=["awkward", "crowds", "other limits"],
)


@parametrize_scenarios
def test_near_repeat_rates_match_brute_force(spark, records, closeness):
    valid_records = filter_geolocated(records)
    totals = Counter(record[CRIME_TYPE] for record in valid_records)
    repeats = Counter(
        a[CRIME_TYPE]
        for a in valid_records
        if any(
            b[OFFENSE_TIME] < a[OFFENSE_TIME] and are_close(a, b, closeness)
            for b in valid_records
        )
    )
    expected = [
        (crime_type, total, repeats[crime_type], repeats[crime_type] / total)
        for crime_type, total in totals.items()
    ]
    assert_same_rows(compute_repeat_rates(make_df(spark, records), closeness), expected)


@parametrize_scenarios
def test_near_repeat_series_match_brute_force(spark, records, closeness):
    valid_records = [
        record
        for record in filter_geolocated(records)
        if record["crime_id"] not in ("", "PENDING")
    ]
    edges = [
        (a["crime_id"], b["crime_id"])
        for a, b in itertools.combinations(valid_records, 2)
        if are_close(a, b, closeness)
    ]
    expected = [
        (crime_id, min(series), len(series))
        for series in find_components_dfs(edges)
        for crime_id in series
    ]
    assert_same_rows(find_repeat_series(make_df(spark, records), closeness), expected)


def test_diagonally_adjacent_hotspot_cells_form_one_region(spark):
    def make_cell_incidents(row, col, count):
        return [
            make_incident(coord1=(7600.5 + row) / 200, coord2=(-8859.5 + col) / 200)
        ] * count

    diagonal = [
        record
        for step in range(30)
        for record in make_cell_incidents(step, 30 - step, 9)
    ]
    background = [
        record
        for row in range(40, 50)
        for col in range(20)
        for record in make_cell_incidents(row, col, 1)
    ]
    hotspots_df = find_hotspots(
        make_df(spark, diagonal + make_cell_incidents(0, 32, 9) + background)
    )
    regions_df = hotspots_df.select(
        "region_row", "region_col", "region_cells", "region_incidents"
    )
    assert_same_rows(regions_df, [(7600, -8830, 30, 270)] * 30 + [(7600, -8828, 1, 9)])


@parametrize_datasets("medium", "awkward")
def test_kmeans_centers_match_lloyds_algorithm_on_raw_points(spark, data):
    predicate = "crime_id IS NOT NULL AND coord1 BETWEEN 37.9 AND 38.4 AND coord2 BETWEEN -44.5 AND -43.9"
    points = np.array(
        select(
            data, f"SELECT coord1, coord2 FROM incidents WHERE {predicate}"
        ).fetchall()
    )
    cells = np.floor(20 * points)
    densest_cells = sorted(
        Counter(map(tuple, cells)).items(), key=lambda item: (-item[1], item[0])
    )[:8]
    centers = np.array(
        [points[(cells == cell).all(axis=1)].mean(axis=0) for cell, _ in densest_cells]
    )
    for _ in range(10):
        labels = np.linalg.norm((points[:, None] - centers) * (1, 0.79), axis=2).argmin(
            axis=1
        )
        for index in set(labels):
            centers[index] = points[labels == index].mean(axis=0)
    expected = [
        (index + 1, *center, int((labels == index).sum()))
        for index, center in enumerate(centers.tolist())
    ]
    assert_same_rows(fit_kmeans_centers(read_input(spark, data, "incidents")), expected)


def make_seasonal_baseline():
    """Generate three years of incidents with a persistent hotspot and strong city-wide summer peaks, ending on one."""
    rng = random.Random(5)
    days = [
        to_datetime("2022-07-31") - timedelta(days=days_ago) for days_ago in range(1095)
    ]
    weights = [4 if day.month == 7 else 1 for day in days]

    def sample_coords():
        spread = rng.choice([0.002, 0.05, 0.05])
        return {
            "coord1": 38.1 + rng.uniform(-spread, spread),
            "coord2": -44.2 + rng.uniform(-spread, spread),
        }

    return [
        make_incident(str(i), day, **sample_coords())
        for i, day in enumerate(rng.choices(days, weights, k=12_000))
    ]


def test_persistent_hotspots_and_seasonality_are_not_emerging_clusters(spark):
    assert (
        detect_emerging_clusters(make_df(spark, make_seasonal_baseline())).collect()
        == []
    )


def test_detects_injected_cluster_once_despite_mistyped_year(spark):
    outbreak = [
        make_incident(
            f"new{i}",
            to_datetime("2022-07-31") - timedelta(days=i % 14),
            coord1=38.1275 + i % 3 / 200,
            coord2=-44.2325,
        )
        for i in range(36)
    ]
    invalid_records = [
        make_incident("typo", "2202-07-01"),
        make_incident(None),
        make_incident("x", None),
        make_incident("y", coord1=math.nan),
    ]
    (cluster,) = detect_emerging_clusters(
        make_df(spark, make_seasonal_baseline() + outbreak + invalid_records)
    ).collect()
    assert (cluster.first_day, cluster.last_day) == (
        date(2022, 7, 18),
        date(2022, 7, 31),
    )
    assert (cluster.latitude, cluster.longitude) == pytest.approx(
        (38.1325, -44.2325), abs=0.006
    )
    assert (
        cluster.incident_count >= 36
        and cluster.relative_risk > 3
        and cluster.p_value < 1e-6
    )


def test_detects_outbreak_after_long_gap_in_data(spark):
    outbreak = [
        make_incident(f"new{i}", "2023-10-01", coord1=38.1275, coord2=-44.2325)
        for i in range(100)
    ]
    (cluster,) = detect_emerging_clusters(
        make_df(spark, make_seasonal_baseline() + outbreak)
    ).collect()
    assert (cluster.last_day, cluster.incident_count) == (date(2023, 10, 1), 100)


def test_detects_local_surges_in_last_quarter_and_ignores_city_wide_surge(
    spark, large_data
):
    surges = [
        ("Burglary", 38.10, -44.30),
        ("Vehicle Theft", 38.20, -44.10),
        ("Property Damage", 38.22, -44.28),
        ("Theft", 38.08, -44.13),
        ("Theft", 38.15, -44.20),
    ]
    clusters = recent_surge_scan(spark, large_data).orderBy("p_value").collect()
    for category, *coords in surges:
        nearby_clusters = [
            row
            for row in clusters[:5]
            if math.dist(coords, (row.latitude, row.longitude)) < 0.01
        ]
        assert [row.category for row in nearby_clusters] == [category]
    # The snapshot already contains small Fraud clusters; the city-wide increase must not add new ones.
    baseline_clusters = {
        row[:3] for row in emerging_cluster_scan(spark, large_data).collect()
    }
    assert {row[:3] for row in clusters if row.category == "Fraud"} <= baseline_clusters
