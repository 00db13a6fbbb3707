"""Test sketch and sampling estimates against exact results."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from blotter.reports import estimates, queries, revisions
from blotter.schemas import UPDATE
from blotter.session import default_settings
from blotter.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    to_datetime,
    make_df,
    parametrize_datasets,
    select,
    update,
)


@parametrize_datasets("large", "awkward", "empty")
def test_distinct_counts_are_within_five_percent(spark, data):
    exact = select(
        data,
        """SELECT ['category_year', 'year', '', 'total'][grouping(y, category) + 1], y, category,
                  count(DISTINCT crime_id), count(DISTINCT masked_address)
           FROM (SELECT *, year(offense_date_datetime) AS y FROM incidents WHERE y IS NOT NULL)
           GROUP BY ROLLUP (y, category)""",
    ).fetchall()
    estimated = {
        row[:3]: row[3:] for row in queries.approx_distinct_cases(spark, data).collect()
    }
    assert estimated == {row[:3]: pytest.approx(row[3:], rel=0.05) for row in exact}


@parametrize_datasets("large", "awkward")
def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data):
    lags = select(
        data,
        """SELECT category, list((epoch_us(published_at) - epoch_us(offense_date_datetime)) / 3.6e9)
           FROM (SELECT DISTINCT ON (update_id) * FROM incident_updates)
           WHERE change_kind = 'add' AND offense_date_datetime IS NOT NULL GROUP BY 1""",
    )
    lags, rows = (
        dict(lags.fetchall()),
        queries.approx_lag_quantiles(spark, data).collect(),
    )
    assert {row.category: row.update_count for row in rows} == {
        key: len(hours) for key, hours in lags.items()
    }
    for row in rows:
        for name, quantile in estimates.LAG_QUANTILES.items():
            assert (
                sum(lag < row[name] for lag in lags[row.category])
                <= (quantile + 0.005) * row.update_count
            )
            assert (
                sum(lag <= row[name] for lag in lags[row.category])
                >= (quantile - 0.005) * row.update_count
            )


def assert_frequent_addresses_within_bounds(df):
    exact = dict(
        df.dropna(subset=["crime_id", "masked_address"])
        .groupBy("masked_address")
        .count()
        .collect()
    )
    total = sum(exact.values())
    actual = estimates.find_frequent_addresses(df).collect()
    assert {row.masked_address for row in actual} >= {
        key for key, count in exact.items() if count >= 0.002 * total
    }
    for address, estimate, total_rows in actual:
        assert total_rows == total
        assert exact[address] >= 0.001 * total >= abs(estimate - exact[address])


@parametrize_datasets("large", "awkward")
def test_frequent_addresses_are_within_error_bounds(spark, data):
    assert_frequent_addresses_within_bounds(read_input(spark, data, "incidents"))


def test_finds_addresses_at_frequency_threshold_in_high_cardinality_data(spark):
    row_id = col("id")
    address = (
        when(row_id % 500 < 100, row_id % 500)
        .otherwise(-row_id)
        .cast("string")
        .alias("masked_address")
    )
    incidents_df = spark.range(0, 500_000, numPartitions=20).select(
        lit("C").alias("crime_id"), address
    )
    assert_frequent_addresses_within_bounds(incidents_df)


@parametrize_datasets("large", "awkward")
def test_sample_contains_about_ten_percent_of_each_category(spark, data):
    exact = dict(
        select(
            data, "SELECT category, count(crime_id) FROM incidents GROUP BY 1"
        ).fetchall()
    )
    rows = {
        row.category: row
        for row in queries.sampled_category_shares(spark, data).collect()
    }
    size = sum(row.sample_rows for row in rows.values())
    for category, count in exact.items():
        sampled_count = rows[category].sample_rows if category in rows else 0
        assert abs(sampled_count - count / 10) <= 2 + 1.5 * math.sqrt(count)
    for row in rows.values():
        share = row.sample_rows / size
        assert row[2:] == pytest.approx(
            (10 * row.sample_rows, share, math.sqrt(0.9 * share * (1 - share) / size))
        )


def test_duplicates_are_sampled_independently_and_deterministically_per_seed(
    spark, tmp_path
):
    duplicates_df = spark.range(0, 10_000, numPartitions=4).select(
        lit("C").alias("crime_id"), lit("A").alias("category")
    )
    duplicates_df.write.parquet(str(tmp_path / "copies"))

    def get_sample_size(seed):
        source_df = spark.read.parquet(str(tmp_path / "copies"))
        return (
            estimates.estimate_category_shares(source_df, seed=seed).first().sample_rows
        )

    sizes = [get_sample_size(seed) for seed in range(4)]
    assert all(800 < size < 1200 for size in sizes) and len(set(sizes)) > 1
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert get_sample_size(0) == sizes[0]


@parametrize_datasets("medium", "awkward")
def test_stratified_sample_is_complete_unbiased_and_independent_of_row_order(
    spark, data
):
    strata = select(
        data,
        """SELECT category, year(offense_date_datetime), list(DISTINCT crime_id) FROM incidents
           WHERE crime_id IS NOT NULL AND offense_date_datetime IS NOT NULL GROUP BY ALL""",
    )
    strata = {row[:2]: sorted(row[2]) for row in strata.fetchall()}
    sample = queries.stratified_review_sample(spark, data).collect()
    sampled_ranks = defaultdict(list)
    for row in sample:
        crime_ids = strata[row[:2]]
        sampled_ranks[row[:2]].append(
            (crime_ids.index(row.crime_id) + 0.5) / len(crime_ids)
        )
        assert row[3:] == (len(crime_ids), len(crime_ids) / min(len(crime_ids), 25))
    assert {key: len(set(ranks)) for key, ranks in sampled_ranks.items()} == {
        key: min(len(ids), 25) for key, ids in strata.items()
    }
    assert sum(map(sum, sampled_ranks.values())) / len(sample) == pytest.approx(
        0.5, abs=0.04
    )
    reordered_df = (
        read_input(spark, data, "incidents")
        .repartition(5)
        .sortWithinPartitions(desc("crime_id"))
    )
    assert_same_rows(estimates.sample_cases_by_stratum(reordered_df), sample)


def test_nowcast_is_exact_for_constant_incident_rate(spark):
    start = to_datetime("2023-04-01")
    delays = [0, 0, 3, 20]
    offenses = [
        (start + timedelta(day), delay) for day in range(61) for delay in delays
    ]
    added = [
        update(i, "add", "C", time + timedelta(delay), time=time)
        for i, (time, delay) in enumerate(offenses)
    ]
    edge_cases = [
        update(-1, "add", None),
        update(-2, "add", "C", time=None),
        update(-3, "add", "C", time="1999-01-01"),
    ]
    nowcast_df = revisions.nowcast_months(
        make_df(spark, added + added[:5] + edge_cases, UPDATE), as_of=date(2023, 5, 31)
    )
    assert_same_rows(
        nowcast_df,
        [
            (date(2023, 4, 1), 120, 120.0, 1.0),
            (date(2023, 5, 1), 101, 124.0, 101 / 124),
        ],
    )


def test_nowcast_predicts_most_late_arriving_records(spark, large_data):
    updates_df = read_input(spark, large_data, "incident_updates")
    month_filter = "offense_month = '2023-06-01'"
    nowcast = (
        revisions.nowcast_months(updates_df, as_of=date(2023, 6, 30))
        .filter(month_filter)
        .first()
    )
    final_count = (
        revisions.build_lag_triangle(updates_df)
        .filter(month_filter)
        .agg(F.sum("added_count"))
        .first()[0]
    )
    assert abs(nowcast.expected_count - final_count) < 0.25 * (
        final_count - nowcast.known_count
    )


def test_duplicates_in_files_with_same_name_are_sampled_independently(spark, tmp_path):
    columns = "'PENDING' AS crime_id", "'Theft' AS category", "id % 400 AS month"
    duplicates_df = spark.range(1200, numPartitions=1).selectExpr(*columns)
    duplicates_df.write.partitionBy("month").parquet(str(tmp_path / "table"))
    source_df = spark.read.parquet(str(tmp_path / "table"))
    for seed in range(4):
        assert (
            abs(
                estimates.estimate_category_shares(source_df, seed=seed)
                .first()
                .sample_rows
                - 120
            )
            <= 54
        )
