"""Test the skew-safe operators against their standard equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    lead,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join, salted_many_to_many_join, salted_join
from blotter.operators.ordering import scan_in_order, top_rows_per_group
from blotter.session import create_local_df
from tests.support import assert_same_rows, find_components_dfs, physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical and a third have a null key."""
    row_id = col("id")
    return spark.range(0, 6000, numPartitions=32).select(
        when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 200).alias("key"),
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("value"),
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def labels(spark):
    return spark.range(300).select(
        (col("id") % 150).alias("key"), col("id").alias("label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_standard_join(skewed, labels, how):
    expected = skewed.join(labels, "key", how).collect()
    assert_same_rows(lookup_join(skewed, labels, ["key"], how), expected)
    assert_same_rows(
        salted_join(skewed, labels, ["key"], how, rows_per_task=100), expected
    )


def test_lookup_join_broadcasts_by_measured_size_not_row_count(skewed, labels):
    for length, join_strategy in [(10, "BroadcastHashJoin"), (5000, "SortMergeJoin")]:
        lookup_df = labels.withColumn(
            "nested", struct(repeat(lit("x"), length).alias("remark"))
        )
        assert join_strategy in physical_plan(
            lookup_join(skewed, lookup_df, ["key"], broadcast_bytes=1_000_000)
        )


def test_salting_reduces_skew_from_duplicates_and_null_keys(
    skewed, labels, as_on_a_cluster
):
    assert largest_task_share(skewed.join(labels, "key", "left")) > 1 / 3
    assert (
        largest_task_share(
            salted_join(skewed, labels, ["key"], "left", rows_per_task=100)
        )
        < 1 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_many_to_many_join_distributes_hot_key_without_losing_matches(
    spark, as_on_a_cluster, how
):
    left = spark.range(800).select(lit(1).alias("key"), col("id").alias("a"))
    right = left.withColumnRenamed("a", "b")
    joined = salted_many_to_many_join(
        left, right, ["key"], col("a") == col("b") * col("a") + 1, how, rows_per_task=25
    )
    assert_same_rows(joined, [(1, 1, 0) if how == "inner" else (1, 1)])
    assert (
        largest_task_share(
            salted_many_to_many_join(
                left, right, ["key"], col("a") != col("b"), how, 25
            )
        )
        < 1 / 3
    )


def test_many_to_many_join_distributes_hot_key_on_either_side(
    skewed, labels, as_on_a_cluster
):
    join_condition = col("value") != col("label")
    for left, right in [(skewed, labels), (labels, skewed)]:
        joined = salted_many_to_many_join(
            left, right, ["key"], join_condition, rows_per_task=100
        )
        assert_same_rows(
            joined, left.join(right, "key").filter(join_condition).collect()
        )
        assert largest_task_share(joined) < 1 / 4


def test_scan_in_order_matches_window_when_groups_span_partitions(
    spark, as_on_a_cluster
):
    row_id = col("id")
    df = spark.range(3000).select(
        when(row_id % 2 == 0, 20).otherwise(row_id % 41).alias("key"),
        (xxhash64("id") % 3).alias("tied"),
        "id",
    )
    count_condition = row_id % 5 > 0
    window = Window.partitionBy("key").orderBy("tied", "id")
    expected = df.select(
        "*", lead("id").over(window), count_if(count_condition).over(window)
    )
    assert_same_rows(
        scan_in_order(df, ["key"], ["tied", "id"], "id", count_condition),
        expected.collect(),
    )


def test_top_rows_per_group_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in physical_plan(
        top_rows_per_group(skewed, ["key"], 3, [desc("value")])
    )


@pytest.mark.parametrize(
    "locality, edges_per_piece", [([], 200), (["source"], 200), ([], 10_000)]
)
def test_connected_components_handles_chains_stars_loops_and_duplicates(
    spark, as_on_a_cluster, locality, edges_per_piece
):
    rng = random.Random(1)
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(400)]
    star = [("hub", f"s{i}") for i in range(300)]
    random_edges = [
        (f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(140)
    ]
    edges = chain + star + random_edges * 2 + [("alone", "alone"), ("", "é")]
    labels = connected_components(
        create_local_df(spark, edges, "source string, target string"),
        locality,
        edges_per_piece,
    )
    components = dict(labels.groupBy("component").agg(collect_list("node")).collect())
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, find_components_dfs(edges))
    )
    assert all(component in nodes for component, nodes in components.items())
