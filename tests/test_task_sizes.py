"""Test that tasks that buffer rows in memory get bounded partitions regardless of table size."""

from datetime import date
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    floor,
    input_file_name,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from blotter.expected import get_expected_sql
from blotter.operators.changes import apply_updates
from blotter.operators.joins import lookup_join
from blotter.plans.incremental import merge_updates
from blotter.plans.load import overwrite_incidents
from blotter.plans.queries import monthly_counts_incremental
from blotter.session import checkpoint_df, default_settings
from blotter.sources.inputs import read_input
from blotter.sources.layouts import MB, Layout, write_parquet
from blotter.sources.tables import Table
from tests.support import assert_matches_sql, make_incident, update, write_data_folder

BY_MONTH = Layout(partition_by=("month",))
ROW_BYTES = 1024

# Spark spreads small inputs across all cores. Disable that so tasks are sized as they would be for a large table.
FULL_TASK_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def make_incompressible_df(spark, path, size_bytes):
    """Write `size_bytes` of incompressible synthetic rows for one month to Parquet and read them back."""
    rng = np.random.default_rng(0)
    values = [rng.bytes(ROW_BYTES) for _ in range(size_bytes // ROW_BYTES)]
    pq.write_table(
        pa.table({"value": values, "month": [1] * len(values)}),
        path,
        row_group_size=MB // ROW_BYTES,
    )
    return spark.read.parquet(str(path))


def count_rows_per_group(df, group_col):
    return [row_count for _, row_count in df.groupBy(group_col).count().collect()]


def test_partitioned_write_bounds_input_partition_size(spark, tmp_path):
    df = make_incompressible_df(spark, tmp_path / "noise.parquet", 40 * MB).withColumn(
        "task", spark_partition_id()
    )
    with default_settings(spark, FULL_TASK_SETTINGS):
        write_parquet(df, f"{tmp_path}/table", BY_MONTH)
    row_counts = count_rows_per_group(spark.read.parquet(f"{tmp_path}/table"), "task")
    assert sum(row_counts) * ROW_BYTES == 40 * MB
    assert max(row_counts) * ROW_BYTES <= 17 * MB


def test_write_task_size_is_bounded_when_join_inflates_size_estimate(spark, tmp_path):
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "8MB"}):
        df = checkpoint_df(
            make_incompressible_df(spark, tmp_path / "noise.parquet", 100 * MB)
        )
    write_parquet(
        df.join(broadcast(spark.range(10_000).toDF("month")), "month"),
        f"{tmp_path}/table",
        BY_MONTH,
    )
    row_counts = count_rows_per_group(
        spark.read.parquet(f"{tmp_path}/table"), input_file_name()
    )
    assert sum(row_counts) * ROW_BYTES == 100 * MB
    assert max(row_counts) * ROW_BYTES <= 80 * MB


def test_apply_updates_bounds_task_size_without_broadcast_join(spark):
    crime_id = col("id").cast("string")
    incidents_df = spark.range(600_000).select(
        when(col("id") < 400_000, crime_id).alias("crime_id")
    )
    latest_updates_df = spark.range(10).select(
        crime_id.alias("crime_id"), lit("withdraw").alias("change_kind")
    )
    with default_settings(spark, FULL_TASK_SETTINGS):
        row_counts = count_rows_per_group(
            apply_updates(incidents_df, latest_updates_df), spark_partition_id()
        )
    assert sum(row_counts) == 599_990
    assert max(row_counts) <= 250_000


def test_incremental_report_reflects_merge_with_bounded_task_size(spark, tmp_path):
    incidents = [make_incident(str(i), f"2022-0{1 + i % 3}-15") for i in range(300_000)]
    updates = [
        update(1, "withdraw", "0"),
        update(2, "correct", "1", time="2022-03-01"),
        update(3, "add", "new"),
    ]
    data_dir = write_data_folder(
        tmp_path, incidents=incidents, incident_updates=updates
    )
    patcher = mock.patch.object(
        Table, "replace_partitions", autospec=True, side_effect=Table.replace_partitions
    )
    with default_settings(spark, FULL_TASK_SETTINGS), patcher as replace_partitions_spy:
        report_df = monthly_counts_incremental(spark, data_dir)
        _, merged_df, *_ = replace_partitions_spy.call_args_list[0].args
        row_counts = count_rows_per_group(merged_df, spark_partition_id())
    assert_matches_sql(
        report_df, data_dir, get_expected_sql()["monthly_counts_incremental"]
    )
    assert sum(row_counts) == 300_000
    assert max(row_counts) <= 250_000


def test_merge_scans_table_and_ledger_in_bounded_partitions(spark, warehouse, tmp_path):
    def lookup_join_with_size_check(df, *args, **kwargs):
        task_bytes_read = monotonically_increasing_id() % 2**33 * ROW_BYTES
        size_check = assert_true(
            task_bytes_read <= 17 * MB, "One task read too many rows"
        )
        return lookup_join(df.filter(size_check.isNull()), *args, **kwargs)

    # Use long, random synthetic case numbers so that a small row count takes up many megabytes.
    rng = np.random.default_rng(0)
    crime_ids = [rng.bytes(ROW_BYTES // 2).hex() for _ in range(20_001)]
    incidents = [
        make_incident(crime_id, f"2022-0{1 + i % 4}-15")
        for i, crime_id in enumerate(crime_ids)
    ]
    updates = [
        update(i, "correct", crime_id, time="2022-06-15")
        for i, crime_id in enumerate(crime_ids)
    ]
    data_dir = write_data_folder(
        tmp_path, incidents=incidents, incident_updates=updates
    )
    table = warehouse.table("incidents")
    updates_df = read_input(spark, data_dir, "incident_updates")
    overwrite_incidents(read_input(spark, data_dir, "incidents"), table)
    with default_settings(spark, FULL_TASK_SETTINGS), mock.patch(
        "blotter.plans.incremental.lookup_join", lookup_join_with_size_check
    ):
        for batch_no in range(3):
            merge_updates(
                updates_df.filter(floor(col("update_id") / 10_000) == batch_no), table
            )
    assert dict(table.read().groupBy("offense_month").count().collect()) == {
        date(2022, 6, 1): len(crime_ids)
    }
