from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from blotter.session import default_settings, create_local_df, get_checkpoint_dir
from blotter.sources import catalog
from blotter.sources.layouts import Layout, write_parquet
from blotter.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    data_files,
    local_path,
    stopped_before_commit,
)

JANUARY, FEBRUARY, MARCH = (date(2022, month, 1) for month in (1, 2, 3))
BY_MONTH = Layout(partition_by=("month",))


def make_monthly_df(spark, *rows):
    return create_local_df(spark, rows, "value string, month date")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("values")
    table.replace(
        make_monthly_df(spark, ("a", JANUARY), ("b", FEBRUARY), ("c", None)), BY_MONTH
    )
    return table


def test_table_can_be_overwritten_with_its_own_rows(table):
    table.replace(table.read().filter("value = 'a'"), BY_MONTH)
    assert_same_rows(table.read(), [("a", JANUARY)])


def test_failed_and_interrupted_writes_leave_table_unchanged(spark, table):
    original_rows = table.read().collect()
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            table.read().withColumn("value", raise_error("broken row").cast("string")),
            BY_MONTH,
        )
    with stopped_before_commit(table):
        table.replace(make_monthly_df(spark, ("x", MARCH)), BY_MONTH)
    assert_same_rows(table.read(), original_rows)


def test_partition_overwrite_can_empty_partitions_and_preserves_other_files(
    spark, table
):
    january_files = {
        path for path in data_files(table) if str(JANUARY) in path.parent.name
    }
    extra_column_df = make_monthly_df(spark, ("d", MARCH)).withColumn("extra", lit(1))
    table.replace_partitions(extra_column_df, "month", [FEBRUARY, MARCH, None])
    assert_same_rows(
        table.read().select("value", "month", "extra"),
        [("a", JANUARY, None), ("d", MARCH, 1)],
    )
    assert january_files and january_files < data_files(table)


def test_rejects_writes_that_would_shadow_existing_rows(spark, table):
    with pytest.raises(ValueError, match="would hide"):
        table.replace_partitions(
            make_monthly_df(spark, ("d", JANUARY)), "month", [FEBRUARY]
        )
    with pytest.raises(ValueError, match="not partitioned by"):
        table.append(
            make_monthly_df(spark, ("d", MARCH)), Layout(partition_by=("value",))
        )


def test_second_commit_fails_on_concurrent_write(spark, warehouse, table):
    def commit_concurrent_write():
        warehouse.table("values").replace(make_monthly_df(spark, ("first", MARCH)))
        return {}

    with pytest.raises(FileExistsError):
        table.replace(
            make_monthly_df(spark, ("second", MARCH)), audit=commit_concurrent_write
        )
    assert_same_rows(table.read(), [("first", MARCH)])


def test_unused_paths_include_everything_except_current_files_and_commit(spark, table):
    table.replace_partitions(
        make_monthly_df(spark, ("d", FEBRUARY)), "month", [FEBRUARY]
    )
    table.replace_partitions(
        make_monthly_df(spark, ("e", FEBRUARY)), "month", [FEBRUARY]
    )
    paths = list(map(local_path, table.unused_paths()))
    unused_files = {file for path in paths for file in path.rglob("*.parquet")}
    assert len(unused_files) == 2
    assert unused_files == set(
        local_path(table.location).rglob("*.parquet")
    ) - data_files(table)
    assert [int(path.stem) for path in paths if path.is_file()] == [1, 2]


def test_discovers_tables_without_catalog_in_path_with_special_characters(
    spark, tmp_path
):
    root = str(tmp_path / "the city's 100% data")
    Warehouse(spark, root, "written_here").table("values").replace(
        make_monthly_df(spark, ("a", JANUARY)), BY_MONTH
    )
    (discovered_table,) = Warehouse(spark, root, "read_there").tables()
    assert discovered_table.name == "read_there.values"
    assert_same_rows(discovered_table.read(), [("a", JANUARY)])


def test_skewed_partition_is_written_by_multiple_tasks_in_clustering_order(
    spark, warehouse
):
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        xxhash64("id").alias("value"),
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 20).alias("month"),
    )
    table = warehouse.table("skewed")
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB"}
    ):
        table.replace(skewed_df, Layout(("month",), ("value",)))
    assert (
        len([path for path in data_files(table) if path.parent.name == "month=0"]) >= 4
    )
    for path in data_files(table):
        values = pq.ParquetFile(path).read()["value"].to_pylist()
        assert values == sorted(values)


def test_external_table_discovers_new_partitions_and_keeps_files_on_drop(
    spark, warehouse, tmp_path
):
    table_name = warehouse.qualified("landed")
    landing_dir = str(tmp_path / "landing")
    write_parquet(make_monthly_df(spark, ("a", JANUARY)), landing_dir, BY_MONTH)
    catalog.create_external_table(
        spark, table_name, landing_dir, partition_by=["month"]
    )
    write_parquet(
        make_monthly_df(spark, ("b", None), ("c", JANUARY)),
        landing_dir,
        BY_MONTH,
        append=True,
    )
    catalog.refresh_external_table(spark, table_name)
    assert_same_rows(
        catalog.read_table(spark, table_name),
        [("a", JANUARY), ("b", None), ("c", JANUARY)],
    )
    catalog.drop_external_table(spark, table_name)
    assert not spark.catalog.tableExists(table_name)
    assert spark.read.parquet(landing_dir).count() == 3


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse, small_data):
    table_name = warehouse.qualified("precious")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.create_external_table(
            spark, table_name, f"{small_data}/incidents.parquet"
        )
    assert spark.table(table_name).count() == 3


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_checkpoint_dir_falls_back_to_warehouse_dir():
    def make_mock_session(settings):
        spark = mock.Mock(
            conf={"spark.sql.warehouse.dir": "hdfs:///warehouse", **settings}
        )
        spark.sparkContext.getCheckpointDir.return_value = None
        return spark

    assert (
        get_checkpoint_dir(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///checkpoints/"})
        )
        == "hdfs:///checkpoints"
    )
    assert (
        get_checkpoint_dir(make_mock_session({}))
        == "hdfs:///warehouse/blotter-checkpoints"
    )
