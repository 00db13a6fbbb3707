"""Tests for snapshot schema changes, compaction, and expiration of superseded files."""

from collections import Counter
from datetime import date, timedelta
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from blotter.plans import queries
from blotter.plans.incremental import append_additions, run_initial_load
from blotter.plans.load import SnapshotSchemaError, profile_columns, load_snapshot
from blotter.plans.maintenance import compact_months, get_monthly_file_stats
from blotter.schemas import OFFENSE_TIME, UPDATE
from blotter.sources.layouts import MB
from tests.support import (
    assert_same_rows,
    data_files,
    make_df,
    make_incident,
    select,
    stopped_before_commit,
    update,
)

JANUARY = date(2022, 1, 1)


@pytest.fixture
def appended(spark, warehouse):
    """Return a table with one file in the December partition and four in the January partition."""
    table = warehouse.table("incidents")
    run_initial_load(
        make_df(spark, [make_incident("old", "2021-12-01"), make_incident("first")]),
        table,
    )
    for run in range(3):
        additions = [
            update(100 * run + i, "add", f"{run}-{i}", category="CAB"[i % 3])
            for i in range(30)
        ]
        append_additions(make_df(spark, additions, UPDATE), table)
    return table


def test_load_adopts_valid_schema_and_preserves_both_tables_on_invalid_schema(
    spark, warehouse, tmp_path
):
    table = warehouse.table("incidents")
    df = make_df(spark, [make_incident(), make_incident(None, None)])
    valid_df = df.select(
        OFFENSE_TIME, "category", struct(lit(7).alias("beat no")).alias("patrol.area")
    )
    valid_df.write.parquet(f"{tmp_path}/sound")
    load_snapshot(f"{tmp_path}/sound", table)

    string_time_df = df.withColumn(OFFENSE_TIME, col(OFFENSE_TIME).cast("string"))
    invalid_cases = [
        (df.drop(OFFENSE_TIME), OFFENSE_TIME),
        (df.drop("category"), "category"),
        (string_time_df, OFFENSE_TIME),
    ]
    for i, (snapshot, column) in enumerate(invalid_cases):
        snapshot.write.parquet(f"{tmp_path}/{i}")
        with pytest.raises(SnapshotSchemaError, match=column):
            load_snapshot(f"{tmp_path}/{i}", table)
    expected = [(OFFENSE_TIME, "timestamp_ntz", 2, 1), ("category", "string", 2, 2)]
    assert_same_rows(
        profile_columns(table),
        [*expected, ("patrol.area", "struct<beat no:int>", 2, 2)],
    )
    assert_same_rows(spark.table(f"{table.name}_source"), valid_df.collect())


def test_compaction_rewrites_only_fragmented_months_and_recovers_from_interruption(
    appended,
):
    rows = appended.read().drop("run_no").collect()
    files = data_files(appended)
    with stopped_before_commit(appended):
        compact_months(appended)
    assert data_files(appended) == files

    assert compact_months(appended) == {JANUARY}
    assert compact_months(appended) == set()
    assert_same_rows(appended.read().drop("run_no"), rows)
    (compacted_file,) = data_files(appended) - files
    categories = pq.read_table(compacted_file)["category"].to_pylist()
    assert categories == sorted(categories) and len(data_files(appended)) == 2


def test_compaction_target_size_determines_file_count(appended):
    target_bytes = (
        get_monthly_file_stats(appended)
        .filter(col("offense_month") == JANUARY)
        .first()
        .bytes
        // 3
        + 1
    )
    assert compact_months(appended, target_bytes) == {JANUARY}
    assert compact_months(appended, target_bytes) == set()
    assert_same_rows(
        get_monthly_file_stats(appended).drop("bytes"),
        [(date(2021, 12, 1), 1), (JANUARY, 3)],
    )


def test_compaction_packs_months_into_tasks_up_to_size_limit(spark, warehouse):
    # Use random addresses that do not compress, giving about 6 MB in each of five months.
    table = warehouse.table("incidents")
    rng = Random(0)
    times = [f"2022-0{month}-15" for month in range(1, 6)]
    records = [
        make_incident(str(i), times[i % 5], masked_address=rng.randbytes(1000).hex())
        for i in range(15_000)
    ]
    run_initial_load(make_df(spark, records), table)
    append_additions(
        make_df(
            spark, [update(i, "add", "late", time=times[i]) for i in range(5)], UPDATE
        ),
        table,
    )
    with mock.patch.object(type(spark.sparkContext), "defaultParallelism", 1):
        assert len(compact_months(table)) == 5

    bytes_by_task = Counter()
    for path in data_files(table):
        bytes_by_task[path.name.split("-")[1]] += path.stat().st_size
    assert len(data_files(table)) == 5 and table.read().count() == 15_005
    assert len(bytes_by_task) == 3 and max(bytes_by_task.values()) <= 16 * MB


def test_superseded_files_are_expired_only_by_their_writer_after_retention(
    warehouse, appended
):
    files_before = data_files(appended)
    compact_months(appended)
    superseded = files_before - data_files(appended)
    assert appended.expire() == []
    assert warehouse.table("incidents").expire(timedelta(0)) == appended.unused_paths()
    assert all(path.exists() for path in superseded)
    appended.expire(timedelta(0))
    assert len(superseded) == 4 and not any(path.exists() for path in superseded)
    assert appended.read().count() == 92


def test_compacted_table_contains_each_incident_and_addition_once(spark, awkward_data):
    expected = select(
        awkward_data,
        """SELECT date_trunc('month', offense_date_datetime)::DATE, count(*), count(crime_id), 1
           FROM (FROM incidents UNION ALL BY NAME
                 SELECT DISTINCT ON (update_id) * FROM incident_updates WHERE change_kind = 'add')
           GROUP BY 1""",
    )
    summary = queries.compact_incident_table(spark, awkward_data)
    assert_same_rows(summary.drop("files_before", "bytes_before"), expected.fetchall())
    assert summary.agg(F.max("files_before")).first()[0] > 1
