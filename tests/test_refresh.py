"""Tests for the outputs and failure handling of the ingest, load and report stages."""

import json
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from blotter.operators.counts import monthly_counts
from blotter.operators.periods import filter_by_period
from blotter.plans import ingest, load, report
from blotter.plans.refresh import INCIDENTS, MONTHLY_REPORT, SNAPSHOT, full_refresh
from blotter.schemas import INCIDENT, RAW_INCIDENT, RESPONSE
from blotter.sources.inputs import input_path, read_input
from tests.support import (
    assert_same_rows,
    data_files,
    make_df,
    make_incident,
    physical_plan,
    make_response,
    stopped_before_commit,
)

JANUARY_RECORD = {
    "crime_id": "1",
    "agency_crimetype_id": "Arson",
    "offense_date": "2022-01-05T10:00:00",
}
FEBRUARY_RECORD = {
    **JANUARY_RECORD,
    "crime_id": "2",
    "offense_date": "2022-02-05T10:00:00",
}


def pages(spark, *bodies):
    return make_df(
        spark,
        [make_response(i, i, json.dumps(body)) for i, body in enumerate(bodies)],
        RESPONSE,
    )


def case_numbers(table):
    return sorted(row.crime_id for row in table.read().collect())


def reported_months(warehouse):
    return sorted(
        row.offense_month.month
        for row in warehouse.table(MONTHLY_REPORT).read().collect()
    )


def test_ingest_writes_gzip_and_returns_data_quality_metrics(spark, warehouse):
    snapshot = warehouse.table(SNAPSHOT)
    metrics = ingest.ingest_pages(
        pages(spark, [JANUARY_RECORD, {"offense_date": "", "coord2": "x"}], {}, []),
        snapshot,
    )
    assert metrics == {
        "pages": 3,
        "unusable_pages": 1,
        "first_unusable_page": 1,
        "records": 2,
        "malformed_times": 1,
        "malformed_coordinates": 1,
    }
    assert snapshot.read().dtypes == make_df(spark, []).dtypes
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in data_files(snapshot)
    } == {"GZIP"}


@pytest.mark.parametrize(
    "bad_page", [{"error": "busy"}, [{"coord1": "x"}], [{"offense_date": "unknown"}]]
)
def test_strict_ingest_raises_and_preserves_previous_snapshot(
    spark, warehouse, bad_page
):
    snapshot = warehouse.table(SNAPSHOT)
    ingest.ingest_pages(pages(spark, [JANUARY_RECORD]), snapshot, strict=True)
    with pytest.raises(ingest.BatchValidationError):
        ingest.ingest_pages(
            pages(spark, [FEBRUARY_RECORD], bad_page), snapshot, strict=True
        )
    assert case_numbers(snapshot) == ["1"]


def test_publish_if_valid_writes_nothing_for_malformed_batch(spark, warehouse):
    snapshot = warehouse.table(SNAPSHOT)
    ingest.publish_if_valid(make_df(spark, [JANUARY_RECORD], RAW_INCIDENT), snapshot)
    with pytest.raises(ingest.BatchValidationError) as exc_info:
        ingest.publish_if_valid(
            make_df(spark, [FEBRUARY_RECORD, {"coord2": "n/a"}], RAW_INCIDENT), snapshot
        )
    assert ("coord2", 1, 0, 1, "n/a") in exc_info.value.report.collect()
    assert case_numbers(snapshot) == ["1"]
    assert snapshot.unused_paths() == []


def test_task_retries_do_not_affect_rows_or_metrics(spark, warehouse, medium_data):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    raw_df = read_input(spark, medium_data, "raw_incidents")
    baseline_table = warehouse.table("calm")
    retried_table = warehouse.table("troubled")
    metrics = ingest.ingest_records(
        raw_df.repartition(3).mapInArrow(fail_on_first_attempt, raw_df.schema),
        retried_table,
    )
    assert metrics == ingest.ingest_records(raw_df, baseline_table)
    assert_same_rows(retried_table.read(), baseline_table.read().collect())


def test_failed_fetch_is_retried_three_times(spark, warehouse):
    failing_fetch = mock.Mock(side_effect=ConnectionError)
    with pytest.raises(ConnectionError):
        full_refresh(warehouse, failing_fetch, retry_wait_seconds=0)
    assert failing_fetch.call_count == 4
    assert warehouse.tables() == []
    flaky_fetch = mock.Mock(
        side_effect=[ConnectionError] * 3 + [pages(spark, [JANUARY_RECORD])]
    )
    full_refresh(warehouse, flaky_fetch, retry_wait_seconds=0)
    assert reported_months(warehouse) == [1]


def test_refresh_interrupted_at_any_stage_preserves_report_and_completes_on_rerun(
    spark, warehouse
):
    full_refresh(warehouse, lambda: pages(spark, [JANUARY_RECORD]))
    for table_name in (SNAPSHOT, INCIDENTS, MONTHLY_REPORT):
        with stopped_before_commit(warehouse.table(table_name)):
            full_refresh(
                warehouse, lambda: pages(spark, [FEBRUARY_RECORD]), retry_wait_seconds=0
            )
        assert reported_months(warehouse) == [1]
    full_refresh(warehouse, lambda: pages(spark, [FEBRUARY_RECORD]))
    assert (
        case_numbers(warehouse.table(SNAPSHOT))
        == case_numbers(warehouse.table(INCIDENTS))
        == ["2"]
    )
    assert reported_months(warehouse) == [2]
    external_df = spark.table(warehouse.qualified("incidents_source"))
    assert external_df.inputFiles() == warehouse.table(SNAPSHOT).read().inputFiles()


def test_load_partitions_by_month_and_sorts_files_by_category(warehouse, small_data):
    table = warehouse.table(INCIDENTS)
    load.load_snapshot(input_path(small_data, "incidents"), table)
    for path in data_files(table):
        arrow_table = pq.ParquetFile(path).read()
        assert arrow_table.column_names == INCIDENT.names
        categories = arrow_table["category"].drop_null().to_pylist()
        assert categories == sorted(categories)
        for time in arrow_table["offense_date_datetime"].drop_null().to_pylist():
            assert path.parent.name == f"offense_month={time:%Y-%m}-01"


@pytest.mark.parametrize("layout", [load.BY_MONTH, load.BY_DAY])
def test_period_filter_prunes_partitions(spark, warehouse, layout):
    times = [
        "2022-01-31T23:59",
        "2022-02-09T23:59",
        "2022-02-10",
        "2022-02-28T23:59",
        "2022-03-01",
        None,
    ]
    table = warehouse.table(INCIDENTS)
    load.overwrite_incidents(
        make_df(spark, [make_incident(str(i), time) for i, time in enumerate(times)]),
        table,
        layout,
    )
    for path in data_files(table):
        if "=2022-02" not in path.parent.name:
            path.write_bytes(b"spoiled by the test")
    filtered_df = filter_by_period(
        table.read(), date(2022, 2, 10), date(2022, 3, 1)
    ).filter("category = 'Theft'")
    assert_same_rows(filtered_df.select("crime_id"), [("2",), ("3",)])
    assert "EqualTo(category,Theft)" in physical_plan(filtered_df)


def test_monthly_report_prunes_columns_and_uses_hash_aggregation(spark, small_data):
    plan = physical_plan(monthly_counts(read_input(spark, small_data, "incidents")))
    columns = "crime_id:string,agency_crimetype_id:string,category:string,offense_date_datetime:timestamp_ntz"
    assert f"ReadSchema: struct<{columns}>" in plan
    assert (
        plan.index(") HashAggregate") < plan.index(") Exchange") < plan.index(") Sort")
    )


def test_daily_report_sorts_by_count_descending_and_registers_view(
    spark, warehouse, medium_data, as_on_a_cluster
):
    daily_table = warehouse.table("daily")
    report.publish_daily_report(
        input_path(medium_data, "incidents"), daily_table, view="offered"
    )
    assert len(data_files(daily_table)) > 1
    for path in data_files(daily_table):
        counts = pq.read_table(path)["daily_crimes"].to_pylist()
        assert counts == sorted(counts, reverse=True)
    query = "SELECT agency_crimetype_id, offense_day, min(category), count(agency_crimetype_id) FROM offered"
    assert_same_rows(daily_table.read(), spark.sql(f"{query} GROUP BY 1, 2").collect())


def test_compare_layouts_writes_each_layout_and_records_timings(spark, warehouse):
    report.compare_layouts(make_df(spark, [make_incident()]), warehouse)
    timings = dict(warehouse.table("layout_timings").read().collect())
    assert timings.keys() == load.CANDIDATE_LAYOUTS.keys() and min(timings.values()) > 0
    for name in timings:
        columns = spark.catalog.listColumns(warehouse.qualified(f"incidents_{name}"))
        assert any(column.isPartition for column in columns) == name.startswith(
            "partitioned"
        )
