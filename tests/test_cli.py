import json

import pytest

from blotter.cli import main
from blotter.expected import get_expected_sql
from blotter.sources.inputs import input_path
from tests.support import assert_matches_sql, assert_same_rows, to_datetime


@pytest.fixture
def run(warehouse):
    return lambda *args: main(
        [*args, "--warehouse", warehouse.root, "--database", warehouse.database]
    )


def test_stages_run_individually_and_rejected_refresh_exits_with_1(
    run, warehouse, awkward_data, capsys
):
    pages_path = input_path(awkward_data, "api_pages")
    assert run("load") == 1
    assert [
        run("ingest", "--pages", pages_path),
        run("load"),
        run("report"),
        run("daily-report"),
    ] == [0] * 4
    assert run("refresh", "--pages", pages_path, "--strict") == 1
    assert_matches_sql(
        warehouse.table("monthly_type_counts").read(),
        awkward_data,
        get_expected_sql()["full_refresh"],
    )

    run("dashboard", "total", "--year", "2022")
    dashboard_output = capsys.readouterr().out
    run(
        "sql",
        "SELECT count(crime_id) AS total_incidents FROM incidents_by_day WHERE year(offense_day) = 2022",
    )
    assert capsys.readouterr().out == dashboard_output
    run("unused")
    (rejected_write_path,) = capsys.readouterr().out.splitlines()
    assert rejected_write_path.startswith(f"{warehouse.root}/snapshot/")


def test_jsonl_ingest_applies_cleaning_options(run, warehouse, tmp_path):
    # The second line is intentionally malformed.
    (tmp_path / "export.jsonl").write_text(
        json.dumps({"city": "Q", "offense_date": "03/09/2022"}) + "\n{\n\n"
    )
    options = [
        "--lines",
        str(tmp_path / "export.jsonl"),
        "--city-names",
        "Q=Quillbeck",
        "--time-format",
        "MM/dd/yyyy",
    ]
    assert [run("ingest", *options, "--strict"), run("ingest", *options)] == [1, 0]
    snapshot_df = (
        warehouse.table("snapshot").read().select("city", "offense_date_datetime")
    )
    assert_same_rows(snapshot_df, [("Quillbeck", to_datetime("2022-03-09"))])
    assert_same_rows(
        warehouse.table("snapshot_quarantine").read(), [("export.jsonl", "{")]
    )


def test_stream_ingests_new_jsonl_files_incrementally(run, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    for name in "ab":
        (tmp_path / "landing" / name).write_text(json.dumps({"crime_id": name.upper()}))
        run(
            "stream",
            "ingest-lines",
            "--input",
            str(tmp_path / "landing"),
            "--table",
            "landed",
        )
    assert_same_rows(
        warehouse.table("landed").read().select("file_name", "crime_id"),
        [("a", "A"), ("b", "B")],
    )


def test_change_feed_jobs_run_from_cli(run, warehouse, awkward_data):
    snapshot_path = input_path(awkward_data, "incidents")
    updates_path = input_path(awkward_data, "incident_updates")
    run("load", "--snapshot", snapshot_path)
    run("merge", "--updates", updates_path)
    run("report", "--changed-months")
    report_df = warehouse.table("monthly_type_counts").read()
    report_df = report_df.select(
        "crime_type", "offense_month", "crime_type_category", "monthly_crime_type_count"
    )
    assert_matches_sql(
        report_df, awkward_data, get_expected_sql()["monthly_counts_incremental"]
    )

    run(
        "backfill",
        "--records",
        input_path(awkward_data, "raw_incidents"),
        "--year",
        "2020",
    )
    assert (
        warehouse.table("incidents")
        .read()
        .filter("year(offense_month) = 2020")
        .isEmpty()
    )
    run("append", "--snapshot", snapshot_path, "--updates", updates_path)
    assert_same_rows(
        warehouse.table("appended_incidents").read().select("run_no").distinct(),
        [(0,), (1,)],
    )
    run("history", "--updates", updates_path)
    history_df = warehouse.table("incident_history").read()
    assert_matches_sql(
        history_df, awkward_data, get_expected_sql()["incident_version_history"]
    )
    run("stream", "update-log", "--input", updates_path, "--table", "log")
    run("compact", "--table", "log")
    assert warehouse.table("log").read().count() == 400


def test_output_option_writes_results_to_parquet(spark, small_data, tmp_path):
    main(
        [
            "query",
            "report_total",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "total"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "total")),
        small_data,
        get_expected_sql()["report_total"],
    )
    main(
        [
            "trial",
            "--pages",
            input_path(small_data, "api_pages"),
            "--limit",
            "7",
            "--output",
            str(tmp_path / "trial"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "trial")).count() == 7
