"""Test appends, merges and backfills for idempotency, out-of-order updates and failure recovery."""

from datetime import date

import pytest

from blotter.operators.changes import diff_snapshots
from blotter.operators.counts import monthly_counts
from blotter.plans.incremental import (
    append_additions,
    run_initial_load,
    merge_updates,
    publish_history,
)
from blotter.plans.load import backfill_year, overwrite_incidents
from blotter.plans.report import sync_monthly_report
from blotter.schemas import RAW_INCIDENT, UPDATE
from tests.support import (
    assert_same_rows,
    data_files,
    make_df,
    make_incident,
    stopped_before_commit,
    update,
)

EXISTING_INCIDENTS = [
    make_incident("a", "2021-12-31"),
    make_incident("b", "2022-01-10"),
    make_incident("b", "2022-01-10"),
    make_incident("c", None),
]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("incidents")
    overwrite_incidents(make_df(spark, EXISTING_INCIDENTS), table)
    return table


def make_updates_df(spark, *updates):
    return make_df(spark, updates, UPDATE)


def months_by_case(table):
    return sorted(
        (row.crime_id, row.offense_month and row.offense_month.month)
        for row in table.read().collect()
    )


def december_files(table):
    return {path for path in data_files(table) if "2021-12" in path.parent.name}


def test_merge_moves_cases_and_rewrites_only_affected_partitions(spark, table):
    original_files = december_files(table)
    correction = update(1, "correct", "b", time="2022-03-01")
    updates_df = make_updates_df(
        spark, correction, update(2, "withdraw", "c"), update(3, "add", None)
    )
    assert merge_updates(updates_df, table) == {
        date(2022, 1, 1),
        date(2022, 3, 1),
        None,
    }
    assert merge_updates(updates_df, table) == set()
    assert months_by_case(table) == [("a", 12), ("b", 3)]
    assert december_files(table) == original_files
    assert_same_rows(table.companion("quarantine").read().select("update_id"), [(3,)])


def test_merge_ignores_stale_updates_until_full_reload(spark, table):
    newer_df = make_updates_df(
        spark,
        update(1, "withdraw", "a", "2023-05-01"),
        update(2, "correct", "b", "2023-05-01"),
    )
    older_df = make_updates_df(
        spark, update(3, "correct", "a", time="2022-06-01"), update(4, "withdraw", "b")
    )
    merge_updates(newer_df, table)
    merge_updates(older_df, table)
    assert months_by_case(table) == [("b", 1), ("c", None)]
    overwrite_incidents(make_df(spark, EXISTING_INCIDENTS), table)
    merge_updates(older_df, table)
    assert months_by_case(table) == [("a", 6), ("c", None)]


def test_merge_can_be_retried_after_failure_at_any_write(spark, table):
    updates_df = make_updates_df(
        spark,
        update(1, "correct", "b", time="2022-03-01"),
        update(2, "add", "d"),
        update(3, "add", None),
    )
    for failing_table in (
        table.companion("quarantine"),
        table,
        table.companion("merged"),
    ):
        with stopped_before_commit(failing_table):
            merge_updates(updates_df, table)
    merge_updates(updates_df, table)
    assert months_by_case(table) == [("a", 12), ("b", 3), ("c", None), ("d", 1)]
    assert table.companion("quarantine").read().count() == 1


def test_small_merge_only_appends_to_ledger_and_quarantine(spark, table):
    merge_updates(
        make_updates_df(
            spark,
            update(1, "correct", "a"),
            update(2, "withdraw", "c"),
            update(3, "add", None),
        ),
        table,
    )
    ledger = table.companion("merged")
    quarantine = table.companion("quarantine")
    original_files = data_files(ledger), data_files(quarantine)
    merge_updates(
        make_updates_df(
            spark,
            update(4, "correct", "b"),
            update(3, "add", None),
            update(5, "add", None),
        ),
        table,
    )
    assert original_files[0] < data_files(ledger) and original_files[1] < data_files(
        quarantine
    )
    assert_same_rows(
        ledger.read().select("crime_id", "batch_no"), [("a", 0), ("c", 0), ("b", 1)]
    )
    assert_same_rows(quarantine.read().select("update_id"), [(3,), (5,)])


def test_replayed_merge_deletes_withdrawn_case_restored_by_backfill(spark, table):
    updates_df = make_updates_df(
        spark, update(2, "withdraw", "b"), update(4, "correct", "a", time="2021-11-01")
    )
    merge_updates(updates_df, table)
    backfill_year(
        make_df(
            spark,
            [{"crime_id": "b", "offense_date": "2022-05-01T00:00:00"}],
            RAW_INCIDENT,
        ),
        table,
        2022,
    )
    assert (
        merge_updates(make_updates_df(spark, update(3, "withdraw", "a")), table)
        == set()
    )
    merge_updates(updates_df, table)
    assert months_by_case(table) == [("a", 11), ("c", None)]


def test_append_is_idempotent_and_preserves_existing_files(spark, warehouse):
    table = warehouse.table("appended")
    first_batch = [update(5, "add", "d", "2023-06-01")] * 2 + [
        update(6, "correct", "a")
    ]
    late_update = update(1, "add", "e", "2023-04-01", time="2021-12-01")
    for _ in range(2):
        run_initial_load(make_df(spark, EXISTING_INCIDENTS), table)
        append_additions(make_updates_df(spark, *first_batch), table, run_no=1)
    original_files = data_files(table)
    with stopped_before_commit(table):
        append_additions(make_updates_df(spark, *first_batch, late_update), table)
    for _ in range(2):
        append_additions(
            make_updates_df(spark, *first_batch, late_update),
            warehouse.table("appended"),
        )
    expected = [("a", 0), ("b", 0), ("b", 0), ("c", 0), ("d", 1), ("e", 2)]
    assert_same_rows(table.read().select("crime_id", "run_no"), expected)
    assert original_files < data_files(table)


def test_backfill_fully_overwrites_only_target_year(spark, table):
    original_files = december_files(table)
    times = {
        "new": "2022-05-01T00:00:00",
        "other year": "2021-12-01T00:00:00",
        "no time": "x",
    }
    raw_df = make_df(
        spark,
        [
            {"crime_id": crime_id, "offense_date": time}
            for crime_id, time in times.items()
        ],
        RAW_INCIDENT,
    )
    for _ in range(2):
        backfill_year(raw_df, table, 2022)
    assert months_by_case(table) == [("a", 12), ("c", None), ("new", 5)]
    assert december_files(table) == original_files


def test_report_syncs_without_reading_unchanged_partitions(spark, warehouse, table):
    report = warehouse.table("report")
    sync_monthly_report(table, report)
    original_files = december_files(report)
    merge_updates(make_updates_df(spark, update(1, "withdraw", "c")), table)
    merge_updates(
        make_updates_df(spark, update(2, "correct", "b", time="2022-03-01")), table
    )
    expected = monthly_counts(table.read()).select(*report.read().columns).collect()
    for path in december_files(table):
        path.write_bytes(b"spoiled by the test")
    assert sync_monthly_report(table, report) == {
        None,
        date(2022, 1, 1),
        date(2022, 3, 1),
    }
    assert sync_monthly_report(table, report) == set()
    assert_same_rows(report.read(), expected)
    assert december_files(report) == original_files


def test_publish_history_is_idempotent(spark, warehouse):
    history = warehouse.table("history")
    updates_df = make_updates_df(
        spark,
        update(1, "add", "a"),
        update(2, "withdraw", "a"),
        update(3, "correct", "a"),
    )
    for _ in range(2):
        publish_history(updates_df, history)
    assert_same_rows(
        history.read().select("version_no", "update_id", "is_current"),
        [(1, 1, False), (2, 3, True)],
    )


def test_diff_snapshots_compares_distinct_tracked_values_per_case(spark):
    old = [make_incident("same", category=None)] * 2 + [
        make_incident("gone"),
        make_incident("split"),
        make_incident(None),
    ]
    new = [
        make_incident("same", category=None, city="M"),
        make_incident("split"),
        make_incident("split", None),
        make_incident(""),
    ]
    expected = [
        ("gone", "removed", 1, 0),
        ("split", "changed", 1, 2),
        ("", "added", 0, 1),
    ]
    assert_same_rows(diff_snapshots(make_df(spark, old), make_df(spark, new)), expected)
