"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pyarrow.parquet as pq
import pytest
from blotter.operators.cleaning import flatten_location
from blotter.schemas import LINE, UPDATE
from blotter.sources import batches
from blotter.sources.batches import append_batch, compact_batches
from blotter.sources.tables import Table
from blotter.streaming import counts, episodes, logs
from blotter.streaming.closed_days import read_closed_days, publish_closed_days
from blotter.streaming.runner import read_parquet_stream
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    to_datetime,
    data_files,
    select,
    stopped_before_commit,
    update,
)


@dataclass
class Job:
    run: Callable
    source: str = "incident_updates"
    read: Callable = Table.read


JOBS = {
    "stream_ingest_lines": Job(
        logs.ingest_lines, "export_lines", lambda table: flatten_location(table.read())
    ),
    "stream_monthly_type_counts": Job(counts.keep_monthly_report, "incidents"),
    "stream_dedupe_updates": Job(logs.log_updates),
    "stream_current_counts": Job(counts.keep_current_counts),
    "stream_sliding_counts": Job(counts.keep_sliding_counts),
    "stream_volume_alerts": Job(counts.keep_volume_alerts),
    "stream_address_episodes": Job(
        episodes.keep_address_episodes, read=episodes.repeat_episodes
    ),
    "stream_reclassifications": Job(logs.log_reclassifications),
}


class LandingZone:
    """A streaming source directory where each file is processed as a separate micro-batch."""

    def __init__(self, spark, base_dir, schema):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.schema = schema
        self.folder.mkdir()

    def land(self, *records):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            to_arrow_table(records, self.schema), self.folder / f".{file_name}"
        )
        (self.folder / f".{file_name}").rename(self.folder / file_name)

    def stream(self):
        return read_parquet_stream(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


def fail_once_after_commit(monkeypatch, table):
    """Fail the next job after it commits to `table` but before Spark checkpoints the batch."""
    original_register = table._register

    def fail_once(*versions):
        monkeypatch.setattr(table, "_register", original_register)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(table, "_register", fail_once)
    return pytest.raises(Exception, match="stopped by the test")


def test_late_update_merges_episodes_without_rewriting_other_months(
    spark, warehouse, tmp_path
):
    table = warehouse.table("episodes")
    landing = LandingZone(spark, tmp_path, UPDATE)
    times = ["2023-01-28", "2023-01-29", "2023-02-04", "2023-02-05", "2023-06-01"]
    landing.land(
        *(
            update(i, "add", "a", time=offense_time)
            for i, offense_time in enumerate(times)
        )
    )
    episodes.keep_address_episodes(landing.stream(), table)
    assert episodes.repeat_episodes(table).count() == 2
    june_files = {path for path in data_files(table) if "2023-06" in path.parent.name}

    landing.land(update(9, "add", "b", time="2023-02-01"))
    episodes.keep_address_episodes(landing.stream(), table)
    assert_same_rows(
        episodes.repeat_episodes(table),
        [("100 BLOCK MAIN ST", to_datetime(times[0]), to_datetime(times[3]), 5)],
    )
    assert june_files and june_files < data_files(table)


def test_correction_is_buffered_until_its_add_arrives_without_rereading_other_months(
    spark, warehouse, tmp_path
):
    table = warehouse.table("reclassified")
    landing = LandingZone(spark, tmp_path, UPDATE)
    landing.land(
        update(1, "add", "a", "2023-01-15"),
        update(2, "correct", "a", "2023-07-01", crime_type="Robbery"),
    )
    logs.log_reclassifications(landing.stream(), table)
    (january_file,) = [
        path for path in data_files(table.companion("seen")) if "=2023-01" in str(path)
    ]
    january_file.write_bytes(b"spoiled by the test")

    landing.land(update(3, "add", "a", "2023-06-01"))
    logs.log_reclassifications(landing.stream(), table)
    assert_same_rows(
        table.read().drop("batch_no"),
        [(3, 2, "a", "Shoplifting", "Robbery", 30 * 24 * 60)],
    )


def test_ingest_quarantines_corrupt_lines_and_resumes_after_compaction(
    spark, warehouse, tmp_path
):
    table = warehouse.table("landed")
    landing = LandingZone(spark, tmp_path, LINE)
    for line_id in range(3):
        landing.land({"line_id": line_id, "file_name": "f", "payload": "{}"})
    logs.ingest_lines(landing.stream(), table)
    compact_batches(table)
    assert len(data_files(table)) == 2

    # Line 4 is a synthetic truncated record.
    landing.land(
        {"line_id": 3, "file_name": "f", "payload": "{}"},
        {"line_id": 4, "file_name": "f", "payload": "{"},
    )
    logs.ingest_lines(landing.stream(), table)
    assert_same_rows(table.read().select("line_id"), [(0,), (1,), (2,), (3,)])
    assert_same_rows(
        table.companion("quarantine").read().select("line_id", "payload"), [(4, "{")]
    )


def test_polling_stream_ingests_new_files_while_running(spark, warehouse, tmp_path):
    table = warehouse.table("log")
    landing = LandingZone(spark, tmp_path, UPDATE)
    future = ThreadPoolExecutor(1).submit(
        logs.log_updates, landing.stream(), table, every="100 milliseconds"
    )
    while not (spark.streams.active or future.done()):
        time.sleep(0.05)
    (query,) = spark.streams.active
    try:
        for batch_no, update_id in enumerate([1, 1, 2]):
            landing.land(update(update_id, "add", "a"))
            while warehouse.table("log").note().get("batch_no") != batch_no:
                query.processAllAvailable()
    finally:
        query.stop()
    future.result(timeout=60)
    assert_same_rows(table.read().select("update_id"), [(1,), (2,)])


def test_checkpoint_reset_fails_instead_of_skipping_batches(spark, warehouse):
    table = warehouse.table("log")
    for batch_no in (0, 1, 1):
        append_batch(table, spark.range(1), batch_no)
    assert table.read().count() == 2
    with pytest.raises(RuntimeError, match="progress was lost"):
        append_batch(table, spark.range(1), 0)


def test_appended_batches_are_compacted_incrementally(spark, warehouse, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_FOLD", 3)
    table = warehouse.table("log")
    partition_counts = []
    for batch_no in range(11):
        if batch_no == 3:
            with stopped_before_commit(table, after=1):
                append_batch(table, spark.range(1), batch_no)
        append_batch(
            table, spark.range(batch_no, batch_no + 1, numPartitions=1), batch_no
        )
        partition_counts.append(len(table.current().parts))
    assert partition_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert sorted(row.id for row in table.read().collect()) == list(range(11))


def test_partition_count_per_commit_stays_bounded_over_fifty_batches(spark, warehouse):
    table = warehouse.table("log")
    partition_counts = []
    for batch_no in range(50):
        append_batch(
            table, spark.range(batch_no, batch_no + 1, numPartitions=1), batch_no
        )
        partition_counts.append(len(table.current().parts))
    assert max(partition_counts) < 2 * batches.BATCHES_PER_FOLD
    assert sorted(row.id for row in table.read().collect()) == list(range(50))


def test_very_late_offense_reads_only_episodes_spanning_its_month(
    spark, warehouse, tmp_path
):
    table = warehouse.table("episodes")
    landing = LandingZone(spark, tmp_path, UPDATE)
    winter_dates = [
        f"1990-{month:02d}-{day:02d}"
        for month in (1, 2, 3)
        for day in range(1, 31 if month != 2 else 29, 2)
    ]
    landing.land(
        *(
            update(i, "add", "a", time=offense_time)
            for i, offense_time in enumerate([*winter_dates, "2005-06-15"])
        )
    )
    episodes.keep_address_episodes(landing.stream(), table)
    (unrelated_file,) = [path for path in data_files(table) if "=2005-06" in str(path)]
    unrelated_file.write_bytes(b"spoiled by the test")

    landing.land(
        update(100, "add", "b", time="1990-02-14"),
        update(101, "add", "c", time="2023-04-01"),
    )
    episodes.keep_address_episodes(landing.stream(), table)
    monthly_counts_df = (
        table.read()
        .filter("last_month != '2005-06-01'")
        .select("last_month", "incident_count")
    )
    assert_same_rows(
        monthly_counts_df,
        [(date(1990, 3, 1), len(winter_dates) + 1), (date(2023, 4, 1), 1)],
    )


def test_current_counts_do_not_persist_a_case_log_table(spark, warehouse, tmp_path):
    table = warehouse.table("counts")
    landing = LandingZone(spark, tmp_path, UPDATE)
    landing.land(update(1, "add", "A01"), update(2, "add", "A02"), update(3, "add", ""))
    landing.land(
        update(5, "correct", "A01", category="Fraud"),
        update(4, "withdraw", "A01"),
        update(0, "withdraw", ""),
    )
    counts.keep_current_counts(landing.stream(), table)
    assert_same_rows(table.read().drop("offense_month"), [("Theft", 2), ("Fraud", 1)])
    assert [stored_table.name for stored_table in warehouse.tables()] == [table.name]


def test_closed_days_stay_final_across_redeliveries_and_restarts(
    spark, warehouse, tmp_path
):
    table = warehouse.table("days")
    landing = LandingZone(spark, tmp_path, UPDATE)
    on_time_update = update(
        1, "add", "a", "2023-03-31T23:59:59.999", time="2023-03-01T23:00"
    )
    late_update = update(3, "add", "c", "2023-04-01", time="2023-03-01", category=None)
    landing.land(on_time_update, update(2, "add", "b", "2023-03-31", time="2023-03-02"))
    landing.land(on_time_update, late_update, late_update)
    landing.land(
        late_update,
        update(4, "add", "d", "2023-04-01", time="2023-03-30"),
        update(5, "withdraw", "a", "2023-04-02"),
    )
    for failing_table, num_commits in [(table, 1), (table.companion("open"), 1)]:
        with stopped_before_commit(failing_table, after=num_commits):
            publish_closed_days(landing.stream(), table)
    published_files = data_files(table)
    publish_closed_days(landing.stream(), table)

    march_1 = date(2023, 3, 1)
    march_2 = date(2023, 3, 2)
    assert_same_rows(
        read_closed_days(table),
        [("Theft", march_1, 1, 0), (None, march_1, 0, 1), ("Theft", march_2, 1, 0)],
    )
    assert published_files and published_files < data_files(table)
    assert_same_rows(table.companion("open").read().select("update_id"), [(4,)])
