"""Incremental loads that apply the update feed to a stored table without a full reload."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from blotter.functions.dates import offense_month
from blotter.operators.changes import (
    MERGED_ROWS_PER_TASK,
    UPDATE_ORDER,
    apply_updates,
    is_addition,
    is_withdrawal,
    get_latest_updates,
    build_version_history,
)
from blotter.operators.joins import lookup_join
from blotter.operators.periods import is_in_months, collect_distinct_months
from blotter.plans.load import BACKFILLS
from blotter.schemas import INCIDENT
from blotter.session import checkpoint_df, default_settings
from blotter.sources.batches import BATCH_NO, append_batch, next_batch_no
from blotter.sources.layouts import IN_MEMORY_SCAN_SETTINGS, Layout
from blotter.sources.tables import Table

BY_MONTH_AND_RUN = Layout(
    partition_by=("offense_month", "run_no"), cluster_by=("category",)
)


def run_initial_load(incidents: DataFrame, table: Table) -> None:
    """Initialize an append-only table with all `incidents` as run 0. No-op if the table already exists."""
    if table.current() is None:
        _append_run(
            incidents.withColumn("update_id", lit(None).cast("long")), table, run_no=0
        )


def append_additions(
    updates: DataFrame, table: Table, run_no: int | None = None
) -> None:
    """Append the additions that no earlier run loaded, as run `run_no` (by default the next one).

    Progress is tracked by the set of stored update IDs rather than a high-water mark, because both IDs
    and publication times arrive out of order. The rows and run number are committed atomically, so a
    failed run can be retried and a completed run is skipped.
    """
    loaded_ids = table.read().filter(col("run_no") > 0).select("update_id")
    last_run = table.note()["last_run"]
    run_no = last_run + 1 if run_no is None else run_no
    if run_no > last_run:
        additions = updates.filter(is_addition()).dropDuplicates(["update_id"])
        _append_run(additions.join(loaded_ids, "update_id", "left_anti"), table, run_no)


def merge_updates(updates: DataFrame, table: Table) -> set[date | None]:
    """Merge added, corrected and withdrawn cases into a month-partitioned table.

    Only the old and new months of changed cases are rewritten, and these are returned. Updates with a
    null `crime_id` go to `<table>_quarantine`.

    The merge log `<table>_merged` records applied updates, including withdrawals, so the feed can be
    batched arbitrarily, arrive out of order or be replayed. Only the batch's cases are looked up in the
    log, and only its changes are appended. The log is written last, so a retry after a failure reapplies
    the same updates idempotently. A backfill can restore data that an update replaced, so each case's
    latest update is applied again after one.
    """
    existing = table.read()
    _quarantine_updates(
        updates.filter(col("crime_id").isNull()), table.companion("quarantine")
    )

    # A full reload clears the table's commit metadata, which invalidates the previous merge log.
    merge_metadata = {"merge_id": table.note().get("merge_id") or uuid.uuid4().hex}
    merge_log = table.companion("merged")
    is_log_valid = merge_metadata.items() <= merge_log.note().items()
    rank = struct(*UPDATE_ORDER, lit(table.note().get(BACKFILLS, 0)).alias(BACKFILLS))
    # The feed, merge log and table scans may each end in a shuffle that buffers the task's rows in memory.
    with default_settings(updates.sparkSession, IN_MEMORY_SCAN_SETTINGS):
        latest = checkpoint_df(
            get_latest_updates(updates).withColumns(
                {"offense_month": offense_month(), "rank": rank}
            )
        )
        if is_log_valid:
            applied = _filter_by_cases(merge_log.read(), latest)
            last_applied = applied.groupBy("crime_id").agg(
                F.max("rank").alias("standing")
            )
            is_newer = col("standing").isNull() | (col("rank") > col("standing"))
            latest = checkpoint_df(
                latest.join(last_applied, "crime_id", "left").filter(is_newer)
            )

        outdated = _filter_by_cases(
            existing.select("crime_id", "offense_month"), latest
        )
        affected_months = collect_distinct_months(
            outdated.unionByName(
                latest.filter(~is_withdrawal()).select(*outdated.columns)
            )
        )
    if "update_id" not in existing.columns:
        existing = existing.withColumn("update_id", lit(None).cast("long"))
    merged = apply_updates(
        existing.filter(is_in_months(affected_months)), latest.drop("rank", "standing")
    )
    table.replace_partitions(merged, "offense_month", affected_months, merge_metadata)
    log_entries = latest.select("crime_id", "rank")
    if is_log_valid:
        append_batch(merge_log, log_entries, next_batch_no(merge_log))
    else:
        merge_log.replace(
            log_entries.withColumn(BATCH_NO, lit(0)),
            Layout(partition_by=(BATCH_NO,)),
            {**merge_metadata, BATCH_NO: 0},
        )
    return affected_months


def publish_history(updates: DataFrame, history: Table) -> None:
    """Overwrite the history table with every published version in `updates`."""
    history.replace(build_version_history(updates))


def _append_run(df: DataFrame, table: Table, run_no: int) -> None:
    run_df = df.select(
        *INCIDENT.names, "update_id", offense_month(), lit(run_no).alias("run_no")
    )
    table.append(run_df, BY_MONTH_AND_RUN, {"last_run": run_no})


def _filter_by_cases(df: DataFrame, cases: DataFrame) -> DataFrame:
    return lookup_join(
        df, cases, ["crime_id"], "left_semi", sorted_rows=MERGED_ROWS_PER_TASK
    )


def _quarantine_updates(rejected: DataFrame, quarantine: Table) -> None:
    """Append the `rejected` updates that are not already in the quarantine table."""
    rejected = rejected.dropDuplicates(["update_id"])
    if quarantine.current():
        if rejected.isEmpty():
            return
        quarantined_ids = lookup_join(
            quarantine.read().select("update_id"), rejected, ["update_id"], "left_semi"
        )
        rejected = rejected.join(quarantined_ids, "update_id", "left_anti")
    append_batch(quarantine, rejected, next_batch_no(quarantine))
