"""Incremental sessionization of new incidents into episodes per address."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    explode,
    lit,
    make_ym_interval,
    sequence,
)

from blotter.functions.dates import date_literal, month_start, time_bucket
from blotter.functions.text import is_known_address, normalize_address
from blotter.operators.changes import is_addition
from blotter.operators.counts import filter_dated_cases
from blotter.operators.periods import is_in_months, collect_distinct_months
from blotter.schemas import OFFENSE_TIME
from blotter.session import checkpoint_df
from blotter.sources.batches import BATCH_NO, is_batch_committed
from blotter.sources.layouts import Layout
from blotter.sources.tables import Table
from blotter.streaming.runner import deduplicate_stream, run_stream

EPISODE_GAP = timedelta(hours=72)
EPISODE_COLUMNS = ["address", "first_offense", "last_offense", "incident_count"]
BY_MONTHS_SPANNED = Layout(partition_by=("last_month", "first_month"))


def keep_address_episodes(
    updates: DataFrame,
    table: Table,
    gap: timedelta = EPISODE_GAP,
    every: str | None = None,
) -> None:
    """Maintain episodes per address: sessions in which consecutive new incidents are at most `gap` apart.

    Single-incident episodes are also stored, since a late record can extend one or merge two. Each batch
    reads only episodes that overlap a month within `gap` of its incidents, and rewrites only the old and
    new `last_month` partitions of the episodes that changed.
    """
    additions = filter_dated_cases(updates.filter(is_addition()))
    incidents = additions.select(
        "update_id",
        normalize_address(col("masked_address")).alias("address"),
        OFFENSE_TIME,
    )
    one_month = make_ym_interval(months=lit(1))

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        if is_batch_committed(table, batch_no):
            return
        spans = checkpoint_df(_aggregate_spans(batch, gap))
        if table.current() is None:
            table.replace(
                _merge_spans(spans, gap), BY_MONTHS_SPANNED, {BATCH_NO: batch_no}
            )
            return
        existing = table.read()
        month_range = sequence(
            month_start(col("first_offense") - gap),
            month_start(col("last_offense") + gap),
            one_month,
        )
        scan_months = collect_distinct_months(
            spans.select(explode(month_range).alias("offense_month"))
        )
        scan_months = array(*map(date_literal, scan_months)).cast("array<date>")
        overlapping = existing.filter(
            exists(
                scan_months,
                lambda month: month.between(col("first_month"), col("last_month")),
            )
        )
        candidates = checkpoint_df(overlapping.join(spans, "address", "left_semi"))
        merged = checkpoint_df(
            _merge_spans(candidates.select(*EPISODE_COLUMNS).unionByName(spans), gap)
        )
        added = checkpoint_df(merged.subtract(candidates))
        superseded = checkpoint_df(candidates.subtract(merged))
        changed_months = collect_distinct_months(
            added.unionByName(superseded), "last_month"
        )
        unchanged = existing.filter(is_in_months(changed_months, "last_month")).join(
            superseded, EPISODE_COLUMNS, "left_anti"
        )
        table.replace_partitions(
            unchanged.unionByName(added),
            "last_month",
            changed_months,
            {BATCH_NO: batch_no},
        )

    run_stream(
        deduplicate_stream(incidents.filter(is_known_address(col("address")))),
        table,
        write_batch,
        every=every,
    )


def repeat_episodes(table: Table) -> DataFrame:
    """Return the stored episodes that have more than one incident."""
    return table.read().filter(col("incident_count") > 1).select(*EPISODE_COLUMNS)


def _aggregate_spans(incidents: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate incidents by address and `gap`-sized time bucket, as each group falls within one episode.

    This bounds the number of rows per address by the time range, even for heavily skewed addresses.
    """
    return (
        incidents.groupBy(
            "address", time_bucket(col(OFFENSE_TIME), gap).alias("interval")
        )
        .agg(F.min(OFFENSE_TIME), F.max(OFFENSE_TIME), count("*"))
        .drop("interval")
        .toDF(*EPISODE_COLUMNS)
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge spans at the same address that overlap or are at most `gap` apart."""
    address_window = Window.partitionBy("address").orderBy("first_offense")
    prev_max_end = F.max("last_offense").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_pause", col("first_offense") > prev_max_end + gap)
        .withColumn("episode", count_if("after_pause").over(address_window))
        .groupBy("address", "episode")
        .agg(F.min("first_offense"), F.max("last_offense"), F.sum("incident_count"))
        .drop("episode")
        .toDF(*EPISODE_COLUMNS)
        .withColumn("last_month", month_start(col("last_offense")))
        .withColumn("first_month", month_start(col("first_offense")))
    )
