"""Streaming jobs that write append-only tables: cleaned incidents, the update log and reclassifications."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit, struct

from blotter.functions.dates import (
    month_start,
    offense_month,
    seconds_between,
    time_bucket,
)
from blotter.operators.changes import is_addition
from blotter.operators.cleaning import (
    DEFAULT_RULES,
    MALFORMED_FLAGS,
    CleaningRules,
    clean,
)
from blotter.operators.joins import lookup_join, salted_many_to_many_join
from blotter.plans.load import BY_MONTH
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME
from blotter.session import checkpoint_df
from blotter.sources.batches import BATCH_NO, append_batch
from blotter.sources.layouts import Layout
from blotter.sources.lines import parse_lines
from blotter.sources.tables import Table
from blotter.streaming.runner import deduplicate_stream, run_stream

LATE_AFTER = timedelta(days=30)
RECLASSIFIED_WITHIN = timedelta(days=30)
BY_PUBLISHED_MONTH = Layout(partition_by=("published_month",))


def ingest_lines(
    lines: DataFrame,
    table: Table,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> None:
    """Clean incoming JSON lines, append them to a month-partitioned table, and quarantine corrupt lines."""
    quarantine = table.companion("quarantine")

    def write_batch(parsed: DataFrame, batch_no: int) -> None:
        corrupt_lines = parsed.filter("is_corrupt").select(*lines.columns)
        append_batch(quarantine, corrupt_lines, batch_no)
        records = parsed.filter("NOT is_corrupt").drop("payload", "is_corrupt")
        incidents = clean(records, rules).drop(*MALFORMED_FLAGS)
        append_batch(
            table,
            incidents.withColumn("offense_month", offense_month()),
            batch_no,
            BY_MONTH,
        )

    run_stream(parse_lines(lines), table, write_batch, every=every)


def log_updates(
    updates: DataFrame,
    table: Table,
    late_after: timedelta = LATE_AFTER,
    every: str | None = None,
) -> None:
    """Append deduplicated updates to a log, flagging those published more than `late_after` after the offense."""
    entries = updates.select(
        "update_id", "published_at", "change_kind", "crime_id", CRIME_TYPE, OFFENSE_TIME
    )
    is_late = coalesce(col("published_at") > col(OFFENSE_TIME) + late_after, lit(False))
    deduplicated = deduplicate_stream(entries).withColumn("is_late", is_late)
    run_stream(
        deduplicated,
        table,
        lambda batch, batch_no: append_batch(table, batch, batch_no),
        every=every,
    )


def log_reclassifications(
    updates: DataFrame,
    table: Table,
    within: timedelta = RECLASSIFIED_WITHIN,
    every: str | None = None,
) -> None:
    """Append each addition paired with each correction to another crime type published at most `within` later.

    Either side may arrive first, and arbitrarily late. A stream-stream join would keep every update in
    state and send all updates for a hot key to one task. Instead, both sides are stored in `<table>_seen`,
    and a pair is logged by the batch that completes it. Each batch reads back only its own cases, and
    only from the month partitions that could contain a match.
    """
    seen_table = table.companion("seen")
    events = updates.filter(
        col("crime_id").isNotNull() & col("change_kind").isin("add", "correct")
    ).select(
        "crime_id",
        "update_id",
        "published_at",
        is_addition().alias("is_add"),
        col(CRIME_TYPE).alias("type"),
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        published_at = col("published_at")
        candidates = batch.withColumn("is_new", lit(True))
        if seen_table.current():
            month_bounds = batch.agg(
                month_start(F.min(published_at) - within),
                month_start(F.max(published_at) + within),
            ).first()
            history = seen_table.read().filter(
                col("published_month").between(*month_bounds)
                & (col(BATCH_NO) != batch_no)
            )
            history = lookup_join(
                history, batch.select("crime_id").distinct(), ["crime_id"], "left_semi"
            )
            candidates = candidates.unionByName(
                checkpoint_df(
                    history.select(*batch.columns, lit(False).alias("is_new"))
                )
            )
        append_batch(
            seen_table,
            batch.withColumn("published_month", month_start(published_at)),
            batch_no,
            BY_PUBLISHED_MONTH,
        )
        append_batch(table, _find_new_reclassifications(candidates, within), batch_no)

    run_stream(deduplicate_stream(events), table, write_batch, every=every)


def _find_new_reclassifications(events: DataFrame, within: timedelta) -> DataFrame:
    """Return the reclassification pairs in `events` where at least one side has `is_new` set.

    Additions are first joined to the distinct corrected types for the same case and time bucket, then to
    the individual corrections whose type differs. This avoids join fan-out on corrections that keep the type.
    """
    period = time_bucket(col("published_at"), within)
    additions = events.filter("is_add").select(
        "crime_id",
        explode(array(period, period + 1)).alias("period"),
        struct("update_id", "published_at", "type", "is_new").alias("added"),
    )
    corrections = events.filter("NOT is_add").select(
        "crime_id",
        period.alias("period"),
        struct("type", "is_new").alias("kind"),
        struct("update_id", "published_at").alias("corrected"),
    )
    added = col("added")
    kind = col("kind")
    corrected = col("corrected")
    join_keys = ["crime_id", "period", "kind"]

    def overlaps_window(start: Column, end: Column) -> Column:
        return (end >= added["published_at"]) & (
            start <= added["published_at"] + within
        )

    corrected_types = corrections.groupBy(*join_keys).agg(
        F.min(corrected["published_at"]).alias("first"),
        F.max(corrected["published_at"]).alias("last"),
    )
    is_new_type_change = ~added["type"].eqNullSafe(kind["type"]) & (
        added["is_new"] | kind["is_new"]
    )
    candidates = salted_many_to_many_join(
        additions,
        corrected_types,
        join_keys[:2],
        is_new_type_change & overlaps_window(col("first"), col("last")),
    )
    corrected_at = corrected["published_at"]
    return salted_many_to_many_join(
        checkpoint_df(candidates),
        corrections,
        join_keys,
        overlaps_window(corrected_at, corrected_at),
    ).select(
        added["update_id"].alias("add_id"),
        corrected["update_id"].alias("correction_id"),
        "crime_id",
        added["type"].alias("old_type"),
        kind["type"].alias("new_type"),
        floor(seconds_between(added["published_at"], corrected_at) / 60).alias(
            "delay_minutes"
        ),
    )
