"""Entry points that run each streaming job once over a data directory.

Each query streams the available files into a scratch warehouse and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import flatten_location
from blotter.sources.batches import BATCH_NO
from blotter.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from blotter.sources.tables import Warehouse
from blotter.streaming import closed_days, counts, episodes, logs
from blotter.streaming.runner import FILES_PER_BATCH, read_parquet_stream


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON lines into a month-partitioned table and return the cleaned incidents."""
    table = Warehouse.scratch(spark).table("landed_incidents")
    logs.ingest_lines(_read_input_stream(spark, data_dir, "export_lines"), table)
    return flatten_location(table.read().drop("file_name", BATCH_NO))


def stream_monthly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report, built incrementally from the incident files."""
    table = Warehouse.scratch(spark).table("live_monthly_counts")
    counts.keep_monthly_report(_read_input_stream(spark, data_dir, "incidents"), table)
    return table.read()


def stream_dedupe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated update log, with late records flagged."""
    table = Warehouse.scratch(spark).table("update_log")
    logs.log_updates(_read_input_stream(spark, data_dir, "incident_updates"), table)
    return table.read().drop(BATCH_NO)


def stream_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active case counts per category and month, reflecting corrected, moved and withdrawn cases."""
    table = Warehouse.scratch(spark).table("current_counts")
    counts.keep_current_counts(
        _read_input_stream(spark, data_dir, "incident_updates"), table
    )
    return table.read()


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new incident counts per category over seven-day windows that slide by one day."""
    table = Warehouse.scratch(spark).table("sliding_counts")
    counts.keep_sliding_counts(
        _read_input_stream(spark, data_dir, "incident_updates"), table
    )
    return table.read()


def stream_address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of two or more new incidents at the same address."""
    table = Warehouse.scratch(spark).table("address_episodes")
    episodes.keep_address_episodes(
        _read_input_stream(spark, data_dir, "incident_updates"), table
    )
    return episodes.repeat_episodes(table)


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a category's new incident count was well above its baseline."""
    table = Warehouse.scratch(spark).table("volume_alerts")
    history = read_input(spark, data_dir, "incidents")
    counts.keep_volume_alerts(
        _read_input_stream(spark, data_dir, "incident_updates"), table, history
    )
    return table.read()


def stream_reclassifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new cases that were corrected to another crime type within 30 days."""
    table = Warehouse.scratch(spark).table("reclassifications")
    logs.log_reclassifications(
        _read_input_stream(spark, data_dir, "incident_updates"), table
    )
    return table.read().drop(BATCH_NO)


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final and late record counts for each day whose reporting deadline has passed."""
    table = Warehouse.scratch(spark).table("closed_days")
    # Input files are not ordered by publication time, so process them all in a single batch.
    closed_days.publish_closed_days(
        _read_input_stream(
            spark, data_dir, "incident_updates", files_per_batch=2**31 - 1
        ),
        table,
    )
    return closed_days.read_closed_days(table)


def _read_input_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    return read_parquet_stream(
        spark, input_path(data_dir, name), INPUT_SCHEMAS[name], files_per_batch
    )
