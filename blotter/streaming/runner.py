"""Helpers for writing streams to tables with exactly-once semantics.

On restart, Spark replays the batch that was in progress. To make writes idempotent, each table commits
its latest batch number along with the rows and skips batches that are already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from blotter.session import checkpoint_df, default_settings, is_local
from blotter.sources.batches import BATCH_NO, is_batch_committed
from blotter.sources.files import Folder, escape_glob
from blotter.sources.lines import read_line_files
from blotter.sources.tables import Table

FILES_PER_BATCH = 10_000

# State is unbounded without a watermark, so store it on disk in RocksDB instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at `location` as a stream."""
    source = Folder(spark, location)
    if source.is_file():
        # Spark can stream a single file, rather than a directory, only if its path is a glob pattern.
        parent, name = map(escape_glob, source.uri.rsplit("/", 1))
        location = f"{parent}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(location)
    )


def read_line_stream(
    spark: SparkSession, location: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read JSON Lines files arriving in the `location` directory as a stream of raw lines."""
    return read_line_files(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), location
    )


def run_stream(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    every: str | None = None,
) -> None:
    """Pass each micro-batch of `stream` to `write_batch`, resuming from the checkpoint in the table directory.

    Returns once all available data is written. If `every` is set (e.g. '1 minute'), keeps polling at that interval.
    Each batch is fully materialized first, because writers may read it several times or skip it,
    and Spark's state must be updated exactly once either way.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    spark = stream.sparkSession
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition opens its own state store, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{table.location}/_progress")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch, batch_no: write_batch(checkpoint_df(batch), batch_no)
            )
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(updates: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    `dropDuplicates` would shuffle every copy of a heavily duplicated row to one task. An aggregation keeps
    the same state but combines duplicates before the shuffle. A row is new if all its occurrences have
    the same batch timestamp.
    """
    return (
        updates.withColumn("batch_time", current_timestamp())
        .groupBy(*updates.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
        .filter("is_first")
        .drop("is_first")
    )


def apply_count_deltas(
    table: Table, deltas: DataFrame, count_col: str, batch_no: int
) -> None:
    """Add a batch's `deltas` to `count_col` in a small table keyed by its remaining columns.

    Keys whose count reaches 0 are removed.
    """
    if is_batch_committed(table, batch_no):
        return
    if table.current():
        deltas = table.read().unionByName(deltas)
    totals = deltas.groupBy(*deltas.drop(count_col).columns).agg(
        F.sum(count_col).alias(count_col)
    )
    table.replace(totals.filter(col(count_col) != 0), note={BATCH_NO: batch_no})
