"""Partitioned and clustered Parquet writes with balanced file sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from blotter.session import default_settings, get_shuffle_partitions

MB = 1024 * 1024

# Keep row groups much smaller than files so that scans can skip irrelevant clusters.
CLUSTERED_ROW_GROUP_BYTES = 16 * MB

# Bounds on the shuffle size at which a partition is split across write tasks.
# Each task sorts all of its rows, which takes about five times their shuffle size in memory.
MIN_SPLIT_BYTES = 4 * MB
MAX_SPLIT_BYTES = 64 * MB

# Parquet input size for a task that buffers rows to sort or shuffle; they are over ten times larger in memory.
IN_MEMORY_PARQUET_BYTES = 16 * MB

# Estimated cost of opening a file, so that many small files are also spread across tasks.
FILE_OPEN_COST_BYTES = IN_MEMORY_PARQUET_BYTES // 32

# Scan settings for tasks that buffer rows in memory. Spark's default split size suits pipelined tasks.
IN_MEMORY_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(IN_MEMORY_PARQUET_BYTES),
    "spark.sql.files.openCostInBytes": str(FILE_OPEN_COST_BYTES),
}

# Use enough shuffle partitions that splitting a skewed month rarely splits other months with it.
MIN_SHUFFLE_PARTITIONS = 1000


@dataclass(frozen=True)
class Layout:
    """Storage layout: one directory per `partition_by` value, with rows in each file sorted by `cluster_by`."""

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    compression: str = "snappy"


PLAIN = Layout()


def write_parquet(
    df: DataFrame,
    location: str,
    layout: Layout = PLAIN,
    append: bool = False,
    rebalance: bool = True,
) -> None:
    """Write `df` as Parquet with the given layout. `location` must not exist unless `append` is set.

    Rebalancing writes one file per small partition and splits large ones across tasks, so a skewed
    month or category does not cause stragglers. Without `rebalance`, each upstream task writes its
    own files. Tasks on both sides of the shuffle buffer their rows in memory, so larger inputs
    increase the task count rather than the task size.
    """
    spark = df.sparkSession
    settings = {}
    options = {"compression": layout.compression}
    shuffle_keys = layout.partition_by or layout.cluster_by
    if shuffle_keys and rebalance:
        settings = _rebalance_settings(df)
        df = df.hint(
            "rebalance",
            max(get_shuffle_partitions(spark), MIN_SHUFFLE_PARTITIONS),
            *shuffle_keys,
        )
    if shuffle_keys:
        settings |= IN_MEMORY_SCAN_SETTINGS
        # Sort by the partition columns first, or the writer re-sorts by them and loses the clustering.
        df = df.sortWithinPartitions(*layout.partition_by, *layout.cluster_by)
    if layout.cluster_by:
        options["parquet.block.size"] = str(CLUSTERED_ROW_GROUP_BYTES)
    with default_settings(spark, settings):
        writer = df.write.mode("append" if append else "error").options(**options)
        writer.partitionBy(*layout.partition_by).parquet(location)


def _rebalance_settings(df: DataFrame) -> dict[str, str]:
    """Return AQE settings that target one partition per core, capped at the size a task can sort in memory."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    bytes_per_core = estimated_bytes // df.sparkSession.sparkContext.defaultParallelism
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
        ),
        # Per-file overhead dominates for small partitions, so even a small write should use every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
    }
