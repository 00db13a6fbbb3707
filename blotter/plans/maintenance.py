"""Small-file compaction for a month-partitioned table that many runs have appended to."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod, xxhash64

from blotter.operators.joins import null_safe_join
from blotter.operators.periods import is_in_months
from blotter.session import create_local_df
from blotter.sources.layouts import FILE_OPEN_COST_BYTES, IN_MEMORY_PARQUET_BYTES, MB
from blotter.sources.tables import Table

TARGET_FILE_BYTES = 128 * MB


def get_monthly_file_stats(table: Table) -> DataFrame:
    """Return the file count (`files`) and total size (`bytes`) for each `offense_month`."""
    df = table.read()
    file_metadata = df.metadataColumn("_metadata")
    files = df.select(
        "offense_month",
        file_metadata["file_path"],
        file_metadata["file_size"].alias("bytes"),
    ).distinct()
    return files.groupBy("offense_month").agg(
        count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


def compact_months(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> set[date | None]:
    """Compact and recluster the months that have more files than their size requires, and return them.

    Other months keep their files. All months are committed atomically, so a failed compaction leaves the
    table unchanged. If the table is also partitioned by run, compacted months are written under the latest run.
    """
    df, version = table.read(), table.current()
    compacted_folders = version.note.get("compacted", ())
    month_by_partition = version.partition_values("offense_month")
    changed_months = {
        month_by_partition[partition]
        for partition, folder in version.parts.items()
        if folder not in compacted_folders
    }
    month_stats = (
        get_monthly_file_stats(table)
        .filter(
            is_in_months(
                {month and date.fromisoformat(month) for month in changed_months}
            )
        )
        .withColumn("needed", ceil(col("bytes") / target_bytes))
        .filter(col("files") > col("needed"))
        .collect()
    )
    file_count_by_month = {stats.offense_month: stats.needed for stats in month_stats}
    if not file_count_by_month:
        return set()

    num_tasks, assignments = _assign_write_tasks(
        month_stats, table.spark.sparkContext.defaultParallelism
    )
    assignments = broadcast(
        create_local_df(
            table.spark,
            assignments,
            "offense_month date, _files long, _first_task long",
        )
    )
    file_metadata = df.metadataColumn("_metadata")
    hashed = df.filter(is_in_months(file_count_by_month)).withColumn(
        "_scatter", xxhash64(file_metadata["file_path"], file_metadata["row_index"])
    )
    assigned = null_safe_join(hashed, assignments, ["offense_month"])
    for column in version.layout.partition_by[1:]:
        assigned = assigned.withColumn(
            column, lit(max(map(int, version.partition_values(column).values())))
        )
    task_id = (col("_first_task") + pmod("_scatter", "_files")).cast("int")
    table.rewrite_partitions(
        assigned.repartitionById(num_tasks, task_id).select(*df.columns),
        "offense_month",
        file_count_by_month,
    )
    return set(file_count_by_month)


def _assign_write_tasks(
    month_stats: Sequence[Row], num_cores: int
) -> tuple[int, list[tuple[date | None, int, int]]]:
    """Return the number of write tasks and a (month, file count, first task ID) tuple for each month.

    A task sorts everything it writes, so each file of a large month gets its own task. Small months
    are bin-packed up to `IN_MEMORY_PARQUET_BYTES` per task, or less if that keeps more cores busy.
    """
    bytes_per_task = min(
        sum(stats.bytes + FILE_OPEN_COST_BYTES for stats in month_stats) // num_cores,
        IN_MEMORY_PARQUET_BYTES,
    )
    num_tasks, remaining_bytes, assignments = 0, 0, []
    for stats in sorted(month_stats, key=lambda stats: -stats.bytes):
        cost_bytes = stats.bytes + FILE_OPEN_COST_BYTES
        if stats.needed > 1 or cost_bytes > remaining_bytes:
            num_tasks = num_tasks + stats.needed
            remaining_bytes = bytes_per_task
        remaining_bytes -= cost_bytes
        assignments.append(
            (stats.offense_month, stats.needed, num_tasks - stats.needed)
        )
    return num_tasks, assignments
