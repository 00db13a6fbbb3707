"""Rankings and running aggregates that avoid sorting an unbounded group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from blotter.session import checkpoint_df


def top_rows(
    df: DataFrame, limit: int, order: Sequence[Column], rank: str = "rank_no"
) -> DataFrame:
    """Return the top `limit` rows by `order`, numbered from 1 in a leading column `rank`.

    Each task applies the limit locally first, and the ranking window sees at most `limit` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias(rank), "*")


def top_rows_per_group(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    order: Sequence[Column],
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top `limit` rows of each group by `order`, numbered from 1 in the column `rank`.

    Spark applies a window group limit (up to 1,000 by default) both before and after the shuffle, so
    a skewed group shuffles only `limit` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= limit)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    peek: str,
    count_condition: Column | None = None,
) -> DataFrame:
    """Add the next row's `peek` value and a running count of the rows matching `count_condition`.

    The new columns, `next_value` and `running_count`, equal `lead` and a running sum over a window
    partitioned by `keys` and sorted by `order`. Unlike that window, this scales to any group size: rows
    are range-partitioned by (keys, order), each partition is processed independently, and groups that
    span partitions are corrected using two boundary rows per partition. Keys and `peek` must not be
    null, and `order` must have no ties.
    """
    local_window = Window.partitionBy("_range", *keys).orderBy(*order)
    local_results = checkpoint_df(
        df.repartitionByRange(*keys, *order)
        .withColumn("_range", spark_partition_id())
        .withColumns(
            {
                "next_value": lead(peek).over(local_window),
                "running_count": count_if(
                    lit(True) if count_condition is None else count_condition
                ).over(local_window),
            }
        )
    )

    def build_boundary(value: Column, count: Column) -> Column:
        return struct(*keys, *order, value.alias("_value"), count.alias("_count"))

    first_row = F.min(build_boundary(col(peek), lit(0)))
    last_row = F.max(build_boundary(lit(None), col("running_count")))
    cross_partition_window = Window.partitionBy(*keys).orderBy("_range")
    corrections = (
        local_results.groupBy("_range")
        .agg(array(first_row, last_row).alias("ends"))
        .select("_range", inline("ends"))
        .groupBy("_range", *keys)
        .agg(F.max("_value").alias("_value"), F.sum("_count").alias("_count"))
        .select(
            "_range",
            *keys,
            lead("_value").over(cross_partition_window).alias("_next_value"),
            (F.sum("_count").over(cross_partition_window) - col("_count")).alias(
                "_count_before"
            ),
        )
    )
    return local_results.join(broadcast(corrections), ["_range", *keys], "left").select(
        *df.columns,
        coalesce("next_value", "_next_value").alias("next_value"),
        (col("running_count") + coalesce("_count_before", lit(0))).alias(
            "running_count"
        ),
    )
