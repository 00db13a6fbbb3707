"""Equi-joins that handle data skew, where one key holds a large share of the rows.

Spark's AQE skew join optimization is based on byte sizes and skips a join that follows an aggregation
on the same key, so it misses most joins here. These joins detect hot keys first, salt their rows across
several tasks, and replicate the other side's matching rows for every salt value. Which keys are
treated as hot affects only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from blotter.functions.numbers import total
from blotter.session import checkpoint_with_metric, get_shuffle_partitions

BROADCAST_THRESHOLD_BYTES = 64 * 1024 * 1024

# A key with more rows than this on one side is hot. The many-to-many threshold is lower because
# the cost of such a join is the product of both sides' row counts.
ROWS_PER_TASK = 50_000
PAIR_ROWS_PER_TASK = 2_000

# Key frequencies are estimated by sampling. This is the expected sample count for a key at the hot threshold.
PROBES_PER_HOT_KEY = 100

# Only the most frequent keys are salted, which bounds the size of the hot key broadcast. Any other key
# holds less than 1/MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    sorted_rows: int | None = None,
) -> DataFrame:
    """Join many left rows per key to a few right rows per key. `how` is inner, left, left_semi or left_anti.

    `right` is materialized and its size estimated first. If it fits in `broadcast_bytes` and the session
    allows broadcast joins, it is broadcast and `left` is not shuffled. Otherwise this uses `salted_join`.
    """
    right = right.select(*keys) if how in ("left_semi", "left_anti") else right
    right, right_bytes = checkpoint_with_metric(
        right, total(_estimate_row_bytes(right))
    )
    broadcast_enabled = not left.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and right_bytes <= broadcast_bytes:
        return left.join(broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how, sorted_rows=sorted_rows)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    sorted_rows: int | None = None,
) -> DataFrame:
    """Sort-merge join with salted hot keys. Use instead of `lookup_join` when `right` is known to be large.

    The keys of `left` are scanned twice, so checkpoint it first if it is expensive. If `sorted_rows` is set,
    both sides are also counted, and the join uses enough partitions that each sorts at most about that many rows.
    """
    num_partitions = (
        math.ceil((left.count() + right.count()) / sorted_rows) if sorted_rows else 0
    )
    hot_keys = _find_hot_keys({"_salt": left}, keys, rows_per_task)
    if hot_keys is not None:
        left = _add_salt_columns(left, keys, hot_keys, dealt="_salt")
        right = _add_salt_columns(right, keys, hot_keys, dealt=None)
        keys = [*keys, "_salt"]
    if num_partitions > 1:
        # The left side is shuffled to match this partition count. If it were repartitioned directly,
        # Spark would push a semi or anti join below the repartition.
        right = right.repartition(
            max(num_partitions, get_shuffle_partitions(left.sparkSession)), *keys
        )
    return left.join(right.hint("merge"), list(keys), how).drop("_salt")


def salted_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
    rows_per_task: int = PAIR_ROWS_PER_TASK,
) -> DataFrame:
    """Join on `keys` and `condition`, where both sides can have many rows per key.

    `how` is inner or left_semi, and the sides must share no column names other than the keys. An inner
    join salts both sides, splitting a hot key into a grid of tasks; a semi join splits only the left
    side, to avoid duplicate output rows. The keys of each side that is split are scanned twice.
    """
    sides = (
        {"_left_salt": left, "_right_salt": right}
        if how == "inner"
        else {"_left_salt": left}
    )
    hot_keys = _find_hot_keys(sides, keys, rows_per_task)
    if hot_keys is not None:
        left = _add_salt_columns(left, keys, hot_keys, dealt="_left_salt")
        right = _add_salt_columns(right, keys, hot_keys, dealt="_right_salt")
        keys = [*keys, *sides]
        # Set an explicit partition count, or AQE would coalesce these partitions for being small in bytes.
        left = left.repartition(get_shuffle_partitions(left.sparkSession), *keys)
    right_keys = {key: f"_other_{key}" for key in keys}
    key_conditions = [
        col(key) == col(right_key) for key, right_key in right_keys.items()
    ]
    # The inputs are usually exploded, which Spark's size estimates miss, so never broadcast them.
    right = right.withColumnsRenamed(right_keys).hint("merge")
    return left.join(right, [*key_conditions, condition], how).drop(
        *right_keys.values(), *sides
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two aggregates on `keys` using null-safe equality."""
    right_keys = {key: f"_other_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), key_conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a broadcast hash table, erring on the high side."""

    def estimate_bytes(value: Column, data_type: DataType) -> Column | int:
        if isinstance(data_type, StructType):
            return 16 + sum(
                estimate_bytes(value[field.name], field.dataType) for field in data_type
            )
        if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
            return 16 + coalesce(octet_length(value.cast("string")), lit(0))
        return 8

    return lit(
        48 + sum(estimate_bytes(col(field.name), field.dataType) for field in df.schema)
    )


def _find_hot_keys(
    sides: Mapping[str, DataFrame], keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return each hot key's hash (`_key`) and a salt bucket count column per side, or None if no key is hot."""
    key_hash = xxhash64(*keys).alias("_key")
    hashed_keys = reduce(
        DataFrame.union,
        (df.select(key_hash, lit(name).alias("side")) for name, df in sides.items()),
    )
    spark = hashed_keys.sparkSession
    sample_fraction = min(1.0, PROBES_PER_HOT_KEY / rows_per_task)

    def estimate_salt_buckets(name: str) -> Column:
        num_buckets = ceil(
            count_if(col("side") == name) / (sample_fraction * rows_per_task)
        )
        return least(
            greatest(num_buckets, lit(1)), lit(4 * get_shuffle_partitions(spark))
        ).alias(name)

    hot_keys = (
        hashed_keys.sample(sample_fraction, seed=0)
        .groupBy("_key")
        .agg(count("*").alias("probes"), *map(estimate_salt_buckets, sides))
        .filter(array_max(array(*sides)) > 1)
        .orderBy(desc("probes"))
        .drop("probes")
        .limit(MAX_HOT_KEYS)
    )
    hot_keys, hot_key_count = checkpoint_with_metric(hot_keys, count("*"))
    return broadcast(hot_keys) if hot_key_count else None


def _add_salt_columns(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, dealt: str | None
) -> DataFrame:
    """Add a salt column for each side in `hot_keys`.

    Each row is hashed to one bucket of the column named by `dealt`, and replicated to all buckets of the others.
    """
    # The partition ID spreads out exact duplicates. Unlike a random salt, it is stable across task retries.
    hashable_columns = [
        name for name, data_type in df.dtypes if "map<" not in data_type
    ]
    row_hash = xxhash64(spark_partition_id(), *hashable_columns)
    salted = df.join(hot_keys, xxhash64(*keys) == col("_key"), "left").drop("_key")
    for salt_column in hot_keys.columns[1:]:
        num_buckets = coalesce(salt_column, lit(1))
        all_salts = explode(sequence(lit(0), num_buckets - 1))
        salted = salted.withColumn(
            salt_column,
            pmod(row_hash, num_buckets) if salt_column == dealt else all_salts,
        )
    return salted
