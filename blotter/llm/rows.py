"""DataFrame helpers that let operators handle documents with extra columns, nulls and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4MB"


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Set a small session-wide Arrow batch size, unless one is already configured, and return `rows` unchanged.

    At Spark's default of 64 MB, copies of a text batch use several hundred MB of off-heap memory per task.
    """
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return rows


def sanitized_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 to the replacement character."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Cast `doc_id` from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a join key that distinguishes documents even with a null or duplicate `doc_id`. Identical rows share a key."""
    return struct(document_id(), xxhash64("text").alias("text_hash")).alias("key")


def pack_rows(rows: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` and nest the input columns in a `row` struct to avoid collisions with intermediate columns."""
    return rows.select(struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct. Each of `columns` replaces the field of the same name, or is appended if new."""
    extra_cols = dict(columns)
    row_cols = [
        extra_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *row_cols, *(column.alias(name) for name, column in extra_cols.items())
    )
