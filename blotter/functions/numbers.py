"""Numeric predicates and aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when


def is_finite(value: Column) -> Column:
    """Return whether `value` is finite. Null, NaN and infinite values return false."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def total(counts: Column | str, where: Column | None = None) -> Column:
    """Sum `counts`, optionally filtered by `where`. Return 0 if there are no values to sum."""
    counts = col(counts) if isinstance(counts, str) else counts
    return coalesce(F.sum(counts if where is None else when(where, counts)), lit(0))


def weighted_mode(value: Column, row_count: Column) -> Column:
    """Return the non-null value with the highest `row_count`, breaking ties by the smallest value."""
    return F.min(when(value.isNotNull(), struct(-row_count, value.alias("value"))))[
        "value"
    ]
