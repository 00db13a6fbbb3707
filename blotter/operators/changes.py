"""Change data capture: deduplicate and merge updates, build version history, and diff snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, max_by, struct, when

from blotter.operators.joins import lookup_join
from blotter.operators.ordering import scan_in_order
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME

# Sort key for a case's updates. The update with the highest value takes precedence.
UPDATE_ORDER = ("published_at", "update_id")

# Business attributes of a case. The other columns are derived from these or hold record metadata.
CASE_ATTRIBUTE_COLUMNS = (CRIME_TYPE, "category", "masked_address", OFFENSE_TIME)

# Rows sorted per task when the updates are too large to broadcast; about 100 MB of incidents.
MERGED_ROWS_PER_TASK = 250_000


def is_addition() -> Column:
    """Return whether an update adds a new case."""
    return col("change_kind") == "add"


def is_withdrawal() -> Column:
    """Return whether an update withdraws its case."""
    return col("change_kind") == "withdraw"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each case, dropping updates with a null `crime_id`.

    Uses an aggregate instead of a window so that map-side aggregation reduces frequently updated
    cases to one row per task before the shuffle. This also deduplicates redelivered updates.
    """
    value_columns = [name for name in updates.columns if name != "crime_id"]
    return (
        updates.filter(col("crime_id").isNotNull())
        .groupBy("crime_id")
        .agg(max_by(struct(*value_columns), struct(*UPDATE_ORDER)).alias("latest"))
        .select("crime_id", "latest.*")
    )


def apply_updates(incidents: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the latest updates, replacing all rows of each updated case and deleting withdrawn cases.

    The result has the columns of `incidents`. Columns missing from the updates are null in upserted rows.
    """
    unchanged = lookup_join(
        incidents,
        latest_updates,
        ["crime_id"],
        "left_anti",
        sorted_rows=MERGED_ROWS_PER_TASK,
    )
    upserts = latest_updates.filter(~is_withdrawal())
    return unchanged.unionByName(upserts, allowMissingColumns=True).select(
        *incidents.columns
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with each published version of a case and its validity interval.

    A version is closed by the case's next update of any kind. Withdrawals do not create a version,
    so a withdrawn case has no current row.
    """
    deduplicated = (
        updates.filter(col("crime_id").isNotNull())
        .select("crime_id", *UPDATE_ORDER, "change_kind", *CASE_ATTRIBUTE_COLUMNS)
        .distinct()
    )
    sequenced = scan_in_order(
        deduplicated, ["crime_id"], UPDATE_ORDER, "published_at", ~is_withdrawal()
    )
    return sequenced.filter(~is_withdrawal()).select(
        "crime_id",
        col("running_count").cast("int").alias("version_no"),
        "update_id",
        col("published_at").alias("valid_from"),
        col("next_value").alias("valid_to"),
        col("next_value").isNull().alias("is_current"),
        *CASE_ATTRIBUTE_COLUMNS,
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the `build_version_history` rows valid at wall-clock time `as_of`, at most one per case."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    return history.filter(
        (col("valid_from") <= as_of_ts)
        & (col("is_current") | (col("valid_to") > as_of_ts))
    )


def diff_snapshots(
    old: DataFrame,
    new: DataFrame,
    compare_columns: Sequence[str] = CASE_ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Return the cases that were 'added', 'removed' or 'changed' between two snapshots.

    Cases are compared by their distinct `compare_columns` values, so duplicate rows do not count as a
    change. Two-stage aggregation avoids a join and never requires all of a case's rows in one task.
    """
    combined = old.select(
        "crime_id", *compare_columns, lit(True).alias("is_old")
    ).unionByName(new.select("crime_id", *compare_columns, lit(False).alias("is_old")))
    in_old = col("old_rows") > 0
    in_new = col("new_rows") > 0
    diff_kind = when(~in_old, "added").when(~in_new, "removed").otherwise("changed")
    return (
        combined.filter(col("crime_id").isNotNull())
        .groupBy("crime_id", *compare_columns)
        .agg(
            count_if("is_old").alias("old_rows"),
            count_if(~col("is_old")).alias("new_rows"),
        )
        .withColumn("one_sided", in_old != in_new)
        .groupBy("crime_id")
        .agg(
            bool_or("one_sided").alias("differs"),
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
        )
        .filter("differs")
        .select("crime_id", diff_kind.alias("diff_kind"), "old_rows", "new_rows")
    )
