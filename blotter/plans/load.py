"""Load the snapshot into the partitioned, clustered warehouse table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from blotter.functions.dates import offense_day, offense_month
from blotter.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from blotter.operators.periods import filter_by_year
from blotter.schemas import INCIDENT, OFFENSE_TIME
from blotter.sources import catalog
from blotter.sources.layouts import PLAIN, Layout
from blotter.sources.tables import Table

BY_MONTH = Layout(partition_by=("offense_month",), cluster_by=("category",))
BY_DAY = Layout(partition_by=("offense_day",), cluster_by=("category",))

# Every combination of partitioning by month and clustering by category.
CANDIDATE_LAYOUTS = {
    "plain": PLAIN,
    "partitioned": Layout(partition_by=BY_MONTH.partition_by),
    "clustered": Layout(cluster_by=BY_MONTH.cluster_by),
    "partitioned_clustered": BY_MONTH,
}

PERIOD_COLUMNS = {"offense_month": offense_month, "offense_day": offense_day}

# Commit metadata key that stores a table's backfill count.
BACKFILLS = "backfills"


class SnapshotSchemaError(ValueError):
    """Raised when `column` prevents partitioning or clustering the snapshot. The table is left unchanged."""

    def __init__(self, column: str, reason: str):
        super().__init__(f"The snapshot was not loaded: its column {column} {reason}")
        self.column = column


def validate_snapshot_schema(schema: StructType) -> None:
    """Raise `SnapshotSchemaError` unless the schema has a category and an offense time of timestamp type."""
    for column in (OFFENSE_TIME, "category"):
        if column not in schema.names:
            raise SnapshotSchemaError(column, "is missing")
    time_type = schema[OFFENSE_TIME].dataType
    if not isinstance(time_type, (TimestampNTZType, TimestampType)):
        raise SnapshotSchemaError(
            OFFENSE_TIME, f"is {time_type.simpleString()} and not a timestamp"
        )


def overwrite_incidents(
    incidents: DataFrame, table: Table, layout: Layout = BY_MONTH
) -> None:
    """Overwrite the table's data and schema with `incidents`. Rows with a null timestamp go to the null partition."""
    table.replace(
        incidents.withColumns(
            {column: PERIOD_COLUMNS[column]() for column in layout.partition_by}
        ),
        layout,
    )


def load_snapshot(
    snapshot_location: str, table: Table, layout: Layout = BY_MONTH
) -> None:
    """Register the snapshot's files as the external table `<table>_source`, and load `table` from it.

    Both tables take their schema from the files, so added and dropped columns are propagated.
    The schema is validated before anything is overwritten.
    """
    schema = table.spark.read.parquet(snapshot_location, mergeSchema=True).schema
    validate_snapshot_schema(schema)
    source_name = f"{table.name}_source"
    catalog.create_external_table(table.spark, source_name, snapshot_location, schema)
    overwrite_incidents(catalog.read_table(table.spark, source_name), table, layout)


def profile_columns(table: Table) -> DataFrame:
    """Return the name, type, row count and non-null count of each non-partition column."""
    df = table.read().drop(*table.current().layout.partition_by)
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(column_type).alias("column_type"),
            count("*").alias("row_count"),
            count(f"column_{index}").alias("non_null_count"),
        )
        for index, (name, column_type) in enumerate(df.dtypes)
    )
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    return renamed.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def backfill_year(
    raw: DataFrame, table: Table, year: int, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Overwrite one year of a month-partitioned table with that year's rows from a fresh download.

    Months missing from the download end up empty. Files for other years are not touched.
    """
    incidents = filter_by_year(clean(raw, rules), year).select(
        *INCIDENT.names, offense_month()
    )
    months = [date(year, month, 1) for month in range(1, 13)]
    table.replace_partitions(
        incidents,
        "offense_month",
        months,
        {BACKFILLS: table.note().get(BACKFILLS, 0) + 1},
    )
