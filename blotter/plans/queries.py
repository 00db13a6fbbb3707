"""Entry points for one-off runs of the warehouse jobs over a data directory.

Each runs its job in a temporary warehouse and returns the result read back from it.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from blotter.functions.dates import date_literal, month_start
from blotter.operators.changes import is_addition, get_versions_as_of
from blotter.operators.cleaning import flatten_location
from blotter.operators.joins import null_safe_join
from blotter.operators.periods import filter_by_year, collect_distinct_months
from blotter.plans import incremental, ingest, load, maintenance, refresh, report
from blotter.plans.refresh import INCIDENTS, MONTHLY_REPORT, SNAPSHOT
from blotter.schemas import CRIME_TYPE, INCIDENT, OFFENSE_TIME, REPORT_YEAR
from blotter.session import checkpoint_df
from blotter.sources import catalog
from blotter.sources.inputs import input_path, read_input
from blotter.sources.layouts import Layout
from blotter.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

# Cutoff dates for the incremental append runs. A final run then processes the whole feed.
APPEND_RUN_DAYS = (date(2023, 6, 1), date(2023, 8, 1))


def ingest_pages_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a paginated download and return the cleaned, typed snapshot."""
    snapshot = Warehouse.scratch(spark).table(SNAPSHOT)
    ingest.ingest_pages(read_input(spark, data_dir, "api_pages"), snapshot)
    return flatten_location(snapshot.read())


def ingest_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation report for a fetched batch, and whether its snapshot was published."""
    snapshot = Warehouse.scratch(spark).table(SNAPSHOT)
    try:
        validation_report = ingest.publish_if_valid(
            read_input(spark, data_dir, "raw_incidents"), snapshot
        )
    except ingest.BatchValidationError as error:
        log.error("%s", error)
        return error.report.withColumn("published", lit(False))
    return validation_report.withColumn("published", lit(True))


def load_month_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot into a table partitioned by month and clustered by category, and return its rows."""
    return flatten_location(_load_incident_table(spark, data_dir).read())


def load_day_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table partitioned by day and clustered by category, and summarize it by day and category."""
    return (
        _load_incident_table(spark, data_dir, load.BY_DAY)
        .read()
        .groupBy("offense_day", "category")
        .agg(
            count("*").alias("row_count"),
            count("crime_id").alias("id_count"),
            F.min(OFFENSE_TIME).alias("first_offense"),
            F.max(OFFENSE_TIME).alias("last_offense"),
        )
    )


def filter_period_category(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    category: str = "Assault",
) -> DataFrame:
    """Return the incidents for one category and year, reading only that year's partitions."""
    incidents = filter_by_year(
        _load_incident_table(spark, data_dir).read(), year
    ).filter(col("category") == category)
    return incidents.select(
        "crime_id",
        CRIME_TYPE,
        "category",
        "masked_address",
        OFFENSE_TIME,
        "offense_month",
    )


def monthly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the report of incident counts per crime type and month."""
    warehouse = Warehouse.scratch(spark)
    source = warehouse.qualified(INCIDENTS)
    target = warehouse.table(MONTHLY_REPORT)
    catalog.create_external_table(
        spark, source, input_path(data_dir, "incidents"), INCIDENT
    )
    report.publish_monthly_report(source, target)
    return target.read()


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the report of incident counts per crime type and day."""
    target = Warehouse.scratch(spark).table("daily_type_counts")
    report.publish_daily_report(input_path(data_dir, "incidents"), target)
    return target.read()


def monthly_counts_four_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the monthly report on four table layouts and return the report from each."""
    return report.compare_layouts(
        read_input(spark, data_dir, "incidents"), Warehouse.scratch(spark)
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job (ingest, load and report) and return the monthly report."""
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(warehouse, lambda: read_input(spark, data_dir, "api_pages"))
    return warehouse.table(MONTHLY_REPORT).read()


def refresh_replaces_previous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's stored and reported row counts before and after a second full reload."""
    warehouse = Warehouse.scratch(spark)
    ingest.write_snapshot(
        read_input(spark, data_dir, "incidents"), warehouse.table(SNAPSHOT)
    )
    refresh.rebuild_from_snapshot(warehouse)
    before = _get_monthly_totals(warehouse, "before")
    ingest.ingest_records(
        read_input(spark, data_dir, "raw_incidents"), warehouse.table(SNAPSHOT)
    )
    refresh.rebuild_from_snapshot(warehouse)
    comparison = null_safe_join(
        before, _get_monthly_totals(warehouse, "after"), ["offense_month"], "full"
    )
    return comparison.select(
        "offense_month",
        "rows_before",
        "rows_after",
        "reported_before",
        "reported_after",
    )


def backfill_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Backfill one year from a fresh download, and summarize the table by month and category."""
    table = _load_incident_table(spark, data_dir)
    load.backfill_year(read_input(spark, data_dir, "raw_incidents"), table, year)
    return (
        table.read()
        .groupBy("offense_month", "category")
        .agg(count("*").alias("row_count"), F.min("crime_id").alias("first_crime_id"))
    )


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and three incremental appends, and return the row counts per run and month."""
    table = Warehouse.scratch(spark).table(INCIDENTS)
    updates = read_input(spark, data_dir, "incident_updates")
    incremental.run_initial_load(read_input(spark, data_dir, "incidents"), table)
    for cutoff_date in APPEND_RUN_DAYS:
        published_updates = updates.filter(
            col("published_at") < lit(cutoff_date).cast("timestamp_ntz")
        )
        incremental.append_additions(published_updates, table)
    incremental.append_additions(updates, table)
    return (
        table.read()
        .groupBy("run_no", "offense_month")
        .agg(count("*").alias("row_count"), count("crime_id").alias("id_count"))
    )


def compact_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table built by monthly appends, and return each month's row count and before/after file counts."""
    table = Warehouse.scratch(spark).table(INCIDENTS)
    additions = read_input(spark, data_dir, "incident_updates").filter(is_addition())
    published_month = month_start(col("published_at"))
    incremental.run_initial_load(read_input(spark, data_dir, "incidents"), table)
    for month in sorted(
        collect_distinct_months(
            additions.select(published_month.alias("month")), "month"
        )
    ):
        incremental.append_additions(
            additions.filter(published_month == date_literal(month)), table
        )

    before = checkpoint_df(
        maintenance.get_monthly_file_stats(table).toDF(
            "offense_month", "files_before", "bytes_before"
        )
    )
    maintenance.compact_months(table)
    table.expire()
    after = maintenance.get_monthly_file_stats(table).select(
        "offense_month", col("files").alias("files_after")
    )
    counts = count("*").alias("row_count"), count("crime_id").alias("id_count")
    summary = table.read().groupBy("offense_month").agg(*counts)
    for file_stats in (before, after):
        summary = null_safe_join(summary, file_stats, ["offense_month"])
    return summary.select(
        "offense_month",
        "row_count",
        "id_count",
        "files_before",
        "files_after",
        "bytes_before",
    )


def merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge additions, corrections and withdrawals, and return the resulting incidents."""
    table = _load_incident_table(spark, data_dir)
    incremental.merge_updates(read_input(spark, data_dir, "incident_updates"), table)
    return flatten_location(table.read().select(*INCIDENT.names, "update_id"))


def monthly_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly report after a merge, recomputing only the affected months."""
    table = _load_incident_table(spark, data_dir)
    target = table.companion(MONTHLY_REPORT)
    report.sync_monthly_report(table, target)
    incremental.merge_updates(read_input(spark, data_dir, "incident_updates"), table)
    report.sync_monthly_report(table, target)
    return target.read().select(
        "crime_type", "offense_month", "crime_type_category", "monthly_crime_type_count"
    )


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each case, with its validity interval."""
    history = Warehouse.scratch(spark).table("incident_history")
    incremental.publish_history(
        read_input(spark, data_dir, "incident_updates"), history
    )
    return history.read()


def cases_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Return the feed's cases as of `moment`, to reproduce what was published at that point in time."""
    return get_versions_as_of(incident_version_history(spark, data_dir), moment)


def _load_incident_table(
    spark: SparkSession, data_dir: str, layout: Layout = load.BY_MONTH
) -> Table:
    table = Warehouse.scratch(spark).table(INCIDENTS)
    load.load_snapshot(input_path(data_dir, "incidents"), table, layout)
    return table


def _get_monthly_totals(warehouse: Warehouse, moment: str) -> DataFrame:
    """Return the current row count and report total for each month, in columns suffixed with `moment`."""
    rows_column = f"rows_{moment}"
    reported_column = f"reported_{moment}"
    incidents = (
        warehouse.table(INCIDENTS)
        .read()
        .select("offense_month", lit(1).alias(rows_column))
    )
    report_counts = (
        warehouse.table(MONTHLY_REPORT)
        .read()
        .withColumnRenamed("monthly_crime_type_count", reported_column)
    )
    combined = incidents.unionByName(report_counts, allowMissingColumns=True)
    return checkpoint_df(
        combined.groupBy("offense_month").agg(
            F.sum(rows_column).alias(rows_column),
            F.sum(reported_column).alias(reported_column),
        )
    )
