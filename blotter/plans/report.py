"""Aggregate the warehouse table into the report tables that the dashboard reads."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from blotter.functions.dates import offense_day
from blotter.operators.counts import daily_counts, monthly_counts
from blotter.operators.periods import is_in_months
from blotter.plans.load import CANDIDATE_LAYOUTS, overwrite_incidents
from blotter.schemas import INCIDENT, drop_fields
from blotter.session import checkpoint_df, create_local_df
from blotter.sources import catalog
from blotter.sources.inputs import read_parquet
from blotter.sources.layouts import Layout
from blotter.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

INCIDENT_VIEW = "incidents_by_day"
REPORT_BY_MONTH = Layout(partition_by=("offense_month",))


def register_incident_view(
    incidents: DataFrame, view: str = INCIDENT_VIEW
) -> DataFrame:
    """Add `offense_day`, register the result as a temporary view, and return it."""
    df = incidents.withColumn("offense_day", offense_day())
    df.createOrReplaceTempView(view)
    return df


def publish_monthly_report(
    source_name: str, report: Table, view: str = INCIDENT_VIEW
) -> None:
    """Overwrite the report with the monthly counts of the catalog table `source_name`."""
    incidents = register_incident_view(
        catalog.read_table(report.spark, source_name, INCIDENT), view
    )
    report.replace(monthly_counts(incidents))


def publish_daily_report(
    snapshot_location: str, report: Table, view: str = INCIDENT_VIEW
) -> None:
    """Overwrite the report with the snapshot's daily counts, sorted descending within each file."""
    snapshot = read_parquet(
        report.spark, snapshot_location, drop_fields(INCIDENT, "location")
    )
    report.replace(
        daily_counts(register_incident_view(snapshot, view)).sortWithinPartitions(
            desc("daily_crimes")
        )
    )


def sync_monthly_report(table: Table, report: Table) -> set[date | None]:
    """Incrementally refresh a report from a month-partitioned table, and return the recomputed months.

    The report's commit metadata tracks which partition directories it has processed. Only months whose
    directories have since changed, through a merge, append or backfill, are read and overwritten; the first
    call computes all months. No state is passed from those jobs, so a failure in between loses no changes.
    """
    incidents = table.read()
    current_partitions = table.current().parts
    processed_partitions = report.note().get("counted_parts")
    changed_partitions = {
        partition
        for partition, _ in current_partitions.items()
        ^ (processed_partitions or {}).items()
    }
    month_values = {
        catalog.partition_values(partition)["offense_month"]
        for partition in changed_partitions
    }
    changed_months = {value and date.fromisoformat(value) for value in month_values}
    metadata = {"counted_parts": current_partitions}
    if processed_partitions is None:
        report.replace(monthly_counts(incidents), REPORT_BY_MONTH, metadata)
    elif changed_months:
        updated_counts = monthly_counts(incidents.filter(is_in_months(changed_months)))
        report.replace_partitions(
            updated_counts, "offense_month", changed_months, metadata
        )
    return changed_months


def compare_layouts(
    incidents: DataFrame,
    warehouse: Warehouse,
    layouts: Mapping[str, Layout] = CANDIDATE_LAYOUTS,
) -> DataFrame:
    """Write the incidents once per layout and return each monthly report, labeled by a `layout` column.

    The reports run sequentially, and their run times are written to the table `layout_timings`.
    """
    reports, timings = [], []
    for name, layout in layouts.items():
        table = warehouse.table(f"incidents_{name}")
        overwrite_incidents(incidents, table, layout)
        start_time = time.perf_counter()
        report = checkpoint_df(monthly_counts(table.read()))
        timings.append((name, time.perf_counter() - start_time))
        reports.append(report.select(lit(name).alias("layout"), "*"))
    log.info("Seconds for the monthly report, by layout: %s", dict(timings))
    warehouse.table("layout_timings").replace(
        create_local_df(
            warehouse.spark, timings, "layout string, report_seconds double"
        )
    )
    return reduce(DataFrame.unionByName, reports)
