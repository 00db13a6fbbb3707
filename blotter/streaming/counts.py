"""Streaming jobs that maintain count tables. Table size scales with the date range, not the input row count."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from blotter.functions.dates import offense_day, offense_month
from blotter.operators.changes import is_addition, is_withdrawal
from blotter.operators.counts import (
    count_dated_cases,
    filter_dated_cases,
    roll_up_categories,
    monthly_category_counts,
)
from blotter.operators.periods import filter_by_year
from blotter.schemas import REPORT_YEAR
from blotter.session import checkpoint_df
from blotter.sources.tables import Table
from blotter.streaming.cases import compute_state_changes
from blotter.streaming.runner import apply_count_deltas, deduplicate_stream, run_stream

# Alert when a day's count is at least ALERT_MIN_INCIDENTS and exceeds ALERT_RATIO times the baseline daily mean.
ALERT_MIN_INCIDENTS = 2
ALERT_RATIO = 1.5


def keep_monthly_report(
    incidents: DataFrame, report: Table, every: str | None = None
) -> None:
    """Maintain a monthly report that matches the batch report over all incidents received so far."""
    counts = monthly_category_counts(incidents)
    run_stream(
        counts,
        report,
        lambda batch, _: report.replace(roll_up_categories(batch)),
        "complete",
        every,
    )


def keep_sliding_counts(
    updates: DataFrame, table: Table, days: int = 7, every: str | None = None
) -> None:
    """Maintain new incident counts per category over sliding windows of `days` days, starting each midnight."""

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        daily_counts = _daily_counts(batch).withColumn(
            "age", explode(sequence(lit(0), lit(days - 1)))
        )
        start = date_sub("offense_day", "age")
        window_deltas = daily_counts.select(
            "category",
            start.alias("window_start"),
            date_add(start, days).alias("window_end"),
            "incident_count",
        )
        apply_count_deltas(table, window_deltas, "incident_count", batch_no)

    run_stream(_extract_new_incidents(updates), table, write_batch, every=every)


def keep_volume_alerts(
    updates: DataFrame,
    table: Table,
    history: DataFrame,
    baseline_year: int = REPORT_YEAR,
    every: str | None = None,
) -> None:
    """Maintain one alert for each category and day whose new incident count is well above the baseline.

    The baseline is the category's daily mean in `baseline_year` of `history`. Late records can still push
    a day over the alert threshold, so counts for all days are stored in `<table>_days`.
    """
    daily_table = table.companion("days")
    baseline = count_dated_cases(filter_by_year(history, baseline_year), "category")
    baseline = checkpoint_df(
        baseline.withColumnRenamed("incident_count", "baseline_count")
    )
    count = col("incident_count")
    days_in_year = 366 if calendar.isleap(baseline_year) else 365
    is_alert = (count >= ALERT_MIN_INCIDENTS) & (
        count * days_in_year > col("baseline_count") * ALERT_RATIO
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        apply_count_deltas(
            daily_table, _daily_counts(batch), "incident_count", batch_no
        )
        table.replace(
            daily_table.read()
            .join(baseline, "category", "left")
            .fillna(0, "baseline_count")
            .filter(is_alert)
        )

    run_stream(
        _extract_new_incidents(updates.filter(col("category").isNotNull())),
        table,
        write_batch,
        every=every,
    )


def keep_current_counts(
    updates: DataFrame, table: Table, every: str | None = None
) -> None:
    """Maintain active case counts per category and month as cases are corrected and withdrawn.

    A changed case applies a delta of -1 to its old group and +1 to its new group. This avoids
    recomputing the counts or reading cases that are not in the batch.
    """
    state = struct((~is_withdrawal()).alias("is_live"), "category", offense_month())
    signed_states = array(
        struct(col("before").alias("state"), lit(-1).alias("case_count")),
        struct(col("after").alias("state"), lit(1).alias("case_count")),
    )
    active_states = (
        compute_state_changes(updates, state)
        .select(inline(signed_states))
        .filter("state.is_live")
    )
    deltas = active_states.select("state.category", "state.offense_month", "case_count")
    run_stream(
        deltas,
        table,
        lambda batch, batch_no: apply_count_deltas(
            table, batch, "case_count", batch_no
        ),
        every=every,
    )


def _extract_new_incidents(updates: DataFrame) -> DataFrame:
    additions = filter_dated_cases(updates.filter(is_addition()))
    return deduplicate_stream(additions.select("update_id", "category", offense_day()))


def _daily_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("category", "offense_day").agg(
        F.count("*").alias("incident_count")
    )
