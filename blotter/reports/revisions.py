"""Revisions to published counts caused by late-arriving records and corrections."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    greatest,
    lit,
    struct,
    trunc,
    when,
)

from blotter.functions.dates import month_index, offense_day, offense_month
from blotter.functions.numbers import total
from blotter.operators.changes import UPDATE_ORDER, is_addition, is_withdrawal
from blotter.operators.counts import filter_dated_cases
from blotter.schemas import OFFENSE_TIME
from blotter.session import checkpoint_df, create_local_df


def build_lag_triangle(updates: DataFrame) -> DataFrame:
    """Return incremental and cumulative addition counts by offense month and reporting lag in months."""
    months_late = month_index(col("published_at")) - month_index(col(OFFENSE_TIME))
    month_window = Window.partitionBy("offense_month")
    return (
        _get_distinct_additions(updates)
        .groupBy(offense_month(), months_late.alias("months_late"))
        .agg(count("*").alias("added_count"))
        .withColumn(
            "known_count",
            F.sum("added_count").over(month_window.orderBy("months_late")),
        )
        .withColumn(
            "known_share", col("known_count") / F.sum("added_count").over(month_window)
        )
    )


def nowcast_months(updates: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each recent month's observed additions (`known_count`) and estimated final total (`expected_count`).

    Each observed offense is weighted by the inverse probability that an offense of its age has been published.
    Covers offenses from the feed's first day through `as_of`, which defaults to its last complete day.
    Lags longer than the feed's history cannot be accounted for, so the estimate is biased low.
    """
    offense_date = col("offense_day")
    published_on = col("published_on")
    counts = _get_distinct_additions(updates).groupBy(
        offense_day(), col("published_at").cast("date").alias("published_on")
    )
    counts = checkpoint_df(counts.count())
    first_day, last_complete_day = counts.agg(
        F.min(published_on), date_sub(F.max(published_on), 1)
    ).first()
    start = lit(first_day)
    end = lit(as_of or last_complete_day)
    observed = counts.filter(
        offense_date.between(start, end) & (published_on <= end)
    ).withColumns(
        {
            "age": datediff(end, offense_date),
            "delay": greatest(datediff(published_on, offense_date), lit(0)),
        }
    )
    return (
        observed.join(_estimate_lag_cdf(observed), "age")
        .groupBy(trunc(offense_date, "month").alias("offense_month"))
        .agg(
            total("count").alias("known_count"),
            F.sum(col("count") / col("share")).alias("expected_count"),
        )
        .withColumn("completeness", col("known_count") / col("expected_count"))
    )


def count_category_transitions(updates: DataFrame) -> DataFrame:
    """Count cases by initial category, latest category and outcome: 'kept', 'moved' or 'withdrawn'.

    Steady reclassification out of a serious category can look like a drop in crime when only the recording changed.
    """
    version = struct(*UPDATE_ORDER, "category", is_withdrawal().alias("is_withdrawn"))
    first = col("first.category")
    last = col("last.category")
    outcome = (
        when(col("last.is_withdrawn"), "withdrawn")
        .when(first.eqNullSafe(last), "kept")
        .otherwise("moved")
    )
    return (
        updates.filter(col("crime_id").isNotNull())
        .groupBy("crime_id")
        .agg(
            F.min(when(is_addition(), version)).alias("first"),
            F.max(version).alias("last"),
        )
        .filter(col("first").isNotNull())
        .groupBy(
            first.alias("first_category"),
            outcome.alias("outcome"),
            when(~col("last.is_withdrawn"), last).alias("last_category"),
        )
        .agg(count("*").alias("case_count"))
        .withColumn(
            "share",
            col("case_count")
            / F.sum("case_count").over(Window.partitionBy("first_category")),
        )
    )


def _get_distinct_additions(updates: DataFrame) -> DataFrame:
    return (
        filter_dated_cases(updates.filter(is_addition()))
        .select("update_id", "published_at", OFFENSE_TIME)
        .distinct()
    )


def _estimate_lag_cdf(observed: DataFrame) -> DataFrame:
    """Estimate the `share` of offenses published within `age` days using reverse-time hazards (Lawless, 1994).

    The data is right-truncated: recent offenses can only show short lags, so the empirical distribution
    would understate the lag. Each lag is instead estimated from the offenses old enough to observe it.
    The recurrence only needs two totals per day of the feed to be collected to the driver.
    """
    counts_by_lag, counts_by_age = (
        dict(observed.groupBy(key).agg(total("count")).collect())
        for key in ("delay", "age")
    )
    cdf_rows, cumulative_share, at_risk = [], 1.0, 0
    for days in sorted(counts_by_lag.keys() | counts_by_age.keys(), reverse=True):
        cdf_rows.append((days, cumulative_share))
        at_risk += counts_by_age.get(days, 0)
        shorter_lag_count = at_risk - counts_by_lag.get(days, 0)
        if shorter_lag_count:
            cumulative_share *= shorter_lag_count / at_risk
        at_risk = shorter_lag_count
    return create_local_df(observed.sparkSession, cdf_rows, "age int, share double")
