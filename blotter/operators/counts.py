"""Aggregate incident counts by crime type and period."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from blotter.functions.dates import offense_day, offense_month
from blotter.operators.ordering import top_rows
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME

Aggregate = Callable[[str], Column]


def monthly_counts(incidents: DataFrame, pick: Aggregate = F.min) -> DataFrame:
    """Build the monthly report: one category and the non-null `crime_id` count per crime type and month.

    Null types and months form their own groups. `pick` selects the category; unlike `F.first`, the
    default does not depend on row order. Aggregating strings would make Spark sort every input row,
    so rows are first counted per category with a hash aggregate, and `pick` runs on that small result.
    """
    return roll_up_categories(monthly_category_counts(incidents), pick)


def monthly_category_counts(incidents: DataFrame) -> DataFrame:
    """Count rows with a non-null `crime_id` per crime type, month and category. Supports streaming input."""
    keys = [col(CRIME_TYPE).alias("crime_type"), offense_month(), "category"]
    return incidents.groupBy(*keys).agg(count("crime_id").alias("rows"))


def roll_up_categories(
    category_counts: DataFrame, pick: Aggregate = F.min
) -> DataFrame:
    """Roll up the output of `monthly_category_counts` into the monthly report."""
    return category_counts.groupBy("crime_type", "offense_month").agg(
        pick("category").alias("crime_type_category"),
        F.sum("rows").alias("monthly_crime_type_count"),
    )


def daily_counts(incidents: DataFrame, pick: Aggregate = F.min) -> DataFrame:
    """Build the daily report: one category and the count of rows with a non-null type per crime type and day.

    Unlike the monthly report, it counts rows with a null `crime_id` and reports 0 for the null type.
    """
    return (
        incidents.groupBy(CRIME_TYPE, offense_day(), "category")
        .agg(count(CRIME_TYPE).alias("rows"))
        .groupBy(CRIME_TYPE, "offense_day")
        .agg(pick("category").alias("category"), F.sum("rows").alias("daily_crimes"))
    )


def heaviest_days(daily_report: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` daily report rows by count, breaking ties by earliest day, then crime type."""
    sort_order = [
        desc("daily_crimes"),
        asc_nulls_last("offense_day"),
        asc_nulls_last(CRIME_TYPE),
    ]
    return top_rows(daily_report, limit, sort_order)


def filter_dated_cases(incidents: DataFrame) -> DataFrame:
    """Keep rows with a non-null `crime_id` and offense time, as required for time series statistics."""
    return incidents.filter(col("crime_id").isNotNull() & col(OFFENSE_TIME).isNotNull())


def count_dated_cases(incidents: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the `incident_count` of `filter_dated_cases` rows, grouped by `keys`."""
    return (
        filter_dated_cases(incidents)
        .groupBy(*keys)
        .agg(count("*").alias("incident_count"))
    )


def find_full_years(counts: DataFrame, year: Column) -> list[int]:
    """Return the sorted years whose `incident_count` is at least half the highest yearly total.

    Data is sparse for the decades before systematic reporting and for the year in progress, so a
    model fitted to those years would reflect reporting coverage instead of crime.
    """
    totals = dict(counts.groupBy(year).agg(F.sum("incident_count")).collect())
    max_total = max(totals.values(), default=0)
    return sorted(year for year, total in totals.items() if 2 * total >= max_total)
