"""Yearly, seasonal, weekly and hourly trends in reported crime.

Each function first aggregates by calendar period, which reduces hot keys before the shuffle. Window
functions then run over those counts, so their partition sizes are bounded by the number of periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    dayofyear,
    explode,
    expr,
    floor,
    hour,
    lit,
    make_date,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    year,
)

from blotter.functions.dates import (
    SUMMER_MONTHS,
    offense_day,
    offense_month,
    offense_year,
)
from blotter.functions.numbers import weighted_mode, total
from blotter.functions.text import ascii_lower
from blotter.operators.counts import count_dated_cases
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME
from blotter.session import checkpoint_df

SUMMER_DAYS = 92
HOURS_PER_WEEK = 7 * 24

# A daily count is a spike if it reaches SPIKE_MIN_INCIDENTS and exceeds SPIKE_RATIO times the prior 28-day mean.
SPIKE_MIN_INCIDENTS = 5
SPIKE_RATIO = 2


def summer_peaks(incidents: DataFrame) -> DataFrame:
    """Compare the June-August daily rate with the rest of each year, and flag years that peak in summer."""
    count = col("incident_count")
    month = col("month_no")
    yearly_stats = (
        count_dated_cases(incidents, offense_year(), _month_no())
        .groupBy("offense_year")
        .agg(
            total(count, month.isin(*SUMMER_MONTHS)).alias("summer_count"),
            total(count, ~month.isin(*SUMMER_MONTHS)).alias("other_count"),
            F.count("*").cast("int").alias("months_covered"),
            weighted_mode(month, count).alias("peak_month"),
        )
    )
    non_summer_days = (
        dayofyear(make_date("offense_year", lit(12), lit(31))) - SUMMER_DAYS
    )
    return yearly_stats.withColumns(
        {
            "summer_ratio": try_divide(
                col("summer_count") / SUMMER_DAYS, col("other_count") / non_summer_days
            ),
            "peak_in_summer": col("peak_month").isin(*SUMMER_MONTHS),
        }
    ).drop("peak_month")


def within_year_slopes(incidents: DataFrame) -> DataFrame:
    """Compute the least-squares slope of monthly counts per year and category, over the year's observed months.

    A month in which only other categories have rows counts as 0. It adds nothing to the category's
    sums, so zero-filling is unnecessary.
    """
    counts = checkpoint_df(
        count_dated_cases(incidents, offense_year(), "category", _month_no())
    )
    month = col("month_no")
    yearly_stats = (
        counts.select("offense_year", month)
        .distinct()
        .groupBy("offense_year")
        .agg(
            F.count("*").alias("n"),
            F.sum(month).alias("sum_x"),
            F.sum(month * month).alias("sum_xx"),
        )
    )
    category_stats = counts.groupBy("offense_year", "category").agg(
        F.sum("incident_count").alias("sum_y"),
        F.sum(month * col("incident_count")).alias("sum_xy"),
    )
    return category_stats.join(yearly_stats, "offense_year").select(
        "offense_year",
        "category",
        col("n").cast("int").alias("months_observed"),
        col("sum_y").alias("incident_count"),
        expr(
            "try_divide(n * sum_xy - sum_x * sum_y, n * sum_xx - sum_x * sum_x)"
        ).alias("monthly_slope"),
    )


def misdemeanor_shares(incidents: DataFrame) -> DataFrame:
    """Return yearly misdemeanor counts and shares by crime type keyword, with vandalism and shoplifting subtotals."""

    def type_contains(keyword: str) -> Column:
        return ascii_lower(col(CRIME_TYPE)).contains(keyword)

    is_misdemeanor = type_contains("misdemeanor")
    return (
        count_dated_cases(incidents, offense_year(), CRIME_TYPE)
        .groupBy("offense_year")
        .agg(
            total("incident_count").alias("incident_count"),
            total("incident_count", is_misdemeanor).alias("misdemeanor_count"),
            total("incident_count", is_misdemeanor & type_contains("vandalism")).alias(
                "vandalism_count"
            ),
            total(
                "incident_count", is_misdemeanor & type_contains("shoplifting")
            ).alias("shoplifting_count"),
        )
        .withColumn(
            "misdemeanor_share", col("misdemeanor_count") / col("incident_count")
        )
    )


def compare_year_over_year(incidents: DataFrame) -> DataFrame:
    """Compare each category's monthly and year-to-date counts with the same period of the prior year.

    Each count is exploded into two rows, one for its own month and one shifted by 12 months, so a single
    window computes both running totals even when a month is missing from either year.
    """
    count = col("incident_count")
    prior_count = col("prior_year_count")
    ytd_window = Window.partitionBy("category", year("offense_month")).orderBy(
        "offense_month"
    )
    return (
        count_dated_cases(incidents, "category", offense_month())
        .withColumn("shift", explode(lit([0, 12])))
        .groupBy(
            "category", add_months("offense_month", "shift").alias("offense_month")
        )
        .agg(
            total(count, col("shift") == 0).alias("incident_count"),
            total(count, col("shift") == 12).alias("prior_year_count"),
        )
        .withColumns(
            {
                "change_ratio": try_divide(count - prior_count, prior_count),
                "year_to_date": F.sum(count).over(ytd_window),
                "prior_year_to_date": F.sum(prior_count).over(ytd_window),
            }
        )
        .filter(count > 0)
    )


def pivot_by_month(incidents: DataFrame) -> DataFrame:
    """Pivot monthly counts into columns `m01` to `m12`, with one row per year and category."""
    month_cols = [
        total("incident_count", col("month_no") == month).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    return (
        count_dated_cases(incidents, offense_year(), "category", _month_no())
        .groupBy("offense_year", "category")
        .agg(*month_cols, total("incident_count").alias("year_total"))
    )


def weekly_profile(incidents: DataFrame) -> DataFrame:
    """Return each category's incident count and share for all 168 hours of the week. Monday is day 1."""
    hour_of_week = weekday(offense_day()) * 24 + hour(OFFENSE_TIME)
    profiles = (
        count_dated_cases(incidents, "category", hour_of_week.alias("slot"))
        .groupBy("category")
        .agg(
            map_from_entries(collect_list(struct("slot", "incident_count"))).alias(
                "counts"
            ),
            F.sum("incident_count").alias("category_count"),
        )
    )
    count = coalesce(col("counts")[col("slot")], lit(0))
    return profiles.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        "category",
        (floor(col("slot") / 24) + 1).cast("int").alias("weekday_no"),
        (col("slot") % 24).alias("hour_no"),
        count.alias("incident_count"),
        (count / col("category_count")).alias("share"),
    )


def detect_daily_spikes(incidents: DataFrame) -> DataFrame:
    """Return daily counts and 7-day rolling means per category, flagging spikes relative to the prior 28 days."""
    count = col("incident_count")
    daily_window = Window.partitionBy("category").orderBy(unix_date("offense_day"))
    return (
        count_dated_cases(incidents, "category", offense_day())
        .withColumns(
            {
                "mean_7_days": F.sum(count).over(daily_window.rangeBetween(-6, 0)) / 7,
                "prior_28_days": coalesce(
                    F.sum(count).over(daily_window.rangeBetween(-28, -1)), lit(0)
                ),
            }
        )
        .withColumn(
            "is_spike",
            (count >= SPIKE_MIN_INCIDENTS)
            & (28 * count > SPIKE_RATIO * col("prior_28_days")),
        )
    )


def _month_no() -> Column:
    return F.month(offense_day()).alias("month_no")
