"""Dashboard metrics, aggregated from the monthly report without recounting incidents."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    col,
    desc,
    grouping_id,
    lit,
    row_number,
    try_divide,
    when,
)

from blotter.functions.numbers import weighted_mode, total
from blotter.operators.ordering import top_rows


def filter_by_period(report: DataFrame, start: date, end: date) -> DataFrame:
    """Filter the report to months in [`start`, `end`), to restrict any metric to that period."""
    return report.filter((col("offense_month") >= start) & (col("offense_month") < end))


def filter_by_year(report: DataFrame, year: int) -> DataFrame:
    """Filter the report to one calendar year."""
    return filter_by_period(report, date(year, 1, 1), date(year + 1, 1, 1))


def panels(report: DataFrame) -> DataFrame:
    """Return the dashboard as one table, with `panel` set to 'total', 'category', 'month' or 'type'.

    Rows are ranked by incident count within each panel, so the first month is the peak, and include their
    `share` of the total. `report` is scanned several times.
    """
    by_category = report.groupBy(col("crime_type_category").alias("category")).agg(
        _incident_count()
    )
    panel_dfs = {
        "total": report.agg(_incident_count()),
        "category": by_category,
        "month": monthly_trend(report),
        "type": top_types(report).drop("rank_no"),
    }
    labeled_dfs = (df.withColumn("panel", lit(name)) for name, df in panel_dfs.items())
    dimensions = ("category", "offense_month", "crime_type")
    rank_window = Window.partitionBy("panel").orderBy(
        desc("incident_count"), *map(asc_nulls_last, dimensions)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    ).select(
        "panel",
        row_number().over(rank_window).alias("rank_no"),
        *dimensions,
        "incident_count",
        try_divide("incident_count", grand_total(report).scalar()).alias("share"),
    )


def grand_total(report: DataFrame) -> DataFrame:
    """Return the total incident count as a single row, even for an empty report."""
    return report.agg(_incident_count().alias("total_incidents"))


def category_distribution(report: DataFrame) -> DataFrame:
    """Return each report category's incident count and share of the total."""
    counts = report.groupBy(col("crime_type_category").alias("category")).agg(
        _incident_count()
    )
    return counts.withColumn(
        "share", try_divide("incident_count", grand_total(report).scalar())
    )


def monthly_trend(report: DataFrame) -> DataFrame:
    """Return the incident count per month, excluding incidents with no offense time."""
    return (
        report.filter(col("offense_month").isNotNull())
        .groupBy("offense_month")
        .agg(_incident_count())
    )


def top_types(report: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` crime types by incident count."""
    counts = report.groupBy("crime_type").agg(_incident_count())
    return top_rows(
        counts, limit, [desc("incident_count"), asc_nulls_last("crime_type")]
    )


def peak_months(report: DataFrame) -> DataFrame:
    """Return the month with the most incidents in each year, breaking ties by earliest month."""
    return (
        monthly_trend(report)
        .groupBy(F.year("offense_month").alias("offense_year"))
        .agg(
            weighted_mode(col("offense_month"), col("incident_count")).alias(
                "offense_month"
            ),
            F.max("incident_count").alias("incident_count"),
        )
    )


def drill_down(report: DataFrame) -> DataFrame:
    """Roll up counts at the 'total', 'year', 'category' and 'type' levels, each with its share of its parent.

    `level_name` distinguishes the null in a rolled-up column from a null in the data.
    """
    keys = ["offense_year", "category", "crime_type"]
    level = array(lit("type"), lit("category"), lit("year"))[bit_count(grouping_id())]
    subtotals = (
        report.withColumns(
            {
                "offense_year": F.year("offense_month"),
                "category": col("crime_type_category"),
            }
        )
        .groupingSets([keys[:1], keys[:2], keys], *keys)
        .agg(level.alias("level_name"), _incident_count())
    )
    parent_window = Window.partitionBy(
        "level_name",
        when(col("level_name") != "year", col("offense_year")),
        when(col("level_name") == "type", col("category")),
    )
    share = try_divide("incident_count", F.sum("incident_count").over(parent_window))
    overall = report.agg(lit("total").alias("level_name"), _incident_count())
    return subtotals.select(
        "level_name", *keys, "incident_count", share.alias("share_of_parent")
    ).unionByName(overall, allowMissingColumns=True)


def _incident_count() -> Column:
    return total("monthly_crime_type_count").alias("incident_count")
