"""Comparisons of caseloads with the city's published indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    covar_pop,
    date_sub,
    explode,
    lit,
    max_by,
    sequence,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from blotter.functions.dates import offense_month
from blotter.functions.numbers import is_finite
from blotter.operators.counts import count_dated_cases, find_full_years
from blotter.session import checkpoint_df

OFFICERS_SERIES = "sworn_officers"
UNEMPLOYMENT_SERIES = "unemployment_rate"


def caseload_per_officer(incidents: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute monthly incidents per officer, using the latest head count as of the first of the month.

    The as-of join is a forward fill over a single timeline, which has at most two rows per month.
    """
    effective_month = add_months(trunc(date_sub("period_start", 1), "month"), 1)
    head_counts = (
        _get_valid_readings(indicators, OFFICERS_SERIES)
        .filter(col("reading") > 0)
        .groupBy("series_name", effective_month.alias("offense_month"))
        .agg(
            F.max(
                struct("period_start", "published_on", "reading_id", "reading")
            ).alias("latest")
        )
    )
    monthly_counts = count_dated_cases(incidents, offense_month()).withColumn(
        "series_name", lit(OFFICERS_SERIES)
    )
    as_of_window = Window.partitionBy("series_name").orderBy("offense_month")
    return (
        monthly_counts.unionByName(head_counts, allowMissingColumns=True)
        .withColumn("latest", F.max("latest").over(as_of_window))
        .filter(col("incident_count").isNotNull())
        .select(
            "offense_month",
            "incident_count",
            col("latest.reading").alias("officers"),
            col("latest.period_start").alias("officers_as_of"),
            (col("incident_count") / col("latest.reading")).alias("per_officer"),
        )
    )


def lagged_correlations(
    incidents: DataFrame,
    indicators: DataFrame,
    series: str = UNEMPLOYMENT_SERIES,
    max_lag_months: int = 6,
) -> DataFrame:
    """Compute the Pearson correlation of monthly counts with lagged indicator readings, per category and lag.

    Uses only months in full years and the latest revision of each reading. The correlation is null
    if there are fewer than three months or either series is constant.
    """
    counts = checkpoint_df(count_dated_cases(incidents, "category", offense_month()))
    in_full_year = year("offense_month").isin(
        find_full_years(counts, year("offense_month"))
    )
    rates = (
        _get_valid_readings(indicators, series)
        .groupBy("period_start")
        .agg(max_by("reading", struct("published_on", "reading_id")).alias("rate"))
    )
    pairs = (
        counts.withColumn("lag_months", explode(sequence(lit(0), lit(max_lag_months))))
        .withColumn(
            "period_start",
            when(in_full_year, add_months("offense_month", -col("lag_months"))),
        )
        .join(rates, "period_start", "left")
        .withColumn("cases", when(col("rate").isNotNull(), col("incident_count")))
    )
    is_defined = (
        (count("rate") >= 3)
        & (F.min("rate") < F.max("rate"))
        & (F.min("cases") < F.max("cases"))
    )
    pearson = try_divide(
        covar_pop("cases", "rate"), stddev_pop("cases") * stddev_pop("rate")
    )
    return pairs.groupBy("category", "lag_months").agg(
        count("rate").alias("month_count"),
        when(is_defined, pearson).alias("correlation"),
    )


def _get_valid_readings(indicators: DataFrame, series: str) -> DataFrame:
    return indicators.filter((col("series_name") == series) & is_finite(col("reading")))
