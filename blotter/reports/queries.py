"""Report queries over the datasets in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.counts import daily_counts, heaviest_days, monthly_counts
from blotter.operators.periods import filter_by_year
from blotter.plans.report import INCIDENT_VIEW, register_incident_view
from blotter.reports import (
    dashboard,
    estimates,
    indicators,
    patterns,
    revisions,
    trends,
)
from blotter.schemas import REPORT_YEAR
from blotter.session import checkpoint_df
from blotter.sources.inputs import read_input
from blotter.sources.tables import Warehouse


def report_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of reported crimes."""
    return dashboard.grand_total(_monthly_report(spark, data_dir))


def report_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of reported crimes by category."""
    return dashboard.category_distribution(
        checkpoint_df(_monthly_report(spark, data_dir))
    )


def report_monthly_trend(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly incident totals for the report year."""
    return dashboard.monthly_trend(
        monthly_counts(filter_by_year(read_input(spark, data_dir, "incidents"), year))
    )


def report_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten crime types by incident count."""
    return dashboard.top_types(_monthly_report(spark, data_dir))


def report_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the most incidents in each year."""
    return dashboard.peak_months(_monthly_report(spark, data_dir))


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incident counts by year, category and crime type, including the grand total."""
    return dashboard.drill_down(checkpoint_df(_monthly_report(spark, data_dir)))


def dashboard_for_period(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 7, 1),
    end: date = date(2023, 2, 1),
) -> DataFrame:
    """Return the total, categories, monthly trend and top crime types for the months from `start` up to `end`."""
    return dashboard.panels(
        checkpoint_df(
            dashboard.filter_by_period(_monthly_report(spark, data_dir), start, end)
        )
    )


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily incidents and distinct cases with Spark SQL, using the report jobs' incident view."""
    register_incident_view(read_input(spark, data_dir, "incidents"))
    return spark.sql(
        f"""SELECT offense_day, count(crime_id) AS incident_count, count(DISTINCT crime_id) AS case_count
            FROM {INCIDENT_VIEW}
            GROUP BY 1"""
    )


def top_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty (crime type, day) pairs by incident count."""
    return heaviest_days(daily_counts(read_input(spark, data_dir, "incidents")))


def summer_peak_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether incidents peak in summer for each year."""
    return trends.summer_peaks(read_input(spark, data_dir, "incidents"))


def within_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope of monthly incident counts per year and category."""
    return trends.within_year_slopes(read_input(spark, data_dir, "incidents"))


def misdemeanor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each year's incidents that are misdemeanors."""
    return trends.misdemeanor_shares(read_input(spark, data_dir, "incidents"))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly and year-to-date counts with the prior year."""
    return trends.compare_year_over_year(read_input(spark, data_dir, "incidents"))


def category_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per year and category, pivoted by calendar month."""
    return trends.pivot_by_month(read_input(spark, data_dir, "incidents"))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's incident distribution by weekday and hour."""
    return trends.weekly_profile(read_input(spark, data_dir, "incidents"))


def daily_rolling_and_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and rolling means per category, with spikes flagged."""
    return trends.detect_daily_spikes(read_input(spark, data_dir, "incidents"))


def reporting_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's counts by reporting lag, to assess when its total is final."""
    return revisions.build_lag_triangle(read_input(spark, data_dir, "incident_updates"))


def nowcast_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final counts for recent months, accounting for late-arriving records."""
    return revisions.nowcast_months(read_input(spark, data_dir, "incident_updates"))


def category_correction_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new cases in each category that stayed in it, were reclassified or were withdrawn."""
    return revisions.count_category_transitions(
        read_input(spark, data_dir, "incident_updates")
    )


def incidents_per_officer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly incidents per officer, using the headcount as of each month."""
    return indicators.caseload_per_officer(
        read_input(spark, data_dir, "incidents"),
        read_input(spark, data_dir, "city_indicators"),
    )


def unemployment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's counts with the unemployment rate at lags of up to six months."""
    return indicators.lagged_correlations(
        read_input(spark, data_dir, "incidents"),
        read_input(spark, data_dir, "city_indicators"),
    )


def top_addresses_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten block addresses by incident count in each category."""
    return patterns.find_top_addresses(read_input(spark, data_dir, "incidents"))


def type_cooccurrence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for crime types that co-occur within a case."""
    return patterns.mine_association_rules(read_input(spark, data_dir, "incidents"))


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases and addresses per category and year from stored monthly sketches."""
    sketch_table = Warehouse.scratch(spark).table("monthly_sketches")
    sketch_table.replace(
        estimates.build_monthly_sketches(read_input(spark, data_dir, "incidents"))
    )
    return estimates.estimate_distinct_counts(sketch_table.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting lag quantiles for new incidents in each category."""
    return estimates.estimate_lag_quantiles(
        read_input(spark, data_dir, "incident_updates")
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent addresses (heavy hitters) with estimated incident counts."""
    return estimates.find_frequent_addresses(read_input(spark, data_dir, "incidents"))


def sampled_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the category distribution from a 10% random sample."""
    return estimates.estimate_category_shares(read_input(spark, data_dir, "incidents"))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 random cases per category and year for manual classification review."""
    return estimates.sample_cases_by_stratum(read_input(spark, data_dir, "incidents"))


def _monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(read_input(spark, data_dir, "incidents"))
