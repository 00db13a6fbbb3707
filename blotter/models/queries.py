"""Query entry points that run the models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.models import areas, categories, forecasts, seasonality
from blotter.sources.inputs import read_input


def trend_season_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly counts into yearly level, seasonality and residual."""
    return seasonality.decompose_monthly_counts(
        read_input(spark, data_dir, "incidents")
    )


def calendar_effects_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trend, weekend and summer effects on each category's daily count."""
    return seasonality.fit_calendar_effects(read_input(spark, data_dir, "incidents"))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of the strongest level shift in each crime type's counts."""
    return seasonality.detect_level_shifts(read_input(spark, data_dir, "incidents"))


def forecast_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one year of monthly forecasts and actual counts per category."""
    return forecasts.forecast_categories(read_input(spark, data_dir, "incidents"))


def forecast_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual forecast and actual count for each grid cell."""
    return forecasts.forecast_cells(read_input(spark, data_dir, "incidents"))


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each crime type's category from its text and evaluate on later incidents."""
    return categories.predict_categories(read_input(spark, data_dir, "incidents"))


def area_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells into four clusters by their category distribution."""
    return areas.cluster_areas(read_input(spark, data_dir, "incidents"))
