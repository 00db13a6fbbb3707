"""Spatial queries over the input datasets in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.inputs import read_input
from blotter.spatial import centers, emerging, grid, near_repeats, tracts


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a yearly heat map with each cell's neighborhood count and top category."""
    return grid.yearly_density(read_input(spark, data_dir, "incidents"))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-crime grid cells and group adjacent ones into regions."""
    return grid.find_hotspots(read_input(spark, data_dir, "incidents"))


def tract_incident_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly incidents per 1,000 residents for each census tract."""
    return tracts.compute_tract_rates(
        read_input(spark, data_dir, "incidents"),
        read_input(spark, data_dir, "census_tracts"),
    )


def near_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often an offense follows another of the same type within one week and 200 metres."""
    return near_repeats.compute_repeat_rates(read_input(spark, data_dir, "incidents"))


def near_repeat_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases of the same type into series by proximity in space and time."""
    return near_repeats.find_repeat_series(read_input(spark, data_dir, "incidents"))


def service_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight k-means centers to incident locations and return each with its incident count."""
    return centers.fit_kmeans_centers(read_input(spark, data_dir, "incidents"))


def emerging_cluster_scan(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find zones where a category's count up to `as_of` significantly exceeds its location and seasonal baseline."""
    return emerging.detect_emerging_clusters(
        read_input(spark, data_dir, "incidents"), as_of
    )


def recent_surge_scan(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Run the emerging cluster scan on the union of the snapshot and the last quarter's additional records."""
    recent_incidents = read_input(spark, data_dir, "recent_incidents").drop("record_id")
    return emerging.detect_emerging_clusters(
        read_input(spark, data_dir, "incidents").unionByName(recent_incidents), as_of
    )
