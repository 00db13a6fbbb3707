"""Service center placement using k-means clustering of incident locations."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    desc,
    explode,
    from_json,
    lit,
    struct,
)

from blotter.functions.geo import CITY, BoundingBox, grid_cell
from blotter.session import checkpoint_df, create_local_df
from blotter.spatial.grid import CELL_KEYS, filter_geolocated_cases

INIT_CELLS_PER_DEGREE = 20

# The length of a degree of longitude at the city's latitude, in degrees of latitude.
LONGITUDE_SCALE = 0.79

CENTER_SCHEMA = "center_no int, latitude double, longitude double, incident_count long"


def fit_kmeans_centers(
    incidents: DataFrame,
    num_centers: int = 8,
    iterations: int = 10,
    bounds: BoundingBox = CITY,
    longitude_scale: float = LONGITUDE_SCALE,
) -> DataFrame:
    """Fit k-means centers with Lloyd's algorithm, initialized from the centroids of the densest coarse cells.

    Incidents are pre-aggregated into weighted points. Each iteration runs one aggregation over
    them and collects only one row per center. A center with no assigned points keeps its position.
    """
    points = checkpoint_df(
        filter_geolocated_cases(incidents, bounds).groupBy("coord1", "coord2").count()
    )
    weight = col("count")
    centroid_aggs = [
        (F.sum(col("coord1") * weight) / F.sum(weight)).alias("latitude"),
        (F.sum(col("coord2") * weight) / F.sum(weight)).alias("longitude"),
        F.sum(weight).alias("incident_count"),
    ]
    cells = points.groupBy(*grid_cell(INIT_CELLS_PER_DEGREE)).agg(*centroid_aggs)
    densest_cells = cells.orderBy(desc("incident_count"), *CELL_KEYS).take(num_centers)
    centroids = [(cell.latitude, cell.longitude) for cell in densest_cells]
    if not centroids:
        return create_local_df(incidents.sparkSession, [], CENTER_SCHEMA)
    nearest, cluster_sizes = _nearest_center(len(centroids), longitude_scale), {}
    for _ in range(iterations):
        # Pass the centroids through a generator instead of as literals so all iterations reuse one compiled plan.
        centroids_col = explode(
            from_json(lit(json.dumps([centroids])), "array<array<array<double>>>")
        )
        assignments = points.withColumn("centers", centroids_col).select(
            *points.columns, nearest
        )
        updated_centers = assignments.groupBy("nearest").agg(*centroid_aggs).collect()
        cluster_sizes = {
            center.nearest: center.incident_count for center in updated_centers
        }
        for center in updated_centers:
            centroids[center.nearest] = (center.latitude, center.longitude)
    center_rows = [
        (index + 1, *centroid, cluster_sizes.get(index, 0))
        for index, centroid in enumerate(centroids)
    ]
    return create_local_df(incidents.sparkSession, center_rows, CENTER_SCHEMA)


def _nearest_center(num_centers: int, longitude_scale: float) -> Column:
    """Return the index of the nearest centroid in the `centers` column, breaking ties by lowest index."""
    distances = []
    for index in range(num_centers):
        dy = col("coord1") - col("centers")[index][0]
        dx = (col("coord2") - col("centers")[index][1]) * longitude_scale
        distances.append(
            struct((dy * dy + dx * dx).alias("squared"), lit(index).alias("index"))
        )
    return array_min(array(*distances))["index"].alias("nearest")
