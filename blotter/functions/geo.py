"""Geospatial helpers for bounding boxes, distances, grid cells and polygons. Coordinates are in degrees."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt, try_divide

EARTH_RADIUS_METRES = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_METRES)
CELLS_PER_DEGREE = 200


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def holds(self, latitude: Column, longitude: Column) -> Column:
        """Return whether the box contains the point, or null if a null coordinate makes the result unknown."""
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )

    def holds_incident(self) -> Column:
        """Return whether the box contains the incident's coordinates."""
        return self.holds(col("coord1"), col("coord2"))


# Coordinates outside the city are data entry errors, such as zeros or swapped columns.
CITY = BoundingBox(south=37.9, north=38.4, west=-44.5, east=-43.9)


def distance_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(haversine))


def grid_cell(cells_per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    """Return `cell_row` and `cell_col` for the grid cell containing the incident's coordinates."""
    return [
        floor(col("coord1") * cells_per_degree).cast("int").alias("cell_row"),
        floor(col("coord2") * cells_per_degree).cast("int").alias("cell_col"),
    ]


def ray_crosses_edge(
    start: Column, end: Column, latitude: Column, longitude: Column
) -> Column:
    """Return whether a ray cast east from a point crosses the edge between two (lat, lon) vertices.

    A vertex on the ray is treated as south of it, so the two edges sharing it are counted correctly.
    """
    spans_latitude = (start["lat"] > latitude) != (end["lat"] > latitude)
    edge_fraction = try_divide(latitude - start["lat"], end["lat"] - start["lat"])
    return spans_latitude & (
        longitude < start["lon"] + edge_fraction * (end["lon"] - start["lon"])
    )
