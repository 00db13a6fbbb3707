"""Incident counts and rates per census tract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    arrays_zip,
    col,
    count,
    explode,
    forall,
    greatest,
    inline,
    percentile_approx,
    rint,
    sequence,
    size,
    when,
)

from blotter.functions.dates import offense_year
from blotter.functions.geo import ray_crosses_edge
from blotter.functions.numbers import is_finite
from blotter.operators.counts import count_dated_cases
from blotter.operators.joins import lookup_join

# Grid cells are sized so the median tract spans TYPICAL_CELLS_ACROSS, unless the largest would exceed MAX_CELLS_ACROSS.
TYPICAL_CELLS_ACROSS = 4
MAX_CELLS_ACROSS = 128

INDEX_CELL_KEYS = ["row", "col"]


def compute_tract_rates(incidents: DataFrame, tracts: DataFrame) -> DataFrame:
    """Compute the incident count and rate per 1,000 residents for each tract and year.

    Each incident is counted once, under the lowest tract ID that contains it, or a null tract ID if none does.
    """
    rate = when(col("population") > 0, 1000 * col("incident_count") / col("population"))
    return (
        assign_tracts(
            count_dated_cases(incidents, "coord1", "coord2", offense_year()), tracts
        )
        .groupBy("tract_id", "offense_year")
        .agg(F.sum("incident_count").alias("incident_count"))
        .join(tracts, "tract_id", "left")
        .select(
            "tract_id",
            "offense_year",
            "district",
            "population",
            "incident_count",
            rate.alias("rate_per_1000"),
        )
    )


def assign_tracts(points: DataFrame, tracts: DataFrame) -> DataFrame:
    """Add `tract_id` to `points`, which must be distinct rows with `coord1` and `coord2` columns.

    Uses ray casting: a point is inside a tract if a ray cast due east crosses an odd number of its edges.
    Each edge is indexed by the grid cells covering its latitude range and the full width of its tract, so
    an equi-join finds the few candidate edges for each point, regardless of boundary complexity.
    """
    edges = _extract_polygon_edges(tracts)
    candidate_sizes = (
        percentile_approx("extent", 0.5) / TYPICAL_CELLS_ACROSS,
        F.max("extent") / MAX_CELLS_ACROSS,
    )
    cell_size = edges.agg(greatest(*candidate_sizes)).first()[0] or 1.0

    def to_cell(coord_col: str) -> Column:
        return rint(col(coord_col) / cell_size).try_cast("long")

    edge_index = edges.withColumn(
        "row", explode(sequence(to_cell("start.lat"), to_cell("end.lat")))
    )
    edge_index = edge_index.withColumn(
        "col", explode(sequence(to_cell("west"), to_cell("east")))
    )
    indexed_points = points.withColumns(
        {"row": to_cell("coord1"), "col": to_cell("coord2")}
    )
    is_crossed = ray_crosses_edge(
        col("start"), col("end"), col("coord1"), col("coord2")
    )
    return (
        lookup_join(
            indexed_points,
            edge_index.select(*INDEX_CELL_KEYS, "tract_id", "start", "end"),
            INDEX_CELL_KEYS,
            "left",
        )
        .groupBy(*points.columns, when(is_crossed, col("tract_id")).alias("tract_id"))
        .agg(count("*").alias("crossings"))
        .groupBy(*points.columns)
        .agg(F.min(when(col("crossings") % 2 == 1, col("tract_id"))).alias("tract_id"))
    )


def _extract_polygon_edges(tracts: DataFrame) -> DataFrame:
    """Return one row per edge (`start`, `end`) of each valid tract polygon, along with the tract's extent."""
    vertices = col("boundary")
    has_finite_coords = forall(
        vertices, lambda vertex: is_finite(vertex["lat"]) & is_finite(vertex["lon"])
    )
    west = array_min(vertices["lon"])
    east = array_max(vertices["lon"])
    height = array_max(vertices["lat"]) - array_min(vertices["lat"])
    next_vertices = array_append(F.slice(vertices, 2, size(vertices)), vertices[0])
    return (
        tracts.filter((size(vertices) >= 3) & has_finite_coords)
        .withColumns(
            {"west": west, "east": east, "extent": greatest(east - west, height)}
        )
        .select("*", inline(arrays_zip(vertices, next_vertices)).alias("start", "end"))
    )
