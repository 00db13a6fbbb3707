"""Heat maps and hotspot detection on a spatial grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    shiftleft,
    struct,
    when,
)

from blotter.functions.dates import offense_year
from blotter.functions.geo import CELLS_PER_DEGREE, CITY, BoundingBox, grid_cell
from blotter.functions.numbers import weighted_mode, total
from blotter.operators.components import connected_components
from blotter.operators.counts import count_dated_cases
from blotter.session import checkpoint_df

CELL_KEYS = ["cell_row", "cell_col"]


def filter_geolocated_cases(
    incidents: DataFrame, bounds: BoundingBox = CITY
) -> DataFrame:
    """Keep the rows eligible for spatial statistics: those with a case number and coordinates within `bounds`."""
    return incidents.filter(col("crime_id").isNotNull() & bounds.holds_incident())


def explode_to_neighbors(cells: DataFrame, radius: int = 1) -> DataFrame:
    """Replicate each row to every cell within `radius`, including its own. `steps` is the Chebyshev distance."""
    offsets = explode(sequence(lit(-radius), lit(radius)))
    return (
        cells.withColumn("up", offsets)
        .withColumn("right", offsets)
        .withColumns(
            {
                "cell_row": col("cell_row") + col("up"),
                "cell_col": col("cell_col") + col("right"),
                "steps": greatest(F.abs("up"), F.abs("right")),
            }
        )
        .drop("up", "right")
    )


def yearly_density(
    incidents: DataFrame,
    bounds: BoundingBox = CITY,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Compute the incident count, 3x3 neighborhood count and top category per year and non-empty cell."""
    count = col("incident_count")
    is_center_cell = col("steps") == 0
    cells = (
        count_dated_cases(
            filter_geolocated_cases(incidents, bounds),
            offense_year(),
            *grid_cell(cells_per_degree),
            "category",
        )
        .groupBy("offense_year", *CELL_KEYS)
        .agg(
            F.sum(count).alias("incident_count"),
            weighted_mode(col("category"), count).alias("top_category"),
        )
    )
    return (
        explode_to_neighbors(cells)
        .groupBy("offense_year", *CELL_KEYS)
        .agg(
            total(count, is_center_cell).alias("incident_count"),
            total(count).alias("neighborhood_count"),
            F.max(when(is_center_cell, col("top_category"))).alias("top_category"),
        )
        .filter(count > 0)
    )


def find_hotspots(
    incidents: DataFrame,
    bounds: BoundingBox = CITY,
    cells_per_degree: int = CELLS_PER_DEGREE,
    min_ratio: int = 2,
) -> DataFrame:
    """Find cells with at least `min_ratio` times the mean count, and group adjacent ones into regions.

    Each region is identified by its first cell, ordered by row and then column.
    """
    cells = checkpoint_df(
        filter_geolocated_cases(incidents, bounds)
        .groupBy(*grid_cell(cells_per_degree))
        .agg(F.count("*").alias("incident_count"))
        .withColumn(
            "node", shiftleft(col("cell_row").cast("long"), 32) + col("cell_col")
        )
    )
    num_cells, incident_total = cells.agg(F.count("*"), total("incident_count")).first()
    hot_cells = cells.filter(
        col("incident_count") * num_cells >= min_ratio * incident_total
    )
    # Every cell has a self-loop, so an isolated cell forms its own region.
    edges = explode_to_neighbors(
        hot_cells.select(*CELL_KEYS, col("node").alias("source"))
    ).join(hot_cells, CELL_KEYS)
    members = hot_cells.join(
        connected_components(edges.select("source", col("node").alias("target"))),
        "node",
    )
    regions = members.groupBy("component").agg(
        F.min(struct(*CELL_KEYS))["cell_row"].alias("region_row"),
        F.min(struct(*CELL_KEYS))["cell_col"].alias("region_col"),
        F.count("*").alias("region_cells"),
        F.sum("incident_count").alias("region_incidents"),
    )
    return members.join(regions, "component").drop("component", "node")
