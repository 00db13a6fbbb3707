"""A space-time grid index for proximity joins between incidents of the same crime type.

Events are bucketed into boxes small enough that any two in a box are within the distance and time
thresholds. Each box is aggregated to a fixed-size summary: its extent and its first and last event.
Summaries resolve most proximity checks, including all those within a dense box, where a naive
self-join would be quadratic. Only unresolved candidates are compared with a box's other events.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sequence,
    struct,
    year,
)

from blotter.functions.dates import time_bucket
from blotter.functions.geo import CITY, METRES_PER_DEGREE, BoundingBox, distance_metres
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME

# A tile is a square block of boxes, used as the join key to match events and boxes to neighboring boxes.
BOX_KEYS = ["box", "crime_type"]
TILE_KEYS = ["tile", "crime_type"]
BOXES_PER_TILE_SIDE = 10

# A side of 0.7 radii keeps a box's diagonal under one radius.
BOX_SIDE_RADII = 0.7

# Planar distances are used only to prune candidates; this margin prevents false negatives.
PLANAR_DISTANCE_MARGIN = 1.0001


def event_struct() -> Column:
    """Pack the event columns into a struct that sorts by time."""
    return struct("time", "lat", "lon", "crime_id")


def summarize_boxes(events: DataFrame) -> DataFrame:
    """Aggregate events into a `summary` per box. `has_more` flags boxes with more than two events."""
    summary = struct(
        "box",
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
        F.min(event_struct()).alias("first"),
        F.max(event_struct()).alias("last"),
        (count("*") > 2).alias("has_more"),
        (F.min("crime_id") < F.max("crime_id")).alias("is_mixed"),
    )
    return events.groupBy(*BOX_KEYS).agg(summary.alias("summary"))


@dataclass(frozen=True)
class Proximity:
    """Distance and time thresholds for matching events, and the grid index derived from them."""

    radius_metres: float = 200
    window: timedelta = timedelta(hours=168)
    bounds: BoundingBox = CITY

    def events(self, incidents: DataFrame) -> DataFrame:
        """Select in-bounds incidents with a case number, crime type and timestamp, and assign each a `box` ID."""
        box_id = self._number(
            self._period(F.col("time")),
            self._row(F.col("lat")),
            self._col(F.col("lon")),
        )
        return (
            incidents.dropna(subset=["crime_id", CRIME_TYPE, OFFENSE_TIME])
            .filter(self.bounds.holds_incident())
            .select(OFFENSE_TIME, "coord1", "coord2", "crime_id", CRIME_TYPE)
            .toDF("time", "lat", "lon", "crime_id", "crime_type")
            .withColumn("box", box_id)
        )

    def tile_of(self, event: Column) -> Column:
        """Return the ID of the tile containing `event`."""
        return self._number(self._period(event["time"]), *self._tile_place(event))

    def area_of(self, event: Column) -> Column:
        """Return a locality key shared by events in the same spatial tile and calendar year."""
        return self._number(
            year(event["time"].cast("date")).cast("long"), *self._tile_place(event)
        )

    def offer_to_tiles(self, boxes: DataFrame) -> DataFrame:
        """Replicate each box summary, as `other`, to every `tile` that could contain a matching later event.

        The number of summaries per tile is bounded regardless of event density.
        """
        box = F.col("summary")
        period = self._period(box["first"]["time"])
        row_range = self._row(box["south"] - self._lat_reach), self._row(
            box["north"] + self._lat_reach
        )
        col_range = self._col(box["west"] - self._lon_reach), self._col(
            box["east"] + self._lon_reach
        )
        return (
            boxes.withColumn("period", explode(array(period, period + 1)))
            .withColumn("row", explode(sequence(*map(_tile_index, row_range))))
            .withColumn("col", explode(sequence(*map(_tile_index, col_range))))
            .withColumn(
                "tile", self._number(F.col("period"), F.col("row"), F.col("col"))
            )
            .select(*TILE_KEYS, box.alias("other"))
        )

    def are_close(self, earlier: Column, later: Column) -> Column:
        """Check that two events are within the radius and `later` is at most `window` after `earlier`."""
        distance = distance_metres(
            earlier["lat"], earlier["lon"], later["lat"], later["lon"]
        )
        return (later["time"] <= earlier["time"] + self.window) & (
            distance <= self.radius_metres
        )

    def may_reach_event(self, box: Column, event: Column) -> Column:
        """Prefilter by extent: false only if no event in `box` can satisfy `are_close` with the later `event`."""
        return self._may_reach(
            box, event["lat"], event["lat"], event["lon"], event["lon"], event["time"]
        )

    def may_reach_box(self, box: Column, later_box: Column) -> Column:
        """Prefilter box pairs: false only if `may_reach_event` is false for every event in `later_box`."""
        extent = [later_box[side] for side in ("south", "north", "west", "east")]
        return self._may_reach(box, *extent, later_box["first"]["time"])

    def _may_reach(
        self,
        box: Column,
        south: Column,
        north: Column,
        west: Column,
        east: Column,
        time: Column,
    ) -> Column:
        min_lon_scale = cos(radians(greatest(-south, north) + self._lat_reach))
        dy = greatest(box["south"] - north, south - box["north"], lit(0.0))
        dx = greatest(box["west"] - east, west - box["east"], lit(0.0)) * min_lon_scale
        return (dy * dy + dx * dx <= self._lat_reach**2) & (
            time <= box["last"]["time"] + self.window
        )

    @property
    def _lat_reach(self) -> float:
        return PLANAR_DISTANCE_MARGIN * self.radius_metres / METRES_PER_DEGREE

    @property
    def _lon_reach(self) -> float:
        return self._lat_reach / math.cos(
            math.radians(max(abs(self.bounds.south), abs(self.bounds.north)))
        )

    @property
    def _box_height(self) -> float:
        return BOX_SIDE_RADII * self.radius_metres / METRES_PER_DEGREE

    @property
    def _box_width(self) -> float:
        min_abs_latitude = max(self.bounds.south, -self.bounds.north, 0)
        return self._box_height / math.cos(math.radians(min_abs_latitude))

    def _period(self, time: Column) -> Column:
        return time_bucket(time, self.window)

    def _row(self, latitude: Column) -> Column:
        return floor((latitude - self.bounds.south) / self._box_height)

    def _col(self, longitude: Column) -> Column:
        return floor((longitude - self.bounds.west) / self._box_width)

    def _tile_place(self, event: Column) -> tuple[Column, Column]:
        return _tile_index(self._row(event["lat"])), _tile_index(
            self._col(event["lon"])
        )

    def _number(self, period: Column, row: Column, col: Column) -> Column:
        """Encode three indexes as one ID that increases with `period`, padding the bounds by the search radius."""
        num_rows = (
            math.ceil(
                (self.bounds.north - self.bounds.south + 2 * self._lat_reach)
                / self._box_height
            )
            + 1
        )
        num_cols = (
            math.ceil(
                (self.bounds.east - self.bounds.west + 2 * self._lon_reach)
                / self._box_width
            )
            + 1
        )
        return (period * num_rows + row) * num_cols + col


def _tile_index(box_index: Column) -> Column:
    return floor(box_index / BOXES_PER_TILE_SIDE)
