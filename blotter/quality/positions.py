"""Imputation of missing or invalid incident coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, trim, when

from blotter.functions.geo import CITY, BoundingBox
from blotter.functions.numbers import weighted_mode
from blotter.functions.text import is_known_address, parse_decimal
from blotter.operators.joins import lookup_join


def repair_positions(incidents: DataFrame, bounds: BoundingBox = CITY) -> DataFrame:
    """Assign each incident the best position within `bounds` and record its source in `position_source`.

    The fallback order is its coordinate 'columns', its nested 'location', the most frequent position for
    its 'address', then 'none'. Only the few rows with missing or invalid coordinate columns are joined.
    """
    address = col("masked_address")
    has_valid_position = bounds.holds_incident()
    latitude, longitude = (
        parse_decimal(col("location")[key]) for key in ("latitude", "longitude")
    )
    nested_position = when(
        bounds.holds(latitude, longitude),
        _position_struct(latitude, longitude, "location"),
    )
    address_positions = (
        incidents.filter(
            has_valid_position & is_known_address(address) & (trim(address) != "")
        )
        .groupBy(address, "coord1", "coord2")
        .count()
        .groupBy(address)
        .agg(
            weighted_mode(
                _position_struct(col("coord1"), col("coord2"), "address"), col("count")
            ).alias("usual")
        )
    )
    valid = incidents.filter(has_valid_position).select(
        "crime_id",
        address,
        _position_struct(col("coord1"), col("coord2"), "columns").alias("position"),
    )
    invalid = incidents.filter(~has_valid_position.eqNullSafe(True)).select(
        "crime_id", address, nested_position.alias("nested")
    )
    null_position = _position_struct(lit(None), lit(None), "none")
    repaired = lookup_join(
        invalid, address_positions, ["masked_address"], "left"
    ).select(
        "crime_id",
        address,
        coalesce("nested", "usual", null_position).alias("position"),
    )
    return valid.unionByName(repaired).select("crime_id", address, "position.*")


def _position_struct(latitude: Column, longitude: Column, source: str) -> Column:
    return struct(
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        lit(source).alias("position_source"),
    )
