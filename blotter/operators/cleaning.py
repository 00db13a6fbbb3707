"""Parse raw string records into typed incidents. Cleaning never drops or adds a row."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    inline,
    lit,
    raise_error,
    size,
    struct,
    to_json,
    when,
)

from blotter.functions.dates import parse_time
from blotter.functions.json_text import parse_text_map
from blotter.functions.text import parse_decimal, recode
from blotter.schemas import INCIDENT, OFFENSE_TIME

# Maps source spellings of the city name to the canonical name.
CITY_NAMES = {"MARROWGATE": "Marrowgate", "M": "Marrowgate"}

MALFORMED_FLAGS = ("time_malformed", "coord_malformed")


@dataclass(frozen=True)
class CleaningRules:
    """Source-specific parsing rules: city name mappings and an optional time format (ISO by default)."""

    city_names: Mapping[str, str] = field(default_factory=CITY_NAMES.copy)
    time_format: str | None = None

    def typed_fields(self) -> dict[str, Column]:
        """Return the parsing expression for each typed field. Unparseable values become null."""
        return {
            "offense_date": parse_time(col("offense_date"), self.time_format),
            "coord1": parse_decimal(col("coord1")),
            "coord2": parse_decimal(col("coord2")),
        }


DEFAULT_RULES = CleaningRules()


def clean(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Normalize the city name and parse the time, location and coordinates.

    Returns any extra columns of `raw`, then the incident columns, then `time_malformed` and
    `coord_malformed`, which flag values that failed to parse. Missing values are not malformed. With
    `strict`, the first malformed value fails the run instead.
    """
    typed = raw.withColumns(
        {f"_{name}": value for name, value in rules.typed_fields().items()}
    )

    def is_malformed(name: str) -> Column:
        return col(name).isNotNull() & col(f"_{name}").isNull()

    time_malformed = is_malformed("offense_date")
    coord_malformed = is_malformed("coord1") | is_malformed("coord2")
    if strict:
        record_json = to_json(struct("crime_id", "offense_date", "coord1", "coord2"))
        parse_error = raise_error(
            concat(lit("Malformed time or coordinate in "), record_json)
        )
        # Apply the check as a filter so column pruning cannot remove it.
        typed = typed.filter(
            when(time_malformed | coord_malformed, parse_error).otherwise(True)
        )

    cleaned_columns = {
        "city": recode(col("city"), rules.city_names),
        "coord1": col("_coord1"),
        "coord2": col("_coord2"),
        "location": parse_text_map(col("location")),
        OFFENSE_TIME: col("_offense_date"),
    }
    return typed.select(
        *(name for name in raw.columns if name not in INCIDENT.names),
        *(cleaned_columns.get(name, col(name)).alias(name) for name in INCIDENT.names),
        time_malformed.alias("time_malformed"),
        coord_malformed.alias("coord_malformed"),
    )


def validate(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count missing, valid and malformed values for each typed field in a single pass."""
    field_metrics = []
    for name, parsed_value in rules.typed_fields().items():
        raw_value = col(name)
        raw = raw.withColumn(f"_{name}", when(parsed_value.isNull(), raw_value))
        malformed_value = col(f"_{name}")
        field_metrics.append(
            struct(
                lit(name).alias("field_name"),
                count_if(raw_value.isNull()).alias("missing_count"),
                (count(raw_value) - count(malformed_value)).alias("valid_count"),
                count(malformed_value).alias("malformed_count"),
                F.min(malformed_value).alias("first_malformed"),
            )
        )
    return raw.agg(array(*field_metrics).alias("findings")).select(inline("findings"))


def flatten_location(df: DataFrame) -> DataFrame:
    """Replace `location` (a map or JSON string) with latitude and longitude string columns."""
    if dict(df.dtypes)["location"] == "string":
        df = df.withColumn("location", parse_text_map(col("location")))
    position = df.columns.index("location")
    coord_columns = [
        col("location")[key].alias(f"location_{key}")
        for key in ("latitude", "longitude")
    ]
    return df.select(
        *df.columns[:position], *coord_columns, *df.columns[position + 1 :]
    )


def unpack_location(raw: DataFrame) -> DataFrame:
    """Explode `location` into one row per entry. Missing, malformed or empty locations yield one status row."""
    entries = col("entries")
    status = (
        when(col("location").isNull(), "missing")
        .when(entries.isNull(), "malformed")
        .when(size(entries) == 0, "empty")
        .otherwise("ok")
    )
    return (
        raw.withColumn("entries", parse_text_map(col("location")))
        .select("crime_id", status.alias("location_status"), entries)
        .select(
            "crime_id",
            "location_status",
            explode_outer(entries).alias("entry_key", "entry_value"),
        )
    )
