"""Date and wall-clock timestamp helpers, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    month,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    when,
    year,
)

from blotter.schemas import OFFENSE_TIME

# yyyy-MM-ddTHH:mm:ss with up to six fractional digits. Year 0000 is not a valid calendar year.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

SUMMER_MONTHS = (6, 7, 8)


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse `text` as a timestamp in ISO format (or `time_format`), returning null if it is invalid.

    The regex check is needed because a plain cast would accept '2022' and silently drop zone offsets.
    """
    if time_format is None:
        return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    pattern = lit(time_format)
    return when(
        try_to_timestamp(text, pattern).isNotNull(), to_timestamp_ntz(text, pattern)
    )


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `F.lit`, this supports years before 1000, which typos can produce."""
    return lit(day.isoformat()).cast("date")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def offense_day() -> Column:
    """Return the calendar date of the offense."""
    return col(OFFENSE_TIME).cast("date").alias("offense_day")


def offense_month() -> Column:
    """Return the first day of the offense month."""
    return month_start(col(OFFENSE_TIME)).alias("offense_month")


def offense_year() -> Column:
    """Return the calendar year of the offense."""
    return year(col(OFFENSE_TIME).cast("date")).alias("offense_year")


def month_index(timestamp: Column) -> Column:
    """Return an index that increases by one per calendar month."""
    day = timestamp.cast("date")
    return year(day) * 12 + month(day) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from `start` to `end`."""
    return (end - start).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional wall-clock hours from `start` to `end`."""
    microseconds = ((end - start).cast("decimal(18,6)") * 10**6).cast("long")
    return microseconds / (3600 * 10**6)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`.

    Timestamps in the same bucket are less than `width` apart, and timestamps at most `width` apart fall
    in the same or adjacent buckets. This lets a time range join run as an equi-join.
    """
    seconds = seconds_between(lit("0001-01-01").cast("timestamp_ntz"), timestamp)
    return floor(seconds / width.total_seconds())
