"""Time filters that enable partition pruning."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from blotter.functions.dates import date_literal
from blotter.schemas import OFFENSE_TIME


def filter_by_period(incidents: DataFrame, start: date, end: date) -> DataFrame:
    """Return the incidents from midnight on `start` (inclusive) to midnight on `end` (exclusive).

    Spark cannot infer that a partition column is derived from the timestamp, so the range filter is
    also applied to that column when present. This prunes the partitions outside the period.
    """
    offense_time = col(OFFENSE_TIME)
    predicate = (offense_time >= lit(start).cast("timestamp_ntz")) & (
        offense_time < lit(end).cast("timestamp_ntz")
    )
    for column, lower_bound in (
        ("offense_month", start.replace(day=1)),
        ("offense_day", start),
    ):
        if column in incidents.columns:
            predicate &= (col(column) >= lower_bound) & (col(column) < end)
    return incidents.filter(predicate)


def filter_by_year(incidents: DataFrame, year: int) -> DataFrame:
    """Return the incidents in one calendar year."""
    return filter_by_period(incidents, date(year, 1, 1), date(year + 1, 1, 1))


def is_in_months(
    months: Collection[date | None], column: str = "offense_month"
) -> Column:
    """Return whether `column` is in `months`, where None matches rows with a null timestamp."""
    matches_month = col(column).isin(
        [date_literal(month) for month in months if month is not None]
    )
    return matches_month | col(column).isNull() if None in months else matches_month


def collect_distinct_months(
    df: DataFrame, column: str = "offense_month"
) -> set[date | None]:
    """Collect the distinct months in `df` to the driver. Their cardinality is low at any data volume."""
    return {month for (month,) in df.select(column).distinct().collect()}
