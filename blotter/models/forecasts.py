"""One-year-ahead forecasts, with actual counts and a naive prior-year baseline for comparison."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    map_keys,
    pandas_udf,
    struct,
)

from blotter.functions.dates import offense_month
from blotter.functions.geo import CITY, BoundingBox, grid_cell
from blotter.functions.numbers import total
from blotter.models.fitting import (
    fit_levels_and_seasonality,
    forecast_next_year,
    estimate_robust_shares,
)
from blotter.operators.counts import count_dated_cases
from blotter.schemas import REPORT_YEAR
from blotter.session import checkpoint_df
from blotter.spatial.grid import CELL_KEYS, filter_geolocated_cases

# Candidate decay factors: the weight of a year relative to the following year.
YEARLY_DECAYS = (0.9, 0.7, 0.5, 0.3, 0.1)

MONTHLY_FORECAST_SCHEMA = "category string, offense_month date, forecast_count double, actual_count long, naive_count long"


def forecast_categories(incidents: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Forecast each category's monthly counts for `year` from all prior years.

    The model is a robust Poisson regression with the citywide level and seasonality as exposure, so
    sparse years carry little weight. It includes category-specific trend, level drift and seasonality
    terms. All three are shrunk towards zero, so rare categories follow the citywide baseline and
    common ones follow their own history.
    """
    counts = checkpoint_df(count_dated_cases(incidents, "category", offense_month()))
    years, city_levels, city_seasonality = _fit_city_baseline(counts, year)

    def forecast_group(key: tuple, observed: pd.DataFrame) -> pd.DataFrame:
        target_months = np.datetime64(f"{year:04d}-01") + np.arange(12)
        month_offsets = (
            observed["offense_month"].to_numpy("datetime64[M]") - target_months[0]
        ).astype(int)
        series = observed["incident_count"].set_axis(month_offsets)
        if series.index.min() >= 0:
            return pd.DataFrame()
        training_offsets = 12 * (years[:, None] - year) + np.arange(12)
        table = (
            series.reindex(training_offsets.reshape(-1), fill_value=0)
            .to_numpy()
            .reshape(training_offsets.shape)
        )
        predicted = forecast_next_year(
            years - year, table, city_levels, city_seasonality
        )
        naive, actual = np.split(
            series.reindex(range(-12, 12), fill_value=0).to_numpy(), 2
        )
        return pd.DataFrame(
            zip([key[0]] * 12, target_months.tolist(), predicted, actual, naive)
        )

    return (
        counts.where(col("category").isNotNull())
        .groupBy("category")
        .applyInPandas(forecast_group, MONTHLY_FORECAST_SCHEMA)
    )


def forecast_cells(
    incidents: DataFrame, year: int = REPORT_YEAR, bounds: BoundingBox = CITY
) -> DataFrame:
    """Forecast each grid cell's count for `year` from all prior years.

    Each cell is assumed to keep its share of citywide incidents, estimated as a robust, exponentially
    weighted average. The decay factor is selected by backtesting on the last training year.
    """
    counts = checkpoint_df(
        count_dated_cases(
            filter_geolocated_cases(incidents, bounds), *grid_cell(), offense_month()
        )
    )
    years, levels, _ = _fit_city_baseline(counts, year)
    cells = (
        counts.groupBy(*CELL_KEYS, F.year("offense_month").alias("year"))
        .agg(total("incident_count").alias("incident_count"))
        .groupBy(*CELL_KEYS)
        .agg(
            map_from_entries(collect_list(struct("year", "incident_count"))).alias(
                "history"
            )
        )
        .where(array_min(map_keys("history")) < year)
    )
    decay = YEARLY_DECAYS[0]
    if len(years) > 2:
        backtests = cells.withColumn(
            "trials", _cell_forecasts(years[:-1], levels[:-1], YEARLY_DECAYS)
        )
        errors = [
            total(F.abs(col("trials")[i] - _count_in_year(years[-1])))
            for i in range(len(YEARLY_DECAYS))
        ]
        decay = YEARLY_DECAYS[np.argmin(backtests.agg(*errors).first())]
    return cells.select(
        *CELL_KEYS,
        _cell_forecasts(years, levels, [decay])[0].alias("forecast_count"),
        _count_in_year(year).alias("actual_count"),
        _count_in_year(year - 1).alias("naive_count"),
    )


def _fit_city_baseline(
    counts: DataFrame, year: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the years with incidents before `year`, their citywide levels, and the citywide seasonality."""
    counts_by_year = defaultdict(lambda: np.zeros(12))
    totals = (
        counts.where(F.year("offense_month") < year)
        .groupBy("offense_month")
        .agg(total("incident_count"))
    )
    for month, count in totals.collect():
        counts_by_year[month.year][month.month - 1] = count
    years = np.array(sorted(counts_by_year), int)
    return years, *fit_levels_and_seasonality(
        np.reshape([counts_by_year[past_year] for past_year in years], (-1, 12))
    )


def _count_in_year(year: int) -> Column:
    return coalesce(col("history")[int(year)], lit(0))


def _cell_forecasts(
    years: np.ndarray, levels: np.ndarray, decays: Sequence[float]
) -> Column:
    """Return one forecast per decay factor: the cell's share of the citywide `levels` times the latest level."""

    def forecast_batch(histories: pd.Series) -> pd.Series:
        counts = np.stack(histories)
        shares = [
            estimate_robust_shares(counts, levels, decay ** (years[-1] - years))
            for decay in decays
        ]
        # Approximate the Poisson median from the mean, since the median minimizes absolute error.
        return pd.Series(list(np.floor(np.column_stack(shares) * levels[-1] + 1 / 3)))

    return pandas_udf(forecast_batch, "array<double>")(
        array(*map(_count_in_year, years)).cast("array<long>")
    )
