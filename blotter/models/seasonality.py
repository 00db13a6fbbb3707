"""Seasonal decomposition, calendar effects and change point detection for incident counts.

Only full years are used (see `find_full_years`). Each group holds the daily or monthly counts of one
category or crime type, so its size is bounded by the date range regardless of incident volume.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    struct,
)

from blotter.functions.dates import SUMMER_MONTHS, offense_day, offense_month
from blotter.models.fitting import fit_poisson, median_polish
from blotter.operators.counts import count_dated_cases, find_full_years
from blotter.schemas import CRIME_TYPE, REPORT_YEAR
from blotter.session import checkpoint_df

DAYS_PER_YEAR = 365.25

MEDIAN_POLISH_SCHEMA = (
    "category string, offense_year int, month_no int, incident_count long, "
    "year_level double, month_effect double, residual double"
)
EFFECTS_SCHEMA = (
    "category string, incident_count long, "
    "intercept double, yearly_trend double, weekend_effect double, summer_effect double"
)


def decompose_monthly_counts(
    incidents: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Decompose each category's monthly counts into yearly level, month effect and residual.

    Uses median polish, so an outlier month shows up in its residual without distorting the other terms.
    """
    counts, years = _count_in_full_years(incidents, "category", offense_month())

    def decompose_group(key: tuple, observed: pd.DataFrame) -> pd.DataFrame:
        period = pd.DatetimeIndex(observed["period"].to_numpy("datetime64[D]"))
        table = np.zeros((len(years), 12), dtype=np.int64)
        table[np.searchsorted(years, period.year), period.month - 1] = observed[
            "incident_count"
        ]
        levels, effects, residuals = median_polish(table, num_iterations)
        return pd.DataFrame(
            {
                "category": key[0],
                "offense_year": np.repeat(years, 12),
                "month_no": np.tile(np.arange(1, 13), len(years)),
                "incident_count": table.ravel(),
                "year_level": np.repeat(levels, 12),
                "month_effect": np.tile(effects, len(years)),
                "residual": residuals.ravel(),
            }
        )

    return counts.groupBy("category").applyInPandas(
        decompose_group, MEDIAN_POLISH_SCHEMA
    )


def fit_calendar_effects(
    incidents: DataFrame, origin: date = date(REPORT_YEAR, 1, 1)
) -> DataFrame:
    """Fit a per-category Poisson regression of daily counts on years since `origin`, weekend and summer.

    Effects are on the log scale. Categories are skipped unless they have at least two days with
    incidents in each weekend/summer combination, since the likelihood may otherwise have no maximum.
    """
    counts, years = _count_in_full_years(incidents, "category", offense_day())

    def fit_group(key: tuple, observed: pd.DataFrame) -> pd.DataFrame:
        year_starts = [np.datetime64(date(year, 1, 1), "Y") for year in years]
        days = np.concatenate(
            [
                np.arange(start, start + 1, dtype="datetime64[D]")
                for start in year_starts
            ]
        )
        daily_counts = np.zeros(len(days), dtype=np.int64)
        daily_counts[
            np.searchsorted(days, observed["period"].to_numpy("datetime64[D]"))
        ] = observed["incident_count"]
        is_weekend = ~np.is_busday(days)
        is_summer = pd.DatetimeIndex(days).month.isin(SUMMER_MONTHS)
        if np.bincount(2 * is_weekend + is_summer, weights=daily_counts > 0).min() < 2:
            return pd.DataFrame()
        trend = (days - np.datetime64(origin)).astype(float) / DAYS_PER_YEAR
        design = np.column_stack([np.ones(len(days)), trend, is_weekend, is_summer])
        return pd.DataFrame(
            [(key[0], daily_counts.sum(), *fit_poisson(design, daily_counts))]
        )

    return counts.groupBy("category").applyInPandas(fit_group, EFFECTS_SCHEMA)


def detect_level_shifts(incidents: DataFrame, min_segment_months: int = 6) -> DataFrame:
    """Find the single change point that minimizes squared error in each crime type's monthly series.

    With `k` of `n` months before the split, this is equivalent to maximizing
    (n * prefix_sum - k * total_sum)**2 / (k * (n - k)). Scores are compared as an integer quotient and
    a remainder, so exact ties resolve to the earliest month regardless of the magnitude of the counts.
    """
    counts, years = _count_in_full_years(incidents, CRIME_TYPE, offense_month())
    months = lit(
        [date(year, month, 1) for year in years for month in range(1, 13)]
    ).cast("array<date>")
    prefix_window = (
        Window.partitionBy(CRIME_TYPE)
        .orderBy("k")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n = 12 * len(years)
    k = col("k")
    prefix_sum = col("before")
    total_sum = col("overall")
    splits = (
        counts.groupBy(CRIME_TYPE)
        .agg(
            map_from_entries(collect_list(struct("period", "incident_count"))).alias(
                "series"
            ),
            F.sum("incident_count").alias("overall"),
        )
        .select("*", posexplode(months).alias("k", "shift_month"))
        .withColumn(
            "before",
            coalesce(
                F.sum(col("series")[col("shift_month")]).over(prefix_window), lit(0)
            ),
        )
        .where(k.between(min_segment_months, n - min_segment_months))
    )
    scaled_cusum = (n * prefix_sum - k * total_sum).cast("decimal(18,0)")
    numerator = scaled_cusum * scaled_cusum
    denominator = k * (n - k)
    score = struct(
        (numerator - numerator % denominator) / denominator,
        (numerator % denominator).cast("double") / denominator,
        -k,
    )
    split = struct(
        "shift_month",
        (prefix_sum / k).alias("mean_before"),
        ((total_sum - prefix_sum) / (n - k)).alias("mean_after"),
    )
    best_splits = splits.groupBy(col(CRIME_TYPE).alias("crime_type")).agg(
        max_by(split, score).alias("best")
    )
    return best_splits.select("crime_type", "best.*")


def _count_in_full_years(
    incidents: DataFrame, key: str, period: Column
) -> tuple[DataFrame, list[int]]:
    """Return counts per non-null `key` and `period` for full years only, and the list of those years."""
    counts = checkpoint_df(count_dated_cases(incidents, key, period.alias("period")))
    years = find_full_years(counts, F.year("period"))
    return counts.where(col(key).isNotNull() & F.year("period").isin(years)), years
