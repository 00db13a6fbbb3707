"""Numerical routines that run inside tasks, on one category's calendar of counts at a time."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Send these functions along with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NEWTON_ITERATIONS = 200
NEWTON_TOLERANCE = 1e-6

# How far a category is expected to stray from the city's pattern: standard deviations, log scale.
YEARLY_TREND_PRIOR_STD = 0.04
QUARTERLY_DRIFT_PRIOR_STD = 0.025
SEASONAL_PRIOR_STD = 0.1
SINGLE_MONTH_PRIOR_STD = 0.01

# The level may drift in this many recent quarters, and the trend levels off over about as many years.
DRIFT_QUARTERS = 40
TREND_YEARS = 10

# Huber's loss: beyond this many standard deviations from its fitted mean, a count pulls no harder. Counts
# are taken to vary as Poisson counts do, and by a share of their mean besides.
HUBER_THRESHOLD = 3.0
OVERDISPERSION = 0.15
IRLS_ITERATIONS = 12


def fit_poisson(
    design: np.ndarray,
    counts: np.ndarray,
    offset: np.ndarray | float = 0.0,
    ridge: np.ndarray | float = 0.0,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """The coefficients of a Poisson regression with log link, by Newton's method.

    The first column of `design` is the intercept. `ridge` is each coefficient's prior precision; 0
    gives plain maximum likelihood. Raises ArithmeticError if the fit does not converge.
    """
    counts = counts * weights
    offset = offset + np.log(weights)
    ridge = np.broadcast_to(ridge, design.shape[1])
    coefficients = np.zeros(design.shape[1])
    coefficients[0] = np.log(counts.mean() / np.mean(np.exp(offset)))
    for _ in range(MAX_NEWTON_ITERATIONS):
        means = np.exp(offset + design @ coefficients)
        gradient = design.T @ (counts - means) - ridge * coefficients
        curvature = (design.T * means) @ design + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        change = design @ step
        # No mean may grow by more than a factor of e at once, or a spike could make the step overshoot.
        coefficients += step / max(1.0, change.max())
        if np.abs(change).max() < NEWTON_TOLERANCE:
            return coefficients
    raise ArithmeticError(
        f"The Poisson regression did not converge in {MAX_NEWTON_ITERATIONS} steps"
    )


def median_polish(
    table: np.ndarray, sweeps: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tukey's split of a table into row effects, column effects and residuals, rows first."""
    residuals = table.astype(float)
    row_effects = np.zeros(table.shape[0])
    column_effects = np.zeros(table.shape[1])
    for _ in range(sweeps):
        row_medians = np.median(residuals, axis=1)
        residuals -= row_medians[:, None]
        column_medians = np.median(residuals, axis=0)
        residuals -= column_medians
        row_effects += row_medians
        column_effects += column_medians
    return row_effects, column_effects, residuals


def compute_huber_weights(counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The weight of each count in the next round of a robust fit: 1, unless it lies far from its mean."""
    limit = HUBER_THRESHOLD * np.sqrt(1 + means + (OVERDISPERSION * means) ** 2)
    return limit / np.maximum(np.abs(counts - means), limit)


def fit_levels_and_seasonality(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A robust fit of a table of years by months as each year's level times each month's share.

    A peak that returns every year becomes part of the season. A single bulk entry hardly moves either.
    """
    levels = 12 * np.median(table, axis=1) + 1
    season = np.full(12, 1 / 12)
    for _ in range(IRLS_ITERATIONS):
        weights = compute_huber_weights(table, np.outer(levels, season))
        season = ((weights * table).sum(axis=0) + 1) / (levels @ weights + 12)
        season /= season.sum()
        levels = (weights * table).sum(axis=1) / (weights @ season)
    return levels, season


def estimate_robust_shares(
    counts: np.ndarray, exposures: np.ndarray, fading: np.ndarray
) -> np.ndarray:
    """For each row of yearly `counts`, its share of the years' `exposures`, each year weighted by `fading`."""
    shares = counts[:, -1] / exposures[-1]
    for _ in range(IRLS_ITERATIONS):
        weights = fading * compute_huber_weights(counts, np.outer(shares, exposures))
        shares = (weights * counts).sum(axis=1) / (weights @ exposures)
    return shares


def forecast_next_year(
    years: np.ndarray,
    table: np.ndarray,
    city_levels: np.ndarray,
    city_season: np.ndarray,
) -> np.ndarray:
    """The expected monthly counts of year 0, from a category's `table` of the negative `years` by months.

    The city's level and season are the exposure, and the city is expected to stay at its latest level.
    """
    months = (12 * np.append(years, 0)[:, None] + np.arange(12)).reshape(-1)
    offset = np.log(
        np.outer(np.append(city_levels, city_levels[-1]), city_season)
    ).reshape(-1)
    levels, season = fit_levels_and_seasonality(table)
    # A month, or the step to a new year, may stray further where the category departs from the city beyond chance.
    own_season = _soft_threshold_log_ratios(
        np.log(season / city_season), levels.sum() * np.maximum(season, city_season)
    )
    shares = (levels + 0.5) / city_levels
    evidence = np.maximum(shares[1:], shares[:-1]) * np.minimum(
        city_levels[1:], city_levels[:-1]
    )
    breaks = _soft_threshold_log_ratios(np.diff(np.log(shares)), evidence)
    angle = 2 * np.pi * months / 12
    terms = [
        (np.ones((len(months), 1)), np.inf),
        (
            TREND_YEARS * np.tanh(months[:, None] / (12 * TREND_YEARS)),
            YEARLY_TREND_PRIOR_STD,
        ),
        (
            months[:, None] >= -3 * np.arange(1, DRIFT_QUARTERS + 1),
            QUARTERLY_DRIFT_PRIOR_STD,
        ),
        (np.column_stack([np.sin(angle), np.cos(angle)]), SEASONAL_PRIOR_STD),
        (np.eye(12)[months % 12], np.hypot(SINGLE_MONTH_PRIOR_STD, own_season)),
        (months[:, None] >= 12 * years[1:][breaks > 0], breaks[breaks > 0]),
    ]
    design = np.hstack([columns for columns, _ in terms])
    ridge = np.concatenate(
        [np.broadcast_to(spread**-2, columns.shape[1]) for columns, spread in terms]
    )
    counts = table.reshape(-1)
    means = np.outer(levels, season).reshape(-1)
    for _ in range(IRLS_ITERATIONS):
        coefficients = fit_poisson(
            design[:-12],
            counts,
            offset[:-12],
            ridge,
            compute_huber_weights(counts, means),
        )
        means, expected = np.split(
            np.exp(offset + design @ coefficients), [len(counts)]
        )
    return expected


def _soft_threshold_log_ratios(
    log_ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """The size of each log ratio, less what the variation of the `counts` behind it can explain."""
    return np.sqrt(
        np.maximum(log_ratios**2 - HUBER_THRESHOLD**2 / counts - OVERDISPERSION**2, 0)
    )
