"""Emerging cluster detection using a prospective space-time permutation scan (Kulldorff et al., 2005)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    current_date,
    date_sub,
    datediff,
    exp,
    explode,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from blotter.functions.dates import offense_day
from blotter.functions.geo import CELLS_PER_DEGREE, CITY, BoundingBox, grid_cell
from blotter.functions.numbers import total
from blotter.operators.counts import filter_dated_cases
from blotter.session import checkpoint_df
from blotter.spatial.grid import (
    CELL_KEYS,
    filter_geolocated_cases,
    explode_to_neighbors,
)

RECENT_DAYS = (7, 14, 28, 56, 91, 182)
ZONE_RADII = (0, 1, 2)


def detect_emerging_clusters(
    incidents: DataFrame,
    as_of: date | None = None,
    significance: float = 0.05,
    lookback_days: Sequence[int] = RECENT_DAYS,
    zone_radii: Sequence[int] = ZONE_RADII,
    bounds: BoundingBox = CITY,
) -> DataFrame:
    """Find zones where a category's recent incident count is significantly higher than expected.

    A zone is a square of cells around a center, with a radius from `zone_radii`. A period is a window
    of one of `lookback_days` ending on `as_of`, which defaults to the latest offense date, ignoring
    future dates as data entry errors. The expected count is the zone's all-time count, which adjusts
    for location, multiplied by the share of the category's city-wide incidents that fall in the
    period, which adjusts for seasonality and trend.

    `p_value` is an upper bound on the probability of such an excess anywhere in the category's scan: a
    Chernoff bound with a Bonferroni correction over zones and periods, so no simulation is needed. A zone
    is reported if `p_value` is at most `significance` and no higher-ranked zone of its category overlaps it.
    """
    cases = filter_dated_cases(filter_geolocated_cases(incidents, bounds)).filter(
        col("category").isNotNull()
    )
    end_date = lit(as_of or _get_latest_offense_day(cases)).cast("date")
    age_days = datediff(end_date, offense_day())
    periods = {f"last_{days}": days for days in lookback_days}
    cells = checkpoint_df(
        cases.filter(age_days >= 0)
        .groupBy("category", *grid_cell())
        .agg(
            F.count("*").alias("ever"),
            *(count_if(age_days < days).alias(name) for name, days in periods.items()),
        )
    )
    zones = checkpoint_df(
        explode_to_neighbors(cells, max(zone_radii))
        .withColumn("reach", explode(lit(list(zone_radii))))
        .filter(col("steps") <= col("reach"))
        .groupBy("category", *CELL_KEYS, "reach")
        .agg(*(total(name).alias(name) for name in ("ever", *periods)))
    )
    citywide_shares = cells.groupBy("category").agg(
        *((total(name) / total("ever")).alias(f"{name}_share") for name in periods)
    )
    test_counts = zones.groupBy("category").agg(
        (F.count("*") * len(periods)).alias("tests")
    )

    period_scores = [
        _score_period(col(name), col("ever") * col(f"{name}_share"), col("ever"), days)
        for name, days in periods.items()
    ]
    significant_zones = checkpoint_df(
        zones.join(citywide_shares.join(test_counts, "category"), "category")
        .select(
            "category",
            *CELL_KEYS,
            "reach",
            "tests",
            inline(array(array_max(array(*period_scores)))),
        )
        .withColumn("p_value", least(lit(1.0), col("tests") * exp(-col("score"))))
        .filter(col("p_value") <= significance)
    )
    return _suppress_overlapping_zones(significant_zones, max(zone_radii)).select(
        "category",
        *CELL_KEYS,
        ((col("cell_row") + 0.5) / CELLS_PER_DEGREE).alias("latitude"),
        ((col("cell_col") + 0.5) / CELLS_PER_DEGREE).alias("longitude"),
        (2 * col("reach") + 1).alias("cells_across"),
        date_sub(end_date, col("days") - 1).alias("first_day"),
        end_date.alias("last_day"),
        "incident_count",
        "expected_count",
        (col("incident_count") / col("expected_count")).alias("relative_risk"),
        col("score").alias("log_likelihood_ratio"),
        "p_value",
    )


def _get_latest_offense_day(cases: DataFrame) -> date | None:
    return (
        cases.filter(offense_day() <= current_date())
        .agg(F.max(offense_day()))
        .first()[0]
    )


def _score_period(
    observed: Column, expected: Column, zone_total: Column, days: int
) -> Column:
    """Return a struct of a period's counts that sorts by binomial log-likelihood ratio (0 if there is no excess)."""

    def llr_term(count: Column, mean: Column) -> Column:
        return coalesce(count * log(try_divide(count, mean)), lit(0.0))

    score = when(
        observed > expected,
        llr_term(observed, expected)
        + llr_term(zone_total - observed, zone_total - expected),
    )
    return struct(
        score.otherwise(0.0).alias("score"),
        lit(days).alias("days"),
        observed.alias("incident_count"),
        expected.alias("expected_count"),
    )


def _suppress_overlapping_zones(zones: DataFrame, max_radius: int) -> DataFrame:
    """Keep only the zones that rank highest for their category in every cell they cover."""
    zones = zones.withColumn(
        "strength", struct("score", (-col("reach")).alias("tightness"), *CELL_KEYS)
    )
    top_ranked_cell_counts = (
        explode_to_neighbors(zones, max_radius)
        .filter(col("steps") <= col("reach"))
        .groupBy("category", *CELL_KEYS)
        .agg(F.max("strength").alias("strength"))
        .groupBy("category", "strength")
        .agg(F.count("*").alias("cells_won"))
    )
    return zones.join(top_ranked_cell_counts, ["category", "strength"]).filter(
        col("cells_won") == (2 * col("reach") + 1) ** 2
    )
