"""Registry of the queries that run against a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.models import queries as models
from blotter.plans import queries as plans
from blotter.quality import queries as quality
from blotter.reports import queries as reports
from blotter.sources import queries as sources
from blotter.spatial import queries as spatial
from blotter.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, plans, reports, quality, streaming, spatial, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
