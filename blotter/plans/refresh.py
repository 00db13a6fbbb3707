"""The daily job: ingest, load and report, in that order.

Each stage atomically overwrites its whole layer, so a run that fails at any point can be rerun,
and a month removed from the source is removed from every layer.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from blotter.operators.cleaning import DEFAULT_RULES, CleaningRules
from blotter.plans.ingest import BatchValidationError, ingest_pages
from blotter.plans.load import load_snapshot
from blotter.plans.report import publish_monthly_report
from blotter.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Warehouse table names, in the order the job writes them.
SNAPSHOT = "snapshot"
INCIDENTS = "incidents"
MONTHLY_REPORT = "monthly_type_counts"

INGEST_RETRIES = 3

Result = TypeVar("Result")


def full_refresh(
    warehouse: Warehouse,
    fetch: Callable[[], DataFrame],
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
    retry_wait_seconds: float = 5.0,
) -> dict[str, Any]:
    """Rebuild every layer from the responses that `fetch` returns, and return the ingest metrics.

    A failed fetch or ingest is retried up to three times, except on `BatchValidationError`. A stage that
    fails permanently raises, so downstream layers keep the data from the last successful run.
    """
    responses = _with_retries("fetch", fetch, retry_wait_seconds)
    snapshot = warehouse.table(SNAPSHOT)
    metrics = _with_retries(
        "ingest",
        lambda: ingest_pages(responses, snapshot, rules, strict),
        retry_wait_seconds,
    )
    rebuild_from_snapshot(warehouse)
    return metrics


def rebuild_from_snapshot(warehouse: Warehouse) -> None:
    """Rebuild the external table, the partitioned table and the report from the current snapshot."""
    incidents = warehouse.table(INCIDENTS)
    load_snapshot(warehouse.table(SNAPSHOT).data_folder(), incidents)
    publish_monthly_report(incidents.name, warehouse.table(MONTHLY_REPORT))


def _with_retries(
    stage: str, action: Callable[[], Result], wait_seconds: float
) -> Result:
    for retry in range(1, INGEST_RETRIES + 1):
        try:
            return action()
        except BatchValidationError:
            raise
        except Exception:
            log.warning(
                "The %s failed; retry %d of %d",
                stage,
                retry,
                INGEST_RETRIES,
                exc_info=True,
            )
            time.sleep(wait_seconds * retry)
    return action()
