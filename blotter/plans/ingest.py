"""Ingest fetched records into the cleaned, gzip-compressed Parquet snapshot."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from blotter.operators.cleaning import DEFAULT_RULES, CleaningRules, clean, validate
from blotter.schemas import INCIDENT
from blotter.session import checkpoint_df
from blotter.sources.layouts import Layout
from blotter.sources.lines import parse_and_quarantine
from blotter.sources.pages import select_latest_valid_pages, explode_pages
from blotter.sources.tables import Table

log = logging.getLogger(__name__)

SNAPSHOT_LAYOUT = Layout(compression="gzip")

# Ingest metrics that count data quality errors.
ERROR_METRICS = ("unusable_pages", "malformed_times", "malformed_coordinates")


class BatchValidationError(ValueError):
    """Raised when the input fails validation. The previous snapshot is left unchanged."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


def write_snapshot(incidents: DataFrame, snapshot: Table) -> None:
    """Overwrite the snapshot with already cleaned rows."""
    snapshot.replace(incidents.select(*INCIDENT.names), SNAPSHOT_LAYOUT)


def ingest_pages(
    responses: DataFrame,
    snapshot: Table,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> dict[str, Any]:
    """Overwrite the snapshot with the records of a paginated download, and return the ingest metrics.

    Unusable pages are skipped and malformed values become null. With `strict`, either one
    raises `BatchValidationError` instead.
    """
    unusable_page = when(col("usable_count") == 0, col("page_no"))
    page_observation = Observation()
    pages = select_latest_valid_pages(responses).observe(
        page_observation,
        count("*").alias("pages"),
        count(unusable_page).alias("unusable_pages"),
        F.min(unusable_page).alias("first_unusable_page"),
    )
    return _clean_and_publish(
        explode_pages(pages), snapshot, rules, strict, page_observation
    )


def ingest_records(
    raw: DataFrame,
    snapshot: Table,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> dict[str, Any]:
    """Ingest records already parsed into the ten source columns. Otherwise the same as `ingest_pages`."""
    return _clean_and_publish(raw, snapshot, rules, strict)


def ingest_lines(
    lines: DataFrame,
    snapshot: Table,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
) -> dict[str, Any]:
    """Ingest JSON lines as in `ingest_pages`. Corrupt lines go to the snapshot's quarantine table."""
    quarantine = snapshot.companion("quarantine")
    records = parse_and_quarantine(lines, quarantine).filter("NOT is_corrupt")
    corrupt_count = quarantine.read().count()
    if strict and corrupt_count:
        raise BatchValidationError(
            f"{snapshot.name} was not replaced: {corrupt_count} lines are corrupt"
        )
    return {
        **_clean_and_publish(records, snapshot, rules, strict),
        "corrupt_lines": corrupt_count,
    }


def publish_if_valid(
    raw: DataFrame, snapshot: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Validate the whole batch first, and overwrite the snapshot only if no value is malformed.

    Returns the report from `validate`. An invalid batch raises `BatchValidationError` with that report,
    after scanning only three columns and writing nothing.
    """
    report = checkpoint_df(validate(raw, rules))
    malformed_counts = dict(
        report.filter("malformed_count > 0")
        .select("field_name", "malformed_count")
        .collect()
    )
    if malformed_counts:
        raise BatchValidationError(
            f"{snapshot.name} was not replaced: malformed values {malformed_counts}",
            report,
        )
    ingest_records(raw, snapshot, rules, strict=True)
    return report


def _clean_and_publish(
    raw: DataFrame,
    snapshot: Table,
    rules: CleaningRules,
    strict: bool,
    *upstream: Observation,
) -> dict[str, Any]:
    """Clean, collect metrics and write in one pass, then audit the metrics before committing."""
    record_observation = Observation()
    cleaned = clean(raw, rules).observe(
        record_observation,
        count("*").alias("records"),
        count_if("time_malformed").alias("malformed_times"),
        count_if("coord_malformed").alias("malformed_coordinates"),
    )

    def audit() -> dict[str, Any]:
        metrics = {
            name: value
            for observation in (*upstream, record_observation)
            for name, value in observation.get.items()
        }
        has_errors = any(metrics.get(name) for name in ERROR_METRICS)
        if strict and has_errors:
            raise BatchValidationError(f"{snapshot.name} was not replaced: {metrics}")
        log.log(
            logging.WARNING if has_errors else logging.INFO,
            "Ingest into %s: %s",
            snapshot.name,
            metrics,
        )
        return metrics

    snapshot.replace(cleaned.select(*INCIDENT.names), SNAPSHOT_LAYOUT, audit=audit)
    return snapshot.note()
