"""Data quality checks and repairs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import flatten_location
from blotter.plans.ingest import SNAPSHOT_LAYOUT
from blotter.quality import addresses, audits, duplicates, positions
from blotter.sources.inputs import input_path, read_input, read_parquet
from blotter.sources.tables import Warehouse


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a download for failed, retried, missing and overlapping pages."""
    return audits.audit_pages(read_input(spark, data_dir, "api_pages"))


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each snapshot column, using the stored schema."""
    return audits.profile_columns(
        read_parquet(spark, input_path(data_dir, "incidents"))
    )


def city_spelling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city spelling in the raw records with its row count and cleaned value."""
    return audits.audit_city_spellings(read_input(spark, data_dir, "raw_incidents"))


def type_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly report rows that collapse several categories into one."""
    return audits.find_category_conflicts(read_input(spark, data_dir, "incidents"))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored row counts, monthly and daily report totals, and distinct case counts per month."""
    return audits.reconcile_counts(read_input(spark, data_dir, "incidents"))


def default_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholder offense times, such as midnight, per year and category."""
    return audits.audit_placeholder_times(read_input(spark, data_dir, "incidents"))


def dedupe_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot without exact duplicates and return each row with its occurrence count."""
    snapshot = Warehouse.scratch(spark).table("deduplicated_snapshot")
    snapshot.replace(
        duplicates.deduplicate_with_counts(read_input(spark, data_dir, "incidents")),
        SNAPSHOT_LAYOUT,
    )
    return flatten_location(snapshot.read())


def probable_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of case numbers that probably describe the same offense."""
    return duplicates.find_duplicate_reports(read_input(spark, data_dir, "incidents"))


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's best available position and its source."""
    return positions.repair_positions(read_input(spark, data_dir, "incidents"))


def address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each block address to its canonical spelling."""
    return addresses.find_canonical_addresses(read_input(spark, data_dir, "incidents"))
