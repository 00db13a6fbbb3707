"""Queries that read and clean the input datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from blotter.operators.cleaning import clean, flatten_location, unpack_location
from blotter.schemas import CRIME_TYPE, INCIDENT, drop_fields
from blotter.sources.inputs import input_path, read_input, read_parquet
from blotter.sources.lines import parse_and_quarantine
from blotter.sources.pages import take_first_records, extract_page_records
from blotter.sources.tables import Warehouse


def source_paged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from paginated API responses, with the ten source fields as strings."""
    return flatten_location(
        extract_page_records(read_input(spark, data_dir, "api_pages"))
    )


def trial_fetch(spark: SparkSession, data_dir: str, limit: int = 300) -> DataFrame:
    """Read the first `limit` records from paginated API responses as a quick preview."""
    fields = ("crime_id", "offense_date", CRIME_TYPE, "category")
    return take_first_records(read_input(spark, data_dir, "api_pages"), limit, fields)


def source_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON lines into raw records. Corrupt lines are flagged and copied to a quarantine table."""
    quarantine = Warehouse.scratch(spark).table("corrupt_lines")
    return flatten_location(
        parse_and_quarantine(read_input(spark, data_dir, "export_lines"), quarantine)
    )


def scan_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot with an explicit schema that omits `location` and adds `precinct`, which the files lack."""
    schema = drop_fields(INCIDENT, "location").add("precinct", StringType())
    return read_parquet(spark, input_path(data_dir, "incidents"), schema)


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw records: recode the city, cast timestamps and coordinates, and flag invalid values."""
    return flatten_location(clean(read_input(spark, data_dir, "raw_incidents")))


def location_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw record's nested location into one row per entry."""
    return unpack_location(read_input(spark, data_dir, "raw_incidents"))
