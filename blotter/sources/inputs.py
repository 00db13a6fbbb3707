"""Parquet input readers. Each input is a file or directory named `<name>.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter import schemas

INPUT_SCHEMAS = {
    "incidents": schemas.INCIDENT,
    "recent_incidents": schemas.RECENT_INCIDENT,
    "raw_incidents": schemas.RAW_INCIDENT,
    "api_pages": schemas.RESPONSE,
    "export_lines": schemas.LINE,
    "incident_updates": schemas.UPDATE,
    "census_tracts": schemas.TRACT,
    "city_indicators": schemas.INDICATOR,
}


def read_parquet(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet with the given schema, or infer it from the files.

    Declared columns are matched by name. Columns missing from the files are read as null.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(location)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input `name` from `data_dir` with its declared schema."""
    return read_parquet(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])
