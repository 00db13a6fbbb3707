"""Catalog helpers for external tables over existing Parquet files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.sources.files import Folder

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_name(name: str) -> str:
    """Quote a table or database name, optionally qualified, as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_values(partition_path: str) -> dict[str, str | None]:
    """The values that a partition path such as `offense_month=2022-01-01/run_no=3` stands for."""
    pairs = (segment.split("=", 1) for segment in partition_path.split("/") if segment)
    return {
        column: None if value == NULL_PARTITION else unquote(value)
        for column, value in pairs
    }


def find_partitions(
    spark: SparkSession, location: str, partition_by: Sequence[str]
) -> dict[str, str]:
    """Discover the partitions under `location` and map each relative path to its full URI."""
    if not partition_by:
        return {}
    folder = Folder(spark, location)
    partition_paths = folder.glob("/".join(f"{column}=*" for column in partition_by))
    return {path: f"{folder.uri}/{path}" for path in partition_paths}


def create_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
    partitions: Mapping[str, str] | None = None,
    comment: str = "",
) -> None:
    """Create or replace the external table `name` over the Parquet files at `location`, without copying them.

    By default, the schema is inferred from the files and partitions are discovered under `location`. The
    table is built under a staging name and then renamed, so readers never see a partially registered table.
    """
    schema = schema or spark.read.parquet(location).schema
    if partitions is None:
        partitions = find_partitions(spark, location, partition_by)
    schema_ddl = schema.toNullable().toDDL()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        if partition_by
        else ""
    )
    staging_name = f"{name}__draft"
    drop_external_table(spark, staging_name)
    spark.sql(
        f"CREATE TABLE {quote_name(staging_name)} ({schema_ddl}) USING parquet {partition_clause} "
        f"LOCATION {quote_sql_string(Folder(spark, location).uri)} COMMENT {quote_sql_string(comment)}"
    )
    add_partitions(spark, staging_name, partitions)
    drop_external_table(spark, name)
    spark.sql(f"ALTER TABLE {quote_name(staging_name)} RENAME TO {quote_name(name)}")


def add_partitions(
    spark: SparkSession, name: str, partitions: Mapping[str, str]
) -> None:
    """Register `partitions`, a mapping of partition path to location, with the table."""
    clauses = []
    for partition_path, location in partitions.items():
        partition_spec = ", ".join(
            f"{quote_name(column)} = {'NULL' if value is None else quote_sql_string(value)}"
            for column, value in partition_values(partition_path).items()
        )
        clauses.append(
            f"PARTITION ({partition_spec}) LOCATION {quote_sql_string(location)}"
        )
    if clauses:
        spark.sql(
            f"ALTER TABLE {quote_name(name)} ADD IF NOT EXISTS {' '.join(clauses)}"
        )


def set_comment(spark: SparkSession, name: str, comment: str) -> None:
    """Replace the table's comment."""
    spark.sql(f"COMMENT ON TABLE {quote_name(name)} IS {quote_sql_string(comment)}")


def refresh_external_table(spark: SparkSession, name: str) -> None:
    """Recover partitions and refresh table metadata to pick up newly added files."""
    if any(
        column.isPartition for column in spark.catalog.listColumns(quote_name(name))
    ):
        spark.catalog.recoverPartitions(quote_name(name))
    spark.catalog.refreshTable(quote_name(name))


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table, keeping its files. Reject managed tables, since their files would be deleted."""
    if not spark.catalog.tableExists(quote_name(name)):
        return
    if spark.catalog.getTable(quote_name(name)).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    spark.sql(f"DROP TABLE {quote_name(name)}")


def read_table(
    spark: SparkSession, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. If `schema` is given, select, reorder and cast the columns to match it."""
    df = spark.table(quote_name(name))
    return df if schema is None else df.to(schema)
