"""Parse raw JSON Lines files into one row per record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamReader

from blotter.functions.json_text import parse_record
from blotter.schemas import SOURCE_FIELDS
from blotter.session import checkpoint_df
from blotter.sources.tables import Table


def read_line_files(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Read JSON Lines files into `file_name` and `payload` columns using a batch or streaming `reader`."""
    return reader.text(location).select(
        "_metadata.file_name", col("value").alias("payload")
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines whose `payload` is null, empty or only whitespace."""
    return lines.filter(col("payload").rlike(r"\S"))


def parse_lines(lines: DataFrame, fields: Sequence[str] = SOURCE_FIELDS) -> DataFrame:
    """Add `is_corrupt` and the parsed `fields` to each line. Only corrupt lines keep their `payload`.

    A line is corrupt, and its fields are null, unless its `payload` is exactly one complete JSON object.
    """
    is_corrupt = col("record").isNull()
    parsed = lines.withColumn("record", parse_record(col("payload"), fields))
    parsed = parsed.withColumn("payload", when(is_corrupt, col("payload")))
    return parsed.select(*lines.columns, is_corrupt.alias("is_corrupt"), "record.*")


def parse_and_quarantine(
    lines: DataFrame, quarantine_table: Table, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Parse non-blank lines once and overwrite the quarantine table with the corrupt ones.

    Return all non-blank lines, with `is_corrupt` and the parsed `fields` in place of the payload.
    """
    parsed = checkpoint_df(parse_lines(drop_blank_lines(lines), fields))
    quarantine_table.replace(
        parsed.filter("is_corrupt").select(*lines.columns).hint("rebalance")
    )
    return parsed.drop("payload")
