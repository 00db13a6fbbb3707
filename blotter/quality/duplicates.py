"""Exact deduplication and near-duplicate detection for incident records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_entries,
    map_from_entries,
    sequence,
    sort_array,
    struct,
)

from blotter.functions.dates import seconds_between, time_bucket
from blotter.functions.text import is_known_address, normalize_address
from blotter.operators.joins import salted_many_to_many_join
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME
from blotter.session import checkpoint_df

DUPLICATE_REPORT_WINDOW = timedelta(minutes=30)

# Wider time buckets replicate fewer reports into the next bucket, but compare more non-matching pairs.
WINDOWS_PER_BUCKET = 4


def deduplicate_with_counts(incidents: DataFrame) -> DataFrame:
    """Drop exact duplicates and record each row's number of occurrences in `copies`.

    Spark cannot group by a map, so locations are compared as their sorted entries. Grouping also normalizes
    -0.0 to 0.0, so coordinates are taken from the rows rather than the grouping key.
    """
    double_columns = [
        name for name, data_type in incidents.dtypes if data_type == "double"
    ]
    return (
        incidents.withColumn("location", sort_array(map_entries("location")))
        .groupBy(*incidents.columns)
        .agg(
            count("*").alias("copies"),
            struct(*(F.min(name).alias(name) for name in double_columns)).alias(
                "_stored"
            ),
        )
        .withColumns(
            {
                "location": map_from_entries("location"),
                **{name: col("_stored")[name] for name in double_columns},
            }
        )
        .drop("_stored")
    )


def find_duplicate_reports(
    incidents: DataFrame, max_gap: timedelta = DUPLICATE_REPORT_WINDOW
) -> DataFrame:
    """Find pairs of case numbers with offenses of the same type, at the same block, at most `max_gap` apart.

    The range join is keyed on block, type and time bucket, so its cost scales with the number of
    matches rather than quadratically with a busy block's reports. Only the first and last report
    per case and second are kept, since no other can give the minimum gap.
    """
    offense_time = col(OFFENSE_TIME)
    reports = checkpoint_df(
        incidents.dropna(
            subset=["crime_id", CRIME_TYPE, "masked_address", OFFENSE_TIME]
        )
        .groupBy(
            normalize_address(col("masked_address")).alias("address"),
            CRIME_TYPE,
            "crime_id",
            time_bucket(offense_time, timedelta(seconds=1)).alias("second"),
        )
        .agg(F.min(offense_time).alias("first"), F.max(offense_time).alias("last"))
    ).filter(is_known_address(col("address")))

    report = struct("crime_id", "first", "last")
    bucket_width = WINDOWS_PER_BUCKET * max_gap
    start_bucket = time_bucket(col("first"), bucket_width)
    end_bucket = time_bucket(col("last") + max_gap, bucket_width)
    earlier = reports.select(
        "address",
        CRIME_TYPE,
        report.alias("a"),
        explode(sequence(start_bucket, end_bucket)).alias("interval"),
    )
    later = reports.select(
        "address", CRIME_TYPE, report.alias("b"), start_bucket.alias("interval")
    )
    a, b = col("a"), col("b")
    is_match = (a["crime_id"] != b["crime_id"]) & b["first"].between(
        a["first"], a["last"] + max_gap
    )
    return (
        salted_many_to_many_join(
            later, earlier, ["interval", "address", CRIME_TYPE], is_match
        )
        .groupBy(
            least(a["crime_id"], b["crime_id"]).alias("first_id"),
            greatest(a["crime_id"], b["crime_id"]).alias("second_id"),
        )
        .agg(
            F.min(greatest(seconds_between(a["last"], b["first"]), lit(0))).alias(
                "gap_seconds"
            )
        )
    )
