"""Address hotspots and co-occurrence of crime types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, count, desc, lit, max_by, when

from blotter.functions.text import is_case_number, is_known_address, normalize_address
from blotter.operators.joins import (
    null_safe_join,
    lookup_join,
    salted_many_to_many_join,
)
from blotter.operators.ordering import top_rows_per_group
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME
from blotter.session import checkpoint_df


def find_top_addresses(incidents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` blocks by incident count per category, with their cumulative share of the category."""
    counts = checkpoint_df(
        incidents.filter(col("crime_id").isNotNull())
        .groupBy("category", normalize_address(col("masked_address")).alias("address"))
        .agg(
            count("*").alias("incident_count"),
            F.max(OFFENSE_TIME).alias("last_offense"),
        )
    ).filter(is_known_address(col("address")))
    totals = counts.groupBy("category").agg(
        F.sum("incident_count").alias("category_count")
    )
    top_addresses = top_rows_per_group(
        counts, ["category"], limit, [desc("incident_count"), asc("address")]
    )
    running_total = F.sum("incident_count").over(
        Window.partitionBy("category").orderBy("rank_no")
    )
    return null_safe_join(
        top_addresses.withColumn("so_far", running_total), totals, ["category"]
    ).select(
        "category",
        "rank_no",
        "address",
        "incident_count",
        (col("so_far") / col("category_count")).alias("cumulative_share"),
        "last_offense",
    )


def mine_association_rules(
    incidents: DataFrame, min_shared_cases: int = 2
) -> DataFrame:
    """Return ordered pairs of crime types that co-occur in the same cases, with confidence and lift.

    Candidates are pruned before pairing: single-type cases and types below the minimum support are
    only counted. Since every rule needs at least two cases, the case with the most types (typically a
    catch-all case number) is excluded from the self-join and only adds 1 to pairs found in other cases.
    """
    if min_shared_cases < 2:
        raise ValueError("A rule needs at least two shared cases")
    case_types = incidents.filter(
        is_case_number(col("crime_id")) & col(CRIME_TYPE).isNotNull()
    )
    case_types = case_types.select("crime_id", col(CRIME_TYPE).alias("crime_type"))
    case_counts = checkpoint_df(_aggregate_case_types(case_types))
    total_cases = case_counts.agg(F.sum("cases")).scalar()

    multi_type_items = checkpoint_df(
        lookup_join(case_types, case_counts, ["crime_id"], "left_semi").distinct()
    )
    largest_case_id = (
        multi_type_items.groupBy("crime_id")
        .count()
        .agg(max_by("crime_id", "count"))
        .first()[0]
    )
    in_largest_case = col("crime_id").eqNullSafe(lit(largest_case_id))
    frequent_types = checkpoint_df(
        case_counts.filter(col("crime_id").isNull())
        .unionByName(multi_type_items.withColumn("cases", lit(1)))
        .groupBy("crime_type")
        .agg(F.sum("cases").alias("cases"), bool_or(in_largest_case).alias("in_widest"))
        .filter(col("cases") >= min_shared_cases)
    )

    antecedents = lookup_join(
        multi_type_items.filter(~in_largest_case),
        frequent_types,
        ["crime_type"],
        "left_semi",
    )
    consequents = antecedents.withColumnRenamed("crime_type", "other_type")
    pairs = salted_many_to_many_join(
        antecedents, consequents, ["crime_id"], col("crime_type") != col("other_type")
    )

    support_count = col("count") + (col("in_widest") & col("other_in_widest")).cast(
        "long"
    )
    confidence = support_count / col("cases")
    return (
        pairs.groupBy("crime_type", "other_type")
        .count()
        .join(frequent_types, "crime_type")
        .join(
            frequent_types.toDF("other_type", "other_cases", "other_in_widest"),
            "other_type",
        )
        .filter(support_count >= min_shared_cases)
        .select(
            "crime_type",
            "other_type",
            support_count.alias("shared_cases"),
            confidence.alias("confidence"),
            (confidence * total_cases / col("other_cases")).alias("lift"),
        )
    )


def _aggregate_case_types(case_types: DataFrame) -> DataFrame:
    """Return one row per multi-type `crime_id`, and one per `crime_type` counting its single-type `cases`."""
    single_type = when(F.min("crime_type") == F.max("crime_type"), F.min("crime_type"))
    return (
        case_types.groupBy("crime_id")
        .agg(single_type.alias("crime_type"))
        .groupBy(
            when(col("crime_type").isNull(), col("crime_id")).alias("crime_id"),
            "crime_type",
        )
        .agg(count("*").alias("cases"))
    )
