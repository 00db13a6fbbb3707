"""Data quality audits for downloads, snapshots and the reports derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    min_by,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField

from blotter.functions.dates import (
    offense_day,
    offense_month,
    offense_year,
    seconds_between,
)
from blotter.functions.numbers import weighted_mode, total
from blotter.functions.text import recode
from blotter.operators.cleaning import CITY_NAMES
from blotter.operators.counts import filter_dated_cases
from blotter.operators.ordering import scan_in_order
from blotter.schemas import CRIME_TYPE, OFFENSE_TIME
from blotter.session import checkpoint_df
from blotter.sources.pages import select_latest_valid_pages


def audit_pages(responses: DataFrame) -> DataFrame:
    """Summarize each page's response counts, selected response, and signs of missing or duplicate records.

    `overlap_count` counts the page's case numbers that also appear on an earlier page. It is computed as
    its distinct case numbers minus those first seen on it, which avoids a self-join on case number.
    `gap_before` counts the page numbers missing immediately before this one.
    """
    case_numbers = array_distinct(array_compact("records.crime_id"))
    pages = checkpoint_df(select_latest_valid_pages(responses, ["crime_id"]))
    new_case_counts = (
        pages.select("page_no", explode(case_numbers).alias("crime_id"))
        .groupBy("crime_id")
        .agg(F.min("page_no").alias("page_no"))
        .groupBy("page_no")
        .agg(count("*").alias("new_cases"))
    )
    is_usable = col("usable_count") > 0
    summaries = pages.withColumns(
        {
            "record_count": when(is_usable, size("records")),
            "cases": when(is_usable, size(case_numbers)),
            "backwards": bitwise_not("page_no"),
        }
    ).drop("records")
    return (
        scan_in_order(summaries, keys=[], order=["backwards"], peek="page_no")
        .join(new_case_counts, "page_no", "left")
        .select(
            "page_no",
            "response_count",
            "usable_count",
            "chosen_response_id",
            "record_count",
            (col("cases") - coalesce("new_cases", lit(0))).alias("overlap_count"),
            coalesce(col("page_no") - col("next_value") - 1, lit(0)).alias(
                "gap_before"
            ),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of each column of any DataFrame.

    Each column is profiled from its own column-pruned scan. That reads a columnar file once in
    total, whereas several distinct counts in one aggregation would expand every row.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(df, field) for field in df.schema)
    )


def audit_city_spellings(
    raw_incidents: DataFrame, city_names: Mapping[str, str] = CITY_NAMES
) -> DataFrame:
    """Return each raw city spelling with its row count and cleaned value."""
    clean_city = recode(col("city"), city_names)
    return (
        raw_incidents.groupBy("city")
        .count()
        .select(
            col("city").alias("raw_city"),
            clean_city.alias("clean_city"),
            (~clean_city.eqNullSafe(col("city"))).alias("recoded"),
            col("count").alias("row_count"),
        )
    )


def find_category_conflicts(incidents: DataFrame) -> DataFrame:
    """Find monthly report rows that collapse several categories into one, and count the misclassified incidents."""
    category = col("category")
    row_count = col("count")
    return (
        incidents.groupBy(
            col(CRIME_TYPE).alias("crime_type"), offense_month(), category
        )
        .count()
        .groupBy("crime_type", "offense_month")
        .agg(
            count(category).alias("category_count"),
            F.min(category).alias("report_category"),
            weighted_mode(category, row_count).alias("majority_category"),
            (
                total(row_count, category.isNotNull()) - min_by(row_count, category)
            ).alias("misfiled_rows"),
            total(row_count, category.isNull()).alias("uncategorized_rows"),
        )
        .filter(col("category_count") > 1)
    )


def reconcile_counts(incidents: DataFrame) -> DataFrame:
    """Reconcile stored row counts, monthly and daily report totals, and distinct case counts per month."""
    has_id = col("crime_id").isNotNull()
    return (
        incidents.groupBy(offense_month(), "crime_id")
        .agg(count("*").alias("rows"), count(CRIME_TYPE).alias("typed_rows"))
        # After aggregation even a hot case number has one row per month, so the window is not skewed.
        .withColumn("months", count("*").over(Window.partitionBy("crime_id")))
        .groupBy("offense_month")
        .agg(
            total("rows").alias("row_count"),
            total("rows", has_id).alias("monthly_report_count"),
            total("typed_rows").alias("daily_report_count"),
            count("crime_id").alias("distinct_cases"),
            count_if(has_id & (col("months") > 1)).alias("cases_in_other_months"),
        )
    )


def audit_placeholder_times(incidents: DataFrame) -> DataFrame:
    """Count offense times that look like placeholders for an unknown time, per year and category.

    Placeholders cluster at midnight, at noon, on the hour and on the first of the month, causing
    false peaks in hourly or daily distributions. `midnight_ratio` is the count at exactly midnight
    divided by the mean of the other 23 whole hours, so ordinary rounding gives about 1.
    """
    second_of_day = seconds_between(
        offense_day().cast("timestamp_ntz"), col(OFFENSE_TIME)
    )
    return (
        filter_dated_cases(incidents)
        .groupBy(offense_year(), "category")
        .agg(
            count("*").alias("incident_count"),
            count_if(second_of_day % 3600 == 0).alias("on_the_hour"),
            count_if(second_of_day == 12 * 3600).alias("at_noon"),
            count_if(second_of_day == 0).alias("at_midnight"),
            count_if((second_of_day == 0) & (offense_day() == offense_month())).alias(
                "at_month_start"
            ),
        )
        .withColumn(
            "midnight_ratio",
            expr("try_divide(23 * at_midnight, on_the_hour - at_midnight)"),
        )
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    column = df[df.columns.index(field.name)]
    is_comparable = "map<" not in field.dataType.simpleString()
    value_counts = df.groupBy(
        (column if is_comparable else when(column.isNotNull(), True)).alias("value")
    ).count()
    max_length = (
        F.max(length("value")) if isinstance(field.dataType, StringType) else lit(None)
    )
    return value_counts.agg(
        lit(field.name).alias("column_name"),
        total("count").alias("row_count"),
        total("count", col("value").isNotNull()).alias("non_null_count"),
        (count("value") if is_comparable else lit(None))
        .cast("long")
        .alias("distinct_count"),
        max_length.cast("int").alias("max_length"),
    )
