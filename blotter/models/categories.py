"""Predict an incident's category from its crime type text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    length,
    lit,
    sequence,
    substring,
    transform,
    trim,
)

from blotter.functions.dates import offense_year
from blotter.functions.numbers import weighted_mode, total
from blotter.functions.text import ascii_lower
from blotter.operators.joins import lookup_join
from blotter.schemas import CRIME_TYPE, REPORT_YEAR
from blotter.session import checkpoint_df

NGRAM_LENGTH = 5


def predict_categories(
    incidents: DataFrame, first_test_year: int = REPORT_YEAR
) -> DataFrame:
    """Predict each crime type's category, training on years before `first_test_year` and testing on the rest.

    Text is trimmed and lowercased. Values seen in training get their most frequent category. Unseen
    values are classified by character n-gram voting, which tolerates typos and extra words. Values
    with no known n-grams fall back to the most frequent category overall.
    """
    category = col("category")
    row_count = col("count")
    is_test = col("is_test")
    counts = checkpoint_df(
        incidents.filter(col(CRIME_TYPE).isNotNull())
        .groupBy(
            CRIME_TYPE, category, (offense_year() >= first_test_year).alias("is_test")
        )
        .count()
        .withColumn("wording", ascii_lower(trim(CRIME_TYPE)))
    )
    labeled = counts.filter(~is_test & category.isNotNull())
    training = labeled.groupBy("wording", category).agg(total(row_count).alias("count"))
    seen = checkpoint_df(
        training.groupBy("wording").agg(
            weighted_mode(category, row_count).alias("learned")
        )
    )
    unseen = counts.select("wording").distinct().join(seen, "wording", "left_anti")
    fallback = (
        training.groupBy(category)
        .agg(total(row_count).alias("count"))
        .agg(weighted_mode(category, row_count))
    )
    return (
        counts.join(
            seen.unionByName(_predict_by_ngram_vote(unseen, seen)), "wording", "left"
        )
        .withColumn("predicted_category", coalesce("learned", fallback.scalar()))
        .groupBy(col(CRIME_TYPE).alias("crime_type"), "predicted_category")
        .agg(
            total(row_count, category.isNull()).alias("uncategorized_rows"),
            total(row_count, is_test & category.isNotNull()).alias("test_rows"),
            total(row_count, is_test & (category == col("predicted_category"))).alias(
                "test_hits"
            ),
        )
    )


def _predict_by_ngram_vote(unseen: DataFrame, seen: DataFrame) -> DataFrame:
    """Predict a category (`learned`) for each unseen text that shares an n-gram with the training set.

    An n-gram's vote for a category is the square of that category's share of the training texts
    containing it. This downweights n-grams common to all categories, such as those in 'misdemeanor'.
    """
    share = col("count") / F.sum("count").over(Window.partitionBy("fragment"))
    votes = (
        _explode_ngrams(seen)
        .groupBy("fragment", "learned")
        .count()
        .select(
            "fragment", "learned", (share * share).cast("decimal(9,8)").alias("vote")
        )
    )
    return (
        lookup_join(_explode_ngrams(unseen), votes, ["fragment"])
        .groupBy("wording", "learned")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("wording")
        .agg(weighted_mode(col("learned"), col("votes")).alias("learned"))
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    padded = concat(lit(" "), "wording", lit(" "))
    starts = sequence(lit(1), greatest(length(padded) - NGRAM_LENGTH + 1, lit(1)))
    ngrams = transform(starts, lambda start: substring(padded, start, NGRAM_LENGTH))
    return df.withColumn("fragment", explode(array_distinct(ngrams)))
