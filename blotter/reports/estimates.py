"""Approximate aggregates from sketches and samples, for when exact results are too expensive."""

from __future__ import annotations

import math
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    sqrt,
    substring_index,
    when,
    xxhash64,
    year,
)

from blotter.functions.dates import hours_between, offense_month, offense_year
from blotter.operators.changes import is_addition
from blotter.operators.counts import filter_dated_cases
from blotter.operators.joins import null_safe_join
from blotter.operators.ordering import top_rows_per_group
from blotter.schemas import OFFENSE_TIME
from blotter.session import checkpoint_df, get_shuffle_partitions

# 2**14 registers: 16 KB per sketch and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
DISTINCT_COUNT_COLUMNS = {
    "distinct_cases": "crime_id",
    "distinct_addresses": "masked_address",
}

# A quantile's relative rank error is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LAG_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def build_monthly_sketches(incidents: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of case numbers and addresses per category and month."""

    def build_sketch(column_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column_name).isNotNull(), xxhash64(column_name)),
            DISTINCT_SKETCH_BITS,
        )

    return (
        incidents.filter(col(OFFENSE_TIME).isNotNull())
        .groupBy("category", offense_month())
        .agg(
            *(
                build_sketch(column_name).alias(name)
                for name, column_name in DISTINCT_COUNT_COLUMNS.items()
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases and addresses at the 'category_year', 'year' and 'total' levels.

    `sketches` is the output of `build_monthly_sketches`.
    """
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    keys = ["offense_year", "category"]
    level = when(grouping("category") == 1, "year").otherwise("category_year")
    return (
        sketches.withColumn("offense_year", year("offense_month"))
        .groupingSets([keys, keys[:1]], *keys)
        .agg(level.alias("level_name"), *estimates)
        .unionByName(
            sketches.agg(lit("total").alias("level_name"), *estimates),
            allowMissingColumns=True,
        )
        .select("level_name", *keys, *DISTINCT_COUNT_COLUMNS)
    )


def estimate_lag_quantiles(updates: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in hours from offense to first publication, per category."""
    lag = hours_between(col(OFFENSE_TIME), col("published_at"))
    quantiles = percentile_approx(
        "lag", list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        updates.filter(is_addition() & col(OFFENSE_TIME).isNotNull())
        .select("update_id", "category", lag.alias("lag"))
        .distinct()
        .groupBy("category")
        .agg(
            count("*").alias("update_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def find_frequent_addresses(
    incidents: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every address with at least `min_share` of the incidents, and none with under half that share.

    Uses a fixed-size frequent-items sketch instead of counting every address; the estimation error
    is less than a quarter of `min_share`. Per-task sketches are merged in two stages, so that no
    single task has to read them all.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    merge_group = pmod(
        spark_partition_id(), get_shuffle_partitions(incidents.sparkSession)
    )
    return (
        incidents.filter(
            col("crime_id").isNotNull() & col("masked_address").isNotNull()
        )
        .select("masked_address", merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(masked_address, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("rows"),
        )
        # Without a grouping key, approx_top_k_combine fails in a task that receives no sketch.
        .groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS items"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            inline("items").alias("masked_address", "estimated_count"), "total_rows"
        )
        .filter(col("estimated_count") >= 0.75 * min_share * col("total_rows"))
    )


def estimate_category_shares(
    incidents: DataFrame, sample_modulus: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate category counts and shares, with standard errors, from a 1-in-`sample_modulus` random sample.

    `incidents` must be read directly from Parquet files or a table backed by them. Rows are sampled by
    hashing their row index and their file's path relative to the table root. Duplicates are therefore
    sampled independently, and the sample depends on neither the table location nor the input splits.
    """
    path_parts = [path.split("/") for path in incidents.inputFiles()]
    relative_depth = max(map(len, path_parts), default=0) - len(
        commonprefix([parts[:-1] for parts in path_parts])
    )
    metadata = incidents.metadataColumn("_metadata")
    row_hash = xxhash64(
        lit(seed),
        substring_index(metadata["file_path"], "/", -relative_depth),
        metadata["row_index"],
        "crime_id",
    )
    counts = checkpoint_df(
        incidents.filter(
            col("crime_id").isNotNull() & (pmod(row_hash, sample_modulus) == 0)
        )
        .groupBy("category")
        .agg(count("*").alias("sample_rows"))
    )
    sample_size = counts.agg(F.sum("sample_rows")).scalar()
    share = col("sample_rows") / sample_size
    return counts.withColumns(
        {
            "estimated_count": col("sample_rows") * sample_modulus,
            "estimated_share": share,
            "standard_error": sqrt(
                (1 - 1 / sample_modulus) * share * (1 - share) / sample_size
            ),
        }
    )


def sample_cases_by_stratum(
    incidents: DataFrame, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` cases per category and year, weighted by inverse selection probability.

    Selects the distinct cases with the smallest seeded hashes, so each is equally likely regardless
    of its row count, and the result does not depend on row order.
    """
    stratum_keys = ["category", "offense_year"]
    cases = (
        filter_dated_cases(incidents)
        .select("category", offense_year(), "crime_id")
        .distinct()
    )
    stratum_sizes = cases.groupBy(*stratum_keys).agg(count("*").alias("stratum_cases"))
    hash_order = [xxhash64(lit(seed), *cases.columns), col("crime_id")]
    sampled = top_rows_per_group(cases, stratum_keys, per_stratum, hash_order).drop(
        "rank_no"
    )
    weight = col("stratum_cases") / least("stratum_cases", lit(per_stratum))
    return null_safe_join(sampled, stratum_sizes, stratum_keys).withColumn(
        "sample_weight", weight
    )
