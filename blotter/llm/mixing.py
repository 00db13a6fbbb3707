"""Weighted source mixing with a cap on the number of epochs per source.

Only built-in Spark SQL functions are used. Text is never shuffled as long as the source table is small
enough to broadcast. To handle skew, each source is aggregated and sorted across thousands of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from blotter.functions.numbers import is_finite, total
from blotter.llm.rows import document_id, pack_rows, unpack_rows
from blotter.operators.joins import lookup_join
from blotter.operators.ordering import scan_in_order
from blotter.session import checkpoint_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's documents are split into 2**BUCKET_BITS hash buckets and ordered pseudorandomly within them.
BUCKET_BITS = 12


def plan_source_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` of each document for a mix of `share` times the corpus word count.

    `weights` has columns `source` and `weight`. Targets are proportional to the weights and capped at
    `max_epochs` times the source size; the excess is redistributed by weight until no target exceeds its cap.
    Every document is included once per full epoch of its source. For the fractional epoch, documents are
    sampled in an order determined by `seed` until the target is met to within half a document.

    Returns all input rows and columns plus `size` (word count), `source_size`, `target`, `copies` and `taken`
    (`size` times `copies`); existing columns with these names are overwritten. Null text has size 0, and a null
    source is treated as a regular source. Sources with no positive weight or no words get zero copies, and
    multiple weights for a source are summed. Duplicate rows are all counted and get the same number of copies.
    """
    plan_columns = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    planned = _add_copy_counts(documents, weights, share, max_epochs, seed)
    return unpack_rows(planned, **plan_columns, taken=col("copies") * col("size"))


def resample_documents(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated by the number of `copies` that `plan_source_mix` assigns it."""
    planned = _add_copy_counts(documents, weights, share, max_epochs, seed)
    return unpack_rows(
        planned.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` from `weights` round-robin, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    sources = sources.select(
        "source", lit(0).alias("corpus"), col("source").isNull().alias("missing")
    )
    ranked = scan_in_order(sources, ["corpus"], ["missing", "source"], peek="missing")
    weight_index = ((col("running_count") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def _add_copy_counts(
    documents: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return each packed `row` with its `size`, its source's sampling plan and its number of `copies`."""
    source_key = _source_key()
    word_count = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    sample_hash = xxhash64(lit(seed), document_id(), "text").alias("draw")
    sizes = (
        documents.select(source_key, sample_hash, word_count)
        .groupBy("source_key", "draw")
        .agg(F.sum("size").alias("size"))
    )
    sizes = checkpoint_df(sizes)

    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter(is_finite(weight) & (weight > 0))
        .groupBy(source_key)
        .agg(F.sum(weight).alias("weight"))
    )
    sources = (
        sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(valid_weights, "source_key", "left")
    )
    targets = _allocate_capped_targets(
        checkpoint_df(sources.fillna({"weight": 0.0})), share, max_epochs
    )
    targets = targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    plan = targets.join(_compute_sampling_cutoffs(sizes, targets), "source_key", "left")

    planned = lookup_join(
        pack_rows(documents, source_key, sample_hash, word_count), plan, ["source_key"]
    )
    return planned.withColumn(
        "copies", col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _allocate_capped_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` as its weight times a common scale factor, limited to its cap.

    Each water-filling iteration clamps the sources that have reached their cap and redistributes the remaining
    budget among the others. The scale factor never decreases, so the loop ends once no new source is capped.
    """
    cap = col("source_size") * float(max_epochs)
    scale, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (col("weight") > 0) & (col("weight") * scale < cap)
        is_capped = (col("weight") > 0) & ~is_uncapped
        n_uncapped, uncapped_weight, capped_size, corpus_size = sources.agg(
            count_if(is_uncapped),
            total("weight", is_uncapped),
            total("source_size", is_capped),
            total("source_size"),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return sources.select(
                "source_key",
                "source_size",
                least(col("weight") * scale, cap).alias("target"),
            )
        scale = max(
            scale, (share * corpus_size - max_epochs * capped_size) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def _compute_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's `last_draw`: the hash of the last document whose midpoint is in the fractional epoch."""
    sizes = sizes.withColumn("bucket", shiftright("draw", 64 - BUCKET_BITS))
    remaining_words = col("target") - col("epochs") * col("source_size")
    bucket_offset = F.sum("bucket_size").over(
        Window.partitionBy("source_key").orderBy("bucket")
    ) - col("bucket_size")
    buckets = (
        sizes.groupBy("source_key", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .join(targets, "source_key")
        .select(
            "source_key", "bucket", (remaining_words - bucket_offset).alias("wanted")
        )
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source_key", "bucket").orderBy("draw")
    )
    return (
        sizes.withColumn("middle", cumulative_size - col("size") / 2)
        .join(buckets, ["source_key", "bucket"])
        .filter(col("middle") < col("wanted"))
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_draw"))
    )
