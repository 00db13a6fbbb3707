"""Detect benchmark contamination in documents to keep evaluation data out of the training set.

An item-sized window slides over each document one word at a time. Windows and items are fingerprinted
with SimHash over their weighted word shingles. A multi-index Hamming search pairs each window with
same-sized items that have a nearby fingerprint, and candidates are verified by exact weighted similarity.

Only shingles that occur in the benchmark can contribute to a match, so documents are first filtered to
those shingles, without a shuffle. Windows with too little matched weight to reach the threshold are
pruned before fingerprinting. Neither step introduces false negatives. Everything is built-in Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_remove,
    array_repeat,
    array_size,
    array_union,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from blotter.llm.rows import document_key, pack_rows, unpack_rows
from blotter.llm.simhash import (
    NUM_ACCUMULATORS,
    HammingIndex,
    bit_votes,
    add_fingerprint,
)
from blotter.operators.joins import lookup_join
from blotter.session import (
    checkpoint_with_metric,
    checkpoint_df,
    get_shuffle_partitions,
)

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Number of window start positions per chunk. Chunking limits the row size for very long documents.
CHUNK_SIZE = 2048

# The Bloom filter over the benchmark shingles has at most 2^21 64-bit words.
BLOOM_ADDRESS_BITS = 21

# A weighted shingle is packed into one long: the shingle hash with these low bits replaced by its weight.
WEIGHT_MASK = 63


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching a document window to a benchmark item."""

    shingle_words: int = 5
    threshold: float = 0.8
    index: HammingIndex = HammingIndex()


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and matching item in `benchmark_df` (`item_id`, `text`).

    The output has `doc_id`, `item_id`, and the best window's `similarity`, zero-based `first_word` and
    Hamming `distance`. Ties go to the earliest window. Words are lowercased runs of letters and digits.
    Similarity is the weighted Jaccard index of the shingles. Each shingle has an IDF weight of
    floor(1 + log2(total items / items containing it)), which downweights instructions shared by many
    items. Shingles absent from the benchmark get the maximum weight for every occurrence. Exact copies
    are always detected. Edited copies are detected if their fingerprint is within the index's Hamming
    radius, which holds for about 99% of them even at the threshold.

    Text shorter than a shingle is treated as a single shingle, so such an item only matches documents
    with no other content. Null texts and texts without words never match. Duplicate rows are counted
    once, and other columns are not read.
    """
    return _find_best_windows(documents_df, benchmark_df, config).select(
        "key.doc_id", "item.item_id", "similarity", "first_word", "distance"
    )


def drop_contaminated_documents(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the remaining rows unchanged."""
    contaminated_keys_df = (
        _find_best_windows(documents_df, benchmark_df, config).select("key").distinct()
    )
    return unpack_rows(
        lookup_join(
            pack_rows(documents_df, document_key()),
            contaminated_keys_df,
            ["key"],
            "left_anti",
        )
    )


def _find_best_windows(
    documents_df: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("key")
    item_texts_df, n_items = checkpoint_with_metric(
        benchmark_df.select(item_key, "text").distinct(), count("*")
    )
    item_shingles_df = _explode_shingles(item_texts_df, config.shingle_words)
    idf_weight = length(F.bin(floor(n_items / count_distinct("key"))))
    weights_df = checkpoint_df(
        item_shingles_df.groupBy("shingle").agg(idf_weight.alias("weight"))
    )
    items_df, window_sizes = checkpoint_with_metric(
        _fingerprint_items(lookup_join(item_shingles_df, weights_df, ["shingle"])),
        collect_set("size"),
    )

    doc_shingles_df = _explode_shingles(
        documents_df.select(document_key(), "text"), config.shingle_words
    )
    hits_df = lookup_join(
        checkpoint_df(_apply_bloom_filter(doc_shingles_df, weights_df).distinct()),
        weights_df,
        ["shingle"],
    )
    windows_df = _build_candidate_windows(
        hits_df, sorted(window_sizes) or [1], n_items.bit_length(), config.threshold
    )
    candidates_df = config.index.join(
        windows_df, items_df.select("item", "size", "fingerprint"), ["size"]
    )

    pairs_df = lookup_join(
        candidates_df,
        items_df.select("item", col("shingles").alias("item_shingles")),
        ["item"],
    )
    intersection_weight = _total_weight(array_intersect("shingles", "item_shingles"))
    union_weight = _total_weight(array_union("shingles", "item_shingles")) + col(
        "foreign_weight"
    )
    window_struct = struct("similarity", "first_word", "distance")
    return (
        pairs_df.withColumn("similarity", intersection_weight / union_weight)
        .groupBy("key", "item")
        .agg(
            max_by(window_struct, struct("similarity", -col("first_word"))).alias(
                "best"
            )
        )
        .select("key", "item", "best.*")
        .filter(col("similarity") >= config.threshold)
    )


def _explode_shingles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per hashed `shingle`, with its `position` and the text's `key` and shingle count (`size`)."""
    n_words = array_size("words")
    n_shingles = when(n_words > 0, greatest(n_words - shingle_words + 1, lit(1)))
    shingle_hash = xxhash64(
        *(get("words", col("position") + offset) for offset in range(shingle_words))
    )
    return (
        texts_df.select(
            "key",
            array_remove(split(lower("text"), WORD_SEPARATOR_PATTERN), "").alias(
                "words"
            ),
        )
        .select("key", "words", n_shingles.alias("size"))
        .withColumn("position", explode(sequence(lit(0), col("size") - 1)))
        .select("key", "size", "position", shingle_hash.alias("shingle"))
    )


def _apply_bloom_filter(
    shingles_df: DataFrame, benchmark_shingles_df: DataFrame
) -> DataFrame:
    """Keep rows whose `shingle` is in `benchmark_shingles_df`, plus a few false positives.

    Uses a blocked Bloom filter that sets three bits in one word per shingle. Its size is bounded, so the
    corpus shingles are not shuffled even when the benchmark is too large to broadcast.
    """
    word_index = shiftrightunsigned("shingle", 64 - BLOOM_ADDRESS_BITS).alias("word_no")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter_df = broadcast(
        benchmark_shingles_df.groupBy(word_index).agg(bit_or(bit_mask).alias("word"))
    )
    probed_df = shingles_df.select("*", word_index).join(bloom_filter_df, "word_no")
    return probed_df.filter(col("word").bitwiseAND(bit_mask) == bit_mask).select(
        *shingles_df.columns
    )


def _weighted_shingle() -> Column:
    return col("shingle").bitwiseAND(~WEIGHT_MASK).bitwiseOR(col("weight"))


def _total_weight(shingles: Column) -> Column:
    return aggregate(
        shingles,
        lit(0).cast("long"),
        lambda acc, shingle: acc + shingle.bitwiseAND(WEIGHT_MASK),
    )


def _fingerprint_items(shingles_df: DataFrame) -> DataFrame:
    """Return one row per `item` with its `size`, SimHash `fingerprint` and weighted `shingles`."""
    vote_sums = array(*(F.sum(vote) for vote in bit_votes("shingle", "weight")))
    by_item = shingles_df.groupBy(col("key").alias("item"), "size")
    items_df = by_item.agg(
        vote_sums.alias("tallies"), collect_set(_weighted_shingle()).alias("shingles")
    )
    return add_fingerprint(items_df, lambda i: get("tallies", i)).drop("tallies")


def _build_candidate_windows(
    hits_df: DataFrame, window_sizes: list[int], unmatched_weight: int, threshold: float
) -> DataFrame:
    """Return windows of the given sizes that can reach `threshold`, each with its `fingerprint` and `shingles`.

    `hits_df` holds the document shingles that also occur in the benchmark. Only windows starting at a hit are
    needed: shifting any other window forward to its first hit can only replace unmatched shingles with hits.
    """
    end_offset = least(
        col("first_word") + col("size") - col("positions")[0], size("hits_through")
    )
    n_hits = col("end_hit") - col("first_hit")
    start_sums = get("tallies", "first_hit")
    end_sums = get("tallies", "end_hit")
    matched_weight = get(end_sums, NUM_ACCUMULATORS - 1) - get(
        start_sums, NUM_ACCUMULATORS - 1
    )
    shingles = F.slice("shingles", col("first_hit") + 1, n_hits)
    window_struct = struct(
        shingles.alias("shingles"),
        start_sums.alias("before"),
        end_sums.alias("through"),
    )
    windows_df = (
        _group_hits_by_chunk(hits_df, window_sizes, threshold)
        .select("*", posexplode("positions").alias("first_hit", "first_word"))
        .filter(floor(col("first_word") / CHUNK_SIZE) == col("stretch"))
        .withColumn("size", explode(lit(window_sizes)))
        .withColumn("end_hit", col("hits_through")[end_offset - 1])
        .withColumn(
            "foreign_weight", (least("size", "text_size") - n_hits) * unmatched_weight
        )
        .filter(matched_weight / (matched_weight + col("foreign_weight")) >= threshold)
        # Project through a generator so the large per-chunk arrays are not carried downstream.
        .select(
            "key", "first_word", "size", "foreign_weight", inline(array(window_struct))
        )
    )
    return add_fingerprint(
        windows_df, lambda i: get("through", i) - get("before", i)
    ).drop("before", "through")


def _group_hits_by_chunk(
    hits_df: DataFrame, window_sizes: list[int], threshold: float
) -> DataFrame:
    """Return one row per document chunk (`stretch`) with the hits covered by windows starting in that chunk.

    Chunks with too few hits to reach `threshold` are dropped. `positions` and `shingles` list the hits in
    order, and `tallies[i]` is the prefix sum of the SimHash votes of the first i hits.
    `hits_through[d]` is the cumulative hit count up to d words after the first hit.
    """
    position = col("position")
    earliest_start = greatest(position - max(window_sizes) + 1, lit(0))
    chunk_ids = sequence(
        floor(earliest_start / CHUNK_SIZE), floor(position / CHUNK_SIZE)
    )
    chunk_window = Window.partitionBy("key", "size", "stretch")
    ordered_window = chunk_window.orderBy("position")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap = coalesce(lead("position").over(ordered_window) - position, lit(1))
    hit = struct(
        "position",
        _weighted_shingle().alias("shingle"),
        array(
            *(
                F.sum(vote).over(cumulative_window)
                for vote in bit_votes("shingle", "weight")
            )
        ).alias("tallies"),
        array_repeat(row_number().over(ordered_window), gap).alias("hits_through"),
    )
    return (
        hits_df.withColumn("stretch", explode(chunk_ids))
        # Set the partition count explicitly so AQE does not coalesce partitions based on their small byte size.
        .repartition(
            get_shuffle_partitions(hits_df.sparkSession), "key", "size", "stretch"
        )
        .withColumn("n_hits", count("*").over(chunk_window))
        .filter(
            col("n_hits") >= floor(threshold * least("size", lit(min(window_sizes))))
        )
        .withColumn("hit", hit)
        .groupBy("key", "size", "stretch")
        .agg(sort_array(collect_list("hit")).alias("hits"))
        .select(
            "key",
            "stretch",
            col("size").alias("text_size"),
            col("hits.position").alias("positions"),
            col("hits.shingle").alias("shingles"),
            concat(
                array(array_repeat(lit(0).cast("long"), NUM_ACCUMULATORS)),
                "hits.tallies",
            ).alias("tallies"),
            flatten("hits.hits_through").alias("hits_through"),
        )
    )
