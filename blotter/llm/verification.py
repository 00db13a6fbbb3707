"""Exact comparison of the shingle sets within groups of any size, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from blotter.llm.arrays import (
    Batches,
    distinct,
    lookup_sorted,
    lengths_to_offsets,
    split_batches,
    span_sums,
)
from blotter.llm.sketches import build_shingle_sets
from blotter.operators.joins import lookup_join
from blotter.session import checkpoint_df, get_shuffle_partitions

# A tile compares two blocks, each limited to roughly this many texts and shingles.
TEXTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 500_000

TILE_KEYS = ("group", "left_block", "right_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: two texts match if their word shingle sets have a Jaccard index of at least `percent`."""

    shingle_words: int = 5
    percent: int = 80


def verify_candidate_pairs(
    members_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each `probing` member with the rest of its group, and return edges between similar members' labels.

    `members_df` has `group`, `node`, `label`, `n_shingles` and `probing`, and `texts_df` has `node` and `text`.
    The result has `source` and `target`. It gives the same connected components as all similar pairs would, but
    each tile emits only a spanning forest, so a tile has fewer edges than members.
    """
    members_df = checkpoint_df(members_df)

    def count_blocks(condition: Column) -> Column:
        n_texts = count_if(condition)
        n_shingles = F.sum(when(condition, col("n_shingles")))
        return least(
            n_texts,
            ceil(greatest(n_texts / TEXTS_PER_BLOCK, n_shingles / SHINGLES_PER_BLOCK)),
        )

    is_probe = col("probing")
    block = col("block")
    other_block = col("other_block")
    block_counts_df = members_df.groupBy("group").agg(
        count_if(is_probe).alias("probes"),
        count_blocks(is_probe).alias("active"),
        count_blocks(~is_probe).alias("passive"),
    )
    n_active = col("active")
    n_passive = col("passive")
    node_hash = xxhash64("node")
    tile_assignments_df = (
        lookup_join(members_df, block_counts_df.filter(n_active > 0), ["group"])
        .withColumn(
            "block",
            when(is_probe, pmod(node_hash, n_active)).otherwise(
                n_active + pmod(node_hash, n_passive)
            ),
        )
        .withColumn(
            "other_block",
            explode(
                sequence(lit(0), n_active + when(is_probe, n_passive).otherwise(0) - 1)
            ),
        )
        .filter((block != other_block) | (col("probes") > 1))
        .withColumns(
            {
                "left_block": least(block, other_block),
                "right_block": greatest(block, other_block),
            }
        )
        .select("node", "label", "block", *TILE_KEYS)
    )

    def iter_tile_members(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            tile_keys = zip(*(batch[name].to_pylist() for name in TILE_KEYS))
            shingle_sets = build_shingle_sets(
                batch["text"].to_pylist(), config.shingle_words
            )
            yield from zip(
                tile_keys,
                batch["block"].to_pylist(),
                batch["label"].to_pylist(),
                shingle_sets,
            )

    def find_tile_edges(batches: Batches) -> Batches:
        edges = []
        for (_, left_block, right_block), tile_members in groupby(
            iter_tile_members(batches), itemgetter(0)
        ):
            _, block_ids, labels, shingle_sets = zip(*tile_members)
            side_indices = [
                np.flatnonzero(np.equal(block_ids, block_id))
                for block_id in (left_block, right_block)
            ]
            edges.extend(
                find_spanning_edges(
                    shingle_sets, np.array(labels), *side_indices, config.percent
                )
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["source", "target"]
        )

    # Set the partition count explicitly, or Spark would coalesce the partitions because they are small in bytes.
    tiled_df = lookup_join(texts_df, tile_assignments_df, ["node"]).repartition(
        get_shuffle_partitions(texts_df.sparkSession), *TILE_KEYS
    )
    return tiled_df.sortWithinPartitions(*TILE_KEYS).mapInArrow(
        find_tile_edges, "source long, target long"
    )


def find_spanning_edges(
    shingle_sets: tuple[np.ndarray, ...],
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that connect each set indexed by `left` to the similar sets indexed by `right`."""
    if not len(left) or not len(right):
        return
    right_sizes = np.array([len(shingle_sets[member]) for member in right])
    vocabulary = distinct(np.concatenate([shingle_sets[member] for member in left]))
    shingle_ids = lookup_sorted(
        vocabulary, np.concatenate([shingle_sets[member] for member in right])
    )
    offsets = lengths_to_offsets(shingle_ids >= 0)[lengths_to_offsets(right_sizes)]
    shingle_ids = shingle_ids[shingle_ids >= 0]
    for member in left:
        is_disconnected = labels[right] != labels[member]
        if not is_disconnected.any():
            continue
        has_shingle = np.zeros(len(vocabulary), bool)
        has_shingle[np.searchsorted(vocabulary, shingle_sets[member])] = True
        n_shared = span_sums(
            has_shingle[shingle_ids], offsets[:-1], offsets[1:]
        ).astype(np.int64)
        is_similar = 100 * n_shared >= min_percent * (
            len(shingle_sets[member]) + right_sizes - n_shared
        )
        for label in distinct(labels[right[is_similar & is_disconnected]]):
            yield labels[member], label
            labels = np.where(labels == label, labels[member], labels)
