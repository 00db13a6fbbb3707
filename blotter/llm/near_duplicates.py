"""MinHash near-duplicate clustering with fast similarity sketches, LSH banding and exact verification.

Texts that share an LSH bucket are candidates. To avoid enumerating all pairs in a bucket:

1. Texts with identical shingle sets are merged into one node.
2. Each bucket's members are compared only with its leader, which resolves most duplicate groups.
3. In buckets that still span several clusters, members outside the leader's cluster are compared with all
   others. Members with too many exclusive shingles to reach the similarity threshold are pruned first,
   which empties the large buckets caused by a widely shared passage.

Every edge is verified, and any texts that all-pairs verification of each bucket would connect share a cluster.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from blotter.llm.arrays import Batches, lengths_to_offsets, split_batches
from blotter.llm.rows import (
    document_key,
    limit_arrow_batch_size,
    pack_rows,
    unpack_rows,
    sanitized_text,
)
from blotter.llm.sketches import (
    compute_lsh_buckets,
    build_shingle_sets,
    compute_similarity_sketches,
)
from blotter.llm.verification import SimilarityConfig, verify_candidate_pairs
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup_join
from blotter.session import checkpoint_df

# A pair with Jaccard similarity 0.8 matches in no band (a false negative) with probability (1 - 0.8^4)^32 = 5e-8.
BANDS, ROWS_PER_BAND = 32, 4

# Up to this size, comparing a bucket's members directly is cheaper than counting shingles to prune them.
SMALL_BUCKET_SIZE = 32


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    A cluster is a connected component of the similarity graph defined by `config`. Its `component_id` is its
    smallest `doc_id`, and that document is marked `kept`. Text is tokenized on ASCII whitespace, and A to Z are
    lowercased. Text shorter than a shingle becomes a single shingle. Null or blank text has no shingles and forms
    its own cluster. Identical rows get identical results. A null `doc_id` is kept only if its cluster has no
    other id. Other columns are ignored. For a similarity threshold well below 0.8, reduce `rows_per_band`.
    """
    clusters = _assign_clusters(documents, config, bands, rows_per_band)
    return clusters.select(
        "key.doc_id", "n_shingles", col("keeper.doc_id").alias("component_id")
    ).withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Return one unchanged row per `cluster_near_duplicates` cluster, even if the kept row has exact duplicates."""
    is_representative = col("key") == col("keeper")
    duplicate_keys = (
        _assign_clusters(documents, config, bands, rows_per_band)
        .groupBy("key")
        .agg(count("*").alias("repeats"), bool_and(is_representative).alias("stays"))
        .filter(~col("stays") | (col("repeats") > 1))
    )
    flagged_rows = lookup_join(
        pack_rows(documents, document_key()), duplicate_keys, ["key"], "left"
    )
    deduplicated = flagged_rows.filter(col("stays")).dropDuplicates(["key"])
    return unpack_rows(
        flagged_rows.filter(col("stays").isNull()).unionByName(deduplicated)
    )


def _assign_clusters(
    documents: DataFrame, config: SimilarityConfig, bands: int, rows_per_band: int
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with the key of its cluster's representative as `keeper`."""
    texts = limit_arrow_batch_size(documents).select(document_key(), sanitized_text())
    sketches = checkpoint_df(
        _sketch_texts(texts, config.shingle_words, bands, rows_per_band)
    )
    nulls_last_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
    nodes = checkpoint_df(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min(nulls_last_key).alias("senior"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    labelled = lookup_join(
        nodes.drop("buckets"), _label_components(nodes, texts, config), ["node"], "left"
    )
    duplicate_nodes = labelled.filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    duplicate_nodes = duplicate_nodes.withColumn(
        "component", coalesce("component", "node")
    )
    representatives = duplicate_nodes.groupBy("component").agg(
        F.min("senior")["key"].alias("keeper")
    )
    digest_lookup = lookup_join(duplicate_nodes, representatives, ["component"]).select(
        "digest", "keeper"
    )
    clusters = lookup_join(sketches.drop("buckets"), digest_lookup, ["digest"], "left")
    return clusters.select(
        "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
    )


def _sketch_texts(
    texts: DataFrame, shingle_words: int, bands: int, rows_per_band: int
) -> DataFrame:
    """Return each text's `key`, `n_shingles`, LSH `buckets` and a 128-bit `digest` of its shingle set."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"].to_pylist(), shingle_words)
            buckets = compute_lsh_buckets(
                compute_similarity_sketches(shingle_sets, bands * rows_per_band), bands
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        hashlib.blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(shingle_sets) + 1) * bands, buckets.reshape(-1)
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"key {key_type}, n_shingles long, digest binary, buckets array<long>",
    )


def _label_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of every `node` that has a verified edge to another node."""
    postings = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        postings.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    candidates = checkpoint_df(
        lookup_join(postings, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality"))
        .join(nodes.select("node", "n_shingles", "senior.key"), "node")
    )
    texts = lookup_join(texts, candidates.select("key", "node"), ["key"])
    texts = checkpoint_df(texts.select("node", "text").distinct())

    # Use the most central node as the leader: an original tends to have more bucket collisions than its copies.
    members = candidates.select(
        "node", "n_shingles", "centrality", explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("leader")
    )
    members = lookup_join(members, leaders, ["bucket"])
    is_leader = col("node") == col("leader")
    leader_groups = members.select(
        col("leader").alias("group"),
        "node",
        col("node").alias("label"),
        "n_shingles",
        is_leader.alias("probing"),
    )
    leader_edges = checkpoint_df(
        verify_candidate_pairs(leader_groups.distinct(), texts, config)
    )

    labelled = lookup_join(
        members, connected_components(leader_edges), ["node"], "left"
    )
    unresolved = _filter_unresolved_members(
        labelled.withColumn("label", coalesce("component", "node")), texts, config
    )
    return connected_components(
        leader_edges.union(verify_candidate_pairs(unresolved, texts, config))
    )


def _filter_unresolved_members(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members that could still connect two clusters after the comparison with their bucket's leader."""
    is_follower = col("node") != col("leader")
    follower_label = when(is_follower, col("label"))
    bucket_stats = members.groupBy("bucket").agg(
        (F.min(follower_label) < F.max(follower_label)).alias("mixed"),
        F.max(when(~is_follower, col("label"))).alias("leader_label"),
        F.min("n_shingles").alias("smallest"),
        (count("*") > SMALL_BUCKET_SIZE).alias("large"),
    )
    members = checkpoint_df(
        lookup_join(
            members.filter(is_follower), bucket_stats.filter("mixed"), ["bucket"]
        )
    )

    large_bucket_texts = lookup_join(
        texts, members.filter("large").select("node").distinct(), ["node"], "left_semi"
    )
    members = lookup_join(
        members,
        _count_exclusive_shingles(large_bucket_texts, config.shingle_words),
        ["node"],
        "left",
    )
    # Jaccard upper bound: another member can share only non-exclusive shingles and has at least `smallest` shingles.
    max_intersection = col("n_shingles") - coalesce(
        when(col("large"), col("own")), lit(0)
    )
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    is_probe = col("label") != col("leader_label")
    candidates = members.filter(100 * max_intersection >= config.percent * min_union)
    # Buckets with the same leader overlap heavily, so compare their members as one group.
    group = col("leader").alias("group")
    return candidates.select(
        group, "node", "label", "n_shingles", is_probe.alias("probing")
    ).distinct()


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count, as `own`, the shingles of each `node` that occur in no other row of `texts`."""

    def extract_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"].to_pylist(), shingle_words)
            offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
            shingles = pa.ListArray.from_arrays(
                offsets, np.concatenate(shingle_sets).view(np.int64)
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    return (
        texts.mapInArrow(extract_shingles, "node long, shingles array<long>")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
