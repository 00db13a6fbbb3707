"""Exact top-k inner product search with norm and residual pruning, based on LEMP and FEXIPRO.

Candidates are scanned in descending order of L2 norm. By Cauchy-Schwarz, a query can stop once its norm
times the candidate's falls below its k-th best score. Until then, vectors are compared in the candidates'
SVD basis: the inner product of the leading coordinates plus the product of the residual norms is an upper
bound on the score. Only pairs whose bound reaches the k-th best score are scored, in exact integer arithmetic.

Candidates are range-partitioned into blocks by norm, and queries are hash-partitioned. Each task searches
one block of each, and a query is sent only to blocks whose maximum norm is large enough to affect its result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from blotter.functions.numbers import is_finite
from blotter.llm.arrays import Batches, segment_ids, concat_ranges
from blotter.operators.ordering import top_rows_per_group
from blotter.session import (
    checkpoint_with_metric,
    create_local_df,
    get_shuffle_partitions,
)

NO_THRESHOLD = np.iinfo(np.int64).min

# Bounds are widened by this fraction of the product of the norms to allow for floating-point error.
BOUND_TOLERANCE = 1e-9

# Chunk sizes that limit a task's working memory.
QUERIES_PER_STEP = 1024
CANDIDATES_PER_STEP = 256
COMPONENTS_PER_STEP = 2**20


@dataclass(frozen=True)
class SearchPlan:
    """Partitioning and pruning settings for a search. They do not affect the result."""

    candidates_per_block: int = 16_384
    queries_per_block: int = 8_192
    # Number of largest-norm candidates searched first to set each query's initial score threshold.
    seed_candidates: int = 1_024
    # Fraction of the sum of the singular values that the leading coordinates must cover.
    leading_share: float = 0.8


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    return when(
        forall(doubles, is_finite), transform(doubles, lambda x: floor(x * scale))
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    plan: SearchPlan = SearchPlan(),
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. A candidate with the same id
    as the query is excluded, ties go to the smaller `vec_id`, and all candidates are returned if there are
    fewer than `k`. Rows with a null id, vector or component are dropped, and identical rows are deduplicated.
    Vectors with fewer dimensions are zero-padded. Raises ValueError if the norms could make a score overflow.
    """
    spark = candidates.sparkSession
    norm_order = [desc("length"), asc("vec_id")]
    blocks = _prepare_vectors(candidates).repartitionByRange(
        candidates.count() // plan.candidates_per_block + 1, *norm_order
    )
    stats = struct(count("*"), F.max(size("vector")), F.max("length"))
    queries, (n_queries, query_dim, max_query_norm) = checkpoint_with_metric(
        _prepare_vectors(queries), stats
    )
    blocks, (n_candidates, dim, max_norm) = checkpoint_with_metric(
        blocks.withColumn("block", spark_partition_id()), stats
    )
    if not n_queries or not n_candidates:
        return create_local_df(
            spark, [], "query_id long, rank int, vec_id long, score long"
        )
    if max_query_norm * max_norm >= 2.0**63 * (1 - BOUND_TOLERANCE):
        raise ValueError(
            "The vectors are too long for their inner products to fit in 64 bits"
        )

    basis = _compute_svd_basis(blocks, max(dim, query_dim, 1), plan.leading_share)
    seeds = blocks.orderBy(*norm_order).limit(plan.seed_candidates).toArrow()
    block_norms = (
        blocks.groupBy("block")
        .agg(F.max("length").alias("length"))
        .toArrow()
        .sort_by("block")
    )
    queries, last_block = checkpoint_with_metric(
        _add_score_thresholds(queries, seeds, block_norms, basis, k),
        F.max("last_block"),
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        vectors = VectorBlock.of(query_table, basis)
        rows, ids, scores, _ = search_top_k(
            vectors,
            VectorBlock.of(candidate_table, basis),
            query_table["floor"].to_numpy(),
            k,
        )
        return pa.table({"query_id": vectors.ids[rows], "vec_id": ids, "score": scores})

    n_query_blocks = math.ceil(n_queries / plan.queries_per_block)
    tile_keys = ["query_block", "block"]
    query_side = queries.withColumn(
        "query_block", pmod(F.hash("vec_id"), lit(n_query_blocks))
    )
    query_side = query_side.withColumn("block", explode(sequence(lit(0), "last_block")))
    candidate_side = blocks.filter(col("block") <= last_block)
    candidate_side = candidate_side.withColumn(
        "query_block", explode(sequence(lit(0), lit(n_query_blocks - 1)))
    )
    # Set the partition count explicitly, or AQE would coalesce the partitions because they are small in bytes.
    query_side, candidate_side = (
        df.repartition(get_shuffle_partitions(spark), *tile_keys).groupBy(*tile_keys)
        for df in (query_side, candidate_side)
    )
    matches = query_side.cogroup(candidate_side).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_k = top_rows_per_group(
        matches, ["query_id"], k, [desc("score"), asc("vec_id")], rank="rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class VectorBlock:
    """Vectors prepared for search. The inner product of two `bounding` rows is an upper bound on the exact score."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    bounding: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, basis: np.ndarray) -> VectorBlock:
        """Build a block by projecting the rows' vectors onto `basis` and computing their residual norms."""
        exact = _to_matrix(rows["vector"], len(basis))
        projected = exact @ basis
        residual_norms = np.linalg.norm(exact - projected @ basis.T, axis=1)
        return cls(
            rows["vec_id"].to_numpy(),
            exact,
            np.linalg.norm(exact, axis=1),
            np.column_stack([projected, residual_norms]),
        )


def search_top_k(
    queries: VectorBlock, candidates: VectorBlock, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's top `k` candidates among those scoring at or above its threshold.

    Returns the query row index, candidate id and score of each match, followed by the updated thresholds.
    """
    thresholds = thresholds.copy()
    matches = [np.empty((3, 0), np.int64)]
    norm_order = np.lexsort((candidates.ids, -candidates.lengths))
    for query_start in range(0, len(thresholds), QUERIES_PER_STEP):
        active = np.arange(
            query_start, min(query_start + QUERIES_PER_STEP, len(thresholds))
        )
        top_k = matches[0]
        for candidate_start in range(0, len(norm_order), CANDIDATES_PER_STEP):
            chunk = norm_order[candidate_start : candidate_start + CANDIDATES_PER_STEP]
            upper_bounds = queries.lengths[active] * candidates.lengths[chunk[0]]
            cutoffs = thresholds[active] - BOUND_TOLERANCE * upper_bounds
            active = active[upper_bounds >= cutoffs]
            cutoffs = cutoffs[upper_bounds >= cutoffs]
            if not len(active):
                break
            rows, columns = np.nonzero(
                queries.bounding[active] @ candidates.bounding[chunk].T
                >= cutoffs[:, None]
            )
            rows, columns = active[rows], chunk[columns]
            scored = np.stack(
                [
                    rows,
                    candidates.ids[columns],
                    _scores(queries.exact, rows, candidates.exact, columns),
                ]
            )
            is_eligible = (scored[2] >= thresholds[rows]) & (
                scored[1] != queries.ids[rows]
            )

            top_k = np.hstack([top_k, scored[:, is_eligible]])
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
            top_k = top_k[:, rank < k]
        matches.append(top_k)
    return *np.hstack(matches), thresholds


def _scores(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_rows), np.int64)
    chunk_size = max(1, COMPONENTS_PER_STEP // left.shape[1])
    for start in range(0, len(scores), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return scores


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    """Drop rows with a null id, vector or component, deduplicate, and add the L2 norm as `length`."""
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    ).distinct()
    return valid_rows.withColumn(
        "length", sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x**2))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[segment_ids(sizes), concat_ranges(0, sizes)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _compute_svd_basis(candidates: DataFrame, dim: int, share: float) -> np.ndarray:
    """Return the candidates' leading right singular vectors as columns, computed from their Gram matrix."""

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dim).astype(float)
            gram += vectors.T @ vectors
        yield pa.record_batch(
            {"cell": np.arange(dim * dim), "product": gram.reshape(-1)}
        )

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    gram_entries = (
        partial_grams.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    singular_vectors, eigenvalues, _ = np.linalg.svd(
        gram_entries["product"].to_numpy().reshape(dim, dim)
    )
    cumulative_mass = np.cumsum(np.sqrt(eigenvalues))
    return singular_vectors[
        :, : np.searchsorted(cumulative_mass, share * cumulative_mass[-1]) + 1
    ]


def _add_score_thresholds(
    queries: DataFrame,
    seeds: pa.Table,
    block_norms: pa.Table,
    basis: np.ndarray,
    k: int,
) -> DataFrame:
    """Add `floor`, each query's k-th best score among `seeds`, and `last_block`, the last block that could reach it."""
    seed_vectors = VectorBlock.of(seeds, basis)
    block_ids = block_norms["block"].to_numpy()
    max_norms = block_norms["length"].to_numpy()

    def compute_thresholds(batches: Batches) -> Batches:
        for batch in batches:
            vectors = VectorBlock.of(batch, basis)
            thresholds = search_top_k(
                vectors, seed_vectors, np.full(len(batch), NO_THRESHOLD), k
            )[-1]
            required_norms = (
                np.maximum(thresholds, 0)
                / np.maximum(vectors.lengths, 1)
                * (1 - BOUND_TOLERANCE)
            )
            last_blocks = block_ids[
                np.searchsorted(-max_norms, -required_norms, "right") - 1
            ]
            yield batch.append_column("floor", pa.array(thresholds)).append_column(
                "last_block", pa.array(last_blocks)
            )

    return queries.drop("length").mapInArrow(
        compute_thresholds,
        "vec_id long, vector array<long>, floor long, last_block int",
    )
