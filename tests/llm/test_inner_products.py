import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from blotter.llm import inner_products, queries
from blotter.llm.expected import NEAREST_EMBEDDINGS_SQL
from blotter.llm.inner_products import (
    NO_THRESHOLD,
    SearchPlan,
    VectorBlock,
    quantize,
    search_top_k,
    find_top_inner_products,
)
from blotter.session import create_local_df
from tests.llm.support import select, with_conflicting_columns
from tests.support import assert_same_rows

SMALL_BLOCKS = SearchPlan(
    candidates_per_block=100, queries_per_block=16, seed_candidates=20
)


def make_vectors_df(spark, vectors):
    return create_local_df(spark, enumerate(vectors), "vec_id long, vector array<long>")


def top_k_by_brute_force(vectors, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("scale", [3, 1000, 10**7])
def test_results_are_exact_across_blocks_with_ties_duplicates_zeros_and_large_scores(
    spark, as_on_a_cluster, scale
):
    rng = np.random.default_rng(scale)
    stddev = scale * 0.7 ** np.arange(12) * rng.lognormal(size=(600, 1))
    vectors = (rng.normal(size=(600, 12)) * stddev).astype(int)
    vectors[::3], vectors[::50] = vectors[1], 0
    df = with_conflicting_columns(make_vectors_df(spark, vectors.tolist()))
    result_df = find_top_inner_products(
        df.filter("vec_id % 10 = 0"), df.union(df), 10, SMALL_BLOCKS
    )
    assert_same_rows(result_df, top_k_by_brute_force(vectors, range(0, 600, 10), 10))


def test_low_norm_candidates_rank_first_when_all_scores_are_negative(spark):
    vectors = np.array([[-1, 0]] + [[i, 1] for i in range(1, 400)])
    df = make_vectors_df(spark, vectors.tolist())
    assert_same_rows(
        find_top_inner_products(df.limit(1), df, 3, SMALL_BLOCKS),
        top_k_by_brute_force(vectors, [0], 3),
    )


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng, scored_counts = np.random.default_rng(0), []
    vectors = (rng.normal(size=(20_000, 16)) * 1000 * 0.6 ** np.arange(16)).astype(int)
    table = pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})
    original_score_fn = inner_products._scores
    monkeypatch.setattr(
        inner_products,
        "_scores",
        lambda *args: scored_counts.append(len(args[1])) or original_score_fn(*args),
    )
    basis = np.eye(16)[:, :5]
    search_top_k(
        VectorBlock.of(table[:50], basis),
        VectorBlock.of(table, basis),
        np.full(50, NO_THRESHOLD),
        10,
    )
    assert sum(scored_counts) < 0.02 * 50 * len(vectors)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    embeddings = [
        [0.5, -0.0001],
        [1.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [],
        [0.0, 1.0, 9.0],
    ]
    df = create_local_df(
        spark,
        [*enumerate(embeddings), (None, [9.0, 0.0])],
        "vec_id long, embedding array<float>",
    )
    df = df.select("vec_id", quantize(col("embedding"), 1024).alias("vector"))
    result_df = find_top_inner_products(df.filter("vec_id IN (0, 2, 4)"), df)
    assert_same_rows(result_df, [(0, 1, 1, 512 * 1024), (0, 2, 6, 0), (0, 3, 7, -1024)])


def test_returns_empty_without_neighbors_and_raises_on_overflow(spark):
    for vectors in ([], [[1, 2]]):
        assert (
            find_top_inner_products(
                make_vectors_df(spark, vectors), make_vectors_df(spark, vectors)
            ).collect()
            == []
        )
    with pytest.raises(ValueError, match="64 bits"):
        find_top_inner_products(*[make_vectors_df(spark, [[2**40], [2**40]])] * 2)


def test_query_matches_reference_sql(spark, large_data):
    assert_same_rows(
        queries.nearest_embeddings(spark, large_data),
        select(large_data, NEAREST_EMBEDDINGS_SQL),
    )
