import random
from itertools import combinations

import numpy as np
import pytest

from blotter.llm import queries, verification
from blotter.llm.arrays import splitmix64
from blotter.llm.expected import DUPLICATE_CLASSES_SQL
from blotter.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from blotter.llm.sketches import EMPTY_BIN, compute_similarity_sketches
from blotter.llm.verification import SimilarityConfig
from blotter.session import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    corpus,
    replace_words,
    make_edge_case_rows,
    random_text,
    select,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, find_components_dfs


def classes_by_brute_force(texts, shingle_size):
    def get_shingles(text):
        words = words_of((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    cluster_ids = {
        doc_id: min(component)
        for component in find_components_dfs(edges)
        for doc_id in component
    }
    return [
        (i, len(shingles), cluster_ids.get(i, i), cluster_ids.get(i, i) == i)
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("union", [5, 50, 2000])
def test_sketches_fill_all_bins_and_match_accuracy_of_independent_hashes(union):
    elements = splitmix64(np.arange(400 * union)).reshape(400, union)
    full_sketches = compute_similarity_sketches(list(elements), 128)
    subset_sketches = compute_similarity_sketches(list(elements[:, union // 5 :]), 128)
    assert (full_sketches != EMPTY_BIN).all() and (subset_sketches != EMPTY_BIN).all()
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.007)
    assert estimates.std() <= 1.1 * (0.8 * 0.2 / 128) ** 0.5


def test_singleton_sketch_fills_all_bins_and_is_independent_of_batch():
    singleton = np.array([7], np.uint64)
    batch_sketches = compute_similarity_sketches(
        [np.arange(900, dtype=np.uint64), singleton[:0], singleton], 128
    )
    assert (batch_sketches[2] != EMPTY_BIN).all() and (
        batch_sketches[2] == compute_similarity_sketches([singleton], 128)
    ).all()


def test_clustering_handles_threshold_boundary_short_texts_and_case(spark):
    base = random_text("base", 13)
    texts = [
        base,
        base.rsplit(" ", 2)[0],
        base.split(" ", 3)[3],
        "A  b\tC",
        "a b c\n",
        "a b",
        "É",
        "é",
        "",
        "",
        None,
    ]
    texts += ["la " * 4, "la " * 90, "la " * 3]
    expected = classes_by_brute_force(texts, 4)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
    ]
    assert_same_rows(
        cluster_near_duplicates(
            corpus(spark, texts), SimilarityConfig(shingle_words=4)
        ),
        expected,
    )


def test_large_clusters_transitive_chains_and_shared_passages_match_brute_force(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(verification, "TEXTS_PER_BLOCK", 40)
    rng = random.Random(0)
    original = random_text(1, 150)
    shared_passage = random_text(2, 80)
    chain_words = random_text(3, 700).split()
    edits = [rng.sample(range(150), rng.randint(0, 5)) for _ in range(300)]
    texts = [
        replace_words(original, *positions, mark=f"x{i % 40}")
        for i, positions in enumerate(edits)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)]
    texts += [
        f"{shared_passage} {random_text(f'own {i % 170}', 4 + i % 170 // 3 + i // 170)}"
        for i in range(200)
    ]
    rng.shuffle(texts)
    assert_same_rows(
        cluster_near_duplicates(corpus(spark, texts)), classes_by_brute_force(texts, 5)
    )


def test_keeps_one_row_per_cluster_despite_null_or_duplicate_ids(spark):
    rows = make_edge_case_rows()
    duplicate_rows = [
        (9_900, replace_words(dict(rows)[9_005], 59_000)),
        (None, dict(rows)[9_003]),
        (9_001, ""),
    ]
    documents_df = with_conflicting_columns(
        create_local_df(spark, rows + duplicate_rows, DOCUMENT_SCHEMA)
    )
    expected_df = with_conflicting_columns(
        create_local_df(spark, set(rows), DOCUMENT_SCHEMA)
    )
    assert_same_rows(drop_near_duplicates(documents_df), expected_df.collect())
    assert cluster_near_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        queries.duplicate_classes(spark, medium_data),
        select(medium_data, DUPLICATE_CLASSES_SQL),
    )
