import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get

from blotter.llm import queries
from blotter.llm.decontamination import (
    CHUNK_SIZE,
    drop_contaminated_documents,
    find_contamination,
)
from blotter.llm.simhash import HammingIndex, bit_votes, add_fingerprint
from blotter.session import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    corpus,
    replace_words,
    make_edge_case_rows,
    random_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


def signed(bits):
    return bits - (bits >> 63 << 64)


def leaks_by_brute_force(texts, items):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return [
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        ]

    item_frequencies = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )

    def sum_idf_weights(shingles):
        return sum(
            (len(items) // max(item_frequencies[shingle], 1)).bit_length()
            for shingle in shingles
        )

    def weighted_jaccard(window, item):
        matched = {s for s in window if s in item_frequencies}
        unmatched = [s for s in window if s not in item_frequencies]
        return sum_idf_weights(matched & {*item}) / (
            sum_idf_weights(matched | {*item}) + sum_idf_weights(unmatched)
        )

    for doc_id, doc_shingles in enumerate(map(get_shingles, texts)):
        for item_id, item in enumerate(map(get_shingles, items)):
            windows = [
                doc_shingles[start : start + len(item)]
                for start in range(max(len(doc_shingles) - len(item), 0) + 1)
            ]
            if (
                max_similarity := max(
                    weighted_jaccard(window, item) for window in windows
                )
            ) >= 0.8:
                yield doc_id, item_id, max_similarity


def test_fingerprint_is_weighted_majority_of_each_bit(spark):
    rng = random.Random(0)
    features = [(rng.getrandbits(64), rng.randint(1, 3)) for _ in range(10)]
    features_df = create_local_df(
        spark,
        [(signed(bits), weight) for bits, weight in features],
        "feature long, weight int",
    )
    votes_df = features_df.agg(
        array(*map(F.sum, bit_votes("feature", "weight"))).alias("tallies")
    )
    expected = sum(
        1 << bit
        for bit in range(64)
        if sum(w if bits >> bit & 1 else -w for bits, w in features) > 0
    )
    assert add_fingerprint(
        votes_df, lambda i: get("tallies", i)
    ).first().fingerprint == signed(expected)


@pytest.mark.parametrize("index", [HammingIndex(), HammingIndex(radius=3, blocks=4)])
def test_hamming_index_finds_exactly_the_pairs_within_radius(spark, index):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = [
        rng.sample(range(64), rng.randint(0, index.radius + 2)) for _ in range(2000)
    ]
    bit_flips += [
        range(start, start + index.radius) for start in range(65 - index.radius)
    ]
    probes = [
        rng.choice(fingerprints) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    pairs = product(enumerate(probes), enumerate(fingerprints))
    distances = [
        (probe_id, entry_id, (probe ^ entry).bit_count())
        for (probe_id, probe), (entry_id, entry) in pairs
    ]
    probes_df = create_local_df(
        spark, enumerate(map(signed, probes)), "probe int, fingerprint long"
    )
    entries_df = create_local_df(
        spark, enumerate(map(signed, fingerprints)), "entry int, fingerprint long"
    )
    result_df = index.join(probes_df, entries_df).select("probe", "entry", "distance")
    assert_same_rows(result_df, [pair for pair in distances if pair[2] <= index.radius])


def test_edited_truncated_and_templated_items_match_brute_force(spark):
    rng = random.Random(2)
    instruction = random_text("instruction", 25)
    items = [random_text(i, 12 + 9 * i) for i in range(10)] + [
        f"{instruction} {random_text(-i, 12)}" for i in range(1, 7)
    ]
    texts = [
        instruction,
        f"{instruction} {random_text('other question', 12)}",
        " ".join(items[9].split()[8:]),
    ]
    for i in range(80):
        words = rng.choice(items).split()
        passage = replace_words(
            " ".join(words[rng.randrange(4) :]), *rng.sample(range(len(words)), i % 3)
        )
        texts.append(
            f"{random_text(f'before {i}', i % 7)} {passage} {rng.choice(['', 'and more', passage, items[0]])}"
        )
    expected = list(leaks_by_brute_force(texts, items))
    assert 20 < sum(similarity < 1 for _, _, similarity in expected) and {
        0,
        1,
    }.isdisjoint(row[0] for row in expected)
    result_df = find_contamination(
        corpus(spark, texts), make_benchmark_df(spark, items)
    )
    assert_same_rows(result_df.select("doc_id", "item_id", "similarity"), expected)


def test_finds_contamination_across_chunks_regardless_of_case_punctuation_and_length(
    spark, as_on_a_cluster
):
    items = [
        random_text("short", 30),
        random_text("long item", CHUNK_SIZE + 500),
        "Yes.",
        None,
        "",
        "?!",
    ]
    starts = [0, CHUNK_SIZE - 15, CHUNK_SIZE, 20 * CHUNK_SIZE - 1]
    reformatted = items[0].upper().replace(" ", ",\n")
    texts = [f"{random_text(start, start)} {reformatted}" for start in starts]
    texts += [f"{random_text(1, 2000)} {items[1]}", "yes", "yes and no"]
    result_df = find_contamination(
        corpus(spark, texts), make_benchmark_df(spark, items)
    )
    expected = [
        *((doc_id, 0, start) for doc_id, start in enumerate(starts)),
        (4, 1, 2000),
        (5, 2, 0),
    ]
    assert_same_rows(
        result_df,
        [(doc_id, item_id, 1.0, start, 0) for doc_id, item_id, start in expected],
    )


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(spark):
    item = random_text("item", 20)
    clean_df = with_conflicting_columns(
        create_local_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA)
    )
    contaminated_df = with_conflicting_columns(
        create_local_df(spark, [(None, item), (-7, item), (-7, item)], DOCUMENT_SCHEMA)
    )
    benchmark_df = with_conflicting_columns(
        create_local_df(spark, [(None, item)] * 2, "item_id long, text string")
    )
    assert_same_rows(
        drop_contaminated_documents(clean_df.union(contaminated_df), benchmark_df),
        clean_df.collect(),
    )


def test_empty_inputs_have_no_contamination(spark):
    assert (
        find_contamination(
            corpus(spark, []), make_benchmark_df(spark, ["an item"])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            corpus(spark, ["a text"]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_query_finds_exactly_the_verbatim_matches(spark, medium_data):
    pairs = product(
        read_records(medium_data, "documents"), read_records(medium_data, "benchmark")
    )
    expected = [
        (row["doc_id"], item["item_id"])
        for row, item in pairs
        if item["text"] in row["text"]
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, medium_data).select("doc_id", "item_id"),
        expected,
    )
