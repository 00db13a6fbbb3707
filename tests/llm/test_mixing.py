from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from blotter.llm import queries
from blotter.llm.mixing import (
    assign_round_robin_weights,
    plan_source_mix,
    resample_documents,
)
from blotter.session import create_local_df
from tests.llm.support import (
    make_edge_case_rows,
    random_text,
    read_records,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def make_weights_df(spark, weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def compute_expected_targets(sizes, weights):
    capped = {}
    while uncapped_sources := sizes.keys() - capped.keys():
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in uncapped_sources),
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_sources
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: float(budget_per_weight * weights[source])
                for source in uncapped_sources
            }
        capped |= newly_capped
    return capped


def assert_valid_mix(documents, plan_rows):
    rows_by_source = defaultdict(list)
    source_by_doc_id = {doc_id: source for doc_id, _, source in documents}
    word_counts = [(doc_id, len(words_of(text))) for doc_id, text, _ in documents]
    assert sorted((row.doc_id, row.size) for row in plan_rows) == sorted(word_counts)
    for row in plan_rows:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in rows_by_source[source])
        for source in sorted_sources
    }
    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size <= 3 * row.size for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, as_on_a_cluster):
    counts = {"hot": 900, None: 40, "": 3, "Z": 60, "é": 1, "😀": 100, "\uffff": 25}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, random_text(i, 5 + i % 11), source) for i, source in enumerate(sources)]
    rows += [(-1, None, "mute"), (-2, " ", "Z")]
    documents_df = create_local_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
    assert_valid_mix(
        rows,
        plan_source_mix(
            documents_df, assign_round_robin_weights(documents_df, (1, 2, 3))
        ).collect(),
    )


def test_query_meets_source_targets(spark, medium_data):
    documents = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_records(medium_data, "documents")
    ]
    assert_valid_mix(documents, queries.source_mix(spark, medium_data).collect())


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents_df = create_local_df(
        spark,
        [(i, "one two", "ab"[i % 2]) for i in range(200)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    weights_df = make_weights_df(spark, {"a": 1.0, "b": 3.0})
    sampled_rows = resample_documents(documents_df, weights_df).collect()
    assert Counter(row.source for row in sampled_rows) == {"a": 50, "b": 150}
    assert_same_rows(
        resample_documents(documents_df.repartition(7), weights_df), sampled_rows
    )
    assert sorted(
        resample_documents(documents_df, weights_df, seed=1).collect()
    ) != sorted(sampled_rows)


def test_caps_oversized_budget_and_skips_sources_without_positive_weight(spark):
    documents_df = create_local_df(
        spark,
        [(i, "a b c", source) for i, source in enumerate("wxyz")],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    plan_df = plan_source_mix(
        documents_df,
        make_weights_df(spark, {"w": 1.0, "x": None, "y": -1.0, "absent": 5.0}),
        share=9,
    )
    assert_same_rows(
        plan_df.select("target", "copies"), [(9.0, 3), (0.0, 0), (0.0, 0), (0.0, 0)]
    )


def test_upsampling_preserves_edge_case_rows_and_extra_columns(spark):
    documents_df = with_conflicting_columns(
        create_local_df(
            spark,
            [(*row, None) for row in make_edge_case_rows()],
            DOCUMENT_WITH_SOURCE_SCHEMA,
        )
    )
    assert_same_rows(
        resample_documents(
            documents_df, assign_round_robin_weights(documents_df, [1]), share=2
        ),
        documents_df.collect() * 2,
    )
    empty_df = create_local_df(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA)
    assert (
        plan_source_mix(empty_df, assign_round_robin_weights(empty_df, [1])).collect()
        == []
    )
