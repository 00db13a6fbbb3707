"""Tests for the quality and toxicity classifiers: gradients, model components and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from blotter.llm import queries
from blotter.llm.quality import (
    ForwardPass,
    encode_passages,
    fit_quality_model,
    initialize_weights,
)
from blotter.llm.toxicity import SparseFeatures, fit_toxicity_model, hashed_terms
from blotter.llm.training import SampleLimits, sample_and_encode
from blotter.session import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    corpus,
    make_edge_case_rows,
    random_text,
    read_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

parametrize_classifiers = pytest.mark.parametrize(
    "fit", [fit_quality_model, fit_toxicity_model]
)


def make_labels_df(spark, labels):
    return create_local_df(spark, enumerate(labels), "doc_id long, label int")


def assert_gradients_match(loss_fn, weights, gradients):
    rng = np.random.default_rng(1)
    for name, values in weights.items():
        perturbation = 1e-6 * rng.normal(size=values.shape)
        loss_delta = loss_fn({**weights, name: values + perturbation}) - loss_fn(
            {**weights, name: values - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-4, abs=1e-14
        )


def log_losses(logits, targets):
    return np.logaddexp(0, logits) - targets * logits


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([1.0, 0.0, 1.0])
    bags = encode_passages(
        [random_text(1, 30) + " A! B! C! 1 2 3", "", random_text(2, 9)], passage_words=6
    )
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initialize_weights(rng, 5).items()
    }
    gradients = ForwardPass(weights, *bags).slopes(targets)
    assert_gradients_match(
        lambda params: log_losses(ForwardPass(params, *bags).logits, targets).mean(),
        weights,
        gradients,
    )


def test_factorization_machine_logits_and_gradients_match_reference():
    rng = np.random.default_rng(0)
    targets = np.array([1.0, 0.0, 0.0])
    features = SparseFeatures(
        np.array([2, 4, 6]), np.array([2, 4, 5, 6, 4]), np.array([0, 4, 4, 5])
    )
    weights = {
        "bias": np.array([0.3]),
        "linear": rng.normal(size=3),
        "factors": rng.normal(size=(2, 3)),
    }
    interaction_sum = np.triu(weights["factors"].T @ weights["factors"], 1).sum()
    expected = [
        0.3 + weights["linear"].sum() + interaction_sum,
        0.3,
        0.3 + weights["linear"][1],
    ]
    assert features.forward(weights)[0] == pytest.approx(expected)
    gradients = features.slopes(weights, targets)
    assert_gradients_match(
        lambda params: log_losses(features.forward(params)[0], targets).sum(),
        weights,
        gradients,
    )


def test_attention_finds_spam_passage_at_any_position(spark):
    def make_document(seed, num_passages, spam_index):
        # Turn the passage at `spam_index` into synthetic spam.
        passages = [random_text(f"{seed} {i}", 48) for i in range(num_passages)]
        return " ".join(
            passage.upper().replace(" ", "!!! ") if i == spam_index else passage
            for i, passage in enumerate(passages)
        )

    texts = [
        make_document(i, 12, spam_index=i % 12 if i < 60 else None) for i in range(120)
    ]
    model = fit_quality_model(
        corpus(spark, texts), make_labels_df(spark, [0] * 60 + [1] * 60)
    )
    spam_text = make_document("new", 60, spam_index=57)
    clean_text = make_document("new", 60, spam_index=None)
    assert model.attention(spam_text).argmax() == 57
    assert_same_rows(
        model.keep(corpus(spark, [spam_text, clean_text])), [(1, clean_text)]
    )


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    def make_example(i):
        # Made-up words: each slur is toxic only when it co-occurs with its target group.
        slur, group = i % 2, i // 2 % 2
        words = random_text(i, 20).split() + [
            ["Snarf", "glorp!"][slur],
            ["zibs", "wumps"][group],
        ] * (i % 8 < 4)
        random.Random(i).shuffle(words)
        return " ".join(words), int(i % 8 < 4 and slur == group)

    texts, labels = zip(*map(make_example, range(800)))

    def compute_accuracy(factors):
        model = fit_toxicity_model(
            corpus(spark, texts), make_labels_df(spark, labels[:600]), factors=factors
        )
        return np.mean((model.probabilities(texts[600:]) >= 0.7) == labels[600:])

    assert compute_accuracy(factors=4) == 1
    assert compute_accuracy(factors=0) <= 7 / 8


def test_learns_interaction_between_individually_neutral_terms(spark):
    # Made-up words: every text has a slur and a group, and each of the four is equally common in both classes.
    texts = [
        f"{random_text(i, 20)} {['snarf', 'glorp'][i % 2]} {['zibs', 'wumps'][i // 2 % 2]}"
        for i in range(800)
    ]
    labels = [int(i % 2 == i // 2 % 2) for i in range(800)]

    def compute_accuracy(**options):
        model = fit_toxicity_model(
            corpus(spark, texts), make_labels_df(spark, labels[:600]), **options
        )
        return np.mean((model.probabilities(texts[600:]) >= 0.7) == labels[600:])

    assert compute_accuracy() == 1
    assert compute_accuracy(paired_terms=0) < 0.6


def test_recognizes_unseen_inflection_by_stem(spark):
    # A made-up slur, with a different suffix each time.
    texts = [
        f"{random_text(i, 20)} {f'Zwyx{chr(0x430 + i // 10)}' * (i % 10 == 0)}"
        for i in range(300)
    ]
    model = fit_toxicity_model(
        corpus(spark, texts),
        make_labels_df(spark, [int(i % 10 == 0) for i in range(300)]),
    )
    toxic_score, benign_score = model.probabilities(
        [f"{random_text('new', 20)} zwyxing!", random_text("new", 20)]
    )
    assert toxic_score > 0.9 and benign_score < 0.1


@pytest.mark.parametrize(
    "query, label, threshold, least_recall",
    [
        (queries.quality_scores, "quality", 0.5, 0.99),
        (queries.toxicity_scores, "toxic", 0.7, 0.8),
    ],
)
def test_held_out_recall_and_false_positive_rate(
    spark, large_data, query, label, threshold, least_recall
):
    rows = query(spark, large_data).collect()
    true_labels = {
        row["doc_id"]: row[label] for row in read_records(large_data, "labels")
    }
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in read_records(large_data, "documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    outcomes = np.array(
        [
            (true_labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in true_labels
        ]
    )
    assert outcomes[outcomes[:, 0] == 1, 1].mean() >= least_recall
    assert outcomes[outcomes[:, 0] == 0, 1].mean() <= 0.01


def test_training_labels_exclude_held_out_documents(spark, small_data):
    training_ids = {
        row.doc_id
        for row in queries.read_training_labels(spark, small_data, "toxic").collect()
    }
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 3 != 1 for doc_id in training_ids
    )


@parametrize_classifiers
def test_scores_edge_case_rows_independently_of_partitioning(spark, fit):
    rows = make_edge_case_rows() + [
        (i, f"{random_text(i, 10)} {'BAD!' * (i % 2)}") for i in range(60)
    ]
    documents_df = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA)
    )
    labels_df = documents_df.select(
        "doc_id", nullif(col("doc_id") % 2, lit(-1)).alias("label")
    )
    scores = fit(documents_df, labels_df, steps=20).score(documents_df).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[9_000] == dict(scores)[9_001]
    assert_same_rows(
        fit(documents_df.repartition(5), labels_df, steps=20).score(documents_df),
        scores,
    )


@parametrize_classifiers
def test_handles_empty_inputs_and_single_class_labels(spark, fit):
    model = fit(corpus(spark, []), make_labels_df(spark, [1, None]))
    assert_same_rows(model.score(corpus(spark, ["text", None])), [(0, 0.5), (1, 0.5)])
    assert model.score(corpus(spark, [])).collect() == []
    assert (
        fit(
            corpus(spark, ["a", "b", None]), make_labels_df(spark, [1, 1, 1])
        ).probabilities(["c"])
        > 0.5
    )


def test_sample_respects_document_and_byte_limits(spark):
    documents_df = corpus(spark, [f"word{i:02d}" for i in range(50)])
    labels_df = make_labels_df(spark, [1] * 50)
    for limits, expected_size in [
        (SampleLimits(documents=7), 7),
        (SampleLimits(text_bytes=32), 5),
        (SampleLimits(), 50),
    ]:
        assert (
            len(
                sample_and_encode(
                    documents_df.union(documents_df), labels_df, hashed_terms, limits
                )[0]
            )
            == expected_size
        )
