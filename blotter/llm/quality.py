"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are per document, but low quality is often confined to a few passages. Each document is therefore
modeled as a bag of passages: passages are encoded independently, gated attention learns their weights,
and the attention-weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from blotter.llm.arrays import (
    distinct,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from blotter.llm.rows import document_id, limit_arrow_batch_size
from blotter.llm.training import (
    AdamOptimizer,
    SampleLimits,
    Weights,
    sample_and_encode,
    score_column,
    sigmoid,
)
from blotter.llm.words import DIGIT, SYMBOL, UPPER, Words, hash_spans

# Passage feature layout: word statistics, then relative frequencies of hashed word shapes and hashed words.
STATISTICS = 12
SHAPE_BUCKETS = 64
WORD_BUCKETS = 128
NUM_FEATURES = STATISTICS + SHAPE_BUCKETS + WORD_BUCKETS

DOCUMENTS_PER_BATCH = 128


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. It is small and can be pickled for reuse."""

    weights: Weights
    passage_words: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, computed over all passages of `text`.

        Returns one row per input row, including duplicates and null ids. Null or blank text is scored as a
        single empty passage. Only the `doc_id` and `text` columns are read.
        """
        return limit_arrow_batch_size(documents).select(
            document_id(), score_column(self.probabilities).alias("score")
        )

    def keep(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter `documents` to rows scoring at least `threshold`, leaving their columns unchanged."""
        return limit_arrow_batch_size(documents).filter(
            score_column(self.probabilities) >= threshold
        )

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(
            ForwardPass(
                self.weights, *encode_passages(texts, self.passage_words)
            ).logits
        )

    def attention(self, text: str) -> np.ndarray:
        """Return the attention weight of each passage, which helps explain why a text was rejected."""
        return ForwardPass(
            self.weights, *encode_passages([text], self.passage_words)
        ).attention


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    passage_words: int = 48,
    hidden: int = 16,
    steps: int = 600,
    decay: float = 1e-4,
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `label`) using a sample of labelled documents limited by `bound`.

    With no labelled documents, every score is 0.5. With only one class, all scores are biased toward that class.
    """
    encoded, targets = sample_and_encode(
        documents, labels, partial(encode_passages, passage_words=passage_words), bound
    )
    bags = [
        np.frombuffer(features, np.float16).reshape(-1, NUM_FEATURES)
        for features in encoded
    ]
    rng = np.random.default_rng(bound.seed)
    weights = initialize_weights(rng, hidden)
    optimizer = AdamOptimizer(weights, 0.03, steps)
    for _ in range(steps if bags else 0):
        indices = rng.choice(
            len(bags), min(len(bags), DOCUMENTS_PER_BATCH), replace=False
        )
        batch = [bags[i] for i in indices]
        forward = ForwardPass(
            weights,
            np.concatenate(batch),
            lengths_to_offsets([len(bag) for bag in batch]),
        )
        optimizer.step(
            {
                name: grad + decay * weights[name]
                for name, grad in forward.slopes(targets[indices]).items()
            }
        )
    return QualityModel(weights, passage_words)


def initialize_weights(rng: np.random.Generator, hidden: int) -> Weights:
    """Return random initial weights with a zeroed output layer, so every document initially scores 0.5."""
    return {
        "encoder": rng.normal(0, NUM_FEATURES**-0.5, (NUM_FEATURES, hidden)),
        "encoder_bias": np.zeros(hidden),
        "content": rng.normal(0, hidden**-0.5, (hidden, hidden)),
        "gate": rng.normal(0, hidden**-0.5, (hidden, hidden)),
        "attention": rng.normal(0, hidden**-0.5, hidden),
        "output": np.zeros(hidden),
        "output_bias": np.zeros(1),
    }


def encode_passages(
    texts: Sequence[str], passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets.

    Each text is split evenly into one or more passages of at most `passage_words` words.
    """
    words = Words(texts)
    passage_counts = np.maximum(1, -(-words.counts // passage_words))
    offsets = lengths_to_offsets(passage_counts)
    n_passages = offsets[-1]
    passage_ids = (
        offsets[words.owner]
        + concat_ranges(0, words.counts)
        * passage_counts[words.owner]
        // words.counts[words.owner]
    )
    passage_sizes = np.bincount(passage_ids, minlength=n_passages)
    divisor = np.maximum(passage_sizes, 1)

    def passage_mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, n_passages) / divisor

    def distinct_ratio(hashes: np.ndarray) -> np.ndarray:
        unique_keys = distinct(passage_ids << 32 | (hashes >> 32).astype(np.int64))
        return np.bincount(unique_keys >> 32, minlength=n_passages) / divisor

    def bucket_frequencies(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_buckets + (hashes % n_buckets).astype(np.int64),
            minlength=n_passages * n_buckets,
        )
        return counts.reshape(n_passages, n_buckets) / divisor[:, None]

    lengths = words.ends - words.starts
    symbol_counts = words.count(SYMBOL)
    terms = hash_spans(words.lower_case(), *words.cores())
    statistics = [
        passage_sizes / passage_words,
        passage_mean(np.log(lengths)) / 2,
        passage_mean(words.count(UPPER) / lengths),
        passage_mean(words.count(DIGIT) / lengths),
        passage_mean(symbol_counts / lengths),
        passage_mean(symbol_counts == lengths),
        passage_mean(words.classes[words.ends - 1] == SYMBOL),
        passage_mean(words.classes[words.starts] == UPPER),
        passage_mean(run_start_mask(words.lines())),
        passage_mean(~run_start_mask(terms)),
        distinct_ratio(terms),
        distinct_ratio(
            splitmix64(terms) + np.roll(terms, 1) * ~run_start_mask(passage_ids)
        ),
    ]
    shapes = words.shapes(words.starts, words.ends)
    features = np.column_stack(
        [
            *statistics,
            bucket_frequencies(shapes, SHAPE_BUCKETS),
            bucket_frequencies(terms, WORD_BUCKETS),
        ]
    )
    return features.astype(np.float16), offsets


class ForwardPass:
    """A forward pass over a batch of passage bags, with activations cached for backpropagation."""

    def __init__(self, weights: Weights, features: np.ndarray, offsets: np.ndarray):
        self.weights = weights
        self.features = features.astype(float)
        bag_starts = offsets[:-1]
        self.bag = segment_ids(np.diff(offsets))
        self.encoded = np.tanh(
            self.features @ weights["encoder"] + weights["encoder_bias"]
        )
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = sigmoid(self.encoded @ weights["gate"])
        attention_scores = (self.content * self.gate) @ weights["attention"]
        exp_scores = np.exp(
            attention_scores
            - np.maximum.reduceat(attention_scores, bag_starts)[self.bag]
        )
        self.attention = exp_scores / np.add.reduceat(exp_scores, bag_starts)[self.bag]
        self.pooled = np.add.reduceat(
            self.attention[:, None] * self.encoded, bag_starts
        )
        self.logits = self.pooled @ weights["output"] + weights["output_bias"]

    def slopes(self, targets: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss with respect to the weights."""
        weights = self.weights
        grad_logits = (sigmoid(self.logits) - targets) / len(targets)
        weighted_grad = grad_logits[self.bag] * self.attention
        grad_scores = weighted_grad * (
            (self.encoded - self.pooled[self.bag]) @ weights["output"]
        )
        grad_gated = np.outer(grad_scores, weights["attention"])
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_encoded = (
            np.outer(weighted_grad, weights["output"])
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - self.encoded**2)
        return {
            "encoder": self.features.T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attention": (self.content * self.gate).T @ grad_scores,
            "output": self.pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }
