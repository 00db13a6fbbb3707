"""Shared utilities for the trained operators: bounded sampling of labelled texts, an optimizer, and scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from blotter.llm.arrays import Batches, pack_sequences, split_batches
from blotter.llm.rows import document_id, limit_arrow_batch_size, sanitized_text

Weights = dict[str, np.ndarray]

# Maps texts to their concatenated features and the offsets at which each text's features begin.
Encoder = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a classifier's training sample. They do not apply to scoring."""

    documents: int = 20_000
    text_bytes: int = 32_000_000
    seed: int = 0


def sample_and_encode(
    documents: DataFrame, labels: DataFrame, encode: Encoder, limits: SampleLimits
) -> tuple[list[bytes], np.ndarray]:
    """Return the features and labels of a random sample of labelled documents, without truncating texts.

    `labels` has `doc_id` and `label`. Null labels are ignored, a document with several labels is labelled 1 if
    any is nonzero, and identical rows are deduplicated. The sample and its order do not depend on partitioning.
    Texts are encoded on the executors, and only the sample's features are collected.
    """
    texts_df = limit_arrow_batch_size(documents).select(document_id(), sanitized_text())
    texts_df = texts_df.withColumn("draw", xxhash64(lit(limits.seed), "doc_id", "text"))
    is_positive = (col("label").cast("double") != 0).cast("int")
    doc_labels_df = (
        labels.filter(is_positive.isNotNull())
        .groupBy(document_id())
        .agg(F.max(is_positive).alias("label"))
    )
    sample_keys_df = (
        texts_df.select("doc_id", "draw", octet_length("text").alias("bytes"))
        .filter(col("bytes") <= limits.text_bytes)
        .distinct()
        .join(doc_labels_df, "doc_id")
        .orderBy("draw")
        .limit(limits.documents)
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy("draw")))
        .filter(col("bytes_so_far") <= limits.text_bytes)
        .select("doc_id", "draw", "label")
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            yield batch.select(["draw", "label"]).append_column(
                "features", pack_sequences(*encode(batch["text"].to_pylist()))
            )

    sample_df = (
        texts_df.join(broadcast(sample_keys_df), ["doc_id", "draw"])
        .select("draw", "label", "text")
        .distinct()
    )
    encoded = (
        sample_df.mapInArrow(encode_batches, "draw long, label int, features binary")
        .toArrow()
        .sort_by("draw")
    )
    return encoded["features"].to_pylist(), np.array(
        encoded["label"].to_pylist(), float
    )


def score_column(score_fn: Callable[[Sequence[str]], np.ndarray]) -> Column:
    """Return a column that applies `score_fn` to each row's full `text`, in Arrow batches and without a shuffle."""

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [
            score_fn(batch["text"].to_pylist())
            for batch in split_batches([pa.record_batch({"text": texts})], "text")
        ]
        return pa.array(np.concatenate([[], *scores]))

    return arrow_udf(score_batch, "double")(sanitized_text())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


class AdamOptimizer:
    """Adam with a learning rate that decays linearly to zero over `steps`. Updates `weights` in place."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one Adam update to the weights."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._taken)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._taken) / denominator
            )
