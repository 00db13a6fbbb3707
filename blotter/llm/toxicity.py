"""A toxicity classifier: a factorization machine (Rendle, 2010) over the hashed terms of the full text.

Each term has a linear weight and a short vector of latent factors. A text's log odds are the sum of its
terms' weights plus the inner product of the factors of every pair of its terms. An insult and the mention of
a group can thus be non-toxic separately but toxic together, an interaction a linear model cannot express.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from blotter.llm.arrays import distinct, splitmix64, lengths_to_offsets
from blotter.llm.rows import document_id, limit_arrow_batch_size
from blotter.llm.term_selection import (
    TermDocumentMatrix,
    has_significant_interaction,
    most_frequent,
    compute_positive_rate,
    select_significant_terms,
)
from blotter.llm.training import (
    AdamOptimizer,
    SampleLimits,
    Weights,
    sample_and_encode,
    score_column,
    sigmoid,
)
from blotter.llm.words import Words, hash_spans

# Word prefixes of these lengths are also terms, as a language-independent form of stemming.
STEM_LENGTHS = range(3, 9)

# Flag bit that is set in whole-word hashes and cleared in stem hashes.
WHOLE_WORD = 1

# A term with this log odds ratio gets the full penalty on its weight. The penalty falls steeply for larger ratios.
SIGNIFICANT_LOG_RATIO = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the sorted hashes of the selected `terms`, and their weights."""

    terms: np.ndarray
    weights: Weights

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the row's full `text` is toxic.

        There is one output row per input row, including duplicates and null ids. A null or blank text is
        scored as a text with no known terms. Columns other than `doc_id` and `text` are not read.
        """
        return limit_arrow_batch_size(documents).select(
            document_id(), score_column(self.probabilities).alias("score")
        )

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            SparseFeatures(self.terms, *hashed_terms(texts)).forward(self.weights)[0]
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(text_bytes=64_000_000),
    factors: int = 4,
    strictness: float = 2.0,
    paired_terms: int = 1024,
    penalty: float = 0.1,
    steps: int = 200,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `label`) on a sample of the labelled documents, limited by `bound`.

    A term is selected if its G statistic against the label is at least `strictness` times the log of the sample
    size. Both terms of a pair are also selected if the pair reaches twice that threshold against a linear model's
    predictions, even if neither is predictive alone. Candidate pairs are drawn from the `paired_terms` most
    frequent words and the same number of already selected terms.

    `penalty` scales the L2 regularization, which is weaker on the weights of terms that separate the classes well,
    and stronger on the factors of terms that occur in many pairs. With `factors=0` the model is linear.
    Without labelled documents every score is 0.5; with only one class, scores are biased towards that class.
    """
    hashes, offsets, targets = _sample_training_data(documents, labels, bound)
    threshold = strictness * np.log(len(targets) + 2)
    positive_rate = compute_positive_rate(offsets, targets)

    def fit_weights(features: SparseFeatures, factors: int) -> Weights:
        weights = {
            "bias": np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)]),
            "linear": np.zeros(features.terms),
            "factors": np.random.default_rng(bound.seed).normal(
                0, 0.01, (factors, features.terms)
            ),
        }
        pos_freq = features.per_term(targets) / positive_rate
        neg_freq = features.per_term(1 - targets) / (1 - positive_rate)
        separation = np.maximum(
            ((np.log1p(pos_freq) - np.log1p(neg_freq)) / SIGNIFICANT_LOG_RATIO) ** 4,
            1e-6,
        )
        penalties = {
            "bias": 0,
            "linear": penalty / separation,
            "factors": penalty * features.partners(),
        }
        optimizer = AdamOptimizer(weights, 0.2, steps)
        for _ in range(steps if features.terms else 0):
            gradients = features.slopes(weights, targets)
            optimizer.step(
                {
                    name: gradient + penalties[name] * weights[name]
                    for name, gradient in gradients.items()
                }
            )
        return weights

    significant_terms = select_significant_terms(hashes, offsets, targets, threshold)
    linear_features = SparseFeatures(significant_terms, hashes, offsets)
    linear_probs = sigmoid(
        linear_features.forward(fit_weights(linear_features, factors=0))[0]
    )
    word_hashes = hashes[hashes & WHOLE_WORD > 0]
    candidates = np.union1d(
        most_frequent(word_hashes, paired_terms),
        most_frequent(significant_terms[linear_features.term], paired_terms),
    )
    has_interaction = has_significant_interaction(
        TermDocumentMatrix(candidates, hashes, offsets),
        targets,
        linear_probs,
        2 * threshold,
    )
    terms = np.union1d(significant_terms, candidates[has_interaction])
    return ToxicityModel(
        terms, fit_weights(SparseFeatures(terms, hashes, offsets), factors)
    )


def hashed_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 32-bit hashes of each text's words and stems, and the per-text offsets.

    Case and leading or trailing punctuation are ignored.
    """
    words = Words(texts)
    lowercased, (starts, ends) = words.lower_case(), words.cores()

    def pack_text_term_keys(word_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return words.owner[word_indices] << 32 | (hashes >> 32).astype(np.int64)

    active_words = np.arange(len(words))
    stem_hashes = np.zeros(len(words), np.uint64)
    key_arrays = [
        pack_text_term_keys(active_words, hash_spans(lowercased, starts, ends))
        | WHOLE_WORD
    ]
    for position in range(max(STEM_LENGTHS)):
        in_bounds = starts[active_words] + position < ends[active_words]
        active_words = active_words[in_bounds]
        stem_hashes = splitmix64(
            stem_hashes[in_bounds] + lowercased[starts[active_words] + position]
        )
        if position + 1 in STEM_LENGTHS:
            key_arrays.append(
                pack_text_term_keys(active_words, stem_hashes) & ~WHOLE_WORD
            )
    unique_keys = distinct(np.concatenate(key_arrays))
    return unique_keys.astype(np.uint32), np.searchsorted(
        unique_keys >> 32, np.arange(len(texts) + 1)
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, bound: SampleLimits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample the labelled texts and return their term hashes, offsets and labels."""
    encoded, targets = sample_and_encode(documents, labels, hashed_terms, bound)
    hashes = np.frombuffer(b"".join(encoded), np.uint32)
    return (
        hashes,
        lengths_to_offsets([len(terms) // hashes.itemsize for terms in encoded]),
        targets,
    )


class SparseFeatures(TermDocumentMatrix):
    """The sparse input of the factorization machine, with its forward and backward passes."""

    def partners(self) -> np.ndarray:
        """Return, for each term, the mean number of terms in the texts that contain it."""
        return self.per_term(self.per_text(np.ones(self.terms))) / self.per_term(
            np.ones(self.texts)
        )

    def forward(self, weights: Weights) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's log odds and per-factor sums. Pairwise interactions are summed in linear time."""
        factor_sums = [self.per_text(factor) for factor in weights["factors"]]
        unary_scores = self.per_text(
            weights["linear"] - (weights["factors"] ** 2).sum(axis=0) / 2
        )
        return (
            weights["bias"] + unary_scores + sum(total**2 for total in factor_sums) / 2,
            factor_sums,
        )

    def slopes(self, weights: Weights, targets: np.ndarray) -> Weights:
        """Return the gradient of the summed log loss."""
        logits, factor_sums = self.forward(weights)
        errors = sigmoid(logits) - targets
        linear_grad = self.per_term(errors)
        weighted_sums = np.reshape(
            [self.per_term(errors * total) for total in factor_sums],
            weights["factors"].shape,
        )
        return {
            "bias": errors.sum(keepdims=True),
            "linear": linear_grad,
            "factors": weighted_sums - weights["factors"] * linear_grad,
        }
