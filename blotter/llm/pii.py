"""PII detection and redaction using regex patterns, plus a conditional random field (CRF) for what they miss.

The CRF tags each word in a line as either outside any span or as the first, second, ... word of a span of a
given kind. Its features are the shape and punctuation of the word and its neighbors, along with a small
vocabulary of context words that occur frequently in the training data.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64

from blotter.llm.arrays import (
    Batches,
    lookup_sorted,
    splitmix64,
    run_start_mask,
    split_batches,
)
from blotter.llm.crf import PackedSequences
from blotter.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from blotter.llm.rows import document_id, limit_arrow_batch_size, sanitized_text
from blotter.llm.training import AdamOptimizer, Weights
from blotter.llm.words import Words, hash_spans

# Context window: the relative word offsets at which each attribute is used as a feature.
CONTEXT_OFFSETS = {
    "term": (-2, -1, 0, 1),
    "shape": (-1, 0, 1),
    "makeup": (-1, 0, 1),
    "edges": (-1, 0),
}
FEATURES = {
    f"{attribute}{offset:+}": (attribute, offset)
    for attribute in CONTEXT_OFFSETS
    for offset in CONTEXT_OFFSETS[attribute]
}

# Words at or beyond this position in a span share one state.
MAX_SPAN_POSITION = 5
OUTSIDE_TAG = ("", 0)

# Word lengths up to 12 each get their own bin; longer words are bucketed into ranges.
LENGTH_BIN_EDGES = np.array([*range(2, 14), 16, 20, 28])

# Rarer training values are treated as out-of-vocabulary, so the model learns to handle unseen values.
MIN_OCCURRENCES = 5

# Score for mid-span transitions that never occur in the training data.
IMPOSSIBLE_SCORE = -200.0

SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("by_pattern", pa.bool_()),
        ]
    )
)
SPANS_DDL = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF. State i represents position `places[i]` in a span of kind `kinds[i]`; state 0 is the outside tag."""

    kinds: np.ndarray
    places: np.ndarray
    known: dict[str, np.ndarray]
    weights: Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Viterbi-decode each line and return the spans for each text, with surrounding punctuation trimmed."""
        words = WordFeatures(texts)
        weights = {
            name: values.astype(np.float32) for name, values in self.weights.items()
        }
        states = words.chains().viterbi(
            _compute_emissions(weights, words.features(self.known)),
            weights["transitions"],
        )
        tagged = np.flatnonzero(states)
        span_starts = np.flatnonzero(self.places[states[tagged]] == 0)

        spans_by_text = [[] for _ in texts]
        for first, last in zip(
            tagged[span_starts], tagged[np.append(span_starts, len(tagged))[1:] - 1]
        ):
            start, text_idx = words.core_starts[first], words.owner[first]
            while (
                start > words.starts[first]
                and first < last
                and chr(words.points[start - 1]) in "(+"
            ):
                start -= 1
            bounds = (
                int(pos - words.text_starts[text_idx])
                for pos in (start, words.core_ends[last])
            )
            spans_by_text[text_idx].append(
                Span(str(self.kinds[states[first]]), *bounds)
            )
        return spans_by_text


def detect_pii(
    documents: DataFrame, tagger: CrfTagger, redact: bool = True
) -> DataFrame:
    """Scan each row's full `text` for PII and return `doc_id`, the detected `spans` and the `redacted` text.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `by_pattern` flag. All regex matches
    are kept; CRF spans are added only if they overlap no regex match. Spans are sorted by kind (email, ip,
    card, phone, then the rest alphabetically) and then by start. Null text is treated as empty and has no spans.
    Duplicate rows are preserved and other columns are not read. If `redact` is False, `redacted` is null.
    """
    kind_order = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.kinds]))
    }

    def merge_spans(text: str, crf_spans: list[Span]) -> list[tuple]:
        pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
        starts = [span.start for span in pattern_spans]
        max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
        non_overlapping = [
            span
            for span in crf_spans
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in non_overlapping
        ]
        return sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))

    def process_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", 1_000_000):
            texts = batch["text"].to_pylist()
            spans = list(map(merge_spans, texts, tagger.spans(texts)))
            masked = (
                pa.array(map(redacted, texts, spans), pa.string())
                if redact
                else pa.nulls(len(texts), pa.string())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, SPANS_ARROW_TYPE),
                    "redacted": masked,
                }
            )

    texts_df = limit_arrow_batch_size(documents).select(document_id(), sanitized_text())
    return texts_df.mapInArrow(
        process_batches, f"doc_id long, spans {SPANS_DDL}, redacted string"
    )


def redacted(text: str, spans: Sequence[tuple]) -> str:
    """Replace each span with a placeholder such as `<EMAIL>`. Overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def fit_tagger(
    examples: DataFrame,
    max_examples: int = 5_000,
    steps: int = 80,
    l2_penalty: float = 0.05,
    margin: float = 3.0,
) -> CrfTagger:
    """Fit a CRF tagger on a small labelled dataset of short texts using L2-regularized maximum likelihood.

    `examples` has columns `text` and `spans` (`kind`, `start`, `end`). Up to `max_examples` rows are sampled by
    hash. Null texts and spans are treated as empty. If there are no spans, the fitted tagger detects nothing.

    PII is far rarer in a real corpus than in the examples. To reduce false positives, training adds `margin`
    log odds to every PII tag of each non-PII word, so the weights must learn to reject those tags by that margin.
    """
    sample = (
        examples.select(sanitized_text(), "spans")
        .orderBy(xxhash64("text", "spans"))
        .take(max_examples)
    )
    words = WordFeatures([row["text"] for row in sample])
    tags = _spans_to_tags(words, [row["spans"] or () for row in sample])
    tag_to_state = {
        tag: state for state, tag in enumerate(sorted({OUTSIDE_TAG, *tags}))
    }
    states = np.array([tag_to_state[tag] for tag in tags], np.int64)
    n_states = len(tag_to_state)
    kinds, positions = map(np.array, zip(*tag_to_state))
    observed_transitions = np.zeros((n_states, n_states))
    np.add.at(
        observed_transitions,
        (np.where(run_start_mask(words.line), 0, np.roll(states, 1)), states),
        1,
    )

    value_counts = {
        name: np.unique(values, return_counts=True)
        for name, values in words.attributes().items()
    }
    vocab = {
        name: values[counts >= MIN_OCCURRENCES]
        for name, (values, counts) in value_counts.items()
    }
    features = words.features(vocab)
    sequences = words.chains()
    weights = {
        name: np.zeros((len(vocab[attribute]) + 2, n_states))
        for name, (attribute, _) in FEATURES.items()
    }
    weights["transitions"] = np.where(
        (positions == 0) | (observed_transitions > 0), 0.0, IMPOSSIBLE_SCORE
    )
    margins = margin * np.outer(states == 0, np.arange(n_states) > 0)
    optimizer = AdamOptimizer(weights, 0.4, steps)
    for _ in range(steps if n_states > 1 else 0):
        emission_grads, expected_transitions = sequences.expectations(
            _compute_emissions(weights, features) + margins, weights["transitions"]
        )
        emission_grads[np.arange(len(states)), states] -= 1
        grads = {"transitions": expected_transitions - observed_transitions}
        for name, indices in features.items():
            grads[name] = np.column_stack(
                [
                    np.bincount(indices, column, len(weights[name]))
                    for column in emission_grads.T
                ]
            )
        optimizer.step(
            {name: grad + l2_penalty * weights[name] for name, grad in grads.items()}
        )
    return CrfTagger(kinds, positions, vocab, weights)


def _spans_to_tags(
    words: Words, spans: Sequence[Sequence[Row]]
) -> list[tuple[str, int]]:
    """Convert spans to one (kind, position in span) tag per word. Spans with missing fields are ignored."""
    tags = [OUTSIDE_TAG] * len(words)
    for text_idx, text_start in enumerate(words.text_starts[:-1]):
        for span in spans[text_idx]:
            if span and span["kind"] and None not in (span["start"], span["end"]):
                start = np.searchsorted(words.ends, text_start + span["start"], "right")
                end = min(
                    np.searchsorted(words.starts, text_start + span["end"]),
                    words.offsets[text_idx + 1],
                )
                tags[start:end] = [
                    (span["kind"], min(pos, MAX_SPAN_POSITION))
                    for pos in range(end - start)
                ]
    return tags


def _compute_emissions(weights: Weights, features: dict[str, np.ndarray]) -> np.ndarray:
    first, *rest = features
    emissions = weights[first].take(features[first], axis=0)
    for name in rest:
        emissions += weights[name].take(features[name], axis=0)
    return emissions


class WordFeatures(Words):
    """CRF feature extractor that produces one sequence per line and hashed attributes for each word."""

    def __init__(self, texts: Sequence[str]):
        super().__init__(texts)
        self.line = self.lines()
        self.core_starts, self.core_ends = self.cores()

    def chains(self) -> PackedSequences:
        """Return one sequence for each line that contains words."""
        return PackedSequences(
            np.diff(np.flatnonzero(run_start_mask(self.line)), append=len(self))
        )

    def attributes(self) -> dict[str, np.ndarray]:
        """Compute the attributes of each word.

        `term` (lowercased), `shape` and `makeup` (length and character classes) describe the word with its
        surrounding punctuation trimmed. `edges` encodes that punctuation.
        """
        starts, ends = self.core_starts, self.core_ends
        class_masks = np.bitwise_or.reduceat(
            1 << self.classes, np.column_stack([starts, ends]).reshape(-1)
        )[::2]
        leading_punct = self.points[starts - 1] * (starts > self.starts)
        trailing_punct = self.points[ends] * (ends < self.ends)
        return {
            "term": hash_spans(self.lower_case(), starts, ends),
            "shape": self.shapes(starts, ends),
            "makeup": np.searchsorted(LENGTH_BIN_EDGES, ends - starts, "right") << 8
            | class_masks,
            "edges": splitmix64(leading_punct) + trailing_punct,
        }

    def features(self, vocab: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Return each word's weight row index per attribute and offset: 0 outside the line, 1 if out-of-vocabulary."""
        offsets = {offset for _, offset in FEATURES.values()}
        pad_width = max(map(abs, offsets))

        def shift(values: np.ndarray, offset: int) -> np.ndarray:
            return np.pad(values, pad_width, constant_values=-1)[pad_width + offset :][
                : len(values)
            ]

        same_line = {
            offset: shift(self.line, offset) == self.line for offset in offsets
        }
        indices = {
            name: lookup_sorted(vocab[name], values) + 2
            for name, values in self.attributes().items()
        }
        return {
            name: shift(indices[attribute], offset) * same_line[offset]
            for name, (attribute, offset) in FEATURES.items()
        }
