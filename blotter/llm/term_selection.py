"""Feature selection over the hashed terms of a labelled sample.

A sample contains millions of terms, and noise in the weights of irrelevant ones would accumulate over a long text.
A term is therefore selected only if it is significantly associated with the label, alone or paired with another term.
Throughout this module, text i has the distinct terms `hashes[offsets[i]:offsets[i + 1]]` and the label `targets[i]`.
"""

from __future__ import annotations

import numpy as np

from blotter.llm.arrays import lookup_sorted, segment_ids, run_start_mask

# Batch size for term lookups and matrix products, to bound memory usage.
TEXTS_PER_BATCH = 1024

# Term counting is partitioned by this many leading hash bits, also to bound memory usage.
PARTITION_BITS = 3


class TermDocumentMatrix:
    """Sparse incidence matrix over sorted `terms`: term `term[i]` occurs in text `text[i]`. Entries are ordered by text."""

    def __init__(self, terms: np.ndarray, hashes: np.ndarray, offsets: np.ndarray):
        self.texts = len(offsets) - 1
        self.terms = len(terms)
        entries = [np.empty((2, 0), np.int32)]
        for start in range(0, self.texts, TEXTS_PER_BATCH):
            batch_offsets = offsets[start : start + TEXTS_PER_BATCH + 1]
            term_ids = lookup_sorted(
                terms, hashes[batch_offsets[0] : batch_offsets[-1]]
            )
            entries.append(
                np.stack(
                    [start + segment_ids(np.diff(batch_offsets)), term_ids]
                ).astype(np.int32)[:, term_ids >= 0]
            )
        self.text, self.term = np.hstack(entries)

    def per_text(self, term_values: np.ndarray) -> np.ndarray:
        """Sum `term_values` over the terms in each text."""
        return np.bincount(self.text, term_values[self.term], self.texts)

    def per_term(self, text_values: np.ndarray) -> np.ndarray:
        """Sum `text_values` over the texts containing each term."""
        return np.bincount(self.term, text_values[self.text], self.terms)

    def per_pair(self, text_values: np.ndarray) -> np.ndarray:
        """Sum `text_values` over the texts in which each pair of terms co-occurs. Values must be non-negative."""
        sums = np.zeros((self.terms, self.terms), np.float32)
        for start in range(0, self.texts, TEXTS_PER_BATCH):
            batch = slice(*np.searchsorted(self.text, [start, start + TEXTS_PER_BATCH]))
            sqrt_values = np.zeros((TEXTS_PER_BATCH, self.terms), np.float32)
            sqrt_values[self.text[batch] - start, self.term[batch]] = np.sqrt(
                text_values[self.text[batch]]
            )
            sqrt_values = sqrt_values[sqrt_values.any(axis=1)]
            sums += sqrt_values.T @ sqrt_values
        return sums


def select_significant_terms(
    hashes: np.ndarray, offsets: np.ndarray, targets: np.ndarray, significance: float
) -> np.ndarray:
    """Return the sorted terms whose positive rate differs from the base rate with a G statistic of at least `significance`."""
    positive_hashes = hashes[np.repeat(targets == 1, np.diff(offsets))]
    base_rate = compute_positive_rate(offsets, targets)
    selected = []
    for partition in range(1 << PARTITION_BITS):
        terms, doc_freqs = _count_unique(
            hashes[hashes >> (32 - PARTITION_BITS) == partition]
        )
        term_ids = np.searchsorted(
            terms,
            positive_hashes[positive_hashes >> (32 - PARTITION_BITS) == partition],
        )
        selected.append(
            terms[
                _compute_g_statistic(
                    np.bincount(term_ids, minlength=len(terms)),
                    doc_freqs * base_rate,
                    doc_freqs,
                )
                >= significance
            ]
        )
    return np.concatenate(selected)


def has_significant_interaction(
    incidence: TermDocumentMatrix,
    targets: np.ndarray,
    expected: np.ndarray,
    significance: float,
) -> np.ndarray:
    """Return whether each term co-occurs with some other term in texts whose labels differ significantly from `expected`."""
    g_statistics = _compute_g_statistic(
        *map(incidence.per_pair, (targets, expected, np.ones(len(targets))))
    )
    np.fill_diagonal(g_statistics, 0)
    return g_statistics.max(axis=1, initial=0) >= significance


def compute_positive_rate(offsets: np.ndarray, targets: np.ndarray) -> float:
    """Return the fraction of term occurrences in positive texts, Laplace-smoothed so it is never 0 or 1."""
    return (np.diff(offsets) @ targets + 1) / (offsets[-1] + 2)


def most_frequent(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the `count` most frequent hashes, breaking ties in favor of the smaller hash."""
    terms, frequencies = _count_unique(hashes)
    return terms[np.argsort(-frequencies, stable=True)[:count]]


def _count_unique(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_hashes = np.sort(hashes)
    run_starts = np.flatnonzero(run_start_mask(sorted_hashes))
    return sorted_hashes[run_starts], np.diff(run_starts, append=len(sorted_hashes))


def _compute_g_statistic(
    observed: np.ndarray, expected: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Compute the G statistic for `observed` versus `expected` positives out of `totals` texts."""

    def cell_contribution(
        observed_count: np.ndarray, expected_count: np.ndarray
    ) -> np.ndarray:
        return (
            2
            * observed_count
            * np.log(np.maximum(observed_count, 1) / np.maximum(expected_count, 1e-3))
        )

    return cell_contribution(observed, expected) + cell_contribution(
        totals - observed, totals - expected
    )
