"""Tests for term counts and significance, using dense matrices as the reference."""

import numpy as np
import pytest

from blotter.llm.arrays import lengths_to_offsets
from blotter.llm.term_selection import (
    TEXTS_PER_BATCH,
    TermDocumentMatrix,
    has_significant_interaction,
    most_frequent,
    select_significant_terms,
)

TERMS = np.linspace(0, 2**32 - 1, 20).astype(np.uint32)


@pytest.fixture
def holds():
    return np.random.default_rng(0).random((2 * TEXTS_PER_BATCH + 5, len(TERMS))) < 0.5


def to_hashed_terms(term_presence):
    return TERMS[np.nonzero(term_presence)[1]], lengths_to_offsets(
        term_presence.sum(axis=1)
    )


def test_sums_per_text_term_and_pair_equal_matrix_products(holds):
    sparse = TermDocumentMatrix(TERMS[::2], *to_hashed_terms(holds))
    dense = holds[:, ::2].astype(float)
    values = np.linspace(0, 1, len(holds))
    assert sparse.per_text(np.arange(10.0)) == pytest.approx(dense @ np.arange(10))
    assert sparse.per_term(values) == pytest.approx(values @ dense)
    assert sparse.per_pair(values) == pytest.approx(dense.T * values @ dense, rel=1e-4)


def test_selects_significant_terms_across_full_hash_range(holds):
    targets = (holds[:, 0] & holds[:, 9] & holds[:, 19]).astype(float)
    assert list(
        select_significant_terms(*to_hashed_terms(holds), targets, significance=30)
    ) == list(TERMS[[0, 9, 19]])


def test_detects_interaction_between_individually_insignificant_terms(holds):
    targets = (holds[:, 3] == holds[:, 7]).astype(float)
    assert not len(
        select_significant_terms(*to_hashed_terms(holds), targets, significance=30)
    )
    has_interaction = has_significant_interaction(
        TermDocumentMatrix(TERMS, *to_hashed_terms(holds)),
        targets,
        np.full(len(holds), 0.5),
        significance=30,
    )
    assert list(np.flatnonzero(has_interaction)) == [3, 7]


def test_most_frequent_breaks_ties_by_hash_value():
    assert list(most_frequent(np.array([9, 5, 7, 9, 3], np.uint32), 2)) == [9, 3]
