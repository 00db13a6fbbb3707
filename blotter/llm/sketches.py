"""Shingling, fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from blotter.llm.arrays import (
    distinct,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from blotter.llm.words import Words, hash_spans

EMPTY_BIN = np.iinfo(np.uint64).max


def build_shingle_sets(texts: Sequence[str], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, lowercasing ASCII letters only.

    A text with fewer than `shingle_words` words becomes a single shingle. A text with no words has no shingles.
    """
    words = Words(texts)
    hashes = hash_spans(words.lower_case(ascii_only=True), words.starts, words.ends)
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        shingles = splitmix64(
            shingles + hashes.take(starts + i, mode="clip") * (starts + i < text_ends)
        )
    offsets = lengths_to_offsets(counts)
    return [distinct(shingles[start:end]) for start, end in zip(offsets, offsets[1:])]


def compute_similarity_sketches(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute a sketch of `size` bins per set. Two sets match in a bin with probability equal to their Jaccard index.

    Each pass hashes every element to a bin and a value. A bin keeps the minimum value from the first pass that
    hits it. After `size` passes, pass `size + i` assigns all elements to bin i, which guarantees that every bin
    of a non-empty set is filled. A set is skipped once its sketch is full, typically after one pass for large sets.
    The number of matching bins is still as concentrated as with `size` independent MinHashes.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN)
    lengths = np.array([len(elements) for elements in sets], np.int64)
    elements, set_ids = np.concatenate([np.empty(0, np.uint64), *sets]), segment_ids(
        lengths
    )
    unfilled = lengths > 0
    for pass_idx in range(2 * size):
        if not len(elements):
            break
        hashes = splitmix64(elements, seed=pass_idx)
        bins = (
            ((hashes >> 44) * size >> 20).astype(np.int64)
            if pass_idx < size
            else pass_idx - size
        )
        np.minimum.at(
            sketches.reshape(-1),
            set_ids * size + bins,
            np.uint64(pass_idx << 44) | hashes & (2**44 - 1),
        )
        unfilled[unfilled] = (sketches[unfilled] == EMPTY_BIN).any(axis=1)
        active_mask = unfilled[set_ids]
        elements, set_ids = elements[active_mask], set_ids[active_mask]
    return sketches


def compute_lsh_buckets(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Return `n_bands` LSH bucket ids per sketch. Sketches share a bucket if they match across its entire band."""
    banded = sketches.reshape(len(sketches), n_bands, sketches.shape[1] // n_bands)
    buckets = splitmix64(np.arange(n_bands))
    for row in range(banded.shape[2]):
        buckets = splitmix64(buckets + banded[:, :, row])
    return buckets.view(np.int64)
