"""Vectorized word splitting and hashing for a batch of texts, without a Python loop over the words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from blotter.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    span_sums,
)

WHITESPACE = " \t\n\v\f\r"

# Character classes. Letters without case count as LOWER.
SPACE, SYMBOL, DIGIT, UPPER, LOWER = range(5)

# The lookup tables cover the Basic Multilingual Plane. Higher code points are mostly emoji and count as symbols.
_BMP_SIZE = 0x10000


def _classify_character(character: str) -> int:
    if character in WHITESPACE:
        return SPACE
    if character.isdigit():
        return DIGIT
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    return SYMBOL


_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code_point)) for code_point in range(_BMP_SIZE)], np.uint8
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code_point).lower()[0]) for code_point in range(_BMP_SIZE)], np.uint16
)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `values[start:end]` from a position-weighted sum of its values."""
    lengths = ends - starts
    positions = concat_ranges(0, lengths)
    multipliers = splitmix64(np.arange(lengths.max(initial=0))) | np.uint64(1)
    offsets = lengths_to_offsets(lengths)
    weighted_values = multipliers[positions] * (
        values[positions + np.repeat(starts, lengths)] + np.uint64(1)
    )
    return splitmix64(span_sums(weighted_values, offsets[:-1], offsets[1:]))


class Words:
    """The words of a batch of texts, split on ASCII whitespace.

    `points` holds the code points of the concatenated texts, with a newline after each text, and
    text `i` begins at `text_starts[i]`. Word `j` is `points[starts[j]:ends[j]]` and belongs to text
    `owner[j]`. Text `i` has `counts[i]` words, the first of which is word `offsets[i]`.
    """

    def __init__(self, texts: Sequence[str]):
        self.points = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.classes = _CHARACTER_CLASSES.take(self.points, mode="clip")
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        boundaries = np.flatnonzero(np.diff(self.classes != SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.owner = segment_ids(self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def lower_case(self, ascii_only: bool = False) -> np.ndarray:
        """Return a lowercased copy of `points`."""
        lowercased = self.points.copy()
        upper_indices = np.flatnonzero(
            (self.classes == UPPER) & (self.points < (128 if ascii_only else _BMP_SIZE))
        )
        lowercased[upper_indices] = _LOWERCASE_TABLE[lowercased[upper_indices]]
        return lowercased

    def count(self, character_class: int) -> np.ndarray:
        """Count the characters of the given class in each word."""
        return span_sums(self.classes == character_class, self.starts, self.ends)

    def lines(self) -> np.ndarray:
        """Return the line index of each word, with lines numbered across the whole batch."""
        return np.searchsorted(np.flatnonzero(self.points == ord("\n")), self.starts)

    def cores(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word starts and ends with leading and trailing symbols stripped. Symbol-only words are unchanged."""
        boundaries = np.flatnonzero(np.diff(self.classes == SYMBOL, prepend=False))
        run_starts = boundaries[0::2]
        run_ends = boundaries[1::2]
        word_indices = np.searchsorted(self.starts, run_starts, "right") - 1
        is_leading = run_starts == self.starts[word_indices]
        is_trailing = run_ends == self.ends[word_indices]
        starts = self.starts.copy()
        ends = self.ends.copy()
        starts[word_indices[is_leading & ~is_trailing]] = run_ends[
            is_leading & ~is_trailing
        ]
        ends[word_indices[is_trailing & ~is_leading]] = run_starts[
            is_trailing & ~is_leading
        ]
        return starts, ends

    def shapes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the shape of each whole or stripped word. For example, `McKay-1984!!` has the shape `AaAa-9!`."""
        shape_codes = np.where(
            self.classes == SYMBOL, self.points + LOWER + 1, self.classes
        )
        is_run_start = run_start_mask(shape_codes)
        run_offsets = lengths_to_offsets(is_run_start)
        return hash_spans(
            shape_codes[is_run_start], run_offsets[starts], run_offsets[ends]
        )
