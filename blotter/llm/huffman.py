"""Length-limited canonical Huffman encoding and decoding in NumPy."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from blotter.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

# Limits the size of the decoding table, which has 2**n entries when the longest code has n bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each symbol's length in an optimal prefix code limited to `max_bits`, or 0 if its count is 0.

    Uses package-merge (Larmore and Hirschberg, 1990). Ties are broken by symbol, so the result is deterministic.
    """
    symbols = np.flatnonzero(counts)
    if len(symbols) > 2**max_bits or not 1 <= max_bits <= MAX_CODE_BITS:
        raise ValueError(
            f"Cannot code {len(symbols)} symbols with a limit of {max_bits} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[symbols], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(symbols))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(symbols) - 2, len(symbols))
    for is_symbol in reversed(levels):
        n_leaves = int(is_symbol[:n_selected].sum())
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codes ordered by length and then by symbol.

    Each sequence is byte-aligned and encoded most significant bit first. The bit offset of every
    `block_size`-th symbol is stored as a checkpoint, so blocks can be decoded independently and in parallel.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_size = block_size
        self._longest = int(self.lengths.max(initial=1))
        used_symbols = np.flatnonzero(self.lengths)
        self._in_order = used_symbols[
            np.argsort(self.lengths[used_symbols], kind="stable")
        ]
        self._table_spans = 1 << (
            self._longest - self.lengths[self._in_order].astype(np.int64)
        )
        self._left_aligned = np.zeros(len(self.lengths), np.uint64)
        self._left_aligned[self._in_order] = (
            lengths_to_offsets(self._table_spans)[:-1].astype(np.uint64)
            << 64 - self._longest
        )

    def blocks(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each sequence, given the sequences' symbol `counts`."""
        return -(-counts // self.block_size)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the sequences `symbols[offsets[i]:offsets[i + 1]]`.

        Returns the concatenated bytes, the byte offsets of the sequences, and each block's bit offset
        within its sequence.
        """
        counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(self.lengths[symbols])
        byte_offsets = lengths_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], counts
        )

        # A code may span two consecutive 32-bit words.
        word_indices = bit_offsets >> 5
        run_starts = np.flatnonzero(run_start_mask(word_indices))
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        shifted_codes = self._left_aligned[symbols] >> (bit_offsets & 31).view(
            np.uint64
        )
        word_pairs[word_indices[run_starts] + 1] = np.bitwise_or.reduceat(
            shifted_codes, run_starts
        )
        payload = (
            (word_pairs[1:] >> 32 | word_pairs[:-1] & 0xFFFFFFFF)
            .astype(">u4")
            .view(np.uint8)[: byte_offsets[-1]]
        )

        n_blocks = self.blocks(counts)
        sequence_starts = np.repeat(offsets[:-1], n_blocks)
        checkpoints = (
            unpadded_offsets[
                sequence_starts + concat_ranges(0, n_blocks) * self.block_size
            ]
            - unpadded_offsets[sequence_starts]
        )
        return payload, byte_offsets, checkpoints

    def decode(
        self,
        payload: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode` into a flat symbol array, given the sequences' symbol `counts`."""
        n_blocks = self.blocks(counts)
        sizes = np.minimum(
            np.repeat(counts, n_blocks) - concat_ranges(0, n_blocks) * self.block_size,
            self.block_size,
        )
        return self.decode_blocks(
            payload, checkpoints + np.repeat(8 * byte_offsets[:-1], n_blocks), sizes
        )

    def decode_blocks(
        self, payload: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode `sizes[i]` symbols from each checkpoint `bit_offsets[i]`, one symbol per block per iteration."""
        words = (
            np.concatenate([payload, np.zeros(8 - len(payload) % 4, np.uint8)])
            .view(">u4")
            .astype(np.uint64)
        )
        word_pairs = words[:-1] << 32 | words[1:]
        bit_positions = bit_offsets.astype(np.int64)
        entries = np.empty((sizes.max(initial=0), len(sizes)), np.uint32)
        for step_entries in entries:
            lookahead = word_pairs.take(bit_positions >> 5, mode="clip") << (
                bit_positions & 31
            ).view(np.uint64)
            self._table.take(
                (lookahead >> 64 - self._longest).view(np.int64),
                out=step_entries,
                mode="clip",
            )
            bit_positions += step_entries & 31
        return entries.T[np.arange(len(entries)) < sizes[:, None]] >> 5

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each maximum-length bit string to its first symbol, packed as `symbol << 5 | length`."""
        return np.repeat(
            (self._in_order << 5 | self.lengths[self._in_order]).astype(np.uint32),
            self._table_spans,
        )
