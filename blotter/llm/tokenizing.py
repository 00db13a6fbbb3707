"""Tokenization with the `tokenizers` library, cached so that each distinct word is tokenized only once."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm.arrays import (
    lengths_to_offsets,
    pack_sequences,
    concat_ranges,
    unpack_sequences,
)
from blotter.llm.words import WHITESPACE

# The cache of tokenized pieces is cleared when it exceeds this size.
MEMORY_BYTES = 96_000_000

PIECES_PER_CALL = 10_000


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level BPE never merges across the start of a whitespace run, or from a letter into
    punctuation. Texts are split into pieces at those boundaries, and each piece's ids are cached. For any
    other kind of tokenizer, each text is a single piece. Truncation and padding are disabled.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._cuts = _build_safe_split_table(json.loads(definition)).reshape(-1)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. `texts` must not contain nulls."""
        data, text_offsets = unpack_sequences(texts, np.uint8)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[text_offsets] = True
        piece_offsets = np.flatnonzero(is_start)
        pieces = pack_sequences(data, piece_offsets).dictionary_encode()
        ids, id_offsets = unpack_sequences(
            self._ids_of(pieces.dictionary).take(pieces.indices), self.id_type
        )
        return ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct pieces, tokenizing only the cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        input_indices = pc.index_in(self._pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        batches = (
            misses[start : start + PIECES_PER_CALL]
            for start in range(0, len(misses), PIECES_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return pack_sequences(
            np.fromiter(chain.from_iterable(ids), self.id_type),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _forget(self) -> None:
        self._pieces = self._ids = pa.array([], pa.binary())


def _build_safe_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can be split without changing its token ids."""
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        not uses_regex
        or pre_tokenizer.get("add_prefix_space")
        or definition.get("normalizer")
        or is_context_sensitive
    ):
        return can_split

    whitespace_last_bytes = [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
    can_split[:, list(WHITESPACE.encode())] = True
    can_split[whitespace_last_bytes, :] = False
    alnum_bytes = [byte for byte in range(128) if chr(byte).isalnum()]
    can_split[
        np.ix_(
            alnum_bytes, [byte for byte in range(33, 127) if byte not in alnum_bytes]
        )
    ] = True
    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split
