"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 500_000
) -> Batches:
    """Split batches into slices with about `size` bytes of `column` each. Larger values are kept intact.

    This makes a task's memory usage depend on `size` rather than on the session's Arrow batch size.
    """
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        boundaries = [*np.flatnonzero(run_start_mask(byte_offsets // size)), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def segment_ids(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sum of `values[start:end]` for each span. Unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.int32 if values.dtype == bool else values.dtype
    )
    np.cumsum(values, out=prefix_sums[1:], dtype=prefix_sums.dtype)
    return prefix_sums[ends] - prefix_sums[starts]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a well-distributed 64-bit hash of each integer using SplitMix64 with its published constants."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence `values[offsets[i]:offsets[i + 1]]` into one value of an Arrow binary column."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets * row_bytes),
        pa.py_buffer(values.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_sequences(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column without nulls. Inverse of `pack_sequences`."""
    offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
    data = pa.concat_arrays([column]).buffers()[2] or b""
    return (
        np.frombuffer(data, np.uint8, offsets[-1]).view(dtype),
        offsets // np.dtype(dtype).itemsize,
    )
