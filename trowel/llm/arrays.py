"""Ragged arrays stored as flat NumPy arrays with offsets, so operators can avoid Python loops inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values in each run, returning 0 for empty runs."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices covering all rows. Each slice's weight, excluding its last row, is under ``limit``."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice by byte size without splitting a text, so working memory depends on the longest text, not the batch."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def buffer_batches[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], target_bytes: int
) -> Iterator[list[T]]:
    """Buffer consecutive batches until they reach ``target_bytes``, to amortise per-batch overhead."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def as_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array containing the raw bytes of each run."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)
