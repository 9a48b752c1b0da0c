"""Executor-side helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels use tens of bytes of memory per byte of text, so they process their input in slices.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row of numbers into a binary value that Spark and Arrow transfer as one block."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(rows: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (a zero-copy view) and offsets of a null-free binary or string array."""
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    is_large = rows.type in (pa.large_binary(), pa.large_string())
    _, byte_offsets, data_buffer = rows.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64 if is_large else np.int32, rows.offset + len(rows) + 1
    )
    byte_offsets = byte_offsets[rows.offset :].astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _iter_slice_bounds(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy() + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // max_bytes) + 1)
    return pairwise(np.unique(np.searchsorted(offsets, split_points)).tolist())


def iter_value_slices(
    arrays: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield array slices of up to roughly `max_bytes`. Oversized values are never split."""
    for values in arrays:
        for start, end in _iter_slice_bounds(values, max_bytes):
            yield values[start:end]


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], col_name: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield record batch slices with up to roughly `max_bytes` of data in column `col_name`."""
    for batch in batches:
        for start, end in _iter_slice_bounds(batch[col_name], max_bytes):
            yield batch[start:end]
