"""Vectorized Avro binary encoding and decoding of individual fields over Arrow batches.

Spark has no built-in functions for zigzag varints or the raw bytes of a float,
and SQL equivalents are many times slower than these array operations. Supported
field types are 64-bit integer, float, double and bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GROUP_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)
_CONTINUATION_BIT = 0x80


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


class FieldReader:
    """Decode one field at a time across a batch of records, beginning at byte offset `start`.

    `is_intact` becomes false for a record that is truncated, has a negative length
    or has a varint longer than ten bytes. Its values are undefined from then on.
    """

    def __init__(self, records: pa.Array, start: int):
        records = records.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = records.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[records.offset :][
            : len(records) + 1
        ]
        self._content = np.frombuffer(data_buffer, np.uint8)
        self._at = offsets[:-1] + start
        self._ends = offsets[1:]
        self.is_intact = np.ones(len(records), bool)

    def read(self, data_type: pa.DataType) -> pa.Array:
        if pa.types.is_binary(data_type):
            return self._bytes()
        if pa.types.is_floating(data_type):
            data = self._take(np.full(len(self._at), data_type.byte_width))
            return pa.array(data.view(f"<f{data_type.byte_width}"))
        return pa.array(self._integers())

    def _take(self, lengths: np.ndarray) -> np.ndarray:
        """Consume the next `lengths` bytes from each record and return them concatenated."""
        self._at += lengths
        self.is_intact &= self._at <= self._ends
        byte_indices = np.arange(lengths.sum()) + (
            self._at - np.cumsum(lengths)
        ).repeat(lengths)
        return self._content.take(byte_indices, mode="clip")

    def _integers(self) -> np.ndarray:
        zigzag = np.zeros(len(self._at), np.uint64)
        has_more = self.is_intact.copy()
        for shift in _GROUP_SHIFTS:
            varint_bytes = self._content.take(self._at, mode="clip") * has_more
            zigzag |= (varint_bytes % _CONTINUATION_BIT).astype(np.uint64) << shift
            self._at += has_more
            has_more = varint_bytes >= _CONTINUATION_BIT
        self.is_intact &= ~has_more & (self._at <= self._ends)
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def _bytes(self) -> pa.Array:
        lengths = self._integers()
        self.is_intact &= (lengths >= 0) & (lengths <= self._ends - self._at)
        lengths *= self.is_intact
        return _build_binary_array(self._take(lengths), lengths)


def write_field(values: pa.Array) -> pa.Array:
    """Encode each value as Avro binary, preserving nulls."""
    if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type):
        length_prefixes = write_field(pc.binary_length(values))
        return pc.binary_join_element_wise(
            length_prefixes, values.cast(pa.binary()), b""
        )
    numbers = values.fill_null(0).to_numpy()
    if pa.types.is_floating(values.type):
        data = numbers.astype(f"<f{numbers.itemsize}").view(np.uint8)
        encoded = _build_binary_array(data, np.full(len(numbers), numbers.itemsize))
    else:
        numbers = numbers.astype(np.int64)
        shifted = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)[
            :, None
        ] >> _GROUP_SHIFTS
        varint_bytes = np.where(
            shifted >= _CONTINUATION_BIT, shifted | _CONTINUATION_BIT, shifted
        ).astype(np.uint8)
        is_used = (shifted > 0) | (_GROUP_SHIFTS == 0)
        encoded = _build_binary_array(varint_bytes[is_used], is_used.sum(axis=1))
    return pc.if_else(values.is_valid(), encoded, None)
