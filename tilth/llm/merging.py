"""Vectorised byte-pair encoding (BPE), with pieces batched as rows of padded matrices."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilth.llm.batches import lengths_to_offsets, pack, unpack

# Each piece is assigned to the smallest bucket that fits its length.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512, 1024)

_PAD = _NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table mapping a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        keys, merged_ids = np.array(merges, np.int64).reshape(-1, 2).T
        self._bits = (3 * len(keys) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]
            slots = self._next(slots[~inserted])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `_NO_RANK` if the pair cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = self._next(slots[pending])
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return self._ranks[slots].reshape(left.shape)


def _merge_rows(tokens: np.ndarray, pair_table: PairTable) -> np.ndarray:
    """Repeatedly merge the leftmost lowest-rank pair in each row until no merges remain.

    Rows must start and end with padding. Each iteration drops the finished rows and
    one column, and looks up only the two pairs adjacent to each merged token.
    """
    result = np.full_like(tokens, _PAD)
    original_rows = np.arange(len(tokens))
    ranks = pair_table.lookup(tokens[:, :-1], tokens[:, 1:])
    while True:
        merge_pos = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = merged_ids != _NO_RANK
        if not can_merge.all():
            result[original_rows[~can_merge], : tokens.shape[1]] = tokens[~can_merge]
            original_rows, tokens, ranks, merge_pos, merged_ids = (
                array[can_merge]
                for array in (original_rows, tokens, ranks, merge_pos, merged_ids)
            )
        if not len(original_rows):
            return result
        rows = np.arange(len(original_rows))
        tokens[rows, merge_pos] = merged_ids
        keep_mask = np.ones(tokens.shape, bool)
        keep_mask[rows, merge_pos + 1] = False
        tokens = tokens[keep_mask].reshape(len(rows), -1)
        ranks = ranks[keep_mask[:, 1:]].reshape(len(rows), -1)
        ranks[rows, merge_pos - 1] = pair_table.lookup(
            tokens[rows, merge_pos - 1], merged_ids
        )
        ranks[rows, merge_pos] = pair_table.lookup(
            merged_ids, tokens[rows, merge_pos + 1]
        )


def _merge_wide_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge in the same order as `_merge_rows`, using a heap to avoid cost quadratic in width."""
    ends = {start: start + 1 for start in range(len(piece))}
    starts = {end: start for start, end in ends.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in starts and boundary in ends:
            rank = ranks.get(piece[starts[boundary] : ends[boundary]])
            if rank is not None:
                heapq.heappush(heap, (rank, starts[boundary], boundary, ends[boundary]))

    for boundary in range(1, len(piece)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if starts.get(boundary) == start and ends.get(boundary) == end:
            del starts[boundary], ends[boundary]
            ends[start], starts[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[piece[start:end]] for start, end in ends.items()]


class BytePairMerger:
    """Encodes pieces as token ids and decodes token ids back to bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks = ranks
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)

    def _encode_bucket(self, pieces: pa.BinaryArray, width: int) -> pa.BinaryArray:
        piece_bytes, offsets = unpack(pieces, np.uint8)
        matrix = np.full((len(pieces), width + 2), _PAD, np.int32)
        matrix[:, 1:-1][np.arange(width) < np.diff(offsets)[:, None]] = self._byte_ids[
            piece_bytes
        ]
        matrix = _merge_rows(matrix, self._pairs)
        is_token = matrix != _PAD
        return pack(matrix[is_token], lengths_to_offsets(is_token.sum(axis=1)))

    def encode(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each piece as packed 32-bit token ids. Pieces in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        buckets = np.searchsorted(BUCKET_WIDTHS, pc.binary_length(pieces).to_numpy())
        piece_indices = [np.flatnonzero(vocab_ids >= 0)]
        encoded = [
            pack(vocab_ids[piece_indices[0]], np.arange(len(piece_indices[0]) + 1))
        ]
        for bucket in np.unique(buckets[vocab_ids < 0]):
            piece_indices.append(np.flatnonzero((buckets == bucket) & (vocab_ids < 0)))
            bucket_pieces = pieces.take(piece_indices[-1])
            if bucket < len(BUCKET_WIDTHS):
                encoded.append(
                    self._encode_bucket(bucket_pieces, BUCKET_WIDTHS[bucket])
                )
            else:
                ids = [
                    _merge_wide_piece(piece, self._ranks)
                    for piece in bucket_pieces.to_pylist()
                ]
                encoded.append(
                    pa.array([np.array(row, np.int32).tobytes() for row in ids])
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(piece_indices), kind="stable")
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, replacing null or unknown ids with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens))
        )
        tokens = self._tokens.take(masked_ids).fill_null("\ufffd".encode())
        token_bytes, offsets = unpack(tokens, np.uint8)
        return pack(
            token_bytes,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
