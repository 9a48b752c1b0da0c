"""Build shingle sets, segment them and compute exact intersections within a single task.

Each set is a sorted row of 64-bit shingle hashes in a ragged array (see `batches`).
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tilth.llm.batches import lengths_to_offsets, offsets_to_row_indices, pack, unpack
from tilth.llm.words import hash_vocabulary, tokenize_lowercase

# Maximum set size per band. Bounds grow by 1.5x until they exceed any text's shingle count.
_BAND_UPPER_BOUNDS = np.ceil(8 * 1.5 ** np.arange(48)).astype(np.int64)
# Extra segments beyond the pigeonhole minimum, so a set can skip its most frequent signatures.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.05, 2
_MAX_MATRIX_CELLS = 1 << 22


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _positions_within_rows(offsets: np.ndarray) -> np.ndarray:
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def build_shingle_sets(texts: pa.Array, width: int) -> pa.BinaryArray:
    """Hash each text's distinct `width`-word shingles; a shorter text with any words yields one."""
    words, offsets = tokenize_lowercase(texts)
    hashes, codes = hash_vocabulary(words)
    lengths = np.diff(offsets)
    padded = np.insert(hashes[codes], np.repeat(offsets[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes = (
            window_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[i : i + len(window_hashes)]
        )

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingle_offsets = lengths_to_offsets(counts)
    text_starts = lengths_to_offsets(lengths + width - 1)[:-1]
    shingles = _mix64(
        window_hashes[
            np.repeat(text_starts, counts) + _positions_within_rows(shingle_offsets)
        ]
    )
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[shingle_offsets[:-1][counts > 0]] = True
    return pack(shingles[is_first], lengths_to_offsets(is_first)[shingle_offsets])


class Segments(NamedTuple):
    """Sets partitioned into segments, with one row per set and size band it participates in."""

    sets: np.ndarray  # per row: set index
    bands: np.ndarray  # per row: band index
    is_home: np.ndarray  # per row: whether the set's own size falls in the band
    distances: (
        np.ndarray
    )  # per row: maximum symmetric difference from a match in the band
    offsets: np.ndarray  # row offsets into `signatures`
    signatures: np.ndarray  # per segment: hash of its band, index and shingles
    shingles: np.ndarray  # flattened shingles of all rows
    slots: np.ndarray  # per shingle: index of its segment in `signatures`

    def numbers(self) -> np.ndarray:
        """Return the index of each segment within its row."""
        return _positions_within_rows(self.offsets)

    def deletions(self) -> np.ndarray:
        """For each shingle, return its segment's signature with that shingle removed."""
        return self.signatures[self.slots] - self.shingles.view(np.int64)


def max_distance(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum symmetric difference of two similar sets, given the sum of their sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return total_size * (denominator - numerator) // (denominator + numerator)


def partition_into_segments(sets: pa.BinaryArray, threshold: Fraction) -> Segments:
    """Split sets into equal hash ranges per band; a pair is compared in its larger set's band."""
    sizes = np.diff(unpack(sets, np.uint64)[1])
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    home_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
    band_offsets = lengths_to_offsets(
        np.searchsorted(_BAND_UPPER_BOUNDS[:-1], max_match_sizes) - home_bands + 1
    )
    set_ids = offsets_to_row_indices(band_offsets)
    band_steps = _positions_within_rows(band_offsets)
    bands = home_bands[set_ids] + band_steps
    upper_bounds = _BAND_UPPER_BOUNDS[bands]
    min_segments = max_distance(2 * upper_bounds, threshold) + 1
    counts = (min_segments * (1 + _SPARE_SHARE) + _SPARE_SEGMENTS).astype(np.int64) * (
        sizes[set_ids] > 0
    )
    offsets = lengths_to_offsets(counts)

    shingles, _ = unpack(sets.take(set_ids), np.uint64)
    buckets = (shingles >> 32).view(np.int64) * np.repeat(counts, sizes[set_ids]) >> 32
    slots = np.repeat(offsets[:-1], sizes[set_ids]) + buckets
    segment_keys = np.repeat(bands + 1, counts) << 32 | _positions_within_rows(offsets)
    signatures = _mix64(segment_keys.view(np.uint64))
    np.add.at(signatures, slots, shingles)
    distances = max_distance(
        sizes[set_ids] + np.minimum(max_match_sizes[set_ids], upper_bounds), threshold
    )
    signed = signatures.view(np.int64)
    return Segments(
        set_ids, bands, band_steps == 0, distances, offsets, signed, shingles, slots
    )


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute off-diagonal intersection sizes as the incidence matrix times its transpose."""
    n_sets = len(offsets) - 1
    _, codes, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    informative = (doc_freqs > 1) & (doc_freqs < n_sets)
    rows = offsets_to_row_indices(offsets)[informative[codes]]
    columns = lengths_to_offsets(informative)[codes[informative[codes]]]
    overlaps = np.full(
        (n_sets, n_sets), np.count_nonzero(doc_freqs == n_sets), np.int32
    )
    n_columns = np.count_nonzero(informative)
    block_width = max(1, _MAX_MATRIX_CELLS // n_sets)
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros((n_sets, min(block_width, n_columns - start)), np.float32)
        incidence[rows[in_block], columns[in_block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def find_spanning_edges(
    sets: pa.BinaryArray, threshold: Fraction
) -> Iterator[tuple[int, ...]]:
    """Yield spanning forest edges of the similarity graph, with intersection and union sizes."""
    shingles, offsets = unpack(sets, np.uint64)
    sizes = np.diff(offsets)
    overlaps = _compute_intersection_sizes(shingles, offsets)
    numerator, denominator = threshold.as_integer_ratio()
    unvisited = np.arange(len(sizes))
    while len(unvisited) > 1:
        queue, unvisited = [unvisited[0]], unvisited[1:]
        for node in queue:
            intersections = overlaps[node, unvisited].astype(np.int64)
            unions = sizes[node] + sizes[unvisited] - intersections
            is_similar = intersections * denominator >= unions * numerator
            for edge in zip(
                unvisited[is_similar], intersections[is_similar], unions[is_similar]
            ):
                queue.append(edge[0])
                yield node, *edge
            unvisited = unvisited[~is_similar]
            if not len(unvisited):
                break


def find_similar_pairs(
    sets: pa.BinaryArray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return all similar pairs, lower index first, with their intersection and union sizes."""
    shingles, offsets = unpack(sets, np.uint64)
    sizes = np.diff(offsets)
    overlaps = _compute_intersection_sizes(shingles, offsets).astype(np.int64)
    unions = sizes[:, None] + sizes - overlaps
    pairs = np.nonzero(
        np.triu(overlaps * threshold.denominator >= unions * threshold.numerator, 1)
    )
    return *pairs, overlaps[pairs], unions[pairs]
