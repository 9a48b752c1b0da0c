"""Inverted index segments and batched block-max WAND search.

Block-max WAND (Ding and Suel, 2011) scores a document only if two upper bounds reach
the query's current k-th best score: the sum of its terms' maximum weights over entire
posting lists, and then the same sum within the current block. Here blocks are document
ranges shared by all terms, and queries are evaluated in batches, so each bound check
is one vectorized operation. A term that is sparse in a block contributes its exact
weights to the bound. A dense term contributes its block maximum, and its postings are
read only if the block is not pruned.

Weights are rounded up to multiples of 2^-30. This makes their sums exact in any order,
so scores, ties and pruning do not depend on how the corpus is partitioned.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tilth.llm.batches import lists, lengths_to_offsets, offsets_to_row_indices
from tilth.llm.words import hash_vocabulary, tokenize_lowercase

SEGMENT_SCHEMA = (
    "ids array<long>, lengths array<long>, terms array<long>, list_lengths array<long>, "
    "postings binary, n_docs long, n_words long, n_postings long"
)
MAX_SEGMENT_DOCS = 1 << 16
BLOCK_DOCS = 128
# A term is dense in a block if it has at least this many postings there, and reading them
# individually would cost the average query more than one row of a matrix multiplication.
_DENSE_POSTINGS, _DENSE_READS = 8, 0.8

_SCORE_RESOLUTION = 2.0**-30
_LINE_POSTINGS = 8
_MAX_MATRIX_CELLS = 1 << 21
_DOC_MASK = MAX_SEGMENT_DOCS - 1


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted term hashes, document lengths and a packed (term, doc) index pair per word."""
    words, offsets = tokenize_lowercase(texts)
    hashes, codes = hash_vocabulary(words)
    terms, code_to_term = np.unique(hashes.view(np.int64), return_inverse=True)
    return (
        terms,
        np.diff(offsets),
        code_to_term[codes] << 32 | offsets_to_row_indices(offsets),
    )


def build_index_segment(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build a segment of sorted term hashes and their (document, term frequency) postings.

    Documents are sorted by most frequent term and then by length. This groups texts
    of the same language and similar size into blocks, which tightens the block bounds.
    """
    terms, lengths, occurrences = _extract_term_occurrences(texts)
    pairs, frequencies = np.unique(occurrences, return_counts=True)
    term_indices = pairs >> 32
    doc_indices = pairs & 0xFFFFFFFF
    top_terms = np.zeros(len(ids), np.int64)
    np.maximum.at(top_terms, doc_indices, frequencies << 32 | term_indices)
    order = np.lexsort((-lengths, top_terms & 0xFFFFFFFF))
    postings = np.concatenate(
        [np.argsort(order)[doc_indices], frequencies], dtype=np.int32
    )
    arrays = {
        "ids": ids.to_numpy()[order],
        "lengths": lengths[order],
        "terms": terms,
        "list_lengths": np.bincount(term_indices),
    }
    return pa.record_batch(
        {
            **{
                name: lists(values, [0, len(values)]) for name, values in arrays.items()
            },
            "postings": [zstandard.compress(postings.tobytes(), 1)],
            "n_docs": [len(ids)],
            "n_words": [len(occurrences)],
            "n_postings": [len(pairs)],
        }
    )


def _get_segment_array(segment: pa.RecordBatch, name: str) -> np.ndarray:
    return segment[name].flatten().to_numpy()


def _read_postings(segment: pa.RecordBatch) -> np.ndarray:
    """Decompress postings into a two-row array of document indices and term frequencies."""
    content = zstandard.decompress(segment["postings"][0].as_buffer())
    return np.frombuffer(content, np.int32).reshape(2, -1)


@dataclass(frozen=True)
class Bm25:
    """BM25 ranking function with corpus-wide statistics."""

    n_docs: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_frequencies: np.ndarray) -> np.ndarray:
        return np.log1p((self.n_docs - doc_frequencies + 0.5) / (doc_frequencies + 0.5))

    def weights(
        self, idf: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        raw_weights = idf * frequencies * (self.k1 + 1) / (frequencies + length_norm)
        return np.ceil(raw_weights / _SCORE_RESOLUTION) * _SCORE_RESOLUTION


class Queries:
    """Queries encoded as rows of indices into a shared sorted vocabulary.

    Input segments must have a `holders` column of document frequencies.
    """

    def __init__(self, segments: list[pa.RecordBatch], bm25: Bm25):
        self.ids = np.concatenate(
            [_get_segment_array(segment, "ids") for segment in segments]
        )
        terms = np.concatenate(
            [_get_segment_array(segment, "terms") for segment in segments]
        )
        self.vocabulary, first_indices = np.unique(terms, return_index=True)
        self.idf = bm25.idf(
            np.concatenate(
                [_get_segment_array(segment, "holders") for segment in segments]
            )[first_indices]
        )
        query_terms, term_counts = [], []
        for segment in segments:
            query_indices, _ = _read_postings(segment)
            vocab_indices = self.vocabulary.searchsorted(
                _get_segment_array(segment, "terms")
            ).astype(np.int32)
            query_terms.append(
                vocab_indices.repeat(_get_segment_array(segment, "list_lengths"))[
                    query_indices.argsort(stable=True)
                ]
            )
            term_counts.append(
                np.bincount(query_indices, minlength=segment["n_docs"][0].as_py())
            )
        self.terms = np.concatenate(query_terms)
        self.offsets = lengths_to_offsets(np.concatenate(term_counts))
        self.demand = np.bincount(self.terms) / len(self.ids)


class _SparseLists:
    """Sparse postings, read one posting list at a time."""

    def __init__(self, lengths: np.ndarray, docs: np.ndarray, weights: np.ndarray):
        # Pack each document index into the unused low bits of its weight. Lists are zero-padded
        # to whole cache lines, so a single read fetches several postings.
        self._counts = -(-lengths // _LINE_POSTINGS)
        self._firsts = lengths_to_offsets(self._counts)
        self._lines = np.zeros((self._firsts[-1], _LINE_POSTINGS), np.int64)
        padding = (self._firsts * _LINE_POSTINGS - lengths_to_offsets(lengths))[
            :-1
        ].repeat(lengths)
        self._lines.put(
            np.arange(len(docs)) + padding, weights.view(np.int64) & ~_DOC_MASK | docs
        )

    def add_up(
        self, query_indices: np.ndarray, list_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Fill each query's row of `scores` with its posting weights, summed per document."""
        line_counts = self._counts[list_indices]
        line_offsets = lengths_to_offsets(line_counts)
        query_offsets = query_indices.searchsorted(np.arange(len(scores) + 1))
        shifts = self._firsts[list_indices] - line_offsets[:-1]
        for row, (start, end) in zip(scores, pairwise(query_offsets.tolist())):
            line_indices = shifts[start:end].repeat(line_counts[start:end])
            line_indices += np.arange(line_offsets[start], line_offsets[end])
            postings = self._lines.take(line_indices, axis=0).ravel()
            docs = postings & _DOC_MASK
            postings -= docs
            row[:] = np.bincount(docs, postings.view(np.float64), len(row))


class _DenseBlocks:
    """Dense postings, stored as one term-document matrix per block."""

    def __init__(
        self,
        num_blocks: int,
        columns: np.ndarray,
        docs: np.ndarray,
        weights: np.ndarray,
    ):
        self.width = columns.max(initial=-1) + 1
        cells = docs // BLOCK_DOCS * self.width + columns
        has_postings = np.bincount(cells, minlength=num_blocks * self.width) > 0
        rows = np.zeros((np.count_nonzero(has_postings), BLOCK_DOCS))
        rows[lengths_to_offsets(has_postings)[cells], docs % BLOCK_DOCS] = weights
        has_postings = has_postings.reshape(num_blocks, self.width)
        self._columns = [np.flatnonzero(block) for block in has_postings]
        self._matrices = np.split(rows, has_postings.sum(axis=1).cumsum()[:-1])
        self._maxima = np.zeros(has_postings.shape)
        self._maxima[has_postings] = rows.max(axis=1)
        self._totals = np.array([matrix.sum(axis=0).max() for matrix in self._matrices])

    def bounds(self, query_term_mask: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and block.

        The bound is the sum of the query terms' block maxima, capped at the largest
        total weight of any document in the block.
        """
        return np.minimum(query_term_mask @ self._maxima.T, self._totals)

    def scores(self, query_term_mask: np.ndarray, block: int) -> np.ndarray:
        return (
            query_term_mask.take(self._columns[block], axis=1).astype(float)
            @ self._matrices[block]
        )


def _is_dense(
    list_indices: np.ndarray,
    docs: np.ndarray,
    query_fractions: np.ndarray,
    num_blocks: int,
) -> np.ndarray:
    """Return a mask of postings whose term is frequent both in its block and across queries."""
    is_frequently_queried = query_fractions * BLOCK_DOCS > _DENSE_READS
    is_dense = is_frequently_queried[list_indices]
    list_indices = list_indices[is_dense]
    docs = docs[is_dense]
    cells = (
        lengths_to_offsets(is_frequently_queried)[list_indices] * num_blocks
        + docs // BLOCK_DOCS
    )
    posting_counts = np.bincount(cells)[cells]
    is_dense[is_dense] = (posting_counts >= _DENSE_POSTINGS) & (
        posting_counts * query_fractions[list_indices] > _DENSE_READS
    )
    return is_dense


class _SegmentReader:
    """Loads a segment's posting lists, weights and score bounds for the queried terms only."""

    def __init__(self, segment: pa.RecordBatch, queries: Queries, bm25: Bm25):
        self.ids = _get_segment_array(segment, "ids")
        terms = _get_segment_array(segment, "terms")
        self.blocks = -(-len(self.ids) // BLOCK_DOCS)
        vocab_indices = np.minimum(
            queries.vocabulary.searchsorted(terms), len(queries.vocabulary) - 1
        )
        is_queried = queries.vocabulary[vocab_indices] == terms
        lengths = _get_segment_array(segment, "list_lengths")
        docs, frequencies = _read_postings(segment).compress(
            is_queried.repeat(lengths), axis=1
        )
        vocab_indices = vocab_indices[is_queried]
        offsets = lengths_to_offsets(lengths[is_queried])
        list_indices = offsets_to_row_indices(offsets)
        idf = queries.idf[vocab_indices][list_indices]
        weights = bm25.weights(
            idf, frequencies, _get_segment_array(segment, "lengths")[docs]
        )

        self._list_of_term = np.full(len(queries.vocabulary), -1, np.int32)
        self._list_of_term[vocab_indices] = np.arange(len(vocab_indices))
        self._list_maxima = np.maximum.reduceat(weights, offsets[:-1])

        is_dense = _is_dense(
            list_indices, docs, queries.demand[vocab_indices], self.blocks
        )
        sparse_lengths = np.bincount(
            list_indices[~is_dense], minlength=len(vocab_indices)
        )
        has_dense_postings = sparse_lengths < np.diff(offsets)
        self._columns = np.where(
            has_dense_postings, has_dense_postings.cumsum() - 1, -1
        ).astype(np.int32)
        columns = self._columns[list_indices[is_dense]]
        self._sparse = _SparseLists(sparse_lengths, docs[~is_dense], weights[~is_dense])
        self._dense = _DenseBlocks(
            self.blocks, columns, docs[is_dense], weights[is_dense]
        )
        max_width = max(self.blocks * BLOCK_DOCS, self._dense.width)
        self.queries_at_once = max(1, _MAX_MATRIX_CELLS // max_width)
        self._scores = np.empty((self.queries_at_once, self.blocks, BLOCK_DOCS))

    def search(
        self, terms: np.ndarray, offsets: np.ndarray, top_scores: np.ndarray
    ) -> Iterator[tuple]:
        """Yield top-k candidates as (query indices, document ids, scores).

        Updates `top_scores` in place. Each row holds a query's k best scores so far,
        with the minimum first.
        """
        list_indices = self._list_of_term[terms]
        query_indices = offsets_to_row_indices(offsets)[list_indices >= 0]
        list_indices = list_indices[list_indices >= 0]
        is_competitive = (
            np.bincount(query_indices, self._list_maxima[list_indices], len(top_scores))
            >= top_scores[:, 0]
        )
        query_indices, list_indices = (
            query_indices[is_competitive[query_indices]],
            list_indices[is_competitive[query_indices]],
        )
        columns = self._columns[list_indices]
        query_term_mask = np.zeros((len(top_scores), self._dense.width), bool)
        query_term_mask[query_indices[columns >= 0], columns[columns >= 0]] = True
        sparse_scores = self._scores[: len(top_scores)]
        self._sparse.add_up(
            query_indices, list_indices, sparse_scores.reshape(len(top_scores), -1)
        )
        bounds = sparse_scores.max(axis=2) + self._dense.bounds(query_term_mask)

        for block in np.argsort(-bounds.sum(axis=0)):
            active_queries = np.flatnonzero(bounds[:, block] >= top_scores[:, 0])
            if not len(active_queries):
                continue
            scores = self._dense.scores(query_term_mask[active_queries], block)
            scores += sparse_scores[active_queries, block]
            meets_threshold = scores.max(axis=1) >= top_scores[active_queries, 0]
            active_queries = active_queries[meets_threshold]
            scores = scores[meets_threshold]
            top_scores[active_queries] = np.partition(
                np.hstack([scores, top_scores[active_queries]]), BLOCK_DOCS
            )[:, BLOCK_DOCS:]
            rows, docs = np.nonzero(scores >= top_scores[active_queries, :1])
            yield active_queries[rows], self.ids[block * BLOCK_DOCS + docs], scores[
                rows, docs
            ]


def _search_segment(
    segment: _SegmentReader, queries: Queries, top_scores: np.ndarray
) -> Iterator[tuple]:
    for start in range(0, len(top_scores), segment.queries_at_once):
        end = start + segment.queries_at_once
        offsets = queries.offsets[start : end + 1]
        terms = queries.terms[offsets[0] : offsets[-1]]
        for query_indices, doc_ids, scores in segment.search(
            terms, offsets, top_scores[start:end]
        ):
            yield start + query_indices, doc_ids, scores


def _select_top_k(
    candidates: list[tuple], thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top `k` hits per query by score, breaking ties by lowest document id."""
    query_indices, doc_ids, scores = map(np.concatenate, zip(*candidates))
    selected = np.flatnonzero(scores >= thresholds[query_indices])
    selected = selected[
        np.lexsort((doc_ids[selected], -scores[selected], query_indices[selected]))
    ]
    selected = selected[
        np.arange(len(selected))
        - query_indices[selected].searchsorted(query_indices[selected])
        < k
    ]
    return query_indices[selected], doc_ids[selected], scores[selected]


def search_shard(
    segments: Iterable[pa.RecordBatch], queries: Queries, bm25: Bm25, k: int
) -> pa.RecordBatch:
    """Return a shard's top `k` documents per query, carrying score thresholds across segments."""
    top_scores = np.full((len(queries.ids), k), _SCORE_RESOLUTION)
    hits = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for segment in segments:
        candidates = _search_segment(
            _SegmentReader(segment, queries, bm25), queries, top_scores
        )
        hits = _select_top_k([hits, *candidates], top_scores[:, 0], k)
    return pa.record_batch(
        [queries.ids[hits[0]], *hits[1:]], ["query_id", "doc_id", "score"]
    )
