import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import frame, collect_sorted_tuples
from tests.llm.corpora import split_lowercase_words, read_documents
from tilth.llm import search, wand
from tilth.llm.plans import read_table, related_documents
from tilth.llm.search import SearchIndex

_QUERIES_SCHEMA = "query_id BIGINT, text STRING"


def _assert_exact_top_k(hits_df, docs: list[tuple], queries: list[tuple], k: int = 10):
    term_freqs = [
        (i, Counter(split_lowercase_words(text))) for i, text in docs if i is not None
    ]
    doc_freqs = Counter(word for _, tf in term_freqs for word in tf)
    idf = {
        word: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for word, n in doc_freqs.items()
    }
    total_words = sum(tf.total() for _, tf in term_freqs)
    doc_weights = []
    for doc_id, tf in term_freqs:
        length_norm = 1.2 * (
            0.25 + 0.75 * tf.total() * len(term_freqs) / (total_words or 1)
        )
        doc_weights.append(
            (doc_id, {w: idf[w] * n * 2.2 / (n + length_norm) for w, n in tf.items()})
        )
    expected = []
    for query_id, text in sorted(
        dict(sorted((i, text or "") for i, text in queries)).items()
    ):
        query_terms = set(split_lowercase_words(text))
        scored = sorted(
            (-math.fsum(weights[w] for w in query_terms & weights.keys()), i)
            for i, weights in doc_weights
        )
        expected += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scored[:k], 1)
            if score
        ]
    actual = collect_sorted_tuples(hits_df)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


def test_hits_match_brute_force_bm25(spark, corpus):
    docs = read_documents(corpus)
    queries = [(i, text) for i, text in docs if i is not None and i % 20 == 0]
    _assert_exact_top_k(related_documents(spark, corpus), docs, queries)


@pytest.mark.parametrize("segment_bytes", [3_000, 1 << 20])
def test_pruning_preserves_top_k_across_segment_sizes_with_many_ties(
    large_scale, monkeypatch, segment_bytes
):
    monkeypatch.setattr(search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(search, "GROUP_POSTINGS", 100)
    rng = random.Random(0)

    def generate_text(max_words: int) -> str:
        topic = rng.choice("abc")
        length = rng.randint(1, max_words)
        return " ".join(f"{topic}{int(rng.paretovariate(0.6))}" for _ in range(length))

    texts = [generate_text(30) for _ in range(2_000)] + ["a1 a2 a7"] * 1_000
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    queries = list(enumerate(["a7 a2", *(generate_text(6) for _ in range(90))]))
    index = SearchIndex.build(
        frame(large_scale, "doc_id INT, text STRING", docs).repartition(2)
    )
    _assert_exact_top_k(
        index.search(frame(large_scale, _QUERIES_SCHEMA, queries), k=5),
        docs,
        queries,
        k=5,
    )


def test_skips_blocks_with_upper_bound_below_current_threshold():
    texts = [" ".join(["common"] + ["filler"] * (2 + i // 20)) for i in range(2_000)]
    query = wand.build_index_segment(pa.array([0]), pa.array(["common"])).append_column(
        "holders", [[2_000]]
    )
    bm25 = wand.Bm25(2_000, 50, 1.2, 0.75)
    queries = wand.Queries([query], bm25)
    segment = wand._SegmentReader(
        wand.build_index_segment(pa.array(range(2_000)), pa.array(texts)), queries, bm25
    )
    scored = list(
        segment.search(queries.terms, queries.offsets, np.full((1, 10), 1e-9))
    )
    assert (len(scored), segment.blocks) == (1, 16)


def test_handles_edge_case_queries_and_k_larger_than_corpus(
    spark, odd_corpus, tmp_path
):
    queries = [
        (1, None),
        (2, " "),
        (3, "unheard-of"),
        (4, "ONE one"),
        (4, "A"),
        (5, "the Éa"),
    ]
    SearchIndex.build(read_table(spark, odd_corpus)).save(str(tmp_path))
    index = SearchIndex.load(spark, str(tmp_path))
    hits_df = index.search(
        frame(spark, _QUERIES_SCHEMA, [*queries, (None, "the")]), k=500
    )
    _assert_exact_top_k(hits_df, read_documents(odd_corpus), queries, k=500)
    assert index.search(frame(spark, _QUERIES_SCHEMA, queries[:3])).count() == 0


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_index_without_terms_returns_no_hits(spark, docs):
    index = SearchIndex.build(frame(spark, "doc_id INT, text STRING", docs))
    assert index.search(frame(spark, _QUERIES_SCHEMA, [(1, "word")])).count() == 0
