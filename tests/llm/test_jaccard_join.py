import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.helpers import frame, collect_sorted_tuples
from tests.llm.corpora import split_lowercase_words, read_documents
from tilth.llm import jaccard_join as module
from tilth.llm.jaccard_join import jaccard_join
from tilth.llm.plans import near_duplicate_groups, read_table

_DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def _build_shingles(text: str | None, shingle_size: int) -> frozenset:
    tokens = split_lowercase_words(text)
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return frozenset(" ".join(tokens[start : start + shingle_size]) for start in starts)


def _brute_force_join(
    docs: list[tuple], shingle_size: int, similarity: float
) -> Counter:
    threshold = Fraction(str(similarity))
    shingle_sets = [_build_shingles(text, shingle_size) for _, text in docs]
    groups = [{i} for i in range(len(docs))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    member_ids = [{docs[member][0] for member in group} - {None} for group in groups]
    return Counter(
        (doc[0], len(s), min(ids, default=None))
        for doc, s, ids in zip(docs, shingle_sets, member_ids)
    )


def _generate_variants(
    rng: random.Random, base: list[str], count: int, max_edits: int
) -> list[str]:
    """Generate variants of `base` by dropping words and adding others from a small shared pool."""
    word_pool = [f"{base[0]}+{i}" for i in range(3 * max_edits)]
    return [
        " ".join(
            rng.sample(base, len(base) - rng.randint(0, min(max_edits, len(base) - 1)))
            + rng.sample(word_pool, rng.randint(0, max_edits))
        )
        for _ in range(count)
    ]


def test_groups_match_brute_force(spark, corpus):
    groups = near_duplicate_groups(spark, corpus).collect()
    assert Counter(row[:3] for row in groups) == _brute_force_join(
        read_documents(corpus), 4, 0.85
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1])
def test_finds_near_threshold_pairs_in_all_size_bands(large_scale, similarity):
    rng, texts = random.Random(0), []
    for size in range(1, 160):
        base = [f"{size}-{i}" for i in range(size)]
        texts += _generate_variants(
            rng, base, 2, 1 + int(size * (1 - similarity) * 0.6)
        )
        superset = [f"{size}/{i}" for i in range(int(size / Fraction(str(similarity))))]
        texts += [" ".join(superset), " ".join(superset[: size - size % 2])]
    docs = list(enumerate(texts))
    groups = (
        jaccard_join(frame(large_scale, _DOCS_SCHEMA, docs), 1, similarity)
        .groups()
        .collect()
    )
    assert Counter(row[:3] for row in groups) == _brute_force_join(docs, 1, similarity)


def test_splitting_skewed_buckets_preserves_groups_without_emitting_all_pairs(
    large_scale, monkeypatch
):
    monkeypatch.setattr(module, "BLOCK_SETS", 12)
    rng = random.Random(1)
    texts = _generate_variants(rng, [f"close{i}" for i in range(60)], 150, 3)
    texts += _generate_variants(rng, [f"loose{i}" for i in range(60)], 250, 14)
    texts += [texts[0]] * 200 + [
        " ".join(map(str, range(i, i + 10))) for i in range(40)
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    result = jaccard_join(frame(large_scale, _DOCS_SCHEMA, docs), words=1)
    assert Counter(row[:3] for row in result.groups().collect()) == _brute_force_join(
        docs, 1, 0.8
    )
    edges = result.links().collect()
    assert len(edges) < 5 * len(docs)
    for edge in edges:
        left = _build_shingles(texts[edge.one], 1)
        right = _build_shingles(texts[edge.other], 1)
        assert (edge.intersection, edge.union) == (len(left & right), len(left | right))
        assert 5 * edge.intersection >= 4 * edge.union


def test_all_links_returns_every_similar_pair_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_SETS", 40)
    docs = list(
        enumerate(
            _generate_variants(random.Random(2), [f"w{i}" for i in range(40)], 200, 8)
            * 2
        )
    )
    min_id_by_set = {
        _build_shingles(text, 1): doc_id for doc_id, text in reversed(docs)
    }
    expected = [
        (
            *sorted([min_id_by_set[left], min_id_by_set[right]]),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(min_id_by_set, 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    result = jaccard_join(frame(spark, _DOCS_SCHEMA, docs), words=1, all_links=True)
    assert collect_sorted_tuples(result.links()) == sorted(expected)


def test_deduplication_keeps_one_original_row_per_group(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus)
    deduplicated_df = jaccard_join(docs_df).one_per_group()
    expected = _brute_force_join(read_documents(odd_corpus), 5, 0.8)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(deduplicated_df.collect()) <= set(docs_df.collect())
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        doc_id for doc_id, _, component_id in expected if doc_id == component_id
    )
