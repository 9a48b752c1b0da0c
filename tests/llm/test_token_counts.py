from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import read_documents
from tilth.llm.plans import token_length_histogram
from tilth.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)


def test_histogram_matches_brute_force(large_scale, corpus, tokenizer):
    lengths = [
        len(tokenizer.encode_ordinary(text or "")) for _, text in read_documents(corpus)
    ]
    assert collect_sorted_tuples(token_length_histogram(large_scale, corpus)) == [
        (
            limit,
            lengths.count(limit),
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit in sorted(set(lengths))
    ]


@pytest.fixture(scope="module")
def squares(large_scale):
    lengths = sorted(i * i % 997 for i in range(100))
    return lengths, compute_length_histogram(
        large_scale.range(100), F.expr("id * id % 997")
    )


def test_quantiles_are_exact(squares):
    lengths, histogram_df = squares
    quantiles = [0, 0.07, 0.5, 0.555, 1]
    ranks = [max(ceil(Fraction(str(q)) * len(lengths)), 1) for q in quantiles]
    expected = [(q, lengths[rank - 1]) for q, rank in zip(quantiles, ranks)]
    assert (
        collect_sorted_tuples(compute_length_quantiles(histogram_df, quantiles))
        == expected
    )


def test_truncation_totals_are_exact_for_limits_between_and_above_observed_lengths(
    squares,
):
    lengths, histogram_df = squares
    limits = [0, 1, 2, 49, 50, 512, lengths[-1], 5_000]
    assert collect_sorted_tuples(compute_truncation_totals(histogram_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]
