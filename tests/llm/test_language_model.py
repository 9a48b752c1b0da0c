import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.helpers import frame
from tests.llm.corpora import split_lowercase_words, read_documents
from tilth.llm.batches import lengths_to_offsets
from tilth.llm.hmm import Parameters
from tilth.llm.language_model import LanguageModel, train_language_model
from tilth.llm.plans import language_model_scores, read_table


def _is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def test_counts_and_unigram_score_match_brute_force(spark, corpus):
    docs = [
        (doc_id, [*split_lowercase_words(text), None])
        for doc_id, text in read_documents(corpus)
    ]
    counts = Counter(
        token for doc_id, tokens in docs if not _is_held_out(doc_id) for token in tokens
    )
    total = counts.total()
    expected = [
        (
            (
                doc_id,
                _is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in docs
    ]
    scores = language_model_scores(spark, corpus).collect()
    assert Counter(row[:5] for row in scores) == Counter(key for key, _ in expected)
    assert {row[:5]: row.base_score for row in scores} == pytest.approx(dict(expected))
    assert all(-math.inf < row.score < 0 for row in scores)


def test_held_out_perplexity_is_below_half_of_unigram_baseline(spark, medium_dir):
    held_out_df = language_model_scores(spark, medium_dir).where("held_out")
    assert held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[
        0
    ] > math.log10(2)


def test_forward_backward_matches_sum_over_all_paths():
    rng, n_states = np.random.default_rng(0), 3
    model = Parameters(
        *(rng.dirichlet([1] * n_states, size) for size in (None, n_states, 4))
    )
    sequences = [[2], [0, 1, 3, 3, 1], [1, 0], [3, 2, 0, 0, 2]]
    likelihoods = []
    counts = np.zeros((1 + n_states + 4, n_states))
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * model.transitions[path[:-1], path[1:]].prod()
            * model.emissions[symbols, path].prod()
            for path in product(range(n_states), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            indices = [(0, path[0]), *((1 + src, dst) for src, dst in pairwise(path))]
            for index in indices + [
                (1 + n_states + symbol, state) for symbol, state in zip(symbols, path)
            ]:
                counts[index] += prob / likelihoods[-1]
    ragged_batch = np.concatenate(sequences), lengths_to_offsets(
        list(map(len, sequences))
    )
    assert model.log10_likelihoods(*ragged_batch) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(*ragged_batch) == pytest.approx(counts)


def test_scores_match_reference_forward_pass_with_rare_and_unseen_words(
    large_scale, odd_corpus, tmp_path
):
    docs_df = read_table(large_scale, odd_corpus)
    model = train_language_model(
        docs_df.where("doc_id > 20"), states=3, iterations=1, common_words=20
    )
    vocab = {word: i for i, word in enumerate(model.common_words.to_pylist(), 2)} | {
        "": 0
    }
    rare_counts = {
        word: count for word, count in model.word_counts.collect() if word not in vocab
    }
    parameters, expected = model.parameters, []
    for _, text in read_documents(odd_corpus):
        state_probs, score = parameters.start, 0
        for word in [*split_lowercase_words(text), ""]:
            state_probs = state_probs * parameters.emissions[vocab.get(word, 1)]
            if word not in vocab:
                state_probs *= rare_counts.get(word, len(rare_counts) + 1) / (
                    sum(rare_counts.values()) + len(rare_counts) + 1
                )
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ parameters.transitions
        expected.append(score)
    assert parameters.emissions.sum(axis=0) == pytest.approx(1)
    model.save(str(tmp_path))
    reloaded = LanguageModel.load(large_scale, str(tmp_path))
    scores = [row.score for row in reloaded.score(docs_df).collect()]
    assert sorted(scores) == pytest.approx(sorted(expected))


def test_training_learns_two_languages_regardless_of_partitioning(large_scale):
    rng = random.Random(0)
    languages = [[f"{prefix}{i}" for i in range(10)] for prefix in "xy"]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=100))) for i in range(220)]
    docs_df = frame(large_scale, "doc_id INT, text STRING", rows)
    model, partitioned_model = (
        train_language_model(docs_df.where("doc_id < 200").repartition(n))
        for n in (1, 5)
    )
    assert model.parameters.emissions == pytest.approx(
        partitioned_model.parameters.emissions, rel=1e-3
    )
    # Perplexity is about 20 for a unigram model and about 10 for the true model (10 words per language).
    assert (
        max(
            row.perplexity
            for row in model.score(docs_df.where("doc_id >= 200")).collect()
        )
        < 12
    )


def test_model_trained_on_empty_corpus_can_score(spark, empty_corpus):
    model = train_language_model(read_table(spark, empty_corpus), iterations=1)
    row = model.score(frame(spark, "doc_id INT, text STRING", [(1, "a b")])).first()
    assert (row.n_known, row.base_score, row.score) == (
        0,
        0,
        pytest.approx(3 * math.log10(0.5)),
    )
