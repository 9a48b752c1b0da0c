from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest

from tests.helpers import frame
from tests.llm.corpora import read_documents, words, write_documents
from tilth.llm.mixing import assign_schedules_round_robin, plan_curriculum
from tilth.llm.plans import SCHEDULES, curriculum_mix, read_table

_SCHEDULE_SCHEMA = "source STRING, schedule ARRAY<DOUBLE>"


def _expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, budget = {}, sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def _assert_mix_correct(spark, corpus_dir):
    docs = [
        (i, len(words(text)), source)
        for i, text, source in read_documents(corpus_dir, "source")
    ]
    mix = curriculum_mix(spark, corpus_dir).collect()
    rows_by_source = defaultdict(list)
    assert Counter((row.doc_id, row.size, row.source) for row in mix) == Counter(docs)
    for row in mix:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in _expected_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            row.taken in [row.size * repeats for repeats in range(4)] for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_sampled_source_sizes_approximate_targets(large_scale, corpus):
    _assert_mix_correct(large_scale, corpus)


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark, tmp_path):
    counts = {"a": 1, "b": 25, "hot": 400, "i": 90, None: 2}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, "w " * 10, source) for i, source in enumerate(sources)] + [
        (999, None, "void")
    ]
    _assert_mix_correct(spark, write_documents(tmp_path, rows))


def test_positions_follow_the_integral_of_each_schedule(large_scale):
    schedules = {"fading": [4.0, 0.0], "late": [0.0, 0.0, 1.0, 5.0], "level": [1.0]}
    rows = [
        (i, "a b", source) for source in [*schedules, "unlisted"] for i in range(300)
    ]
    docs_df = frame(large_scale, "doc_id INT, text STRING, source STRING", rows)
    order_df = plan_curriculum(
        docs_df, frame(large_scale, _SCHEDULE_SCHEMA, list(schedules.items()))
    ).order()
    samples = order_df.collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert {row.source for row in samples} == set(schedules)
    grid = np.linspace(0, 1, 100_001)
    integrals = {
        source: np.interp(grid, np.linspace(0, 1, len(knots)), knots).cumsum()
        for source, knots in schedules.items()
    }
    scale = len(rows) / sum(integral[-1] for integral in integrals.values())
    for source, integral in integrals.items():
        cum_counts = np.searchsorted(
            [row.position for row in samples if row.source == source], grid
        )
        assert np.abs(cum_counts - integral * scale).max() < 0.6


def test_documents_are_unchanged_and_order_is_independent_of_partitioning(
    large_scale, odd_corpus
):
    docs_df = read_table(large_scale, odd_corpus)
    schedules_df = assign_schedules_round_robin(docs_df, SCHEDULES)
    plans = [plan_curriculum(docs_df.repartition(n), schedules_df) for n in (1, 7)]
    mixed_df = plans[0].documents()
    assert mixed_df.dtypes == docs_df.dtypes
    assert mixed_df.collect() == plans[1].documents().collect()
    assert [row.doc_id for row in mixed_df.collect()] == [
        sample.doc_id for sample in plans[0].order().collect()
    ]
    assert set(mixed_df.collect()) <= set(docs_df.collect())


@pytest.mark.parametrize(
    "schedules", [[("web", [1.0, -1.0])], [("web", [1.0])] * 2, [("web", [])]]
)
def test_invalid_schedules_are_rejected(spark, odd_corpus, schedules):
    with pytest.raises(Exception, match="a source needs one schedule"):
        plan_curriculum(
            read_table(spark, odd_corpus), frame(spark, _SCHEDULE_SCHEMA, schedules)
        )
