from collections import Counter

import pytest

from tests.helpers import frame
from tests.llm.corpora import generate_prose, read_documents, words
from tilth.llm.plans import quality_verdicts, read_table
from tilth.llm.quality import Threshold, filter_by_quality, quality


def _expected_base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def _get_failed_rules(spark, text: str, **options) -> list[str]:
    return (
        frame(spark, "text STRING", [(text,)])
        .select(quality(**options)["failed"])
        .first()[0]
    )


def test_counts_match_brute_force(spark, corpus):
    results = quality_verdicts(spark, corpus).collect()
    expected = Counter(
        (doc_id, *_expected_base_counts(text))
        for doc_id, text in read_documents(corpus)
    )
    assert Counter(row[:7] for row in results) == expected
    assert not any(row.kept and row.base_failed for row in results)
    filtered_df = filter_by_quality(read_table(spark, corpus))
    assert filtered_df.columns == read_table(spark, corpus).columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        r.doc_id for r in results if r.kept
    )


# Synthetic text, deliberately corrupted to fail one rule per case.
@pytest.mark.parametrize(
    ("rule", "text"),
    {
        "too_short": generate_prose(9, 1),
        "repeated_words": " ".join([generate_prose(30, 1)] * 2),
        "word_length": generate_prose(40, 1) + "a" * 500,
        "symbols": generate_prose(100, 1).replace("the", "the#").replace("of", "of|"),
        "non_letters": " ".join(f"of {i}" for i in range(1_000, 1_040)),
        "capitals": generate_prose(100, 1).upper(),
        "stop_words": " ".join(
            word for word in generate_prose(100, 1).split() if len(word) > 3
        ),
        "repeated_lines": "".join(
            f"{generate_prose(29, i)}Read on.\n" for i in range(8)
        ),
        "bullet_lines": "".join(f"- {generate_prose(29, i)}" for i in range(8)),
        "ellipsis_lines": "".join(f"{generate_prose(20, i)}... \n" for i in range(8)),
        "sentence_lines": "".join(f"{generate_prose(20, i)}\n" for i in range(8)),
    }.items(),
    ids=lambda value: value[:16],
)
def test_each_violation_fails_only_the_matching_rule(spark, rule, text):
    assert _get_failed_rules(spark, text) == [rule]


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    collisions_df = spark.sql("""
        SELECT collect_list(concat_ws(' ', id, 'b', 'c', 'd', 'e')) FROM range(400000)
        GROUP BY hash(string(id), 'b', 'c', 'd', 'e') HAVING count(*) = 2
        """)
    first, second = collisions_df.first()[0]
    texts_df = frame(
        spark,
        "text STRING",
        [(f"{first} {second}",), (f"{first} x {second} y {first}",)],
    )
    actual = texts_df.select(quality()["counts"]["n_repeat_words"]).collect()
    assert sorted(actual) == [(0,), (10,)]


def test_threshold_bounds_are_inclusive(spark):
    rules = [Threshold("own", "n_symbols", "n_words", at_least=0.3, at_most=0.3)]
    assert _get_failed_rules(spark, "# # # a a a a a a a", rules=rules) == []
    assert _get_failed_rules(spark, "# # # a a a a a a", rules=rules) == ["own"]


def test_quality_results_agree_with_labels(spark, medium_dir):
    labeled_df = quality_verdicts(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in labeled_df.where("n_words >= 10").collect()
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_rules_are_evaluated_once_without_python_udf_or_shuffle(spark, odd_corpus):
    plan = (
        quality_verdicts(spark, odd_corpus)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("makeValid") == 1


def test_filter_evaluates_rules_once(spark, odd_corpus):
    filtered_df = filter_by_quality(read_table(spark, odd_corpus))
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("makeValid")
        == 1
    )
