from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import make_edge_case_documents, generate_prose, write_documents
from tilth.llm.plans import read_table
from tilth.llm.staging import stored


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    # The spam text and the credential are synthetic test data.
    injected = {
        100: generate_prose(300, 100),
        101: generate_prose(300, 100) + " and the end",
        102: "buy now " * 100,
        103: generate_prose(80, 103) + " password=correct-horse",
    }
    corpus_dir = write_documents(
        tmp_path, [*make_edge_case_documents(), *injected.items()]
    )
    stage_dfs = [read_table(spark, corpus_dir)]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduplicated, masked, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    assert {row.doc_id for row in filtered} & set(injected) == {100, 101, 103}
    assert {row.doc_id for row in deduplicated} & set(injected) == {100, 103}
    assert len(masked) == len(deduplicated)
    [changed] = set(masked) - set(deduplicated)
    assert changed.doc_id == 103 and changed.text.endswith(" password=[SECRET]")
    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 3
    decoded = Counter((row.doc_id, tokenizer.decode(row.token_ids)) for row in encoded)
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)
    assert all(row.round_trip for row in encoded)
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect(), key=str) == sorted(
        encoded, key=str
    )


@pytest.mark.parametrize(
    ("name", "copies"),
    {
        "quality_rules": 0,
        "jaccard_join": 1,
        "secret_scans": 1,
        "source_mixing": 0,
        "byte_level_bpe": 1,
    }.items(),
)
def test_each_stage_handles_edge_case_rows_and_blank_text(
    spark, odd_corpus, name, copies
):
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    result = stage(spark, read_table(spark, odd_corpus), odd_corpus).collect()
    doc_counts = Counter(row.doc_id for row in result)
    assert [doc_counts[doc_id] for doc_id in range(3)] == [copies] * 3


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
