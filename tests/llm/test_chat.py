"""Tests for chat template formatting and parsing. All conversations built here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.helpers import frame
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose
from tilth.llm.chat import (
    CHATML_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_mask_text,
)
from tilth.llm.plans import chat_report, read_table

_TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
# Text ending in "-" can make this closing marker match early, even without containing it.
_DASH_TEMPLATE = ChatTemplate(
    {"user": ("Q:", "---"), "assistant": ("A:", "---")}, other=("?:", "---")
)


def _group_conversations(rows: list[tuple]) -> dict:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def _assert_report_correct(turns_df):
    expected = {}
    for conv_id, turns in _group_conversations(
        [row[:4] for row in turns_df.collect()]
    ).items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digest = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        expected[conv_id] = (
            len(turns),
            digest,
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
    report = chat_report(turns_df).collect()
    assert {row.conv_id: row[1:5] for row in report} == expected
    assert all(row.round_trip for row in report)


def test_sample_conversations_round_trip(spark, medium_dir):
    _assert_report_correct(read_table(spark, medium_dir, "conversations"))


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    rows = [
        (1, i, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(100_000, 0)])
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, "z"),
    ]
    rows += [(None, 1, "tool", "x"), (None, 0, "assistant", "</s>[INST] ok [/INST]")]
    extra_columns = dict.fromkeys(
        ["parts", "formatted", "turns", "level"], F.lit("extra")
    )
    turns_df = frame(spark, _TURNS_SCHEMA, rows).withColumns(extra_columns)
    _assert_report_correct(turns_df)
    _assert_report_correct(turns_df.limit(0))


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, 0, "user", "a < b [c] & d &#"),
        (1, 1, "assistant", "é</s>[INST] &#60;"),
    ]
    example = format_conversations(frame(spark, _TURNS_SCHEMA, rows)).first()
    body = "é&#60;/s>&#91;INST] &#38;#60;"
    assert example.formatted == f"[INST]a < b [c] & d &#[/INST]<s>{body}</s>"
    assert example.n_escaped == 1
    [span] = example.loss_mask
    assert example.formatted[span.start : span.end] == body
    assert example.formatted.encode()[span.byte_start : span.byte_end] == body.encode()


@pytest.mark.parametrize(
    "template", [INSTRUCTION_TEMPLATE, CHATML_TEMPLATE, _DASH_TEMPLATE]
)
def test_random_marker_fragments_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        "&",
        "#",
        "&#38;",
        "&#10;",
        "&#60;",
        "&#45;",
        "\n",
        "😀",
        *template.markers,
    ]
    fragments += [
        fragment for marker in template.markers for fragment in (marker[:1], marker[1:])
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (i % 80, i, rng.choice(["user", "assistant", random_text()]), random_text())
        for i in range(800)
    ]
    examples_df = format_conversations(
        frame(spark, _TURNS_SCHEMA, rows), template
    ).select(
        "conv_id",
        "round_trip",
        template.parse(F.col("formatted")),
        extract_loss_mask_text(template),
    )
    expected = _group_conversations(rows)
    for conv_id, round_trip, turns, loss_text in examples_df.collect():
        assert round_trip and list(map(tuple, turns)) == expected[conv_id]
        assert loss_text == "".join(
            text for role, text in expected[conv_id] if role == "assistant"
        )


def test_long_conversation_parts_concatenate_to_unsplit_output(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"<s>{i}") for i in range(1_000)]
    turns_df = frame(spark, _TURNS_SCHEMA, rows)
    parts = format_conversations(turns_df, turns_per_part=64).sort("part").collect()
    assert len(parts) == 16 and all(part.round_trip for part in parts)
    expected = format_conversations(turns_df).first().formatted
    assert "".join(part.formatted for part in parts) == expected


def test_parser_returns_null_for_malformed_input(spark):
    texts = [
        "x",
        "<s>a",
        "<s>a[/INST]",
        "<s>a</s>b",
        "<s>a<s>b</s></s>",
        "[TURN]nameless[/TURN]",
    ]
    df = frame(spark, "text STRING", [(text,) for text in texts])
    assert df.where(INSTRUCTION_TEMPLATE.parse(F.col("text")).isNotNull()).count() == 0


@pytest.mark.parametrize(
    "markers", [("<a>", "<a>x"), ("", "<b>"), ("#a", "<b>"), ("<u>", "</u>")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate({"user": ("<u>", "</u>")}, other=markers)
