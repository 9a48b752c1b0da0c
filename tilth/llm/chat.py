"""Rendering conversations for training, proven by parsing them back.

    conversation = turn*
    turn         = opener(role) content closer(role)  |  opener name "\\n" content closer

The second form serves roles that have no markers of their own. A turn is first
rendered as it is. If the parser does not recover it, it is rendered again with
stronger escaping, so ordinary text reaches the model untouched. Everything here
is made of built-in functions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from enum import IntEnum
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.expressions import bind, record
from tilth.llm.words import sanitize_text


class EscapeLevel(IntEnum):
    """What is replaced by character references such as `&#60;`, from least to most."""

    NOTHING = 0
    MARKERS = 1
    MARKER_INITIALS = 2


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@dataclass(frozen=True)
class ChatTemplate:
    """The opener and closer of each role in `roles`, and those of any `other` role."""

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str]

    def __post_init__(self) -> None:
        if len({*self.roles.values(), self.other}) <= len(self.roles):
            raise ValueError("each role needs its own pair of markers")
        if any(not marker or marker[0] in "&#;0123456789" for marker in self.markers):
            raise ValueError(
                "a marker cannot be empty or begin with &, #, ; or a digit"
            )
        if any(one.startswith(other) for one, other in permutations(self.markers, 2)):
            raise ValueError("a marker cannot begin with another marker")

    @property
    def markers(self) -> list[str]:
        return sorted(
            {marker for pair in (*self.roles.values(), self.other) for marker in pair}
        )

    def _escape(self, text: Column, level: EscapeLevel) -> Column:
        if level == EscapeLevel.NOTHING:
            return text
        targets = (
            self.markers
            if level == EscapeLevel.MARKERS
            else [m[0] for m in self.markers]
        )
        return _apply_replacements(
            text,
            {old: _to_char_reference(old[0]) + old[1:] for old in ("&#", *targets)},
        )

    def unescape(self, content: Column) -> Column:
        """The text that rendered content stands for, at whatever level it was escaped."""
        characters = [*(marker[0] for marker in self.markers), "\n", "&"]
        return _apply_replacements(
            content,
            {_to_char_reference(character): character for character in characters},
        )

    def _render(self, role: Column, text: Column, level: EscapeLevel) -> Column:
        name = _apply_replacements(
            self._escape(role, level), {"\n": _to_char_reference("\n")}
        )
        head = F.concat(F.lit(self.other[0]), name, F.lit("\n"))
        tail = F.lit(self.other[1])
        for known, (opener, closer) in self.roles.items():
            head = F.when(role == known, opener).otherwise(head)
            tail = F.when(role == known, closer).otherwise(tail)
        return record(
            head=head,
            body=self._escape(text, level),
            tail=tail,
            level=F.lit(int(level)),
        )

    def _read_turn(self, opener: Column, content: Column, closer: Column) -> Column:
        def enclosed_by(pair: tuple[str, str]) -> Column:
            return (opener == pair[0]) & (closer == pair[1])

        fields = F.when(
            enclosed_by(self.other) & content.contains("\n"), F.split(content, "\n", 2)
        )
        for role, pair in self.roles.items():
            name = self._escape(F.lit(role), EscapeLevel.MARKERS)
            fields = fields.when(enclosed_by(pair), F.array(name, content))
        return bind(
            F.transform(fields, lambda field: self.unescape(field)),
            lambda plain: F.when(
                plain.isNotNull(), record(role=plain[0], text=plain[1])
            ),
        )

    def parse(self, formatted: Column) -> Column:
        """The `role` and `text` of each turn; null if `formatted` breaks the grammar.

        Every occurrence of a marker is structure, as it would be to a tokenizer
        that has the markers as special tokens.
        """
        any_marker = "|".join(map(re.escape, self.markers))

        def read(lexed: Column) -> Column:
            markers = lexed["markers"]
            between = lexed["between"]
            openers = F.filter(
                F.transform(markers, lambda _, i: i), lambda i: i % 2 == 0
            )
            turns = F.transform(
                openers,
                lambda i: self._read_turn(
                    markers[i], between[i + 1], F.get(markers, i + 1)
                ),
            )
            stray = F.filter(between, lambda text, i: (i % 2 == 0) & (text != ""))
            return bind(
                turns,
                lambda found: F.when(
                    (F.size(stray) == 0) & F.forall(found, F.isnotnull), found
                ),
            )

        markers = F.regexp_extract_all(formatted, F.lit(any_marker), 0)
        return bind(
            record(markers=markers, between=F.split(formatted, any_marker)), read
        )

    def render_turn(self, role: Column, text: Column) -> Column:
        """The `head`, `body` and `tail` of a turn, at the least `level` that parses back."""

        def if_recovered(parts: Column) -> Column:
            recovered = self.parse(
                F.concat(parts["head"], parts["body"], parts["tail"])
            )
            return F.when(recovered == F.array(record(role=role, text=text)), parts)

        return F.coalesce(
            *(
                bind(self._render(role, text, level), if_recovered)
                for level in EscapeLevel
            )
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
)
CHATML_TEMPLATE = ChatTemplate({}, other=("<|im_start|>", "<|im_end|>"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    learn_from: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """One training example per `conv_id`, from rows with `turn`, `role` and `text`.

    - `formatted`: the rendered conversation;
    - `loss_mask`: the content of each turn of the role `learn_from`, as `start` and
      exclusive `end` in code points and as `byte_start` and `byte_end` in UTF-8;
    - `n_escaped`: the turns that needed escaping;
    - `round_trip`: whether parsing all of `formatted` gives back the source turns.

    Null roles and texts are empty. Rows are ordered by turn with null last, then by
    role and text; a repeated row is a repeated turn. Rows without an id form one
    conversation. Other columns are ignored. Turns are escaped before the shuffle,
    but an example is one value and must fit in a row. Where conversations may be too
    long for that, `turns_per_part` makes an example of each `part` of so many turn
    numbers; joined in order, the parts give the whole conversation's text.
    """
    keys = ["conv_id"]
    source = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    if turns_per_part is not None:
        keys.append("part")
        source = source.withColumn("part", F.floor(F.col("turn") / turns_per_part))
    rendered = source.withColumn(
        "parts", template.render_turn(F.col("role"), F.col("text"))
    )
    whole = F.concat("parts.head", "parts.body", "parts.tail")
    order = [F.isnull("turn"), F.col("turn"), F.col("role"), F.col("text")]
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bounds = {}
    for prefix, size in (("", F.length), ("byte_", F.octet_length)):
        end = F.sum(size(whole)).over(so_far) - size("parts.tail")
        bounds |= {f"{prefix}start": end - size("parts.body"), f"{prefix}end": end}
    placed = rendered.select(
        *keys,
        "parts.level",
        record(
            span=record(**bounds), source=F.struct("role", "text"), whole=whole
        ).alias("turn"),
    )
    conversations = placed.groupBy(*keys).agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.count_if(F.col("level") > int(EscapeLevel.NOTHING)).alias("n_escaped"),
    )
    learnt = F.filter("turns", lambda turn: turn["source"]["role"] == learn_from)
    return conversations.withColumn("formatted", F.concat_ws("", "turns.whole")).select(
        *keys,
        "formatted",
        learnt["span"].alias("loss_mask"),
        "n_escaped",
        template.parse(F.col("formatted"))
        .eqNullSafe(F.col("turns.source"))
        .alias("round_trip"),
    )


def extract_loss_mask_text(template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """What the `loss_mask` of an example covers in `formatted`, unescaped and joined."""

    def cut(encoded: Column) -> Column:
        def content(span: Column) -> Column:
            start, end = span["byte_start"], span["byte_end"]
            return template.unescape(
                F.substring(encoded, start + 1, end - start).cast("string")
            )

        return F.concat_ws("", F.transform("loss_mask", content))

    return bind(F.col("formatted").cast("binary"), cut)
