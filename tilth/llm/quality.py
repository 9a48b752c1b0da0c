"""Heuristic quality rules: a table of thresholds, compiled into one column expression.

The kinds of rule follow Rae et al., "Scaling Language Models" (2021), and Penedo
et al., "The FineWeb Datasets" (2024). Only built-in functions are used, and no
row is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.expressions import bind, record
from tilth.llm.words import WORD_PATTERN, sanitize_text, tokenize

WINDOW_WORDS = 5

# The commonest function words of English, German, French and Spanish, a language to a line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be by are this at from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par pas au sur avec ne
    el y los se del las por con no una su para es al lo como más
    """.split())


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on the count `measure`, or on its ratio to the count `per`.

    A ratio is judged only if `per` is at least `evidence`, since a handful of
    words or lines says little about a text.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    evidence: int = 1

    def is_broken(self, counts: Column) -> Column:
        """Compared in whole numbers, so that a ratio exactly on a bound passes."""
        base = counts[self.per] if self.per else F.lit(1)

        def excess(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(1_000_000)
            return counts[self.measure] * ratio.denominator - base * ratio.numerator

        too_low = F.lit(False) if self.at_least is None else excess(self.at_least) < 0
        too_high = F.lit(False) if self.at_most is None else excess(self.at_most) > 0
        return (base >= self.evidence) & (too_low | too_high)


BASE_RULES = (
    Threshold("too_short", "n_words", at_least=10),
    Threshold("repeated_words", "n_repeat_words", "n_words", at_most=0.2),
)
RULES = (
    *BASE_RULES,
    Threshold("word_length", "word_chars", "n_words", at_least=2.5, at_most=12),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.1),
    Threshold("non_letters", "n_non_letters", "word_chars", at_most=0.5),
    Threshold("capitals", "n_capitals", "word_chars", at_most=0.5),
    Threshold("stop_words", "n_stop_words", "n_words", at_least=0.02, evidence=50),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", at_most=0.3, evidence=5),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9, evidence=5),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3, evidence=5),
    Threshold(
        "sentence_lines", "n_sentence_lines", "n_lines", at_least=0.12, evidence=5
    ),
)


def _filter_repeated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose `key` occurs twice or more. Items must sort by their key first."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(F.get(ordered, i - 1)) == key(item))
            | (key(F.get(ordered, i + 1)) == key(item)),
        )

    return bind(F.sort_array(items), with_equal_neighbour)


def _find_duplicate_positions(hashes: Column) -> Column:
    """Where the 32-bit hashes that occur twice or more lie; each is sorted with its place."""
    packed = F.transform(
        hashes, lambda value, place: F.shiftleft(value.cast("long"), 32) + place
    )
    repeats = _filter_repeated_keys(packed, lambda pair: F.shiftright(pair, 32))
    return F.transform(repeats, lambda pair: pair.bitwiseAND(0xFFFFFFFF).cast("int"))


def _count_covered_words(starts: Column) -> Column:
    fresh = F.transform(
        starts, lambda at, i: F.least(F.lit(WINDOW_WORDS), at - F.get(starts, i - 1))
    )
    return F.aggregate(fresh, F.lit(0), lambda total, words: total + words)


def _count_repeated_words(words: Column) -> Column:
    """Only the windows whose hashes repeat are spelled out, and compared exactly."""

    def window(start: Column) -> list[Column]:
        return [words[start + i] for i in range(WINDOW_WORDS)]

    def spelled(start: Column) -> Column:
        return record(words=F.concat_ws(" ", *window(start)), start=start)

    def covered(hashes: Column) -> Column:
        suspects = F.transform(_find_duplicate_positions(hashes), spelled)
        starts = F.sort_array(
            _filter_repeated_keys(suspects, lambda item: item["words"])["start"]
        )
        has_suspects = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(has_suspects, bind(starts, _count_covered_words)).otherwise(0)

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.hash(*window(start)),
    )
    return F.when(F.size(words) > WINDOW_WORDS, bind(hashes, covered)).otherwise(0)


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]

        def lines_like(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def lines_ending(pattern: str) -> Column:
            return lines_like(rf"(?s)\A(?>.*\S)(?<={pattern})")

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": lines_like(r"\A\s*+[-*•]"),
            "n_ellipsis_lines": lines_ending(r"\.\.\.|…"),
            "n_sentence_lines": lines_ending("[.!?\"'”»。]"),
        }
        return record(**{name: value.cast("long") for name, value in counts.items()})

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(record(words=tokenize(text), lines=worded_lines), count)


def quality(
    text: Column | str = "text",
    rules: Sequence[Threshold] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """A struct of a text's `counts` and the names of the rules that it `failed`.

    The counts, which thresholds refer to by name:

    - `n_words`, and `n_stop_words` among them;
    - `n_repeat_words`: words inside any five-word window that occurs more than once;
    - `word_chars`: code points in words, with `n_symbols`, `n_non_letters` and `n_capitals`;
    - `n_lines`: lines that hold a word, with `n_dup_lines` (equal to an earlier one),
      `n_bullet_lines`, `n_ellipsis_lines` and `n_sentence_lines` (ending like a sentence).

    Texts of any length are read whole. A null or empty text has only zero counts.
    """

    def judge(counts: Column) -> Column:
        broken = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
        names = F.array(*broken).cast("array<string>")
        return record(
            counts=counts, failed=F.filter(names, lambda name: name.isNotNull())
        )

    return bind(
        bind(sanitize_text(text), lambda whole: _counts(whole, stop_words)), judge
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Threshold] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows whose text breaks no rule, unchanged.

    Each row is judged by its text alone, so repeated rows share their fate and
    other columns may hold anything. Null and empty texts are too short.
    """
    return docs.where(F.size(quality("text", rules, stop_words)["failed"]) == 0)
