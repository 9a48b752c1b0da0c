"""Detect and mask credentials using known patterns and tokenization efficiency.

A BPE vocabulary encodes natural language and identifiers at several characters per
token, but random strings at only one or two. This ratio detects keys from
providers that have no known pattern.
"""

import re
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.batches import iter_value_slices
from tilth.llm.ranks import SPLIT_PATTERN, read_ranks
from tilth.llm.words import sanitize_text

MASK = "[SECRET]"
RANDOM_KIND = "random"

# Maps each kind to a pattern whose last group captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
# Allowlist of strings that tokenize poorly but are not secrets.
_DIGESTS_AND_IDENTIFIERS = {
    "hex digest": r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|(?:[0-9a-f]{32}){3,4})",
    "integrity digest": r"(?:md5|sha\d+)-.*",
    "content address": r"Qm[1-9A-HJ-NP-Za-km-z]{44}|0x[0-9a-fA-F]+",
    "UUID": r"(?i:(?:[a-z]++[-_/])*?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "number or time": r"[0-9TZ+/_-]+",
    "path or snake case": (
        r"(?=.*[+/_-])[+/_-]*+(?:(?:[A-Z]?[a-z]{1,39}\d{0,4}|[A-Z]{1,39}\d{0,4}|\d++)(?:[+/_-]++|$))++"
    ),
    "camel case": r"[a-z]*+(?:[A-Z]{1,5}[a-z]{2,}+)++[A-Z]{0,4}\d{0,4}",
}
# Labels that mark the string immediately after them as a digest or embedded data.
_NON_SECRET_LABEL_PATTERN = (
    r"""(?i:\b(?:md5|sha-?\d+|checksum|digest|etag|commit)["':= ]+|;base64,)\Z"""
)
_LABEL_LOOKBEHIND_CHARS = 24


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int


def _mask_spans(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.secret_start):
        if span.secret_start >= cursor:
            parts += [text[cursor : span.secret_start], MASK]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


class SecretScanner:
    """Detects matches of `SECRET_PATTERNS`, plus `random` strings that they do not cover.

    A random string is a run of at least `min_length` key characters that is not a
    known digest or identifier and has fewer than `chars_per_token` characters per token.
    Alphabetic strings could be rare words, so they must also fall below `letters_per_token`.
    The default ratios suit vocabularies of about 50,000 tokens.
    """

    def __init__(
        self,
        ranks_path: str | Path | None = None,
        chars_per_token: float = 2,
        min_length: int = 20,
        letters_per_token: float = 1.9,
    ):
        self._ranks = read_ranks(ranks_path)
        self._chars_per_token = chars_per_token
        self._letters_per_token = min(letters_per_token, chars_per_token)
        self._run = f"{_KEY_CHARACTER}{{{min_length},}}"
        self._forms = [
            (kind, re.compile(pattern, re.ASCII), min_chars)
            for kind, (pattern, min_chars) in SECRET_PATTERNS.items()
        ]
        self._public = re.compile("|".join(_DIGESTS_AND_IDENTIFIERS.values()))

    def _tokenizes_badly(
        self, candidate: str, count_tokens: Callable[[str], int]
    ) -> bool:
        if not candidate.isalpha():
            return len(candidate) < self._chars_per_token * count_tokens(candidate)
        # Vocabularies contain few all-uppercase words, so lowercase them before counting tokens.
        normalized = candidate.lower() if candidate.isupper() else candidate
        return len(candidate) < self._letters_per_token * count_tokens(normalized)

    def _random_strings(
        self, text: str, count_tokens: Callable[[str], int]
    ) -> Iterator[_Span]:
        for match in re.finditer(f"({self._run})={{0,2}}", text):
            candidate, start = match[1], match.start()
            prefix = text[max(0, start - _LABEL_LOOKBEHIND_CHARS) : start]
            if self._public.fullmatch(candidate) or re.search(
                _NON_SECRET_LABEL_PATTERN, prefix
            ):
                continue
            if self._tokenizes_badly(candidate, count_tokens):
                yield _Span(RANDOM_KIND, start, match.end(), start)

    def _spans(self, text: str, count_tokens: Callable[[str], int]) -> list[_Span]:
        spans = [
            _Span(kind, *match.span(), match.start(1))
            for kind, pattern, min_chars in self._forms
            for match in pattern.finditer(text)
            if len(match[1]) >= min_chars
        ]
        matched_ranges = {(span.secret_start, span.end) for span in spans}
        random_spans = self._random_strings(text, count_tokens)
        spans += [
            span
            for span in random_spans
            if (span.start, span.end) not in matched_ranges
        ]
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def scan(self, text: Column | str = "text") -> Column:
        """Scan the full text and return a struct of the detected `spans` and the `masked` text.

        A span has a `kind`, a `start` and an exclusive `end` in code points. An assignment
        span includes the variable name, and its value begins at `secret_start`.
        Spans are sorted by start, then in `SECRET_KINDS` order; spans of different kinds may
        overlap. A null, empty or secret-free text has no spans, and `masked` is null.
        """
        prefilter = "|".join(
            [self._run, *(pattern for pattern, _ in SECRET_PATTERNS.values())]
        )
        span_type = pa.struct(
            [("kind", pa.string()), *((name, pa.int64()) for name in _Span._fields[1:])]
        )
        result_type = pa.struct(
            [("spans", pa.list_(span_type)), ("masked", pa.string())]
        )

        @F.arrow_udf(
            "spans array<struct<kind: string, start: long, end: long, secret_start: long>>,"
            "masked string"
        )
        def secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            @cache
            def get_tokenizer() -> tiktoken.Encoding:
                return tiktoken.Encoding(
                    "secrets",
                    pat_str=SPLIT_PATTERN,
                    mergeable_ranks=self._ranks,
                    special_tokens={},
                )

            def scan_text(text: str) -> tuple[list[_Span], str | None]:
                spans = self._spans(
                    text, lambda s: len(get_tokenizer().encode_ordinary(s))
                )
                return spans, _mask_spans(text, spans) if spans else None

            for texts in iter_value_slices(batches):
                # Prefilter with one linear pass in Arrow so most texts skip the Python scan.
                is_candidate = pc.match_substring_regex(texts, prefilter).to_pylist()
                results = [
                    scan_text(x.as_py()) if hit else ([], None)
                    for x, hit in zip(texts, is_candidate)
                ]
                yield pa.array(results, result_type)

        return secrets(sanitize_text(text))


def mask_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return all rows with each secret in `text` replaced by `MASK`.

    Overlapping secrets are merged into one mask, and `n_chars`, if present, is recomputed
    for masked texts. Null and secret-free texts and all other columns are unchanged.
    """
    masked = scanner.scan("text")["masked"]
    updates = {"text": F.coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(masked), "n_chars")
    return docs.withColumns(updates)
