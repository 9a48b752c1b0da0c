"""Tests for secret detection and masking. All credentials are fake."""

import random
import re
import string
from collections import Counter
from hashlib import sha256

from tests.helpers import frame
from tests.llm.corpora import read_documents, write_documents
from tilth.llm.plans import read_table, secret_findings
from tilth.llm.secret_scan import SecretScanner, mask_secrets

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_FAKE_KEY = "q8ZxT3vLw0RkJ7mYb2NcH5sD"


def _expected_findings(text: str) -> tuple:
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(_ASSIGNMENT_PATTERN, text, re.A | re.I)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    serialized = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    return *map(len, matches_by_kind.values()), sha256(serialized.encode()).hexdigest()


def _assert_known_patterns_detected(spark, corpus_dir):
    expected = Counter(
        (doc_id, *_expected_findings(text or ""))
        for doc_id, text in read_documents(corpus_dir)
    )
    assert (
        Counter(row[:5] for row in secret_findings(spark, corpus_dir).collect())
        == expected
    )


def _mask_texts(spark, texts: list[str]) -> list[str]:
    docs_df = frame(spark, "doc_id INT, text STRING", list(enumerate(texts)))
    return [
        row.text for row in sorted(mask_secrets(docs_df, SecretScanner()).collect())
    ]


def test_known_pattern_findings_match_brute_force(spark, corpus):
    _assert_known_patterns_detected(spark, corpus)


def test_handles_overlaps_mixed_case_and_unicode(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "AKIA",
    ]
    parts += ["0123456789ab", "ABCDEFGH", "\n", _FAKE_KEY]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    _assert_known_patterns_detected(
        spark, write_documents(tmp_path, list(enumerate(texts)))
    )


def test_detects_random_keys_of_unknown_format(spark):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + symbols for symbols in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in alphabets
        for k in range(20, 80)
    ]
    masked = _mask_texts(spark, [f"use {key} here" for key in keys])
    assert masked.count("use [SECRET] here") >= 0.95 * len(keys)


def test_single_case_random_keys_are_not_classified_as_words(spark):
    rng = random.Random(2)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase] * 10
    keys = [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in alphabets
        for k in range(20, 40)
    ]
    assert _mask_texts(spark, keys).count("[SECRET]") >= 0.9 * len(keys)


def test_digests_identifiers_and_words_are_not_masked(spark):
    texts = [
        "id 123e4567-e89b-12d3-a456-426614174000 and 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709",
        f"sha384-{_FAKE_KEY} checksum: {_FAKE_KEY} data:image/png;base64,{_FAKE_KEY}",
        "getElementsByTagNameNS XMLHttpRequestUpload2 MAX_CONNECTION_POOL_SIZE_V2",
        "Donaudampfschifffahrtsgesellschaft https://example.com/docs/v2/getting-started/page10",
        "KRAFTFAHRZEUGHAFTPFLICHT anticonstitutionnellement electroencefalografista",
        "2024-01-02T030405Z-000123 12345678901234567890",
        "Ab" * 50_000,
    ]
    assert _mask_texts(spark, texts) == texts


def test_masking_replaces_values_and_merges_overlapping_spans(spark):
    texts = [
        f'é token = "{"0a" * 20}" and {_FAKE_KEY}==.',
        f"x{'0a' * 12}AKIA{'Z9' * 8} y",
    ]
    assert _mask_texts(spark, texts) == [
        'é token = "[SECRET]" and [SECRET].',
        "[SECRET] y",
    ]


def test_masking_removes_all_secrets_and_preserves_other_rows(spark, corpus):
    docs_df = read_table(spark, corpus)
    scanner = SecretScanner()
    masked_df = mask_secrets(docs_df, scanner)
    assert masked_df.dtypes == docs_df.dtypes
    assert not any(
        row[0] for row in masked_df.select(scanner.scan()["spans"]).collect()
    )
    changed = Counter(masked_df.collect()) - Counter(docs_df.collect())
    flagged = secret_findings(spark, corpus).where("spans != ''").collect()
    assert {row.doc_id for row in changed} == {row.doc_id for row in flagged}
    assert all(row.n_chars == len(row.text) for row in changed)
