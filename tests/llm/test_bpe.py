import subprocess
import sys
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.helpers import frame
from tests.llm.corpora import generate_prose, read_documents
from tilth.llm.bpe import BytePairCodec
from tilth.llm.merging import BUCKET_WIDTHS, BytePairMerger
from tilth.llm.plans import token_round_trip
from tilth.llm.ranks import read_ranks


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, tokenizer):
    expected = Counter()
    for doc_id, text in read_documents(corpus):
        ids = tokenizer.encode_ordinary(text or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text or "")
        )
        expected[doc_id, len(ids), *digests] += 1
    assert Counter(map(tuple, token_round_trip(spark, corpus).collect())) == expected


def test_edge_case_encoding_matches_tiktoken(spark, tokenizer):
    texts = [
        "<|endoftext|> it's we'LL  'd\r\n\r\n  x \x1c\x1f\x85\xa0 　 ²½ ٣٤",
        *(
            char * length
            for char in "a =é"
            for length in (2, 3, 7, 64, 1023, 1024, 1025)
        ),
        "a" * 200_000,
        "".join(filter(str.isalpha, generate_prose(10_000, 1))),
        "".join(
            f"{chr(code_point)}'s "
            for code_point in (*range(0xD800), *range(0xE000, 0x40000))
        ),
    ]
    codec = BytePairCodec()
    df = frame(spark, "text STRING", [(text,) for text in texts])
    encoded_df = df.withColumn("ids", codec.encode())
    for text, ids, decoded in encoded_df.withColumn(
        "decoded", codec.decode("ids")
    ).collect():
        assert ids == tokenizer.encode_ordinary(text)
        assert decoded == text.encode()


def test_unknown_ids_decode_to_replacement_character(spark):
    ids_df = frame(
        spark, "ids ARRAY<BIGINT>", [(None,), ([],), ([64, None, -1, 1 << 40, 65],)]
    )
    decoded = sorted(
        row[0] for row in ids_df.select(BytePairCodec().decode("ids")).collect()
    )
    assert decoded == [b"", b"", "a���b".encode()]


_SHORT_TOKENS = [
    bytes(token) for size in (2, 3, 4) for token in product(b"ab", repeat=size)
]


@settings(deadline=None, max_examples=60)
@given(
    tokens=st.lists(st.sampled_from(_SHORT_TOKENS), unique=True),
    pieces=st.lists(st.text("ab", min_size=1, max_size=40), min_size=1),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, pieces):
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([i]) for i in range(256)), *tokens])
    }
    reference = tiktoken.Encoding(
        "any", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pieces = [*pieces, pieces[0] * (BUCKET_WIDTHS[-1] // len(pieces[0]) + 1)]
    encoded = BytePairMerger(ranks).encode(pa.array(pieces, pa.binary())).to_pylist()
    actual = [np.frombuffer(ids, np.int32).tolist() for ids in encoded]
    assert actual == [reference.encode_ordinary(piece) for piece in pieces]


def test_codec_unpickles_without_package_installed():
    script = (
        "import pickle, sys; sys.modules['tilth'] = None; pickle.load(sys.stdin.buffer)"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(BytePairCodec()),
        check=True,
    )


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        read_ranks(tmp_path / "ranks")
