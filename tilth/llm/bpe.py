"""Column functions for byte-level BPE encoding and decoding.

Token IDs match tiktoken's `encode_ordinary`. Each task pre-tokenizes a slice of texts
into pieces, merges each distinct piece once (see `merging`) and gathers the IDs.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.llm.batches import lists, unpack, iter_value_slices
from tilth.llm.merging import BytePairMerger
from tilth.llm.pieces import PreTokenizer
from tilth.llm.ranks import SPLIT_PATTERN, read_ranks
from tilth.llm.words import sanitize_text


class BytePairCodec:
    """A BPE tokenizer that loads its vocabulary from a rank file.

    Each row is processed independently and in full, regardless of length, with
    no shuffle. Special token strings are treated as ordinary text.
    """

    def __init__(
        self, ranks_path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ):
        self._merger = BytePairMerger(read_ranks(ranks_path))
        self._splitter = PreTokenizer(pattern)

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        pieces, row_offsets = self._splitter.split(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, piece_offsets = unpack(
            self._merger.encode(dict_encoded.dictionary).take(dict_encoded.indices),
            np.int32,
        )
        return lists(ids, piece_offsets[row_offsets])

    def _encoded(self, texts: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        return map(self._encode_slice, iter_value_slices(texts))

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token IDs. Null or empty text returns an empty array."""

        @F.arrow_udf("array<int>")
        def token_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._encoded(texts)

        return token_ids(sanitize_text(text))

    def length(self, text: Column | str = "text") -> Column:
        """Count the tokens that `encode` produces without sending the IDs back to Spark."""

        @F.arrow_udf("long")
        def token_count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(texts):
                yield ids.value_lengths().cast(pa.int64())

        return token_count(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes.

        A null array decodes to empty bytes; a null or unknown ID decodes to U+FFFD.
        """

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self._merger.decode, batches)

        return decoded(ids)

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded` bytes."""

        @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
        def encoded_and_decoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encoded(texts):
                yield pa.StructArray.from_arrays(
                    [ids, self._merger.decode(ids)], ["ids", "decoded"]
                )

        return encoded_and_decoded(sanitize_text(text))
