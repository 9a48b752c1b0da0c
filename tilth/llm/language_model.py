"""A hidden Markov language model, trained with Baum-Welch on a full corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. Each state
has emission probabilities for the end token, every common word and a shared rare-word
symbol. The distribution over rare words is independent of the state and derived from
exact word counts. This bounds the size of the model held in task memory, while the full
vocabulary stays in a table that grows with the corpus and is never truncated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.batches import lists, lengths_to_offsets, pack, iter_row_slices, unpack
from tilth.llm.hmm import Parameters
from tilth.llm.staging import scratch_tables, stored
from tilth.llm.words import tokenize_lowercase, sanitize_text
from tilth.storage import SharedPath

# Symbols are 16-bit ids: the end token, the rare-word symbol, then the common words.
_END, _RARE, _FIRST_WORD = range(3)
MAX_COMMON_WORDS = (1 << 16) - _FIRST_WORD
# Below this count, there is too little data to estimate a word's emission probabilities.
_MIN_COMMON_COUNT = 3
# Longer words are treated as rare, which caps the common vocabulary at 4 MB.
_MAX_COMMON_BYTES = 64

_COUNTING_BYTES = 16 << 20
_SCORING_BYTES = 6 << 20
_TRAINING_BYTES = 4 << 20


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, representing the end token as an empty string."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text", _COUNTING_BYTES):
            words, _ = tokenize_lowercase(batch["text"])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "count"])
            yield pa.record_batch({"word": [""], "count": [len(batch)]})

    partial_counts = texts.mapInArrow(count_partition, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_top_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words, using a count histogram to prune most others."""
    words = word_counts.where(F.octet_length("word").between(1, _MAX_COMMON_BYTES))
    histogram = (
        words.groupBy("count").agg(F.count("*")).orderBy(F.desc("count")).limit(limit)
    )
    counts, words_per_count = (
        column.to_numpy() for column in histogram.toArrow().columns
    )
    min_count = counts[words_per_count.cumsum() >= limit].max(initial=_MIN_COMMON_COUNT)
    eligible = words.where(F.col("count") >= int(min_count))
    return eligible.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _encode_symbols(
    texts: pa.Array, common_vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Encode texts, returning a flat symbol array and each text's offsets and rare words."""
    words, offsets = tokenize_lowercase(texts)
    symbols = (
        pc.index_in(words, common_vocab).fill_null(_RARE - _FIRST_WORD).to_numpy()
        + _FIRST_WORD
    )
    is_rare = symbols == _RARE
    rare_words = lists(words.filter(is_rare), lengths_to_offsets(is_rare)[offsets])
    with_end_tokens = np.insert(symbols.astype(np.uint16), offsets[1:], _END)
    return with_end_tokens, offsets + np.arange(len(offsets)), rare_words


def _compute_expected_counts(
    sequences: DataFrame, parameters: Parameters
) -> np.ndarray:
    """Compute expected counts per partition, then sum the partial results by matrix row."""
    state_columns = [f"state_{i}" for i in range(len(parameters.start))]
    shape = (1 + len(state_columns) + len(parameters.emissions), len(state_columns))
    parameters = parameters.astype(np.float32)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in iter_row_slices(batches, "symbols", _TRAINING_BYTES):
            counts += parameters.expected_counts(*unpack(batch["symbols"], np.uint16))
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["row", *state_columns]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in state_columns)])
    row_indices, *sums = (
        sequences.mapInArrow(count_partition, schema)
        .groupBy("row")
        .sum(*state_columns)
        .toArrow()
        .columns
    )
    total_counts = np.zeros(shape)
    total_counts[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return total_counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM language model. `frequencies` holds the training count of each symbol."""

    parameters: Parameters
    common_words: pa.Array
    frequencies: np.ndarray
    word_counts: DataFrame
    distinct_tokens: int

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.word_counts.write.parquet(f"{path}/word_counts")
        SharedPath(self.word_counts.sparkSession, f"{path}/model.json").write_json(
            {
                "parameters": {
                    name: probs.tolist()
                    for name, probs in vars(self.parameters).items()
                },
                "common_words": self.common_words.to_pylist(),
                "frequencies": self.frequencies.tolist(),
                "distinct_tokens": self.distinct_tokens,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        word_counts = spark.read.parquet(f"{path}/word_counts")
        model_data = SharedPath(spark, f"{path}/model.json").read_json()
        return cls(
            Parameters(
                **{
                    name: np.array(probs)
                    for name, probs in model_data["parameters"].items()
                }
            ),
            pa.array(model_data["common_words"], pa.string()),
            np.array(model_data["frequencies"]),
            word_counts,
            model_data["distinct_tokens"],
        )

    def _score_symbols(self, docs: DataFrame) -> DataFrame:
        parameters = self.parameters
        common_vocab = self.common_words
        counts = self.frequencies.copy()
        counts[_RARE] = 0

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Batch texts of similar length together to minimise the number of time steps.
            sorted_batches = (
                batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
                for batch in batches
            )
            for batch in iter_row_slices(sorted_batches, "text", _SCORING_BYTES):
                symbols, offsets, rare_words = _encode_symbols(
                    batch["text"], common_vocab
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "known": np.add.reduceat((counts > 0)[symbols], offsets[:-1]),
                        "log_counts": np.add.reduceat(
                            np.log10(counts + 1)[symbols], offsets[:-1]
                        ),
                        "log_symbols": parameters.log10_likelihoods(symbols, offsets),
                        "rare_words": rare_words,
                    }
                )

        return docs.select(
            F.col("doc_id").cast("long"), sanitize_text().alias("text")
        ).mapInArrow(
            score_partition,
            "doc_id long, n_tokens long, known long, log_counts double, log_symbols double, "
            "rare_words array<string>",
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every row, returning its `doc_id` and the following columns.

        - `score`: exact log10 probability under the model. Out-of-vocabulary words are
          treated as one word, with a Witten-Bell estimate of its share of the rare words;
        - `base_score`: log10 probability under a unigram baseline with add-one smoothing;
        - `n_tokens`, `n_known`: number of tokens, and how many of them were seen in training;
        - `train_tokens`: number of tokens in the training corpus;
        - `perplexity`: per-token perplexity under the model.

        A null or empty text consists of only the end token. Duplicate rows and null ids
        are scored normally, and other columns are ignored. Only rare words are joined
        to their counts, which avoids join skew from the most frequent words.
        """
        train_tokens = int(self.frequencies.sum())
        oov_pseudo_count = (
            self.distinct_tokens - len(self.common_words) - (train_tokens > 0) + 1
        )
        rare_word_prob = F.coalesce("count", F.lit(oov_pseudo_count)) / (
            int(self.frequencies[_RARE]) + oov_pseudo_count
        )
        symbol_scores = stored(
            self._score_symbols(docs).withColumn("row", F.monotonically_increasing_id())
        )
        rare_word_scores = (
            symbol_scores.select("row", F.explode("rare_words").alias("word"))
            .join(self.word_counts, "word", "left")
            .groupBy("row")
            .agg(
                F.count("count").alias("rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
                F.sum(F.log10(rare_word_prob)).alias("log_rare"),
            )
        )
        score = F.col("log_symbols") + F.col("log_rare")
        normaliser = F.col("n_tokens") * F.log10(
            F.lit(train_tokens + self.distinct_tokens + 1)
        )
        return (
            symbol_scores.join(rare_word_scores, "row", "left")
            .fillna(0, rare_word_scores.columns)
            .select(
                "doc_id",
                "n_tokens",
                (F.col("known") + F.col("rare_known")).alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (F.col("log_counts") + F.col("rare_log_counts") - normaliser).alias(
                    "base_score"
                ),
                score.alias("score"),
                F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    common_words: int = MAX_COMMON_WORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model with `iterations` Baum-Welch passes over the full `text` of every row.

    Rows are not deduplicated. An empty input produces a model in which the end token
    and an out-of-vocabulary word are equally likely.
    """
    if states < 1 or not 0 <= common_words <= MAX_COMMON_WORDS:
        raise ValueError(
            f"a model has at least 1 state and up to {MAX_COMMON_WORDS} common words"
        )
    texts = docs.select(sanitize_text().alias("text"))
    word_counts = stored(_count_words(texts))
    distinct_tokens, total_tokens, end_tokens = word_counts.selectExpr(
        "count(*)", "zeroifnull(sum(count))", "zeroifnull(sum(IF(word = '', count, 0)))"
    ).first()
    top_words = _get_top_words(word_counts, common_words)
    common_vocab = top_words["word"].combine_chunks()
    common_counts = top_words["count"].to_numpy()
    frequencies = np.concatenate(
        [[end_tokens, total_tokens - end_tokens - common_counts.sum()], common_counts]
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text", _SCORING_BYTES):
            yield pa.record_batch(
                {"symbols": pack(*_encode_symbols(batch["text"], common_vocab)[:2])}
            )

    parameters = Parameters.initial(frequencies + 1, states, seed)
    with scratch_tables(docs.sparkSession) as store:
        encoded = texts.mapInArrow(encode_partition, "symbols binary")
        sequences = store(encoded.sortWithinPartitions(F.length("symbols")))
        for _ in range(iterations):
            parameters = Parameters.estimate(
                _compute_expected_counts(sequences, parameters), frequencies + 1
            )
    return LanguageModel(
        parameters, common_vocab, frequencies, word_counts, distinct_tokens
    )
