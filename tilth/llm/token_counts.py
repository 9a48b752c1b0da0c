"""Exact token statistics from a histogram of encoded lengths.

The corpus is encoded once. The histogram has fewer than sqrt(2 * total_tokens) + 1
rows, and all other statistics are derived from its suffix sums.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.staging import stored, with_preceding_sums


def compute_length_histogram(docs_df: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct value of `length`, e.g. `BytePairCodec().length()`.

    - `n_tokens`, `n_docs`: the length and the number of documents with that length;
    - `docs_at_least`, `tokens_at_least`: document and token counts at this length or longer;
    - `truncated_tokens`: total tokens after truncating every document to this length;
    - `quantile`: the fraction of documents of this length or shorter;
    - `total_docs`, `total_tokens`: corpus totals, repeated on every row.

    Duplicate rows are counted. Null lengths are treated as 0, and empty input
    produces an empty histogram.
    """
    n_tokens = F.col("n_tokens")
    n_docs = F.col("n_docs")
    lengths_df = docs_df.select(
        F.coalesce(length.cast("long"), F.lit(0)).alias("n_tokens")
    )
    bins_df = stored(lengths_df.groupBy(n_tokens).agg(F.count("*").alias("n_docs")))
    totals = bins_df.agg(F.sum(n_docs), F.sum(n_docs * n_tokens)).first()
    total_docs, total_tokens = (F.lit(total).cast("long") for total in totals)
    longer_docs = F.col("longer_docs")
    longer_tokens = F.col("longer_tokens")
    return with_preceding_sums(
        bins_df,
        [],
        [n_tokens.desc()],
        longer_docs=n_docs,
        longer_tokens=n_docs * n_tokens,
    ).select(
        n_tokens,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + n_docs * n_tokens).alias("tokens_at_least"),
        (total_tokens - longer_tokens + longer_docs * n_tokens).alias(
            "truncated_tokens"
        ),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def compute_length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest `n_tokens` that covers each requested fraction (`share`) of documents."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"shares must lie between 0 and 1: {probabilities}")
    exact_probabilities = F.array(
        *(F.lit(Decimal(str(probability))) for probability in probabilities)
    )
    return (
        histogram_df.withColumn(
            "share", F.explode(exact_probabilities.cast("array<decimal(13, 12)>"))
        )
        .where("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def compute_truncation_totals(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Compute `docs_cut`, `tokens_cut` and `tokens_kept` for each `context_limit`."""
    if any(limit < 0 for limit in limits):
        raise ValueError(f"context limits cannot be negative: {limits}")
    limit = F.col("context_limit")

    def total_above_limit(suffix_sum_col: str) -> Column:
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)).otherwise(0)
        )

    docs_cut = total_above_limit("docs_at_least")
    tokens_cut = total_above_limit("tokens_at_least") - docs_cut * limit
    return (
        histogram_df.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            docs_cut.alias("docs_cut"),
            tokens_cut.alias("tokens_cut"),
            (F.max("total_tokens") - tokens_cut).alias("tokens_kept"),
        )
    )
