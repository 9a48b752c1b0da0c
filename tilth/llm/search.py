"""Exact BM25 top-k search over a sharded inverted index.

Each task builds index segments from the documents it reads, so indexing shuffles
only term counts. A search pairs every shard of segments with every query group,
runs block-max WAND on each pair (see `wand`), and merges the results.
All shards score with corpus-wide statistics, so the merge is exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.batches import iter_row_slices
from tilth.llm.staging import setting, stored, write_wide_rows
from tilth.llm.wand import (
    MAX_SEGMENT_DOCS,
    SEGMENT_SCHEMA,
    Bm25,
    Queries,
    build_index_segment,
    search_shard,
)
from tilth.llm.words import WORD_PATTERN, sanitize_text
from tilth.operators.keys import top_per_key

SEGMENT_BYTES = 16 << 20
# Each task holds one query group in memory while streaming through one shard.
GROUP_POSTINGS = 8_000_000
SHARD_POSTINGS = 64_000_000
# Segments are searched one at a time, so larger batches would only waste memory.
_BATCH_BYTES = 1 << 20


def _build_index_segments(texts: DataFrame) -> DataFrame:
    """Build and materialize inverted index segments with unique ids from (id, text) rows."""
    max_bytes = SEGMENT_BYTES

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text", max_bytes):
            for start in range(0, len(batch), MAX_SEGMENT_DOCS):
                yield build_index_segment(*batch.slice(start, MAX_SEGMENT_DOCS).columns)

    df = (
        texts.toDF("id", "text")
        .selectExpr("bigint(id) AS id", "text")
        .where("id IS NOT NULL")
    )
    segments = df.mapInArrow(build_segments, SEGMENT_SCHEMA)
    return stored(segments.withColumn("segment", F.monotonically_increasing_id()))


def _round_robin_shard_id(n_shards: int) -> Column:
    """Assign segments to shards round-robin, by partition id and position within the partition."""
    return F.expr(
        f"(shiftright(segment, 33) + (segment & {(1 << 33) - 1})) % {n_shards}"
    )


@dataclass(frozen=True)
class SearchIndex:
    """Materialized `segments`, plus `statistics` of each `term`'s document frequency (`holders`)."""

    segments: DataFrame
    statistics: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> "SearchIndex":
        """Index each document's full text by the 64-bit hashes of its ASCII-lowercased words.

        A null or empty text counts as a document but matches nothing. Duplicate rows are
        indexed separately. Rows with a null id and any other columns are ignored.
        """
        segments = _build_index_segments(docs.select("doc_id", sanitize_text()))
        counts = segments.selectExpr(
            "inline(arrays_zip(terms, list_lengths)) AS (term, holders)"
        )
        return cls(
            segments,
            stored(counts.groupBy("term").agg(F.sum("holders").alias("holders"))),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        write_wide_rows(self.segments, f"{path}/segments")
        self.statistics.write.parquet(f"{path}/statistics")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        return cls(
            spark.read.parquet(f"{path}/segments"),
            spark.read.parquet(f"{path}/statistics"),
        )

    def _with_holders(self, query_segments: DataFrame) -> DataFrame:
        entry = F.struct("term", F.zeroifnull("holders").alias("holders"))
        doc_freqs = (
            query_segments.select("segment", F.explode("terms").alias("term"))
            .join(self.statistics, "term", "left")
            .groupBy("segment")
            .agg(F.sort_array(F.collect_list(entry))["holders"].alias("holders"))
        )
        return query_segments.join(doc_freqs, "segment")

    def search(
        self, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top `k` hits (`rank`, `doc_id`, `score`) for each query (`query_id`, `text`).

        Each distinct query term counts once, and ties are broken by ascending `doc_id`.
        Only documents that share a term with the query are returned. Queries with no terms
        or a null id return no rows. If several texts share a `query_id`, the lexicographic
        maximum is used. Neither the index nor the queries need to fit in memory.
        """
        if k < 1 or k1 < 0 or not 0 <= b <= 1:
            raise ValueError(
                "k must be positive, k1 not negative, and b between 0 and 1"
            )
        texts = queries.groupBy("query_id").agg(F.max(sanitize_text()).alias("text"))
        query_segments = _build_index_segments(
            texts.where(F.col("text").rlike(WORD_PATTERN))
        )
        totals = [
            "count(*)",
            *(f"zeroifnull(sum(n_{stat}))" for stat in ("postings", "docs", "words")),
        ]
        n_segments, n_postings, n_docs, n_words = self.segments.selectExpr(
            *totals
        ).first()
        bm25 = Bm25(n_docs, n_words / n_docs if n_words else 1, k1, b)
        n_groups = max(
            1, ceil(query_segments.selectExpr(*totals).first()[1] / GROUP_POSTINGS)
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            1, min(n_segments, ceil(max(n_postings / SHARD_POSTINGS, cores / n_groups)))
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            )
            query_group = None
            for is_query, segments in groupby(
                rows, lambda row: row["holders"].null_count == 0
            ):
                if is_query:
                    query_group = Queries(list(segments), bm25)
                elif query_group is not None:
                    yield search_shard(segments, query_group, bm25, k)

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        grouped_queries = self._with_holders(query_segments).withColumn(
            "group", _round_robin_shard_id(n_groups)
        )
        sharded_index = self.segments.withColumn(
            "shard", _round_robin_shard_id(n_shards)
        )
        hits = (
            grouped_queries.withColumn("shard", explode_range(n_shards))
            .unionByName(
                sharded_index.withColumn("group", explode_range(n_groups)),
                allowMissingColumns=True,
            )
            .repartitionById(
                n_groups * n_shards, F.expr(f"int(group * {n_shards} + shard)")
            )
            .sortWithinPartitions(F.isnull("holders"))
            .mapInArrow(search_partition, "query_id long, doc_id long, score double")
        )
        with setting(
            hits.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            _BATCH_BYTES,
        ):
            hits = stored(hits)
        top_hits = top_per_key(
            hits, ["query_id"], [F.desc("score"), "doc_id"], k, "rank"
        )
        return top_hits.select("query_id", "rank", "doc_id", "score")
