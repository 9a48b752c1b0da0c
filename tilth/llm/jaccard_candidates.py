"""Candidate generation for the Jaccard join, based on the pigeonhole principle.

Two similar sets differ in at most d shingles. Partition the shingle universe into
segments and allocate d + 1 probes across them, at most two per segment. At least one
segment then has fewer differences than probes: its two subsets are either equal or
differ by a single deletion. Any allocation is valid, so each set probes the segments
with the shortest posting lists (Deng, Li, Wen and Feng, "An Efficient Partition Based
Method for Exact Set Similarity Joins", 2015).
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.batches import lists, offsets_to_row_indices, iter_row_slices, unpack
from tilth.llm.pigeonhole import partition_into_segments, build_shingle_sets
from tilth.llm.staging import skew_join_aggregate

_POSTING_LIST_KEY = ["signature", "is_cut"]


def compute_signatures(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Compute the set `digest`, `size` and segment `signatures` for each `document` and band."""

    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"], shingle_size)
            digests = pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets.to_pylist()), pa.binary()
            )
            segments = partition_into_segments(shingle_sets, threshold)
            yield pa.record_batch(
                {
                    "document": batch["document"].take(segments.sets),
                    "digest": digests.take(segments.sets),
                    "size": np.diff(unpack(shingle_sets, np.uint64)[1])[segments.sets],
                    "is_home": segments.is_home,
                    "distance": segments.distances,
                    "signatures": lists(segments.signatures, segments.offsets),
                    "band": segments.bands,
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        f"document {texts.schema['document'].dataType.simpleString()}, digest binary, size long, "
        "is_home boolean, distance long, signatures array<long>, band long",
    )


def flag_candidates(signatures: DataFrame) -> DataFrame:
    """Replace the signatures with `is_suspect`, which is false if no other set can be similar.

    Most sets can allocate all their probes to segments that are unique to them. These
    sets cannot match, so they need neither a deletion neighbourhood nor index entries.
    """
    keyed_signatures = signatures.withColumn("owner", F.xxhash64("digest", "band"))
    unique_signature_counts = (
        keyed_signatures.select("owner", F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    return skew_join_aggregate(
        keyed_signatures, unique_signature_counts, ["owner"], "left"
    ).selectExpr(
        "document",
        "digest",
        "size",
        "is_home",
        "size > 0 AND zeroifnull(unshared) <= distance AS is_suspect",
    )


def build_shared_postings(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index of each `node`'s segments and their single-shingle deletions.

    Only postings that can match another set are kept. Each includes the lengths of its
    signature's full-segment (`whole`) and deletion (`cut`) posting lists, and the
    minimum node id across both lists (`pivot`).
    """

    def generate_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "shingles"):
            segments = partition_into_segments(batch["shingles"], threshold)
            segment_indices = np.concatenate(
                [np.arange(len(segments.signatures)), segments.slots]
            )
            row_indices = offsets_to_row_indices(segments.offsets)[segment_indices]
            yield pa.record_batch(
                {
                    "signature": np.concatenate(
                        [segments.signatures, segments.deletions()]
                    ),
                    "is_cut": np.arange(len(segment_indices))
                    >= len(segments.signatures),
                    "node": batch["node"].take(segments.sets[row_indices]),
                    "size": batch["size"].take(segments.sets[row_indices]),
                    "segment": pa.array(
                        segments.numbers()[segment_indices],
                        mask=~segments.is_home[row_indices],
                    ),
                    "segments": np.diff(segments.offsets)[row_indices],
                }
            )

    postings = shingle_sets.select("node", "size", "shingles").mapInArrow(
        generate_postings,
        "signature long, is_cut boolean, node long, size long, segment long, segments long",
    )
    signature_stats = (
        postings.groupBy("signature")
        .agg(
            F.count_if(~F.col("is_cut")).alias("whole"),
            F.count_if("is_cut").alias("cut"),
            F.min("node").alias("pivot"),
        )
        .where("whole > 0 AND whole + cut > 1")
    )
    return skew_join_aggregate(postings, signature_stats, ["signature"])


def allocate_probes(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Select the non-empty posting lists each `node` probes for matches of equal or smaller size.

    A segment's first probe finds sets with an identical segment. Its second finds those
    with one shingle added or removed. Probes of empty lists cost nothing, and the rest
    of the d + 1 probes are allocated greedily to the shortest lists.
    """
    numerator, denominator = threshold.as_integer_ratio()
    posting_lists_expr = """inline(filter(array(
        struct(IF(is_cut, 2, 1) AS probe, false AS is_cut, whole - int(NOT is_cut) AS length),
        struct(2 AS probe, true AS is_cut, IF(is_cut, 0, cut) AS length)
    ), list -> list.length > 0))"""
    probes = (
        postings.where("segment IS NOT NULL")
        .selectExpr(
            "node",
            "size",
            "segments",
            "segment",
            "signature",
            "pivot",
            posting_lists_expr,
        )
        .repartition("node")
        .groupBy("node", "size", "segments", "segment")
        .agg(
            F.expr("sum(IF(probe = 1, length, 0)) AS first"),
            F.expr("sum(IF(probe = 2, length, 0)) AS second"),
            F.collect_list(F.struct("probe", "pivot", *_POSTING_LIST_KEY)).alias(
                "lists"
            ),
        )
        .selectExpr(
            "*", "stack(2, 1, first, 2, greatest(first, second)) AS (probe, cost)"
        )
        .where("cost > 0")
    )
    node_window = Window.partitionBy("node")
    required_probes = F.expr(
        f"2 * size * {denominator - numerator} div {denominator + numerator} + 1"
    )
    zero_cost_probes = 2 * F.col("segments") - F.count("*").over(node_window)
    cost_rank = F.row_number().over(node_window.orderBy("cost", "probe", "segment"))
    return (
        probes.withColumn("is_chosen", zero_cost_probes + cost_rank <= required_probes)
        .where("is_chosen")
        .selectExpr("node", "size", "inline(filter(lists, list -> list.probe = probe))")
        .select(
            "node",
            "size",
            *_POSTING_LIST_KEY,
            F.min("pivot").over(node_window).alias("pivot"),
        )
    )


def build_candidate_cells(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Group sets so that every candidate pair shares a `cell`, without enumerating the pairs.

    The sets in a posting list share a cell with the sets that probe it. Lists are
    merged by the minimum pivot of their probing sets, so a cluster of near-duplicates
    is compared roughly once rather than once per list.
    """
    cells = probes.groupBy(*_POSTING_LIST_KEY).agg(F.min("pivot").alias("cell"))
    members = postings.select("node", "size", *_POSTING_LIST_KEY).unionByName(
        probes.drop("pivot")
    )
    return (
        skew_join_aggregate(members, cells, _POSTING_LIST_KEY)
        .select("cell", "node", "size")
        .distinct()
    )
