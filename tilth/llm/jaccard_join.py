"""Exact Jaccard similarity join on word shingles, returning components and spanning edges.

Candidates from `jaccard_candidates` are verified against their full shingle sets in
tiles of bounded size. Identical sets are deduplicated into a single node. Shingles are
compared by 64-bit hash and sets by 128-bit digest; nothing else is approximate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tilth.llm import jaccard_candidates as candidates
from tilth.llm.batches import iter_row_slices
from tilth.llm.pigeonhole import (
    build_shingle_sets,
    find_similar_pairs,
    find_spanning_edges,
)
from tilth.llm.staging import Store, skew_join_aggregate, scratch_tables, stored
from tilth.llm.words import sanitize_text
from tilth.operators.components import connected_components
from tilth.storage import materialize

# Cells are split into blocks of about this many sets or shingles; each task verifies two blocks.
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 1_000_000

_LINK = ("one", "other", "intersection", "union")
_LABELS = ("one_label", "other_label")


def _document_key() -> Column:
    """Build a composite key that identifies a document even if ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "document"
    )


def _first(document: str) -> Column:
    """Return an aggregate that selects the document with the smallest id, nulls last."""
    sort_key = F.struct(F.isnull(f"{document}.doc_id"), F.col(document).alias("value"))
    return F.min(sort_key)["value"]


def _build_candidate_sets(
    texts: DataFrame, classes: DataFrame, shingle_size: int
) -> DataFrame:
    """Build the full shingle set of each candidate class and assign it a `node` id."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, "text"):
            batch_sets = build_shingle_sets(batch["text"], shingle_size)
            yield batch.drop_columns("text").append_column("shingles", batch_sets)

    candidate_texts = texts.join(
        classes.where("is_suspect").drop("is_suspect"), "document"
    )
    schema = (
        candidate_texts.drop("text")
        .withColumn("shingles", F.lit(None).cast("binary"))
        .schema
    )
    shingle_sets = candidate_texts.mapInArrow(shingle_batches, schema).dropDuplicates(
        ["digest"]
    )
    return shingle_sets.withColumn("node", F.monotonically_increasing_id())


def _block_count() -> Column:
    required_blocks = F.greatest(
        F.col("sets") / BLOCK_SETS, F.col("size") / BLOCK_SHINGLES
    )
    return F.least(F.ceil(required_blocks), F.col("sets"))


def _assign_blocks(members: DataFrame) -> DataFrame:
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("sets"), F.sum("size").alias("size")
    )
    with_block_counts = skew_join_aggregate(
        members, cell_stats.select("cell", _block_count().alias("blocks")), ["cell"]
    )
    return with_block_counts.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))


def _group_by_tile(
    members: DataFrame, shingle_sets: DataFrame, *columns: str
) -> GroupedData:
    """Group each cell's sets by `tile`, a pairing of one `block` with one `guest_block`."""
    tile_expr = """explode(array_union(
        transform(sequence(0, guest_blocks - 1), guests -> guests * blocks + block),
        IF(guest_block IS NULL, array(),
           sequence(guest_block * blocks, (guest_block + 1) * blocks - 1))
    )) AS tile"""
    with_shingles = members.join(shingle_sets.select("node", "shingles"), "node")
    return with_shingles.selectExpr(
        "cell", tile_expr, "node", "shingles", *columns
    ).groupBy("cell", "tile")


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"`{name}` long" for name in names)


def _find_spanning_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges that span each tile's components, keeping those between different `label`s."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        edges = list(find_spanning_edges(tile["shingles"].combine_chunks(), threshold))
        src, dst, intersection, union = (
            np.array(edges, np.int64).reshape(-1, len(_LINK)).T
        )
        nodes = tile["node"].to_numpy()
        labels = tile["label"].to_numpy()
        edge_columns = [
            nodes[src],
            nodes[dst],
            intersection,
            union,
            labels[src],
            labels[dst],
        ]
        return pa.table(edge_columns, [*_LINK, *_LABELS]).filter(
            labels[src] != labels[dst]
        )

    return _group_by_tile(members, shingle_sets, "label").applyInArrow(
        find_tile_edges, _long_columns_ddl(*_LINK, *_LABELS)
    )


def _find_all_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all edges within each cell, emitting each only from the tile for its two blocks."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        src, dst, *sizes = find_similar_pairs(
            tile["shingles"].combine_chunks(), threshold
        )
        nodes, block_ids, block_counts, tile_ids = (
            tile[name].to_numpy() for name in ("node", "block", "blocks", "tile")
        )
        belongs_to_tile = (
            block_ids[src] * block_counts[0] + block_ids[dst] == tile_ids[0]
        )
        return pa.table([nodes[src], nodes[dst], *sizes], list(_LINK)).filter(
            belongs_to_tile
        )

    all_pairs_members = members.selectExpr(
        "*", "blocks AS guest_blocks", "block AS guest_block"
    )
    return _group_by_tile(
        all_pairs_members, shingle_sets, "block", "blocks"
    ).applyInArrow(find_tile_edges, _long_columns_ddl(*_LINK))


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `label` with its component id, leaving unmatched labels unchanged."""
    joined = rows.join(components.toDF("label", "component"), "label", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _mark_outside_largest_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign a `guest_block` to each set outside the largest component of its multi-block cell."""
    labelled = materialize(_relabel_components(members, labels))
    multi_component_cells = (
        labelled.groupBy("cell", "label")
        .agg(F.count("*").alias("sets"), F.sum("size").alias("size"))
        .groupBy("cell")
        .agg(
            F.expr("max(struct(sets, size, label)) AS main"),
            F.expr("sum(sets) AS sets"),
            F.expr("sum(size) AS size"),
        )
        .selectExpr(
            "cell", "main", "sets - main.sets AS sets", "size - main.size AS size"
        )
        .where("sets > 0")
        .select("cell", "main", _block_count().alias("guest_blocks"))
    )
    guest_block = F.expr(
        "IF(label = main.label, NULL, pmod(xxhash64(node), guest_blocks))"
    )
    return skew_join_aggregate(labelled, multi_component_cells, ["cell"]).withColumn(
        "guest_block", guest_block
    )


def _generate_candidates(
    shingle_sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    postings = store(candidates.build_shared_postings(shingle_sets, threshold))
    probes = store(candidates.allocate_probes(postings, threshold))
    return materialize(
        _assign_blocks(materialize(candidates.build_candidate_cells(postings, probes)))
    )


def _find_components(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the verified edges, and the nodes with their connected component `label`.

    The first pass compares each block with its cell's first block, which connects a
    cluster of near-duplicates in linear time. The second compares only the sets outside
    the cell's largest component with all blocks, so no edge between components is missed.
    """
    members = members.withColumn("label", F.col("node"))
    first_pass_members = members.selectExpr(
        "*", "1L AS guest_blocks", "IF(block = 0, 0L, NULL) AS guest_block"
    )
    edges = stored(_find_spanning_edges(first_pass_members, shingle_sets, threshold))
    labels = connected_components(edges.select(*_LABELS))
    nodes = _relabel_components(
        shingle_sets.selectExpr("node", "digest", "document", "node AS label"), labels
    )
    multi_block_members = members.where("blocks > 1")
    if not multi_block_members.isEmpty():
        second_pass_edges = stored(
            _find_spanning_edges(
                _mark_outside_largest_component(multi_block_members, labels),
                shingle_sets,
                threshold,
            )
        )
        nodes = _relabel_components(
            nodes, connected_components(second_pass_edges.select(*_LABELS))
        )
        edges = edges.union(second_pass_edges)
    return edges, materialize(nodes)


@dataclass(frozen=True)
class JaccardJoinResult:
    """Result of `jaccard_join`. Documents with identical shingle sets form an equivalence class."""

    _docs: DataFrame
    _rows: DataFrame
    _classes: DataFrame
    _nodes: DataFrame
    _links: DataFrame

    def _placed_rows(self) -> DataFrame:
        return self._rows.join(self._classes, "digest", "left").selectExpr(
            "document",
            "size",
            "coalesce(first, document) AS first",
            "coalesce(leader, first, document) AS leader",
        )

    def groups(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for every input row.

        `component_id` and `class_id` are the smallest ids in the row's connected component
        and class, including its own. Each is null only if all ids in that group are null.
        """
        return self._placed_rows().selectExpr(
            "document.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "first.doc_id AS class_id",
        )

    def links(self) -> DataFrame:
        """Return similar class pairs (`one`, `other`) with their `intersection` and `union` sizes.

        Unless the join was run with `all_links`, this has only each component's spanning edges.
        """
        edges = self._links
        for endpoint in ("one", "other"):
            doc_ids = self._nodes.selectExpr(f"node AS {endpoint}", "document.doc_id")
            edges = (
                edges.join(doc_ids, endpoint)
                .withColumn(endpoint, F.col("doc_id"))
                .drop("doc_id")
            )
        endpoints = F.array_sort(F.array("one", "other"))
        return edges.select(
            endpoints[0].alias("one"), endpoints[1].alias("other"), *_LINK[2:]
        ).distinct()

    def one_per_group(self) -> DataFrame:
        """Deduplicate the input, keeping a single row with the smallest id in each component."""
        representatives = (
            self._placed_rows().where("document = leader").select("document")
        )
        keyed_rows = self._docs.select(_document_key(), F.struct("*").alias("row"))
        deduplicated = keyed_rows.dropDuplicates(["document"])
        return deduplicated.join(representatives, "document", "left_semi").select(
            "row.*"
        )


def jaccard_join(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, all_links: bool = False
) -> JaccardJoinResult:
    """Match documents whose `words`-word shingle sets have Jaccard similarity >= `similarity`.

    The full text is used, with ASCII letters lowercased. A text shorter than `words` words
    forms one shingle. A null text or one with no words has an empty set and matches nothing.
    Matching depends only on the text, so ids may be null or duplicated. Other columns
    are ignored.

    With `all_links`, every similar pair of distinct sets is returned. The number of pairs
    is quadratic in the size of a near-duplicate cluster, and grouping does not require them.
    """
    if words < 1 or not 0.01 <= similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and a similarity from 0.01 to 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = docs.select(_document_key(), sanitize_text().alias("text"))
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(candidates.compute_signatures(texts, words, threshold))
        flagged_docs = stored(candidates.flag_candidates(signatures))
    with scratch_tables(docs.sparkSession) as store:
        classes = store(
            flagged_docs.groupBy("digest", "size").agg(
                _first("document").alias("document"),
                F.bool_or("is_suspect").alias("is_suspect"),
            )
        )
        shingle_sets = store(_build_candidate_sets(texts, classes, words))
        members = _generate_candidates(shingle_sets, threshold, store)
        edges, nodes = _find_components(members, shingle_sets, threshold)
        if all_links:
            edges = stored(_find_all_edges(members, shingle_sets, threshold))
        component_representatives = nodes.groupBy("label").agg(
            _first("document").alias("leader")
        )
        representative_by_digest = skew_join_aggregate(
            nodes, component_representatives, ["label"]
        ).select("digest", "leader")
        class_representatives = classes.where("size > 0").selectExpr(
            "digest", "document AS first"
        )
        classes = materialize(
            class_representatives.join(representative_by_digest, "digest", "left")
        )
    return JaccardJoinResult(docs, flagged_docs.where("is_home"), classes, nodes, edges)
