"""Exact k-nearest neighbours of all points, using a k-d tree to avoid comparing all pairs.

Cells are split along their widest axis, one aggregation per level, until each leaf is
small enough. Each point is first matched with neighbours in its own leaf. Their distance
bounds the search radius, so the tree traversal visits only cells whose bounding boxes
are within that radius. Duplicate points are queried once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import join_lookup
from tilth.operators.keys import top_per_key
from tilth.storage import materialize

POINTS_PER_CELL = 32


def _euclidean_norm(dimensions: int, component_sql: str) -> Column:
    """Return a vector's Euclidean norm; `{0}` in `component_sql` is replaced by the axis index."""
    squares = (f"pow({component_sql.format(axis)}, 2)" for axis in range(dimensions))
    return F.expr(f"sqrt({' + '.join(squares)})")


def _compute_bounding_boxes(
    points_df: DataFrame, dimensions: int, leaf_size: int
) -> DataFrame:
    """Compute each cell's bounds (`low`, `high`), `is_leaf` flag and split (`axis`, `cut`)."""

    def aggregate_per_axis(agg_name: str) -> Column:
        return F.array(
            *(F.expr(f"{agg_name}(vector[{axis}])") for axis in range(dimensions))
        )

    return (
        points_df.groupBy("cell")
        .agg(
            (F.count("*") <= leaf_size).alias("is_leaf"),
            aggregate_per_axis("min").alias("low"),
            aggregate_per_axis("max").alias("high"),
            aggregate_per_axis("avg").alias("mean"),
        )
        .withColumn("widths", F.expr("zip_with(low, high, (low, high) -> high - low)"))
        .withColumn(
            "axis", F.expr("int(array_position(widths, array_max(widths)) - 1)")
        )
        # Keep rounding error in the mean from leaving one side of the split empty.
        .withColumn(
            "cut",
            F.expr(
                "IF(mean[axis] > low[axis], least(mean[axis], high[axis]), high[axis])"
            ),
        )
        .drop("widths", "mean")
    )


def _build_kd_tree(
    points_df: DataFrame, dimensions: int, leaf_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return each level's bounding boxes, and the points with their leaf's tree path as `cell`.

    A point's `radius` is the distance to the farthest corner of its leaf's parent cell.
    """
    levels, leaf_dfs = [], []
    points_df = points_df.selectExpr("*", "'' AS cell", "double('inf') AS radius")
    max_distance = _euclidean_norm(
        dimensions, "greatest(vector[{0}] - low[{0}], high[{0}] - vector[{0}])"
    )
    child_cell = F.expr("cell || IF(vector[axis] < cut, '0', '1')")
    while not (
        boxes_df := materialize(
            _compute_bounding_boxes(points_df, dimensions, leaf_size)
        )
    ).isEmpty():
        levels.append(boxes_df)
        joined_df = materialize(join_lookup(points_df, boxes_df, ["cell"]))
        leaf_dfs.append(joined_df.where("is_leaf").select(points_df.columns))
        split_df = joined_df.where("NOT is_leaf").withColumns(
            {"cell": child_cell, "radius": max_distance}
        )
        points_df = split_df.select(points_df.columns)
    return levels, reduce(DataFrame.union, leaf_dfs, points_df)


def _find_candidate_cells(
    queries_df: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Pair each query `vector` with every leaf `cell` whose bounding box is within its `radius`."""
    box_distance = _euclidean_norm(
        dimensions, "greatest(low[{0}] - vector[{0}], vector[{0}] - high[{0}], 0D)"
    )
    queries_df = queries_df.withColumn("cell", F.lit(""))
    candidates_df = queries_df.limit(0)
    for boxes_df in levels:
        in_range_df = join_lookup(queries_df, boxes_df, ["cell"]).where(
            box_distance <= F.col("radius")
        )
        in_range_df = materialize(in_range_df.select(*queries_df.columns, "is_leaf"))
        candidates_df = candidates_df.union(
            in_range_df.where("is_leaf").drop("is_leaf")
        )
        child_cells = F.expr("explode(array(cell || '0', cell || '1'))")
        queries_df = (
            in_range_df.where("NOT is_leaf")
            .drop("is_leaf")
            .withColumn("cell", child_cells)
        )
    return candidates_df


def nearest_neighbours(
    points_df: DataFrame, dimensions: int, k: int, leaf_size: int = POINTS_PER_CELL
) -> DataFrame:
    """Find each point's `k` nearest neighbours by Euclidean distance, breaking ties by id.

    `points_df` has a unique `id` and a `vector` of finite doubles. The result has `id`,
    `peer_rank` (from 1), `peer` and `distance`.
    """
    # Each point matches itself, so search for one extra neighbour and drop the self-match last.
    search_k = k + 1
    points_df = materialize(points_df)
    # Among duplicate points, only those with the lowest ids can be selected as neighbours.
    candidates_df = top_per_key(points_df, ["vector"], ["id"], search_k, "copy_no")
    vectors_df = candidates_df.groupBy("vector").agg(F.collect_list("id").alias("ids"))
    levels, vectors_df = _build_kd_tree(
        vectors_df, dimensions, max(leaf_size, search_k)
    )
    leaf_points_df = vectors_df.selectExpr(
        "cell", "vector AS at", "explode(ids) AS peer"
    )
    distance = _euclidean_norm(dimensions, "vector[{0}] - at[{0}]")

    def find_nearest(query_cells_df: DataFrame) -> DataFrame:
        pairs_df = query_cells_df.join(leaf_points_df, "cell").withColumn(
            "distance", distance
        )
        nearest_df = top_per_key(
            pairs_df.where("distance <= radius"),
            ["vector"],
            ["distance", "peer"],
            search_k,
            "no",
        )
        peers = F.sort_array(F.collect_list(F.struct("distance", "peer")))
        return nearest_df.groupBy("vector", "radius").agg(peers.alias("peers"))

    queries_df = find_nearest(vectors_df.drop("ids")).selectExpr(
        "vector", f"coalesce(get(peers, {search_k - 1}).distance, radius) AS radius"
    )
    neighbours_df = find_nearest(_find_candidate_cells(queries_df, levels, dimensions))
    exclude_self_sql = f"slice(filter(peers, found -> found.peer != id), 1, {k})"
    return (
        join_lookup(points_df, neighbours_df.select("vector", "peers"), ["vector"])
        .selectExpr("id", f"posexplode({exclude_self_sql}) AS (place, found)")
        .selectExpr("id", "place + 1 AS peer_rank", "found.peer", "found.distance")
    )
