"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the smallest hash within two hops,
until no edges remain. A star contracts in one iteration, and any graph loses a
constant fraction of its nodes (Łącki, Mirrokni and Włodarczyk, "Connected Components
at Scale via Local Contractions", 2018). Edges of high-degree nodes are aggregated
map-side and labeled through regular joins, where AQE handles the skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.storage import materialize


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.toDF("one", "other").where("one != other")
    return pairs_df.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()


def _assign_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `leader`, the node with the smallest hash within two hops."""
    adjacency_df = edges_df.selectExpr(
        "inline(array(struct(one AS node, other AS via), struct(other AS node, one AS via)))"
    )
    priority_exprs = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS id)"
        for endpoint in adjacency_df.columns
    )
    one_hop_min_df = materialize(
        adjacency_df.groupBy("via").agg(F.expr(f"min(least({priority_exprs})) AS best"))
    )
    return (
        adjacency_df.join(one_hop_min_df, "via")
        .groupBy("node")
        .agg(F.expr("min(best).id AS leader"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in a two-column undirected edge list with its `component`.

    The label is an arbitrary node of the component. Nodes that have only
    self-loops are omitted.
    """
    levels = []
    while not (edges_df := materialize(_normalize_edges(edges_df))).isEmpty():
        levels.append(materialize(_assign_leaders(edges_df, seed=len(levels))))
        for endpoint in ("one", "other"):
            edges_df = edges_df.join(
                levels[-1].toDF(endpoint, f"{endpoint}_leader"), endpoint
            )
        edges_df = edges_df.select("one_leader", "other_leader")

    labels_df = (levels.pop() if levels else edges_df).toDF("node", "component")
    for leaders_df in reversed(levels):
        joined_df = leaders_df.join(
            labels_df.toDF("leader", "component"), "leader", "left"
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels_df
