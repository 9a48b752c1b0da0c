"""K-means clustering that guarantees non-empty clusters.

Lloyd's algorithm runs one aggregation over all points per iteration. Centroids are
initialized from equal-frequency bins on the first coordinate. No iteration increases
the cost, so the clusters are at least as tight as those bins regardless of partitioning.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.series import Series
from tilth.storage import materialize

# Clustering has converged when at most this fraction of points would be reassigned.
CONVERGENCE_THRESHOLD = 0.001
_MAX_ITERATIONS = 300


def _compute_initial_centroids(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int,
    num_points: int,
) -> np.ndarray:
    """Return the distinct means of equal-frequency bins on the first feature.

    Ties are broken by the remaining columns, in schema order.
    """
    series = Series.balanced(
        points_df, [], list(dict.fromkeys([feature_cols[0], *points_df.columns]))
    )
    ranked_df = series.with_running(inclusive=False, _rank=(F.sum, F.lit(1))).rows
    bins_df = ranked_df.groupBy(
        F.expr(f"zeroifnull(_rank) * {num_clusters} DIV {num_points}")
    ).avg(*feature_cols)
    return np.unique([means for _, *means in bins_df.collect()], axis=0)


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index `no`."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist()):
        distance = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(feature_cols, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {index} AS no)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def k_means(
    points_df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> DataFrame:
    """Assign each point a zero-based `cluster_no`.

    Produces `num_clusters` non-empty clusters, or one per distinct point if there are fewer.
    """
    points_df = materialize(points_df)
    num_points = points_df.count()
    if num_points == 0:
        return points_df.withColumn("cluster_no", F.lit(0))
    centroids = _compute_initial_centroids(
        points_df, feature_cols, num_clusters, num_points
    )
    prev_assignment = None

    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(feature_cols, centroids)
        is_reassigned = (
            F.lit(True) if prev_assignment is None else nearest["no"] != prev_assignment
        )
        clusters = sorted(
            points_df.groupBy(nearest["no"])
            .agg(
                F.array(*(F.avg(name) for name in feature_cols)).alias("mean"),
                F.array(
                    F.min(F.array(*feature_cols)), F.max(F.array(*feature_cols))
                ).alias("ends"),
                F.sum(nearest["distance"]).alias("cost"),
                F.count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        if (
            sum(cluster.moved for cluster in clusters)
            <= CONVERGENCE_THRESHOLD * num_points
        ):
            return points_df.withColumn("cluster_no", prev_assignment)

        means = np.array([cluster.mean for cluster in clusters])
        splittable = [
            cluster for cluster in clusters if cluster.ends[0] != cluster.ends[1]
        ]
        if len(clusters) < num_clusters and splittable:
            cluster_to_split = max(splittable, key=lambda cluster: cluster.cost)
            other_means = [
                cluster.mean for cluster in clusters if cluster is not cluster_to_split
            ]
            centroids = np.array(other_means + cluster_to_split.ends)
            prev_assignment = None
        elif means.shape != centroids.shape:
            centroids, prev_assignment = means, None
        elif np.allclose(means, centroids, rtol=1e-12, atol=0):
            return points_df.withColumn("cluster_no", nearest["no"])
        else:
            centroids, prev_assignment = means, nearest["no"]
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")
