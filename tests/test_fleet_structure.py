"""Test nearest neighbours, clustering and outage groups against brute-force implementations."""

import random

import numpy as np
import pytest

from tests.comparison import run_sql
from tests.helpers import at, frame, to_pandas, collect_sorted_tuples
from tilth.analytics.fleet import find_outage_groups
from tilth.operators.clustering import k_means
from tilth.operators.components import connected_components
from tilth.operators.neighbours import nearest_neighbours
from tilth.plans import telemetry, telemetry_sql


def _brute_force_neighbours(points: dict, k: int) -> list[tuple]:
    ids = sorted(points)
    matrix = np.array([points[point_id] for point_id in ids])
    rows = []
    for i, point_id in enumerate(ids):
        distances = np.linalg.norm(matrix - matrix[i], axis=1)
        nearest = [j for j in np.argsort(distances, stable=True) if j != i][:k]
        rows += [
            (point_id, rank, ids[j], distances[j]) for rank, j in enumerate(nearest, 1)
        ]
    return rows


def _assert_same_neighbours(result_df, expected):
    actual = collect_sorted_tuples(result_df)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@pytest.mark.parametrize("points_per_cell", [3, 40, 10_000])
def test_neighbours_are_exact_with_duplicates_ties_and_outliers(spark, points_per_cell):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(size=(300, 4)).tolist(),
        *rng.integers(0, 3, (150, 4)).astype(float).tolist(),
        *[[1.0] * 4] * 250,
        [1e6] * 4,
    ]
    points = {f"p{i}": vector for i, vector in enumerate(vectors)}
    points_df = frame(spark, "id STRING, vector ARRAY<DOUBLE>", list(points.items()))
    result_df = nearest_neighbours(points_df, 4, 5, points_per_cell)
    _assert_same_neighbours(result_df, _brute_force_neighbours(points, 5))


def test_neighbours_include_all_other_points_when_fewer_than_k(spark):
    points_df = frame(spark, "id INT, vector ARRAY<DOUBLE>", [(1, [0.0]), (2, [3.0])])
    assert collect_sorted_tuples(nearest_neighbours(points_df, 1, 5)) == [
        (1, 1, 2, 3.0),
        (2, 1, 1, 3.0),
    ]


def test_similar_sensors_match_brute_force(spark, data_dir):
    profiles = dict(
        collect_sorted_tuples(run_sql(data_dir, telemetry_sql.CLIMATE_PROFILES_SQL))
    )
    expected = _brute_force_neighbours(profiles, 5)
    _assert_same_neighbours(telemetry.similar_sensors(spark, data_dir), expected)


def _compute_cluster_metrics(
    points: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the inertia and the fraction of points closer to another cluster's centroid."""
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(labels.max() + 1)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    return assigned_sq_distances.sum(), np.mean(
        assigned_sq_distances > sq_distances.min(axis=1) + 1e-9
    )


def test_sensor_clusters_converge_and_are_no_worse_than_temperature_bands(
    spark, data_dir
):
    sensors = to_pandas(telemetry.sensor_climate_clusters(spark, data_dir))
    sensors = sensors.sort_values(["mean_temperature", "sensor_id"])
    points = sensors.filter(like="mean_").to_numpy()
    labels = sensors.cluster_no.to_numpy()
    inertia, misassigned_fraction = _compute_cluster_metrics(points, labels)
    assert set(labels) == set(range(5))
    assert misassigned_fraction == 0
    assert (
        inertia
        <= _compute_cluster_metrics(points, np.arange(len(points)) * 5 // len(points))[
            0
        ]
    )


def test_k_means_converges_to_same_clusters_regardless_of_partitioning(large_scale):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(400, 2)) + 6 * rng.integers(0, 2, (400, 2))
    points_df = frame(large_scale, "x DOUBLE, y DOUBLE", points.tolist())
    first_df, second_df = (
        k_means(points_df.repartition(n), ["x", "y"], 4) for n in (3, 7)
    )
    assert collect_sorted_tuples(first_df) == collect_sorted_tuples(second_df)
    result = to_pandas(first_df)
    assert set(result.cluster_no) == set(range(4))
    assert (
        _compute_cluster_metrics(
            result[["x", "y"]].to_numpy(), result.cluster_no.to_numpy()
        )[1]
        == 0
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_duplicate_points_do_not_produce_empty_clusters(spark, distinct):
    values = [(0.1,)] * 200 + [(float(i),) for i in range(1, distinct)]
    assignments = set(
        collect_sorted_tuples(k_means(frame(spark, "x DOUBLE", values), ["x"], 5))
    )
    assert len(assignments) == distinct
    assert {label for _, label in assignments} == set(range(min(distinct, 5)))


def _brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("partitions", [1, 7])
def test_connected_components_handle_long_chains_and_large_stars(
    large_scale, partitions
):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(100, 200)]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(45)]
    expected = _brute_force_components({node for edge in edges for node in edge}, edges)
    edges_df = frame(large_scale, "a INT, b INT", edges * 2).repartition(partitions)
    labels = dict(collect_sorted_tuples(connected_components(edges_df)))
    assert {
        n: {m for m in labels if labels[m] == labels[n]} for n in labels
    } == expected


def test_outage_groups_link_sensors_recovering_within_100_ms(spark):
    recovery_ms = {"a": 0, "b": 100, "c": 200, "d": 301, "e": 301}
    rows = [
        (sensor, at(hours=2, milliseconds=ms)) for sensor, ms in recovery_ms.items()
    ]
    rows += [(sensor, at()) for sensor in recovery_ms]
    rows += [
        ("first seen", at(hours=2)),
        ("punctual", at(minutes=30)),
        ("punctual", at(hours=2)),
    ]
    groups_df = find_outage_groups(
        frame(spark, "sensor_id STRING, record_ts TIMESTAMP", rows)
    )
    assert collect_sorted_tuples(groups_df) == [
        *((sensor, "a", 3) for sensor in "abc"),
        *((sensor, "d", 2) for sensor in "de"),
        ("first seen", "first seen", 1),
        ("punctual", "punctual", 1),
    ]


def test_outage_groups_match_brute_force(spark, data_dir):
    pairs = collect_sorted_tuples(run_sql(data_dir, telemetry_sql.LINKED_SENSORS_SQL))
    groups = _brute_force_components({sensor for sensor, _ in pairs}, pairs)
    expected = sorted(
        (sensor, min(group), len(group)) for sensor, group in groups.items()
    )
    assert max(size for _, _, size in expected) > 1
    assert (
        collect_sorted_tuples(telemetry.shared_outage_groups(spark, data_dir))
        == expected
    )
