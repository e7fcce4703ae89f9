from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon import runtime
from tabulon.operators.boxes import Box, box_join, box_sums
from tabulon.operators.components import connected_components
from tabulon.operators.dbscan import cluster_summary, dbscan
from tabulon.operators.kmeans import kmeans
from tests.support import (
    assert_kmeans_converged,
    brute_force_dbscan,
    brute_force_silhouette,
    make_df,
    collect_sorted_rows,
    to_pandas,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

POINT_SCHEMA = "g string, id bigint, x double, y double"


def make_lattice_points(seed: int, size: int, decimals: int = 3) -> np.ndarray:
    """Generate points on a coarse lattice so that many distances tie. A third of the points are identical."""
    rng = np.random.default_rng(seed)
    blobs = rng.uniform(-0.06, 0.06, (5, 2))[
        rng.integers(0, 5, size // 2)
    ] + rng.normal(0, 0.008, (size // 2, 2))
    return np.vstack(
        (
            blobs,
            np.tile(blobs[0], (size // 3, 1)),
            rng.uniform(-0.1, 0.1, (size // 6, 2)),
        )
    ).round(decimals)


def make_grouped_points(spark, groups):
    ids = iter(np.random.default_rng(0).permutation(100_000))
    rows = [
        (name, next(ids), x, y) for name, points in groups.items() for x, y in points
    ]
    return make_df(spark, rows, POINT_SCHEMA), {
        name: np.array([row[1] for row in rows if row[0] == name]) for name in groups
    }


@pytest.mark.parametrize("block_rows", [60, 10_000])
def test_box_sums_and_box_join_match_brute_force(spark, block_rows):
    points = make_lattice_points(1, 900) + (48.85, 0)
    query_points = np.vstack((make_lattice_points(1, 300) + (48.85, 0), [(0, 0)]))
    values = np.random.default_rng(0).uniform(-5, 1e6, len(points)).round(2)
    in_box = (np.abs(points - query_points[:, None]) < (0.005, 0.01)).all(axis=2)
    points_df = make_df(
        spark,
        [*np.column_stack((points, values)), (None, 0.0, 1.0)],
        "x double, y double, v double",
    )
    query_df = make_df(
        spark,
        [(i, *xy) for i, xy in enumerate(query_points)],
        "id int, x double, y double",
    )
    box = Box("x", "y", 0.005, 0.01)
    actual = to_pandas(
        box_sums(
            query_df, points_df, box, {"n": F.lit(1), "total": F.col("v")}, block_rows
        ),
        "id",
    )
    assert list(actual.n) == list(in_box.sum(axis=1))
    np.testing.assert_allclose(actual.total, in_box @ values, rtol=1e-12)
    assert collect_sorted_rows(
        box_join(query_df, points_df, box).groupBy("id").count()
    ) == [(i, n) for i, n in enumerate(actual.n) if n]


def test_connected_components_on_long_paths_and_star_graph(spark):
    shuffled_nodes = 1000 + np.random.default_rng(0).permutation(150)
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((5999, leaf) for leaf in range(5000, 5200)),
        (-4, -4),
    ]
    actual = dict(
        collect_sorted_rows(
            connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
    )
    assert actual == {
        node: max(node // 1000 * 1000, -4) for edge in edges for node in edge
    }


@pytest.mark.parametrize(
    "eps, min_points, broadcast_values", [(0.004, 5, 10**6), (0.01, 40, 0)]
)
def test_dbscan_matches_brute_force(
    spark, monkeypatch, eps, min_points, broadcast_values
):
    monkeypatch.setattr(runtime, "BROADCAST_VALUES", broadcast_values)
    collinear_points = np.repeat(
        np.column_stack((np.arange(600) * eps, np.zeros(600))), 2, axis=0
    )
    groups = {
        "coarse": make_lattice_points(2, 1500),
        None: make_lattice_points(3, 1500, decimals=6),
        "street": collinear_points,
        "single": np.ones((1, 2)),
    }
    df, ids = make_grouped_points(spark, groups)
    expected = [
        row
        for name in groups
        for row in brute_force_dbscan(ids[name], groups[name], eps, min_points)
    ]
    clustered_df = dbscan(df, "id", "x", "y", eps, min_points, ["g"])
    assert collect_sorted_rows(
        clustered_df.select("id", "is_core", "cluster_id")
    ) == sorted(expected)
    assert ("single", 1, 0, 0, 1) in collect_sorted_rows(
        cluster_summary(clustered_df, ["g"])
    )


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    x_by_id = {20: 0.0, 21: 0.0, 22: 1.0, 1: 2.0, 12: 3.0, 10: 4.0, 11: 4.0, 5: None}
    df = make_df(
        spark,
        [(None, point_id, x, 0.0) for point_id, x in x_by_id.items()],
        POINT_SCHEMA,
    )
    actual = dict(
        collect_sorted_rows(dbscan(df, "id", "x", "y", 1, 4).select("id", "cluster_id"))
    )
    assert actual == {20: 22, 21: 22, 22: 22, 1: 12, 12: 12, 10: 12, 11: 12, 5: -1}


def test_kmeans_converges_in_every_group(spark):
    rng = np.random.default_rng(4)
    true_centroids = np.array([(0, 0), (0, 9), (9, 0), (9, 9)])
    groups = {
        "planted": np.repeat(true_centroids, (900, 50, 5, 1), axis=0)
        + rng.normal(0, 0.1, (956, 2)),
        "outlier": np.vstack((make_lattice_points(5, 600), [(90, 180)])),
        "few": np.repeat([(0.1, 0.7), (0.3, 0.7)], (3, 7), axis=0),
        "close": np.array([(0, 0), (1e-9, 0), (2e-9, 0), (5, 5), (5, 5 + 1e-9)]),
        None: np.full((3, 2), 0.1),
    }
    df, ids = make_grouped_points(spark, groups)
    model = kmeans(df, "x", "y", [4], ["g"])
    clusters = collect_sorted_rows(model.zones())
    assignments = dict(collect_sorted_rows(model.assign(df).select("id", "zone")))
    for name, points in groups.items():
        group_clusters = np.array([row[3:7] for row in clusters if row[0] == name])
        labels, cost = assert_kmeans_converged(
            points, group_clusters[:, :2], group_clusters[:, 2]
        )
        assert len(group_clusters) == min(
            4, len(np.unique(points, axis=0))
        ) and group_clusters[:, 3].sum() == pytest.approx(cost)
        assert [assignments[point_id] for point_id in ids[name]] == list(labels)
    assert sorted(row[5] for row in clusters if row[0] == "planted") == [1, 5, 50, 900]


@pytest.mark.parametrize("size", [12, 3000])
def test_silhouette_approximates_exact_score(spark, size):
    points = np.vstack((make_lattice_points(6, size, decimals=4), [(1, 1)]))
    model = kmeans(make_grouped_points(spark, {"all": points})[0], "x", "y", [1, 3, 6])
    clusters = to_pandas(model.zones(), "k", "zone")
    scores = dict(collect_sorted_rows(model.silhouettes()))
    assert scores[1] is None and tuple(
        clusters.iloc[0][["centre_x", "centre_y"]]
    ) == pytest.approx(points.mean(axis=0))
    for k, clusters_for_k in clusters[clusters.k > 1].groupby("k"):
        labels, _ = assert_kmeans_converged(
            points,
            clusters_for_k[["centre_x", "centre_y"]].values,
            clusters_for_k["size"],
        )
        assert scores[k] == pytest.approx(
            brute_force_silhouette(points, labels, range(len(points))), abs=0.005
        )
