import numpy as np

from kestrel.operators.kmeans import nearest_rows
from kestrel.plans.points import cluster_points
from kestrel.sources.points import generate_points


def test_generate_is_deterministic_and_bounded(spark):
    ids = spark.range(0, 200)
    a = sorted(map(tuple, generate_points(ids, "id", 8, 3).collect()))
    b = sorted(map(tuple, generate_points(ids.repartition(5), "id", 8, 3).collect()))
    assert a == b
    for _, x, y, z in a:
        assert 0 <= x < 1.375 and 0 <= y < 1.375 and 0 <= z < 1.375


def test_kmeans_separates_far_clusters(spark):
    rows = [(i, float(i % 2) * 100 + (i % 7) * 0.01, 0.0) for i in range(100)]
    pts = spark.createDataFrame(rows, "id long, x double, y double")
    out = cluster_points(pts, ["x", "y"], k=2, eta=1e-9, seed=3).collect()
    assert sorted(r.size for r in out) == [50, 50] or sorted(r.size for r in out) == [0, 100]
    assert all(r.converged for r in out)


def test_leaving_centroids_out_changes_no_assignment():
    draw = np.random.default_rng(4)
    for size in (1, 50, 9000):
        points = draw.integers(0, 40, (size, 3)).astype(float)  # many ties
        points = points[np.lexsort(points.T[::-1])]
        centroids = draw.integers(0, 40, (30, 3)).astype(float)
        squares = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
        nearest, distance = nearest_rows(points, centroids)
        assert (nearest == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()
