"""Floating-point k-means over 3-D point tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators import kmeans
from kestrel.session import materialize
from kestrel.sources.points import generate_points

# Defaults: 32 clusters, stop when every centroid's squared move is below 0.01.
POINT_K = 32
POINT_ETA = 0.01


def seeds_with_replacement(points: DataFrame, features: list[str], k: int, seed: int) -> list[tuple]:
    """``k`` points drawn with replacement: draw j takes the point with the smallest
    seeded hash for j.  One aggregation computes all draws (map-side combined)."""
    draws = [F.min_by(F.struct(*features), F.xxhash64(F.lit(seed), F.lit(j), F.col("id"))).alias(f"d{j}")
             for j in range(k)]
    row = points.agg(*draws).first()
    return [tuple(row[f"d{j}"]) for j in range(k)]


def cluster_points(points: DataFrame, features: list[str], k: int = POINT_K, eta: float = POINT_ETA,
                   seed: int = 7) -> DataFrame:
    """K-means from seeds drawn with replacement until every centroid moves less than ``eta``
    (squared), however many rounds that takes.  Returns ``cluster_id, <features>, size, rounds, converged``."""
    spark = points.sparkSession
    pts = materialize(points.select("id", *features, F.lit(1).cast("long").alias("w")).orderBy(*features))
    seeds = seeds_with_replacement(pts, features, k, seed)
    stop = kmeans.every_move_below(eta)
    means, rounds = kmeans.lloyd(pts, features, seeds, stop)
    sizes = pts.select(kmeans.nearest(features, means)["cluster_id"].alias("cluster_id")) \
        .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    cents = kmeans.centroid_frame(spark, means, features)
    return cents.join(sizes, "cluster_id", "left").select(
        "cluster_id", *features, F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.lit(rounds).alias("rounds"), F.lit(True).alias("converged"))


def cluster_synthetic_points(ids: DataFrame, id_col: str = "id", k: int = POINT_K, eta: float = POINT_ETA,
                             seed: int = 1) -> DataFrame:
    """Generate the synthetic 3-D table for ``ids`` and cluster it with k-means."""
    points = generate_points(ids, id_col, k, seed)
    return cluster_points(points, ["x", "y", "z"], k, eta)
