"""Seeding, nearest-centroid assignment and Lloyd iterations (k-means).

Points are first collapsed to distinct coordinates with a weight, which keeps
every round a small aggregation no matter how many duplicates the data holds.
Points are kept in sorted order, so a slice of them covers a small box and is compared
with few of the centroids.  Only sums per cluster travel to the driver each round.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import materialize

# Functions of this module run inside Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Centroid = tuple[float, ...]
SLICE = 4096  # points compared with the same centroids


def nearest_rows(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid of each point (the lowest on ties), and its squared distance.

    Points should come in an order that keeps neighbours together.  Each slice of them
    fills a box; centroids that cannot be the nearest anywhere in it are left out.
    """
    nearest, distance = np.empty(len(points), np.int64), np.empty(len(points))
    for start in range(0, len(points), SLICE):
        own = points[start:start + SLICE]
        low, high = own.min(axis=0), own.max(axis=0)
        closest = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(axis=1)
        farthest = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(axis=1)
        candidates = np.flatnonzero(closest <= farthest.min() * (1 + 1e-9) + 1e-9)  # room for rounding
        squares = np.zeros((len(own), len(candidates)))
        for axis in range(points.shape[1]):
            apart = own[:, axis, None] - centroids[candidates, axis]
            squares += apart * apart
        best = squares.argmin(axis=1)
        nearest[start:start + SLICE] = candidates[best]
        distance[start:start + SLICE] = squares[np.arange(len(own)), best]
    return nearest, distance


def nearest(features: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """``struct(dist2, cluster_id)`` of the nearest centroid; ties go to the lowest index.

    The centroids travel as one constant array and the distance is a lambda over
    it, so the expression keeps the same shape from round to round and is not
    re-compiled when the centroid values change.
    """
    cents = F.array(*[
        F.struct(F.lit(i).alias("i"), *[F.lit(float(v)).alias(f"c{j}") for j, v in enumerate(c)])
        for i, c in enumerate(centroids)
    ])
    cols = [F.col(c).cast("double") for c in features]

    def candidate(c: Column) -> Column:
        total = None
        for j, x in enumerate(cols):
            d = x - c[f"c{j}"]
            total = d * d if total is None else total + d * d
        return F.struct(total.alias("dist2"), c["i"].alias("cluster_id"))

    return F.array_min(F.transform(cents, candidate))


def weighted_points(points: DataFrame, features: Sequence[str], weight: str | None = None) -> DataFrame:
    """Distinct coordinates with their multiplicity ``w`` (or summed ``weight``)."""
    w = F.sum(weight) if weight else F.count(F.lit(1))
    return points.groupBy(*features).agg(w.cast("long").alias("w"))


def _truncated_mean(total: int, n: int) -> int:
    q = abs(total) // n
    return q if total >= 0 else -q


def _cluster_sums(means: np.ndarray, integer: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weight and weighted coordinate sums of each cluster, one row per cluster and batch."""
    kind = np.int64 if integer else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            *features, weight = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            nearest, _ = nearest_rows(np.stack(features, axis=1).astype(float), means)
            order = np.argsort(nearest, kind="stable")
            clusters, first = np.unique(nearest[order], return_index=True)
            sums = [np.add.reduceat((column.astype(kind) * weight)[order], first) for column in features]
            yield pa.RecordBatch.from_arrays(
                [pa.array(clusters), pa.array(np.add.reduceat(weight[order], first)), *map(pa.array, sums)],
                names=["cid", "n", *(f"s{i}" for i in range(len(sums)))])

    return run


def lloyd(points: DataFrame, features: Sequence[str], seeds: Sequence[Centroid],
          stop: Callable[[list[Centroid], list[Centroid], int], bool],
          max_rounds: int | None = None, integer_means: bool = False, weight: str = "w") -> tuple[list[Centroid], int]:
    """Run Lloyd rounds from ``seeds`` until ``stop(old, new, round)`` or, if given, ``max_rounds``.

    ``points`` holds distinct coordinates and a weight column, best in an order that
    keeps neighbours together (see ``nearest_rows``).  An empty
    cluster keeps its centroid.  ``integer_means`` truncates means toward zero
    (with exact integer sums).  Returns the newest centroids and the number of
    rounds run.
    """
    means = [tuple(c) for c in seeds]
    sums = [f"s{i}" for i in range(len(features))]
    schema = ", ".join(["cid long", "n long", *[f"{name} {'long' if integer_means else 'double'}" for name in sums]])
    for rnd in count(1) if max_rounds is None else range(1, max_rounds + 1):
        parts = points.select(*features, F.col(weight).cast("long")).mapInArrow(
            _cluster_sums(np.array(means, float), integer_means), schema)
        stats = parts.groupBy("cid").agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in sums]).collect()
        new = list(means)
        for r in stats:
            n = int(r["n"])
            if integer_means:
                new[r["cid"]] = tuple(_truncated_mean(int(r[f"s{i}"]), n) for i in range(len(features)))
            else:
                new[r["cid"]] = tuple(float(r[f"s{i}"]) / n for i in range(len(features)))
        old, means = means, new
        if stop(old, means, rnd):
            return means, rnd
    return means, max_rounds


def move2(a: Centroid, b: Centroid) -> float:
    return float(sum((float(x) - float(y)) ** 2 for x, y in zip(a, b)))


def total_move_below(eta: float) -> Callable[[list[Centroid], list[Centroid], int], bool]:
    """Stop when the summed squared centroid moves fall below ``eta``."""
    return lambda old, new, _: sum(move2(o, n) for o, n in zip(old, new)) < eta


def every_move_below(eta: float) -> Callable[[list[Centroid], list[Centroid], int], bool]:
    """Stop when every centroid's squared move is below ``eta``."""
    return lambda old, new, _: all(move2(o, n) < eta for o, n in zip(old, new))


def centroid_frame(spark, centroids: Sequence[Centroid], features: Sequence[str], dtype: str = "double") -> DataFrame:
    schema = ", ".join(["cluster_id int"] + [f"{c} {dtype}" for c in features])
    return spark.createDataFrame([(i, *c) for i, c in enumerate(centroids)], schema)


def sample_key(seed: int, *cols: str) -> Column:
    """Deterministic pseudo-random order key: independent of partitioning and row order."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def stratified_sample(df: DataFrame, stratum: str, id_col: str, per_stratum: int, seed: int) -> DataFrame:
    """Exactly ``per_stratum`` rows per stratum (fewer only if the stratum is small).

    A per-stratum ``row_number`` limit plans as a group limit that is applied
    before the shuffle, so a huge stratum never travels whole.
    """
    order = Window.partitionBy(stratum).orderBy(sample_key(seed, id_col), F.col(id_col))
    ranked = df.withColumn("_draw", F.row_number().over(order))
    return ranked.where(F.col("_draw") <= per_stratum).drop("_draw")


def uniform_sample(df: DataFrame, id_col: str, k: int, seed: int) -> DataFrame:
    """``min(k, n)`` rows without replacement, by the smallest seeded hash (top-k, no full sort)."""
    return df.orderBy(sample_key(seed, id_col), F.col(id_col)).limit(k)


def cache_points(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sort and checkpoint the loop input (lineage cut, survives lost executors) and keep it in
    memory for the rounds; a lost cached block is re-read from the checkpoint."""
    kept = materialize(points.orderBy(*features)).cache()
    kept.count()
    return kept
