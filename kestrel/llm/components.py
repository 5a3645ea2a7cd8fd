"""Connected components of link tables that no single machine has to hold."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import job_dir, write_table


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``range(size)`` is linked to, directly or through others."""
    roots = np.arange(size)
    while len(left):
        low, high = np.minimum(roots[left], roots[right]), np.maximum(roots[left], roots[right])
        apart = low != high
        left, right, low, high = left[apart], right[apart], low[apart], high[apart]
        np.minimum.at(roots, high, low)
        while True:
            onward = roots[roots]
            if (onward == roots).all():
                break
            roots = onward
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has two long columns.  Alternating star contractions hang every node on
    the smallest node it knows, until nothing moves; each needs a logarithmic number of
    rounds.  All state is written to the shared checkpoint folder.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")
    one, other = links.columns
    stars = write_table(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
                        .where("node != root").distinct(), f"{folder}/0")
    before, turn = None, 0
    while (now := _state(stars)) != before:
        before, turn = now, turn + 1
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = write_table(large.where("node != root").distinct(), f"{folder}/{turn}-large")
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array(
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
            F.struct(F.col("node"), F.col("low").alias("root")))).alias("link")).select("link.*")
        stars = write_table(small.where("node != root").distinct(), f"{folder}/{turn}-small")
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
