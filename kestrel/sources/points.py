"""Synthetic 3-D points for clustering benchmarks.

Point ``i`` has coordinates ``((i + o) mod k) / k + noise`` for offsets
o = 1, 5, 7 (x, y, z), with noise in [0, 0.5) drawn from a seeded hash of the
id and axis.  The table is a pure function of the ids, so it is the same on
every run and every partitioning, and it grows with whatever id table feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-axis offsets of the cluster pattern (x, y, z) and the noise amplitude.
AXIS_OFFSETS = (1, 5, 7)
NOISE = 0.5
_MANTISSA = (1 << 53) - 1


def unit_noise(seed: int, axis: int, id_col: Column) -> Column:
    """Deterministic value in [0, 1) from a hash of (seed, axis, id)."""
    bits = F.xxhash64(F.lit(seed), F.lit(axis), id_col).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / F.lit(float(1 << 53))


def generate_points(ids: DataFrame, id_col: str = "id", k: int = 32, seed: int = 1) -> DataFrame:
    """``id, x, y, z`` for every id: a ``k``-cluster pattern plus seeded noise."""
    i = F.col(id_col)
    coords = [
        (F.pmod(i + F.lit(o), F.lit(k)).cast("double") / F.lit(float(k))
         + F.lit(NOISE) * unit_noise(seed, axis, i)).alias(name)
        for axis, (o, name) in enumerate(zip(AXIS_OFFSETS, ("x", "y", "z")))
    ]
    return ids.select(i.alias("id"), *coords)
