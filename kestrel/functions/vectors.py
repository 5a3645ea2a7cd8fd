"""Column functions on vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of squared coordinate differences (no square root)."""
    total = None
    for x, y in zip(a, b):
        d = x - y
        total = d * d if total is None else total + d * d
    return total
