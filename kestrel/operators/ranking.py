"""Ordering operators: dense global rank, top row per group, k smallest per group.

A global rank over an unbounded table must not use an unpartitioned window,
which would move every row into one task.  ``global_rank`` range-sorts the
table across all partitions, numbers rows inside each partition, and adds the
count of all earlier partitions, which is one small aggregate over the
partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1..n following ``order``, which must be a total order."""
    numbered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)
    counts = numbered.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: the running total of earlier partitions is a tiny window
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = numbered.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, (F.col("_off") + local + 1).cast("long")).drop("_mid", "_pid", "_off")


def running_total(df: DataFrame, order: Sequence[Column], value: str, total_col: str) -> DataFrame:
    """Add ``total_col``, the sum of ``value`` up to and with each row in ``order``, a total order."""
    numbered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())) \
        .withColumn("_pid", F.shiftright("_mid", _ROW_BITS))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_pid").agg(F.sum(value).alias("_n")) \
        .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbered.join(F.broadcast(offsets), "_pid") \
        .withColumn(total_col, F.col("_off") + F.sum(value).over(within)).drop("_mid", "_pid", "_off")


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per group, the first by ``order`` (ascending), via a map-side-combined min."""
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordered, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col(f"_best.{c}").alias(c) for c in payload])


def smallest_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
               rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group by ``order``, duplicates kept, with their 1-based rank.

    The ``row_number() <= k`` filter plans as a group limit applied before the
    shuffle, so a large group only ships its k best rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def remainder_after_k(df: DataFrame, group: Sequence[str], order: Sequence[str], k: int) -> DataFrame:
    """The rows left after removing the first ``k`` per group; ``order`` names all columns beside ``group``.

    Every row is compared with the last one removed from its group, so no group is
    sorted as a whole.  Copies of that last row are counted, and those not removed stay.
    """
    rows = df.select(*group, F.struct(*order).alias("_row"))
    last = smallest_k(rows, group, [F.col("_row")], k).groupBy(*group, "_row").agg(F.count(F.lit(1)).alias("_removed")) \
        .groupBy(*group).agg(F.max(F.struct("_row", "_removed")).alias("_last"))
    compared = rows.join(last, list(group))
    above = compared.where(F.col("_row") > F.col("_last._row")).select(*group, "_row.*")
    copies = compared.where(F.col("_row") == F.col("_last._row")).repartition(*group, "_row") \
        .groupBy(*group, "_row").agg((F.count(F.lit(1)) - F.max("_last._removed")).alias("_left")).where("_left > 0")
    return above.unionByName(copies.select(*group, "_row", F.explode(F.sequence(F.lit(1), F.col("_left"))))
                             .select(*group, "_row.*"))
