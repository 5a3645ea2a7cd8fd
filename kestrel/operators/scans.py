"""Ordered scans over long sequences: running maxima and bracket nesting.

An ordered window over a whole key moves that key into one task, which fails
when one key holds a third of the table.  These scans cut each key's sequence
into chunks of the ordering column (``order div chunk``), scan inside each
chunk in parallel, scan the much shorter list of chunk summaries, and combine.
Results do not depend on the chunk size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def _chunk(order_col: str, chunk: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(chunk)).cast("long")


def running_max(df: DataFrame, key: str, order_col: str, value: Column, out_col: str,
                chunk: int = DEFAULT_CHUNK, distinct: bool = False) -> DataFrame:
    """Add ``out_col`` = max of ``value`` over the rows of the same key up to this one.

    With ``distinct``, rows of a key that share ``order_col`` are copies and one is kept;
    they are removed inside the shuffle that groups the chunks.

    Rows where ``value`` is null contribute nothing (the result may be null
    until a first value appears).
    """
    base = df.withColumn("_v", value).withColumn("_chunk", _chunk(order_col, chunk))
    # chunk maxima straight from the input: combined map-side, so only one row per
    # (key, chunk) and task is shuffled for them
    chunk_max = base.groupBy(key, "_chunk").agg(F.max("_v").alias("_cmax"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(key, "_chunk", F.max("_cmax").over(earlier).alias("_carry"))
    within = Window.partitionBy(key, "_chunk").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = base.repartition(key, "_chunk")
    if distinct:
        rows = rows.dropDuplicates([key, "_chunk", order_col])
    scanned = rows.withColumn("_run", F.max("_v").over(within))
    joined = scanned.join(carry, [key, "_chunk"])
    both = F.when(F.col("_carry").isNull(), F.col("_run")) \
        .when(F.col("_run").isNull(), F.col("_carry")) \
        .otherwise(F.greatest("_run", "_carry"))
    return joined.withColumn(out_col, both).drop("_v", "_chunk", "_run", "_carry")


def sight_slope(height: Column, pos: Column) -> Column:
    """``height / pos`` for positive positions; null at (or before) the observer."""
    return F.when(pos > 0, height.cast("double") / pos.cast("double"))


def running_max_slope(profiles: DataFrame, key: str = "profile_id", pos: str = "pos", height: str = "height",
                      chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``key, pos, max_slope``: running max of ``height / pos`` per key, never below 0.

    Null heights are ignored and repeated (key, pos) samples count once.
    """
    samples = profiles.where(F.col(height).isNotNull()).select(key, pos, height)
    scanned = running_max(samples, key, pos, sight_slope(F.col(height), F.col(pos)), "_m", chunk, distinct=True)
    return scanned.select(key, pos, F.greatest(F.coalesce("_m", F.lit(0.0)), F.lit(0.0)).alias("max_slope"))


def bracket_summary(text: Column, open_ch: str = "(", close_ch: str = ")") -> Column:
    """``struct(net, low, n_open, n_close)`` of one text: depth change, lowest depth
    relative to its start (0 counts), and bracket counts.  Other characters are ignored."""
    only = F.regexp_replace(text, f"[^\\{open_ch}\\{close_ch}]", "")
    chars = F.when(F.char_length(only) > 0, F.split(only, "", -1)).otherwise(F.array().cast("array<string>"))
    init = F.struct(F.lit(0).cast("long").alias("d"), F.lit(0).cast("long").alias("m"))
    walk = F.aggregate(
        chars, init,
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c == open_ch, 1).otherwise(-1)).alias("d"),
            F.least(acc["m"], acc["d"] + F.when(c == open_ch, 1).otherwise(-1)).alias("m")),
    )
    n_open = F.char_length(F.regexp_replace(only, f"\\{close_ch}", "")).cast("long")
    n_close = F.char_length(only).cast("long") - n_open
    return F.struct(walk["d"].alias("net"), walk["m"].alias("low"), n_open.alias("n_open"), n_close.alias("n_close"))


def nesting_balance(events: DataFrame, key: str | None, order_col: str, summary: Column,
                    chunk: int = DEFAULT_CHUNK, copies_of: str | None = None) -> DataFrame:
    """Combine per-row ``struct(net, low, n_open, n_close)`` in ``order_col`` order per key.

    Returns ``[key,] n_open, n_close, final_depth, min_depth, balanced``; the
    minimum counts the start (depth 0).  Pass ``key=None`` for one sequence.
    Rows sharing ``copies_of`` are exact copies and count once; they are removed
    inside the same shuffle that groups the chunks.
    """
    k = key or "_all"
    extra = [copies_of] if copies_of else []
    rows = events.select(
        (F.col(key) if key else F.lit(0)).alias(k), order_col, *extra, summary.alias("_s"),
        _chunk(order_col, chunk).alias("_chunk")).repartition(k, "_chunk")
    if copies_of:
        rows = rows.dropDuplicates([k, "_chunk", copies_of])
    before = Window.partitionBy(k, "_chunk").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_pre", F.coalesce(F.sum("_s.net").over(before), F.lit(0)))
    chunks = inner.groupBy(k, "_chunk").agg(
        F.sum("_s.net").alias("net"), F.min(F.col("_pre") + F.col("_s.low")).alias("low"),
        F.sum("_s.n_open").alias("n_open"), F.sum("_s.n_close").alias("n_close"))
    earlier = Window.partitionBy(k).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.withColumn("_pre", F.coalesce(F.sum("net").over(earlier), F.lit(0)))
    grouped = carried.groupBy(k) if key else carried.groupBy()  # one row even for no input
    totals = grouped.agg(
        F.coalesce(F.sum("n_open"), F.lit(0)).cast("long").alias("n_open"),
        F.coalesce(F.sum("n_close"), F.lit(0)).cast("long").alias("n_close"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("long").alias("final_depth"),
        F.least(F.coalesce(F.min(F.col("_pre") + F.col("low")), F.lit(0)), F.lit(0)).cast("long").alias("min_depth"))
    out = totals.withColumn("balanced", (F.col("min_depth") == 0) & (F.col("final_depth") == 0))
    return out
