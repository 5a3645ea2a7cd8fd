"""Puzzle levels stored as text rasters, one row of a level per table row.

A level is ``1 + max(row_no)`` rows high and as wide as its longest line (in
code points).  ``-``, positions beyond a line's end and rows without a line are
closed; every other character is open.  ``S`` and ``T`` mark start and target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = ("S", "T")
CLOSED = "-"
BAND = 64  # lines that stay together, since moves lead to near cells


def read_level_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("level_id", "row_no", "line")


def level_cells(rows: DataFrame) -> DataFrame:
    """``level_id, row, col, open, marker`` for every cell of every level's rectangle."""
    lines = rows.dropDuplicates(["level_id", "row_no"])
    sizes = lines.groupBy("level_id").agg(
        (F.max("row_no") + 1).alias("height"), F.max(F.char_length("line")).alias("width"))
    all_rows = sizes.select("level_id", "width", F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("row"))
    with_lines = all_rows.join(lines.withColumnRenamed("row_no", "row"), ["level_id", "row"], "left")
    # few lines make many cells: deal bands of lines to as many tasks as the cells need
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_lines = with_lines.repartition(tasks, "level_id", F.floor(F.col("row") / BAND))
    cols = F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1)).otherwise(F.array().cast("array<int>"))
    cells = with_lines.select("level_id", "row", "line", F.explode(cols).alias("col"))
    ch = F.substring(F.coalesce(F.col("line"), F.lit("")), F.col("col") + 1, 1)
    return cells.select(
        "level_id", F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"),
        ((ch != "") & (ch != CLOSED)).alias("open"),
        F.when(ch.isin(*MARKERS), ch).alias("marker"),
    )
