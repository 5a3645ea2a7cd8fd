"""Spatial aggregates over weighted points: bounding boxes, grid cells, quadtree
rollups and outlier detection.

Per-group statistics (one row per system) are computed with map-side partial
aggregation and joined back to the points; adaptive execution broadcasts that
table when it is small and splits the partitions of a hot system otherwise.
The quadtree is aggregated once at its finest level and rolled up from those
cells, so the points are scanned once for all levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grid and physics defaults: 8 x 8 cells, gravitational constant 100, distance factor 0.5.
GRID_CELLS = 8
GRAVITY = 100.0
DISTANCE_FACTOR = 0.5


def distinct_points(points: DataFrame, id_col: str = "body_id") -> DataFrame:
    """Rows sharing an id are copies of one point; keep one."""
    return points.dropDuplicates([id_col])


def group_stats(points: DataFrame, key: str = "system_id") -> DataFrame:
    """Per group: count, extremes, bounding square and mass moments."""
    return points.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_bodies"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
        F.sum("mass").alias("total_mass"),
        F.sum(F.col("mass") * F.col("x")).alias("mass_x_sum"),
        F.sum(F.col("mass") * F.col("y")).alias("mass_y_sum"),
    ).withColumn("size", F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")))


def bounding_boxes(points: DataFrame, key: str = "system_id") -> DataFrame:
    """``key, n_bodies, min/max per axis, width, height, centre, size``."""
    s = group_stats(points, key)
    width = F.col("max_x") - F.col("min_x")
    height = F.col("max_y") - F.col("min_y")
    return s.select(
        key, "n_bodies", "min_x", "max_x", "min_y", "max_y",
        width.alias("width"), height.alias("height"),
        (F.col("min_x") + width / 2).alias("centre_x"), (F.col("min_y") + height / 2).alias("centre_y"),
        "size",
    )


def cell_index(coord: Column, origin: Column, size: Column, cells: int) -> Column:
    """``floor((coord - origin) / (size / cells))`` clamped to ``0 .. cells - 1``; 0 when size is 0."""
    raw = F.floor((coord - origin) / (size / F.lit(float(cells))))
    return F.when(size > 0, F.least(F.greatest(raw, F.lit(0)), F.lit(cells - 1))).otherwise(F.lit(0)).cast("int")


def grid_cells(points: DataFrame, stats: DataFrame, key: str = "system_id", cells: int = GRID_CELLS) -> DataFrame:
    """Every point with its ``cell_x, cell_y`` in its group's ``cells x cells`` grid."""
    joined = points.join(stats.select(key, "min_x", "min_y", "size"), key)
    return joined.withColumn("cell_x", cell_index(F.col("x"), F.col("min_x"), F.col("size"), cells)) \
        .withColumn("cell_y", cell_index(F.col("y"), F.col("min_y"), F.col("size"), cells)) \
        .drop("min_x", "min_y", "size")


def spatial_rollup(points: DataFrame, stats: DataFrame, key: str = "system_id", depth: int = 3) -> DataFrame:
    """Count, total mass and centre of mass per non-empty cell at levels 0..depth.

    At level L the bounding square is cut into ``2^L x 2^L`` cells.  A cell with
    no mass reports its geometric centre.
    """
    finest = 1 << depth
    cells = grid_cells(points, stats, key, finest)
    base = cells.groupBy(key, "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mass").alias("m"),
        F.sum(F.col("mass") * F.col("x")).alias("mx"), F.sum(F.col("mass") * F.col("y")).alias("my"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")
    per_level = base.select("*", levels).select(
        key, "level",
        F.expr(f"shiftright(cell_x, {depth} - level)").alias("cx"),
        F.expr(f"shiftright(cell_y, {depth} - level)").alias("cy"),
        "n", "m", "mx", "my")
    rolled = per_level.groupBy(key, "level", "cx", "cy").agg(
        F.sum("n").alias("n_bodies"), F.sum("m").alias("total_mass"),
        F.sum("mx").alias("mx"), F.sum("my").alias("my"))
    geo = rolled.join(stats.select(key, "min_x", "min_y", "size"), key)
    side = F.col("size") / F.pow(F.lit(2.0), F.col("level"))
    return geo.select(
        key, F.col("level").cast("int").alias("level"),
        F.col("cx").cast("int").alias("cell_x"), F.col("cy").cast("int").alias("cell_y"),
        F.col("n_bodies").cast("long").alias("n_bodies"), "total_mass",
        F.when(F.col("total_mass") != 0, F.col("mx") / F.col("total_mass"))
        .otherwise(F.col("min_x") + (F.col("cx") + 0.5) * side).alias("mass_x"),
        F.when(F.col("total_mass") != 0, F.col("my") / F.col("total_mass"))
        .otherwise(F.col("min_y") + (F.col("cy") + 0.5) * side).alias("mass_y"),
    )


def escaping_points(points: DataFrame, stats: DataFrame, key: str = "system_id", id_col: str = "body_id",
                    cells: int = GRID_CELLS, gravity: float = GRAVITY,
                    factor: float = DISTANCE_FACTOR) -> DataFrame:
    """Points in a border cell, farther than ``factor * size`` from the centre of mass and
    receding faster than twice the escape speed ``sqrt(2 g M / d)``.

    Returns ``key, id_col, d, radial_speed``; groups without mass have none.
    """
    s = stats.where(F.col("total_mass") != 0).select(
        key, "min_x", "min_y", "size", F.col("total_mass").alias("M"),
        (F.col("mass_x_sum") / F.col("total_mass")).alias("cx"),
        (F.col("mass_y_sum") / F.col("total_mass")).alias("cy"))
    j = points.join(s, key)
    dx, dy = F.col("x") - F.col("cx"), F.col("y") - F.col("cy")
    d = F.sqrt(dx * dx + dy * dy)
    with_d = j.withColumn("d", d)
    radial = F.when(F.col("d") > 0, (dx * F.col("vx") + dy * F.col("vy")) / F.col("d"))
    escape = F.when(F.col("d") > 0, F.sqrt(F.lit(2.0 * gravity) * F.col("M") / F.col("d")))
    cx_ = cell_index(F.col("x"), F.col("min_x"), F.col("size"), cells)
    cy_ = cell_index(F.col("y"), F.col("min_y"), F.col("size"), cells)
    border = cx_.isin(0, cells - 1) | cy_.isin(0, cells - 1)
    flagged = with_d.withColumn("radial_speed", radial).where(
        border & (F.col("d") > F.lit(factor) * F.col("size")) & (F.col("radial_speed") > 2 * escape))
    return flagged.select(key, id_col, "d", "radial_speed")
