"""Pulls between weighted points, with distant groups of points taken together.

The plane is cut into ever smaller cells, as long as a cell holds many points.  For each
group of neighbouring smallest cells, Spark descends from its system's whole square in rounds
of joins: a cell that is far away for its size stands for all its points, by its mass, centre
of mass and second moments; a near one is opened; the points of near smallest cells pull one
by one.  A task gets the points of some groups and the short list of what pulls them, never a
whole system.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.spatial import GRAVITY, grid_cells
from kestrel.session import job_dir, write_table

DEPTH = 20  # the smallest cells measure a 2 ** -20 th of their system's side
LEVELS_AT_ONCE = 2  # a cell is opened into 4 x 4 cells
CELL_POINTS = 32
TARGET_POINTS = 512  # smallest cells whose parent holds no more share one list of what pulls them
NEAREST = 1.0  # points this close or closer do not pull each other
# A group whose radius is a quarter of its distance pulls as its second moments say, to within 2.6 %.
LARGEST_RADIUS = 0.25


def _cell(level: str) -> Column:
    """A point's cell at a level, as one number."""
    across, up = (f"shiftright({at}, cast({DEPTH} - ({level}) as int))" for at in ("cell_x", "cell_y"))
    return F.expr(f"({level}) * {1 << 2 * DEPTH} + {across} * {1 << DEPTH} + {up}")


def _placed(points: DataFrame, stats: DataFrame) -> DataFrame:
    """Every point with its place in the finest grid over its system's square."""
    return grid_cells(points, stats, cells=1 << DEPTH).join(stats.select("system_id", "min_x", "min_y", "size"), "system_id") \
        .select("system_id", "body_id", "x", "y", "mass", "min_x", "min_y", "size",
                *[F.col(f"cell_{at}").cast("long").alias(f"cell_{at}") for at in "xy"])


def _at_level(placed: DataFrame, level: int) -> DataFrame:
    """Every point's cell at a level, that cell's parent, and its corner."""
    side = f"size / {1 << level}"
    return placed.select(
        "system_id", "body_id", "x", "y", "mass", F.lit(level).cast("long").alias("level"), _cell(f"{level}L").alias("cell"),
        (_cell(f"{level - LEVELS_AT_ONCE}L") if level else F.lit(None).cast("long")).alias("parent"),
        *[F.expr(f"min_{at} + shiftright(cell_{at}, {DEPTH - level}) * {side}").alias(f"corner_{at}") for at in "xy"])


def cell_tree(placed: DataFrame, path: str) -> tuple[DataFrame, int]:
    """The cells of each system's tree and its last level; only points of cells that hold many go down a level."""
    tree, within = None, placed
    for level in range(0, DEPTH + 1, LEVELS_AT_ONCE):
        cells = write_table(_summaries(_at_level(within, level)), f"{path}/tree-{level}")
        tree = cells if tree is None else tree.unionByName(cells)
        opened = cells.where("not smallest").select("system_id", F.col("cell").alias("opened"))
        if opened.isEmpty():
            break
        within = placed.withColumn("opened", _cell(f"{level}L")).join(opened, ["system_id", "opened"], "left_semi")
    return tree, level


def _summaries(cells: DataFrame) -> DataFrame:
    """The cells with mass, centre of mass, second moments, extremes and radius."""
    # moments are summed from the cell's corner on, so that large coordinates do not cancel out
    u, v, mass = F.expr("x - corner_x"), F.expr("y - corner_y"), F.col("mass")
    sums = cells.groupBy("system_id", "level", "cell", "parent", "corner_x", "corner_y").agg(
        F.count(F.lit(1)).alias("n"), F.sum(mass).alias("mass"), F.sum(mass * u).alias("u"), F.sum(mass * v).alias("v"),
        F.sum(mass * u * u).alias("uu"), F.sum(mass * u * v).alias("uv"), F.sum(mass * v * v).alias("vv"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"), F.max("y").alias("max_y"))
    known = sums.withColumns({"x": F.expr("corner_x + try_divide(u, mass)"), "y": F.expr("corner_y + try_divide(v, mass)")})
    return known.select(
        "system_id", "level", "cell", "parent", "n", "mass", "x", "y", "min_x", "max_x", "min_y", "max_y",
        F.expr("uu - u * try_divide(u, mass)").alias("xx"), F.expr("uv - u * try_divide(v, mass)").alias("xy"),
        F.expr("vv - v * try_divide(v, mass)").alias("yy"),
        F.expr("hypot(greatest(max_x - x, x - min_x), greatest(max_y - y, y - min_y))").alias("radius"),
        F.expr(f"n <= {CELL_POINTS} or level = {DEPTH}").alias("smallest"))


def _targets(tree: DataFrame) -> DataFrame:
    """The ``target`` of each smallest cell: its parent, unless that holds very many points, or else itself."""
    shared = tree.where(f"not smallest and n <= {TARGET_POINTS}").select("system_id", F.col("cell").alias("parent"), F.col("cell").alias("shared"))
    return tree.where("smallest").select("system_id", "cell", "parent").join(shared, ["system_id", "parent"], "left") \
        .select("system_id", "cell", F.coalesce("shared", "cell").alias("target"))


def _pulling_cells(tree: DataFrame, targets: DataFrame, path: str) -> DataFrame:
    """For each ``target`` the cells that pull it: ``far`` ones as a whole, others by their points."""
    sources = tree.where("mass > 0").drop("level")
    to_open = tree.withColumnRenamed("cell", "target").join(targets.select("system_id", "target"), ["system_id", "target"], "left_semi") \
        .select("system_id", "target", *[F.col(f"{end}_{at}").alias(f"to_{end}_{at}") for end in ("min", "max") for at in "xy"])
    of_target = to_open.columns
    pairs = to_open.join(sources.where("parent is null"), "system_id")
    distance = F.expr("hypot(greatest(x - to_max_x, to_min_x - x, 0), greatest(y - to_max_y, to_min_y - y, 0))")
    reach = F.expr("hypot(greatest(max_x - to_min_x, to_max_x - min_x), greatest(max_y - to_min_y, to_max_y - min_y))")
    found = None
    for level in range(0, DEPTH + 1, LEVELS_AT_ONCE):
        judged = write_table(pairs.withColumn("distance", distance).where(reach > NEAREST).withColumn("far", F.expr(
            f"radius <= {LARGEST_RADIUS} * distance and distance - radius > {NEAREST} * 1.001")), f"{path}/level-{level}")
        done = judged.where("far or smallest")
        found = done if found is None else found.unionByName(done)
        to_open = judged.where("not far and not smallest").select(*of_target, F.col("cell").alias("parent"))
        if to_open.isEmpty():
            break
        pairs = to_open.join(sources, ["system_id", "parent"])
    return found


def accelerations(points: DataFrame, stats: DataFrame, gravity: float = GRAVITY) -> DataFrame:
    """``system_id, body_id, ax, ay, pull`` of every point under the pull of its system's other points.

    A point at a distance ``d`` above 1 pulls with strength ``gravity * mass / d ** 2``.  ``ax``
    and ``ay`` add up the pulls as vectors, ``pull`` their strengths; each is within 5 % of the exact
    ``pull``.  Points that nothing pulls have zeros.  Ids are taken to be distinct and masses not negative.
    """
    path = job_dir(points.sparkSession, "gravity")
    points = write_table(_placed(points, stats), f"{path}/points")
    tree, last = cell_tree(points, path)
    targets = write_table(_targets(tree), f"{path}/targets")
    placed = write_table(reduce(DataFrame.unionByName, [
        _at_level(points, level).select("system_id", "body_id", "x", "y", "mass", "cell").join(
            targets.where(F.floor(F.col("cell") / (1 << 2 * DEPTH)) == level), ["system_id", "cell"])
        for level in range(0, last + 1, LEVELS_AT_ONCE)]), f"{path}/placed")
    pulling = _pulling_cells(tree, targets, path)
    none = F.lit(0.0)
    whole = pulling.where("far").select("system_id", "target", "x", "y", "mass", "xx", "xy", "yy")
    single = pulling.where("not far").select("system_id", "target", "cell").join(placed.where("mass > 0").drop("target"), ["system_id", "cell"]) \
        .select("system_id", "target", "x", "y", "mass", none.alias("xx"), none.alias("xy"), none.alias("yy"))
    sources = whole.unionByName(single).withColumnsRenamed({"x": "from_x", "y": "from_y", "mass": "from_mass"})
    met = placed.drop("cell").join(sources, ["system_id", "target"], "left") \
        .withColumns({"dx": F.expr("from_x - x"), "dy": F.expr("from_y - y")}).withColumn("d", F.expr("sqrt(dx * dx + dy * dy)")) \
        .withColumns({"along_x": F.expr("xx * dx + xy * dy"), "along_y": F.expr("xy * dx + yy * dy")}) \
        .withColumns({"along": F.expr("along_x * dx + along_y * dy"), "i2": F.expr("try_divide(1, d * d)")})

    def total(term: str, name: str) -> Column:
        return F.coalesce(gravity * F.sum(F.when(F.col("d") > NEAREST, F.expr(term))), F.lit(0.0)).alias(name)

    # mass at the centre, then the second-order terms of the pull's expansion around it
    toward = "i2 / d * (from_mass * d{0} - i2 * (3 * along_{0} + 1.5 * (xx + yy) * d{0}) + 7.5 * i2 * i2 * along * d{0})"
    return met.groupBy("system_id", "body_id").agg(
        total(toward.format("x"), "ax"), total(toward.format("y"), "ay"),
        total("i2 * (from_mass - i2 * (xx + yy) + 4 * i2 * i2 * along)", "pull"))
