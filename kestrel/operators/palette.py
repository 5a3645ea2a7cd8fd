"""Per-image palette fitting: density seeds and k-means on colours, then repainting.

Every image runs its own k-means on its distinct colours, weighted by pixels and kept
in blocks of the colour cube.  Most images are fitted in one task each; the blocks of
those with very many colours are dealt over all tasks, in rounds that images leave when
their palette is final.

Density seeds: the colour cube is cut into 8 x 8 x 8 cells of side 32/255; a cell
holding m of an image's n pixels contributes ``c = 3km div n`` evenly spaced
pixels of its x-then-y ordered list.  Those positions are found from per-column
counts, so no window ever spans more than one image column.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kestrel.operators.kmeans import nearest_rows
from kestrel.session import job_dir, write_table

# Functions of this module run inside Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PALETTE_SIZE = 32
PALETTE_ETA = 0.001
PARTS = 16  # tasks that may share an image in a join
WHOLE_IMAGE = 500_000  # colours of an image fitted in one task
FITTED = "image_id long, palette array<double>, counts array<long>, ratio double"
PAINTED = "image_id long, x int, y int, r int, g int, b int, a int"
STRIP = 64  # columns repainted together
_PAINTED_NAMES = [field.split()[0] for field in PAINTED.split(", ")]
_FITTED_NAMES = [field.split()[0] for field in FITTED.split(", ")]
_FITTED_TYPES = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64()), pa.float64()]


def colour_cell(r: Column, g: Column, b: Column) -> Column:
    """Cell number (R outermost) of the cube ``R/255 <= c/256 <= (R+32)/255`` on each channel.

    In integers ``32q/255 <= c/256 <= 32(q+1)/255`` holds exactly for ``q = 255c div 8192``.
    """
    q = [(c.cast("int") * 255 / 8192).cast("int") for c in (r, g, b)]
    return q[0] * 64 + q[1] * 8 + q[2]


def density_seeds(pixels: DataFrame, k: int = PALETTE_SIZE) -> DataFrame:
    """``image_id, palette_index, r, g, b`` (0-255) of the density seeds of every image.

    Images whose cells yield no candidate get no seeds.
    """
    px = pixels.select("image_id", "x", "y", "r", "g", "b",
                       colour_cell(F.col("r"), F.col("g"), F.col("b")).alias("cell"))
    n_img = px.groupBy("image_id").agg(F.count(F.lit(1)).alias("n"))
    cols = px.groupBy("image_id", "cell", "x").agg(F.count(F.lit(1)).alias("n_col"))
    by_x = Window.partitionBy("image_id", "cell").orderBy("x")
    cols = cols.withColumn("before", F.coalesce(F.sum("n_col").over(by_x.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
    cols = cols.withColumn("m", F.sum("n_col").over(Window.partitionBy("image_id", "cell")))
    cols = cols.join(n_img, "image_id").withColumn("c", F.expr(f"(3 * {k} * m) div n")).where("c >= 1") \
        .withColumn("step", F.expr("m div c"))
    # step 0, in images of under 3k pixels, takes the cell's first pixel c times
    lo = F.coalesce(F.expr("(before + step - 1) div nullif(step, 0)"), F.when(F.col("before") == 0, 0).otherwise(F.col("c")))
    hi = F.least(F.col("c") - 1, F.expr("(before + n_col - 1) div nullif(step, 0)"))
    targets = cols.select("image_id", "cell", "x", "before", "step",
                          F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>")))
                          .alias("j"))
    targets = targets.select("image_id", "cell", "x", "j", (F.col("j") * F.col("step") - F.col("before")).alias("rank"))
    in_col = Window.partitionBy("image_id", "cell", "x").orderBy("y")
    ranked = px.withColumn("rank", F.row_number().over(in_col) - 1)
    cands = ranked.join(targets, ["image_id", "cell", "x", "rank"]).select("image_id", "cell", "j", "r", "g", "b")
    # at most 3k candidates per image: numbering them is a bounded window
    numbered = cands.withColumn("cand", F.row_number().over(Window.partitionBy("image_id").orderBy("cell", "j")) - 1) \
        .withColumn("n_cand", F.count(F.lit(1)).over(Window.partitionBy("image_id")))
    picks = numbered.select("image_id", "cand", "n_cand", "r", "g", "b")
    wanted = picks.select("image_id", "n_cand").distinct().select(
        "image_id", "n_cand", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("palette_index")) \
        .withColumn("cand", F.expr(f"(palette_index * n_cand) div {k}"))
    return wanted.join(picks.drop("n_cand"), ["image_id", "cand"]).select(
        "image_id", F.col("palette_index").cast("int").alias("palette_index"), "r", "g", "b")


def _totals(packed: np.ndarray, weights: np.ndarray, palette: np.ndarray) -> np.ndarray:
    """Pixels and colour sums (of 256ths) nearest to each entry, then the colours' total norm and distance."""
    channels = np.stack([packed >> 16, packed >> 8 & 255, packed & 255], axis=1)
    colours, size = channels / 256.0, len(palette)
    nearest, squares = nearest_rows(colours, palette)  # sorted colours: neighbours lie together
    sums = [np.bincount(nearest, weights * channel, size) for channel in (np.ones(len(packed)), *channels.T)]
    norm = np.sqrt((colours ** 2).sum(axis=1))
    return np.concatenate([*sums, [(weights * norm).sum(), (weights * np.sqrt(squares)).sum()]])


class _Rule(NamedTuple):
    """When fitting ends: all entries moved less than ``least_move`` (squared), or the ratio is reached."""

    least_move: float
    ratio: float | None

    def advance(self, palette: np.ndarray, moved: float, totals: np.ndarray) -> tuple[bool, np.ndarray, float, list, float | None]:
        """Whether ``palette`` is final, the next one and its largest move, and pixels and ratio of this one."""
        size = len(palette)
        counts, sums, (norm, distance) = totals[:size], totals[size:4 * size].reshape(3, size).T, totals[4 * size:]
        ratio = None if distance == 0 else norm / distance
        final = moved < self.least_move or (
            self.ratio is not None and moved < math.inf and (ratio is None or ratio >= self.ratio))
        following = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None] / 256.0, palette)
        return final, following, float(((following - palette) ** 2).sum(axis=1).max()), counts.astype(np.int64).tolist(), ratio


def _fit_whole(rule: _Rule) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def fit(blocks: pa.Table, seeds: pa.Table) -> pa.Table:
        """Fit the palette of one image in this task."""
        if not len(blocks) or not len(seeds):
            return pa.table([pa.array([], kind) for kind in _FITTED_TYPES], names=_FITTED_NAMES)
        packed, weights = (blocks[name].combine_chunks().flatten().to_numpy() for name in ("colours", "weights"))
        palette, moved, final = seeds["palette"].combine_chunks().flatten().to_numpy().reshape(-1, 3), math.inf, False
        while not final:
            fitted = palette
            final, palette, moved, counts, ratio = rule.advance(palette, moved, _totals(packed, weights, palette))
        row = [blocks["image_id"][0].as_py(), fitted.ravel().tolist(), counts, ratio]
        return pa.table([pa.array([value], kind) for value, kind in zip(row, _FITTED_TYPES)], names=_FITTED_NAMES)

    return fit


def _block_totals(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for colours, weights, palettes in batches:
        yield pa.array([_totals(c.values.to_numpy(), w.values.to_numpy(), p.values.to_numpy().reshape(-1, 3))
                        for c, w, p in zip(colours, weights, palettes)], pa.list_(pa.float64()))


def _advance(rule: _Rule) -> Callable[[Iterator[tuple]], Iterator[pa.Array]]:
    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for palettes, moves, totals in batches:
            rows = []
            for palette, moved, total in zip(palettes, moves.to_pylist(), totals):
                final, following, move, counts, ratio = rule.advance(
                    palette.values.to_numpy().reshape(-1, 3), moved, total.values.to_numpy())
                rows.append({"final": final, "following": following.ravel(), "move": move, "counts": counts, "ratio": ratio})
            yield pa.array(rows, pa.struct([("final", pa.bool_()), ("following", pa.list_(pa.float64())),
                                            ("move", pa.float64()), ("counts", pa.list_(pa.int64())), ("ratio", pa.float64())]))

    return run


def _fit_in_rounds(blocks: DataFrame, seeds: DataFrame, rule: _Rule) -> DataFrame:
    """Fit the palettes of large images, each round dealing their blocks over all tasks."""
    state = seeds.select("image_id", "palette", F.lit(math.inf).alias("moved"))
    folder, fitted, turn = job_dir(blocks.sparkSession, "palettes"), [], 0
    kind = "final boolean, following array<double>, move double, counts array<long>, ratio double"
    advance, totals = arrow_udf(_advance(rule), kind), arrow_udf(_block_totals, "array<double>")
    while True:
        palettes = state.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        # a palette's totals are a few numbers for each of its entries
        summed = blocks.join(palettes, ["image_id", "part"]) \
            .select("image_id", F.posexplode(totals("colours", "weights", "palette")).alias("place", "total")) \
            .groupBy("image_id", "place").agg(F.sum("total").alias("total")) \
            .groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct("place", "total")))["total"].alias("totals"))
        step = write_table(state.join(summed, "image_id").select(
            "image_id", "palette", advance("palette", "moved", "totals").alias("step")), f"{folder}/{turn}")
        fitted.append(step.where("step.final").select("image_id", "palette", F.col("step.counts").alias("counts"),
                                                      F.col("step.ratio").alias("ratio")))
        state = step.where("NOT step.final").select("image_id", F.col("step.following").alias("palette"),
                                                    F.col("step.move").alias("moved"))
        turn += 1
        if state.isEmpty():
            return functools.reduce(DataFrame.unionByName, fitted)


def fit_palettes(pixels: DataFrame, seeds: DataFrame, least_move: float = PALETTE_ETA, ratio: float | None = None,
                 whole_image: int = WHOLE_IMAGE) -> DataFrame:
    """Per-image k-means from ``seeds`` until every entry's squared move is below ``least_move``.

    With ``ratio``, fitting also ends after the round in which the colours' total norm is
    at least that many times their total distance to the palette, or that distance is 0.
    Returns ``image_id, palette, counts, ratio``: the entries' channels as fractions end to
    end, the pixels nearest to each, and the ratio reached (null for no distance).  An
    entry without pixels keeps its colour.

    Pixels are counted by colour, in blocks of the colour cube that hold at most 32,768
    colours.  Images of up to ``whole_image`` colours are fitted in one task each.
    """
    rule = _Rule(least_move, ratio)
    node = F.shiftright("r", 5) * 64 + F.shiftright("g", 5) * 8 + F.shiftright("b", 5)
    colour = F.col("r") * 65536 + F.col("g") * 256 + F.col("b")
    entries = pixels.groupBy("image_id", node.alias("node"), colour.alias("colour")).agg(F.count("*").alias("weight")) \
        .groupBy("image_id", "node").agg(F.array_sort(F.collect_list(F.struct("colour", "weight"))).alias("entries"))
    blocks = write_table(entries.select(
        "image_id", (F.col("node") % PARTS).alias("part"), F.col("entries.colour").cast("array<long>").alias("colours"),
        F.col("entries.weight").alias("weights")), job_dir(pixels.sparkSession, "colour_blocks"))
    palettes = seeds.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("palette_index", "r", "g", "b"))).alias("seeds")).select(
        "image_id", F.flatten(F.transform("seeds", lambda seed: F.array(
            *[seed[channel] / F.lit(256.0) for channel in "rgb"]))).alias("palette"))
    sizes = blocks.groupBy("image_id").agg(F.sum(F.size("colours")).alias("n_colours"))
    palettes = write_table(palettes.join(sizes, "image_id"), job_dir(pixels.sparkSession, "seed_palettes"))
    large, small = palettes.where(F.col("n_colours") > whole_image), palettes.where(F.col("n_colours") <= whole_image)
    some = blocks.join(small.select("image_id"), "image_id", "left_semi") if not large.isEmpty() else blocks
    fitted = some.groupBy("image_id").cogroup(small.groupBy("image_id")).applyInArrow(_fit_whole(rule), FITTED)
    return fitted if large.isEmpty() else fitted.unionByName(_fit_in_rounds(blocks, large.drop("n_colours"), rule))


def _repaint_strip(pixels: pa.Table, palettes: pa.Table) -> pa.Table:
    if not len(palettes):  # no palette was fitted
        return pa.table([pa.array([], pa.int64()), *[pa.array([], pa.int32())] * 6], names=_PAINTED_NAMES)
    palette = palettes["palette"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
    nearest, _ = nearest_rows(np.stack([pixels[name].to_numpy() for name in "rgb"], axis=1) / 256.0, palette)
    painted = np.minimum(np.floor(256.0 * palette), 255).astype(np.int32)[nearest]
    return pa.table([*(pixels[name] for name in ("image_id", "x", "y")), *(pa.array(painted[:, at]) for at in range(3)),
                     pa.array(np.full(len(pixels), 255, np.int32))], names=_PAINTED_NAMES)


def repaint(pixels: DataFrame, palettes: DataFrame) -> DataFrame:
    """Every pixel replaced by its nearest palette colour (``min(255, trunc(256 c))``), alpha 255.

    ``palettes`` is as returned by ``fit_palettes``.  Images are dealt over tasks in
    strips of columns.
    """
    dealt = pixels.select("image_id", "x", "y", "r", "g", "b", F.floor(F.col("x") / STRIP).alias("strip"))
    strips = dealt.select(*[F.col(name).alias(name) for name in ("image_id", "strip")]).distinct().join(palettes.select("image_id", "palette"), "image_id")
    return dealt.groupBy("image_id", "strip").cogroup(strips.groupBy("image_id", "strip")).applyInArrow(_repaint_strip, PAINTED)
