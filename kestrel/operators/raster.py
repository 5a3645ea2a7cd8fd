"""Pixel-table operators: packing, box blur, lattice palettes, nearest colours,
palette updates, signal-to-noise and seed selection.

Colours are compared as fractions of 256: pixel (r, g, b) is (r/256, g/256, b/256).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.vectors import squared_distance

PALETTE_SIZE = 32
BLUR_RADIUS = 3
CHANNELS = ["r", "g", "b", "a"]


def pack_rgba(r: Column, g: Column, b: Column, a: Column) -> Column:
    """``r << 24 | g << 16 | b << 8 | a`` as a non-negative 64-bit integer."""
    return (r.cast("long") * 16777216 + g.cast("long") * 65536 + b.cast("long") * 256 + a.cast("long"))


def unpack_rgba(rgba: Column) -> list[Column]:
    """``r, g, b, a`` bytes of a packed value."""
    return [F.shiftright(rgba, s).bitwiseAND(255).cast("int") for s in (24, 16, 8, 0)]


def box_blur(pixels: DataFrame, radius: int = BLUR_RADIUS) -> DataFrame:
    """Per channel, the truncated mean over the square of ``radius`` around each pixel,
    clipped at the image edges.  Sums are 64-bit, so no channel overflows.

    Two range windows (along x, then along y) carry sums and counts; each
    window partition is one image row or column.
    """
    if radius == 0:
        return pixels.select("image_id", "x", "y", *CHANNELS)
    along_x = Window.partitionBy("image_id", "y").orderBy("x").rangeBetween(-radius, radius)
    along_y = Window.partitionBy("image_id", "x").orderBy("y").rangeBetween(-radius, radius)
    rows = pixels.select("image_id", "x", "y",
                         *[F.sum(F.col(c).cast("long")).over(along_x).alias(f"s{c}") for c in CHANNELS],
                         F.count(F.lit(1)).over(along_x).alias("n"))
    squares = rows.select("image_id", "x", "y",
                          *[F.sum(f"s{c}").over(along_y).alias(f"t{c}") for c in CHANNELS],
                          F.sum("n").over(along_y).alias("n"))
    return squares.select("image_id", "x", "y",
                          *[F.expr(f"t{c} div n").cast("int").alias(c) for c in CHANNELS])


def lattice_palette(k: int = PALETTE_SIZE) -> list[tuple[int, int, int]]:
    """``k`` colours (0-255 steps) of the regular lattice: step ``max(1, 256 div ceil(cbrt k))``,
    candidates ordered by R, then G, then B; entry i is candidate ``i * n // k``."""
    side = 1
    while side ** 3 < k:
        side += 1
    step = max(1, 256 // side)
    values = list(range(0, 256, step))
    candidates = [(r, g, b) for r in values for g in values for b in values]
    return [candidates[i * len(candidates) // k] for i in range(k)]


def fractions(cols=("r", "g", "b")) -> list[Column]:
    return [F.col(c) / F.lit(256.0) for c in cols]


def nearest_colour(point: list[Column], palette: list[tuple[float, float, float]]) -> Column:
    """``struct(dist2, palette_index)`` of the nearest palette entry (lowest index on ties)."""
    cands = [F.struct(squared_distance(point, [F.lit(float(v)) for v in c]).alias("dist2"),
                      F.lit(i).alias("palette_index"))
             for i, c in enumerate(palette)]
    return F.least(*cands)


def lattice_fractions(k: int = PALETTE_SIZE) -> list[tuple[float, float, float]]:
    return [(r / 256.0, g / 256.0, b / 256.0) for r, g, b in lattice_palette(k)]


def nearest_lattice_colour(pixels: DataFrame, k: int = PALETTE_SIZE) -> DataFrame:
    """``image_id, x, y, palette_index, dist2`` against the fixed lattice palette."""
    best = nearest_colour(fractions(), lattice_fractions(k))
    return pixels.select("image_id", "x", "y", best["palette_index"].cast("int").alias("palette_index"),
                         best["dist2"].alias("dist2"))


def palette_update_step(pixels: DataFrame, images: DataFrame, k: int = PALETTE_SIZE) -> DataFrame:
    """One k-means update of the lattice palette per image; empty entries keep their colour.

    ``images`` lists the image ids (one row each) so that all ``k`` entries appear.
    """
    palette = lattice_fractions(k)
    best = nearest_colour(fractions(), palette)
    stats = pixels.select("image_id", best["palette_index"].alias("palette_index"), *fractions()) \
        .toDF("image_id", "palette_index", "fr", "fg", "fb") \
        .groupBy("image_id", "palette_index").agg(
            F.count(F.lit(1)).alias("n_pixels"), F.avg("fr").alias("nr"), F.avg("fg").alias("ng"),
            F.avg("fb").alias("nb"))
    old = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(g).alias("g"), F.lit(b).alias("b")) for r, g, b in palette])
    entries = images.select("image_id", F.posexplode(old).alias("palette_index", "old"))
    merged = entries.join(stats, ["image_id", "palette_index"], "left")
    return merged.select(
        "image_id", F.col("palette_index").cast("int").alias("palette_index"),
        F.coalesce("n_pixels", F.lit(0)).cast("long").alias("n_pixels"),
        F.coalesce("nr", "old.r").alias("r"), F.coalesce("ng", "old.g").alias("g"),
        F.coalesce("nb", "old.b").alias("b"))


def palette_snr(pixels: DataFrame, k: int = PALETTE_SIZE) -> DataFrame:
    """Per image: total colour norm, total distance to the nearest lattice colour, and their ratio."""
    fr, fg, fb = fractions()
    best = nearest_colour([fr, fg, fb], lattice_fractions(k))
    per = pixels.groupBy("image_id").agg(
        F.sum(F.sqrt(fr * fr + fg * fg + fb * fb)).alias("signal"),
        F.sum(F.sqrt(best["dist2"])).alias("noise"))
    return per.withColumn("snr", F.when(F.col("noise") != 0, F.col("signal") / F.col("noise")))
