"""Image jobs over decoded frames (``image_frames``): pixel tables, packing,
box blur, lattice palettes, stride seeds and palette quantization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import palette, raster
from kestrel.session import job_dir, write_table
from kestrel.sources import images as src


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_frames(spark, f"{data_dir}/image_frames.parquet")


def _pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.decode_pixels(_frames(spark, data_dir))


def decode_image_pixels(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per pixel of every valid frame; truncated frames are quarantined (one scan)."""
    out = out or job_dir(spark, "decode_image_pixels")
    decoded = write_table(src.decode_frames(_frames(spark, data_dir)), f"{out}/decoded", partition_by=["kind"])
    return decoded.where(F.col("kind") == "pixel").select(*src.PIXEL_COLUMNS)


def pack_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pixel's channels packed into one non-negative 32-bit RGBA value."""
    px = _pixels(spark, data_dir)
    return px.select("image_id", "x", "y", raster.pack_rgba(F.col("r"), F.col("g"), F.col("b"), F.col("a"))
                     .alias("rgba"))


def image_box_blur(spark: SparkSession, data_dir: str, radius: int = raster.BLUR_RADIUS) -> DataFrame:
    """Box blur with the given radius (default 3), per channel, clipped at the edges."""
    return raster.box_blur(_pixels(spark, data_dir), radius)


def pixel_nearest_lattice_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest entry of the 32-colour lattice palette for every pixel, with its squared distance."""
    return raster.nearest_lattice_colour(_pixels(spark, data_dir))


def palette_update_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One k-means update of the lattice palette per image (all 32 entries)."""
    frames = _frames(spark, data_dir)
    images = src.valid_frames(frames).select("image_id")
    return raster.palette_update_step(src.decode_pixels(frames), images)


def lattice_palette_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal, noise and their ratio per image against the lattice palette."""
    return raster.palette_snr(_pixels(spark, data_dir))


def palette_stride_seeds(spark: SparkSession, data_dir: str, k: int = raster.PALETTE_SIZE) -> DataFrame:
    """``k`` seed colours per image: every ``n div k``-th pixel in column order.

    Only the ``k`` chosen pixels are decoded, straight from the frame bytes.
    """
    frames = src.valid_frames(_frames(spark, data_dir)).where(F.col("width") * F.col("height") > 0)
    n = F.col("width").cast("long") * F.col("height").cast("long")
    picks = frames.select("image_id", "width", "height", "n_channels", "data",
                          F.posexplode(F.array_repeat(F.lit(0), k)).alias("palette_index", "_z"))
    number = (n / k).cast("long") * F.col("palette_index")
    x = (number / F.col("height")).cast("long")
    y = number - x * F.col("height")
    chans = src.pixel_at(F.col("data"), F.col("width"), F.col("n_channels"), x.cast("int"), y.cast("int"))
    return picks.select("image_id", F.col("palette_index").cast("int").alias("palette_index"),
                        chans[0].alias("r"), chans[1].alias("g"), chans[2].alias("b"))


def image_color_quantize(spark: SparkSession, data_dir: str, k: int = raster.PALETTE_SIZE,
                         out: str | None = None) -> DataFrame:
    """Whole palette job: decode (quarantining truncated frames), fit a k-colour palette
    per image from density seeds until the centroids stop moving, repaint every pixel
    and write the repainted table."""
    out = out or job_dir(spark, "image_color_quantize")
    pixels, seeds = _pixels_and_seeds(spark, data_dir, k, out)
    fitted = write_table(palette.fit_palettes(pixels, seeds), f"{out}/palettes")
    return write_table(palette.repaint(pixels, fitted), f"{out}/repainted")


def _pixels_and_seeds(spark: SparkSession, data_dir: str, k: int, out: str) -> tuple[DataFrame, DataFrame]:
    """Decoded pixels and density seeds; truncated frames and images without seeds are set aside under ``out``."""
    decoded = write_table(src.decode_frames(_frames(spark, data_dir)), f"{out}/decoded", partition_by=["kind"])
    pixels = decoded.where(F.col("kind") == "pixel").select(*src.PIXEL_COLUMNS)
    seeds = write_table(palette.density_seeds(pixels, k), f"{out}/seeds")
    unfit = pixels.select("image_id").distinct().join(seeds.select("image_id").distinct(), "image_id", "left_anti")
    write_table(unfit.withColumn("reason", F.lit("no density seed candidates")), f"{out}/unfit")
    return pixels, seeds


def image_palette_to_ratio(spark: SparkSession, data_dir: str, ratio: float = 40.0, k: int = raster.PALETTE_SIZE,
                           out: str | None = None) -> DataFrame:
    """Refine a k-colour palette per image until its signal-to-noise ratio reaches ``ratio`` or it stops moving."""
    out = out or job_dir(spark, "image_palette_to_ratio")
    fitted = palette.fit_palettes(*_pixels_and_seeds(spark, data_dir, k, out), least_move=1 / 256 ** 2, ratio=ratio)
    entries = fitted.select("image_id", "palette", F.posexplode("counts").alias("palette_index", "n_pixels"), "ratio")
    channels = [F.get("palette", F.col("palette_index") * 3 + at).alias(name) for at, name in enumerate("rgb")]
    return entries.select("image_id", "palette_index", *channels, "n_pixels", F.col("ratio").alias("snr"),
                          F.coalesce(F.col("ratio") >= ratio, F.lit(True)).alias("reached"))


# The same results as DuckDB SQL, used to check the jobs; queries over ``image_frames``; bytes are read from the hex text.
_PIXELS_SQL = """
frames AS (
  SELECT image_id, width, height, n_channels, hex(data) AS hx FROM image_frames
  WHERE n_channels IN (1, 3, 4) AND octet_length(data) = height * width * n_channels
), bytes AS (
  SELECT image_id, width, height, n_channels,
         unnest(regexp_extract_all(hx, '..')) AS h, unnest(range(height * width * n_channels)) AS pos
  FROM frames
), px AS (
  SELECT image_id, width, height, n_channels, pos // n_channels AS i, pos % n_channels AS ch,
         ('0x' || h)::INTEGER AS v
  FROM bytes
), pixels AS (
  SELECT image_id, any_value(width) AS width, any_value(height) AS height,
    (i % any_value(width))::INTEGER AS x, (i // any_value(width))::INTEGER AS y,
    max(CASE WHEN (n_channels = 1 AND ch = 0) OR ch = 2 THEN v END) AS r,
    max(CASE WHEN (n_channels = 1 AND ch = 0) OR ch = 1 THEN v END) AS g,
    max(CASE WHEN ch = 0 THEN v END) AS b,
    coalesce(max(CASE WHEN ch = 3 THEN v END), 255) AS a
  FROM px GROUP BY image_id, i, n_channels
), palette(idx, pr, pg, pb) AS (
  VALUES (0, 0, 0, 0), (1, 0, 0, 128), (2, 0, 64, 0), (3, 0, 64, 128), (4, 0, 128, 0), (5, 0, 128, 128), (6, 0, 192, 0), (7, 0, 192, 128), (8, 64, 0, 0), (9, 64, 0, 128), (10, 64, 64, 0), (11, 64, 64, 128), (12, 64, 128, 0), (13, 64, 128, 128), (14, 64, 192, 0), (15, 64, 192, 128), (16, 128, 0, 0), (17, 128, 0, 128), (18, 128, 64, 0), (19, 128, 64, 128), (20, 128, 128, 0), (21, 128, 128, 128), (22, 128, 192, 0), (23, 128, 192, 128), (24, 192, 0, 0), (25, 192, 0, 128), (26, 192, 64, 0), (27, 192, 64, 128), (28, 192, 128, 0), (29, 192, 128, 128), (30, 192, 192, 0), (31, 192, 192, 128)
)"""

DECODE_IMAGE_PIXELS_SQL = f"WITH {_PIXELS_SQL} SELECT image_id, x, y, r, g, b, a FROM pixels"

PACK_PIXELS_SQL = f"""
WITH {_PIXELS_SQL}
SELECT image_id, x, y, (r::BIGINT * 16777216 + g * 65536 + b * 256 + a)::BIGINT AS rgba FROM pixels
"""

IMAGE_BOX_BLUR_SQL = f"""
WITH {_PIXELS_SQL}, h AS (
  SELECT image_id, x, y,
    sum(r) OVER wx AS sr, sum(g) OVER wx AS sg, sum(b) OVER wx AS sb, sum(a) OVER wx AS sa, count(*) OVER wx AS n
  FROM pixels
  WINDOW wx AS (PARTITION BY image_id, y ORDER BY x RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), v AS (
  SELECT image_id, x, y,
    sum(sr) OVER wy AS tr, sum(sg) OVER wy AS tg, sum(sb) OVER wy AS tb, sum(sa) OVER wy AS ta, sum(n) OVER wy AS n
  FROM h
  WINDOW wy AS (PARTITION BY image_id, x ORDER BY y RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
SELECT image_id, x, y, (tr // n)::INTEGER AS r, (tg // n)::INTEGER AS g, (tb // n)::INTEGER AS b,
       (ta // n)::INTEGER AS a
FROM v
"""

_NEAREST_SQL = """
nearest AS (
  SELECT image_id, x, y, r, g, b,
    arg_min(idx, ((r / 256.0 - pr / 256.0) ** 2 + (g / 256.0 - pg / 256.0) ** 2 + (b / 256.0 - pb / 256.0) ** 2, idx)) AS palette_index,
    min((r / 256.0 - pr / 256.0) ** 2 + (g / 256.0 - pg / 256.0) ** 2 + (b / 256.0 - pb / 256.0) ** 2) AS dist2
  FROM (SELECT p.*, unnest(list_value(0)) AS z FROM pixels p) q JOIN palette ON z = 0
  GROUP BY image_id, x, y, r, g, b
)"""

PIXEL_NEAREST_LATTICE_COLOR_SQL = f"""
WITH {_PIXELS_SQL}, {_NEAREST_SQL}
SELECT image_id, x, y, palette_index::INTEGER AS palette_index, dist2 FROM nearest
"""

LATTICE_PALETTE_SNR_SQL = f"""
WITH {_PIXELS_SQL}, {_NEAREST_SQL}
SELECT image_id, sum(sqrt((r / 256.0) ** 2 + (g / 256.0) ** 2 + (b / 256.0) ** 2)) AS signal,
       sum(sqrt(dist2)) AS noise,
       CASE WHEN sum(sqrt(dist2)) <> 0 THEN sum(sqrt((r / 256.0) ** 2 + (g / 256.0) ** 2 + (b / 256.0) ** 2)) / sum(sqrt(dist2)) END AS snr
FROM nearest GROUP BY image_id
"""

PALETTE_UPDATE_STEP_SQL = f"""
WITH {_PIXELS_SQL}, {_NEAREST_SQL}, stats AS (
  SELECT image_id, palette_index, count(*) AS n, avg(r / 256.0) AS nr, avg(g / 256.0) AS ng, avg(b / 256.0) AS nb
  FROM nearest GROUP BY image_id, palette_index
), entries AS (
  SELECT f.image_id, p.idx, p.pr, p.pg, p.pb
  FROM (SELECT DISTINCT image_id, 0 AS z FROM frames) f JOIN (SELECT *, 0 AS z FROM palette) p ON f.z = p.z
)
SELECT e.image_id, e.idx::INTEGER AS palette_index, coalesce(s.n, 0)::BIGINT AS n_pixels,
       coalesce(s.nr, e.pr / 256.0) AS r, coalesce(s.ng, e.pg / 256.0) AS g, coalesce(s.nb, e.pb / 256.0) AS b
FROM entries e LEFT JOIN stats s ON s.image_id = e.image_id AND s.palette_index = e.idx
"""

PALETTE_STRIDE_SEEDS_SQL = f"""
WITH {_PIXELS_SQL}, numbered AS (
  SELECT image_id, r, g, b, x * height + y AS num, (width * height) // 32 AS d FROM pixels
), picks AS (
  SELECT DISTINCT image_id, d, unnest(range(32)) AS i FROM numbered
)
SELECT p.image_id, p.i::INTEGER AS palette_index, n.r, n.g, n.b
FROM picks p JOIN numbered n ON n.image_id = p.image_id AND n.num = p.d * p.i
"""
