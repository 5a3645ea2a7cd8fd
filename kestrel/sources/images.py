"""Decoded image frames to pixel tables.

A frame row carries ``height, width, n_channels`` and row-major bytes in
B, G, R(, A) order.  A frame is valid when it has 1, 3 or 4 channels and
exactly ``height * width * n_channels`` bytes; other frames are quarantined.

Frames are first cut into image rows (each carrying only its own bytes) and
spread over partitions by ``(image_id, y)``, so one very large frame is decoded
by many tasks instead of one.  Bytes are read with binary ``substring``, ``hex``
and ``conv``; no Python runs per pixel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIXEL_COLUMNS = ["image_id", "x", "y", "r", "g", "b", "a"]


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Frames from a Parquet table, or from image files through Spark's image source."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    img = spark.read.format("image").load(path)
    return img.select(
        F.xxhash64("image.origin").alias("image_id"), F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"), F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"))


def frame_reason() -> Column:
    """Why a frame cannot be decoded, or null."""
    n = F.col("n_channels")
    expected = F.col("height").cast("long") * F.col("width").cast("long") * n.cast("long")
    return (
        F.when(~n.isin(1, 3, 4), F.lit("unsupported channel count"))
        .when((F.col("height") < 0) | (F.col("width") < 0), F.lit("negative size"))
        .when(F.octet_length("data") != expected, F.lit("data length does not match height x width x channels"))
    )


def byte_at(data: Column, index: Column) -> Column:
    """Unsigned byte number ``index`` (0-based) of a binary value.

    Binary ``substring`` addresses bytes directly, so each lookup is constant time
    however long the row is.
    """
    return F.conv(F.hex(F.substring(data, index + 1, 1)), 16, 10).cast("int")


def _channels(data: Column, base: Column, n: Column) -> list[Column]:
    blue = byte_at(data, base)
    green = F.when(n >= 3, byte_at(data, base + 1)).otherwise(blue)
    red = F.when(n >= 3, byte_at(data, base + 2)).otherwise(blue)
    alpha = F.when(n == 4, byte_at(data, base + 3)).otherwise(F.lit(255))
    return [red, green, blue, alpha]


def frame_rows(frames: DataFrame) -> DataFrame:
    """One row per image row of each valid frame (with its own bytes), plus one
    row per invalid frame carrying the reason."""
    reason = frame_reason()
    rows = F.when(reason.isNull() & (F.col("height") > 0),
                  F.sequence(F.lit(0), F.col("height") - 1)) \
        .otherwise(F.when(reason.isNotNull(), F.array(F.lit(-1))).otherwise(F.array().cast("array<int>")))
    exploded = frames.select("image_id", "width", "n_channels", "data", reason.alias("reason"),
                             F.explode(rows).alias("y"))
    row_len = F.col("width") * F.col("n_channels")
    return exploded.select(
        "image_id", "width", "n_channels", "reason", "y",
        F.when(F.col("reason").isNull(), F.substring("data", F.col("y") * row_len + 1, row_len))
        .alias("row_bytes"),
    )


def decode_frames(frames: DataFrame, spread: bool = True) -> DataFrame:
    """``kind, image_id, x, y, r, g, b, a, reason``: pixels of valid frames
    (``kind = 'pixel'``) and one ``'quarantine'`` row per invalid frame (x = y = -1).

    The rows leave hash-partitioned by ``(image_id, y)``, which a following
    per-row window (such as the horizontal blur pass) reuses without a shuffle."""
    rows = frame_rows(frames)
    if spread:
        rows = rows.repartition("image_id", "y")
    xs = F.when(F.col("reason").isNull() & (F.col("width") > 0), F.sequence(F.lit(0), F.col("width") - 1)) \
        .otherwise(F.when(F.col("reason").isNotNull(), F.array(F.lit(-1))).otherwise(F.array().cast("array<int>")))
    px = rows.select("image_id", "y", "n_channels", "row_bytes", "reason", F.explode(xs).alias("x"))
    base = F.col("x") * F.col("n_channels")
    ok = F.col("reason").isNull()
    return px.select(
        F.when(ok, "pixel").otherwise("quarantine").alias("kind"),
        "image_id",
        F.col("x").cast("int").alias("x"),
        "y",
        *[F.when(ok, c).alias(c_name) for c, c_name in zip(_channels(F.col("row_bytes"), base, F.col("n_channels")),
                                                              ["r", "g", "b", "a"])],
        "reason",
    )


def decode_pixels(frames: DataFrame) -> DataFrame:
    """Pixels of the valid frames only: ``image_id, x, y, r, g, b, a``."""
    return decode_frames(frames).where(F.col("kind") == "pixel").select(*PIXEL_COLUMNS)


def valid_frames(frames: DataFrame) -> DataFrame:
    """``image_id, width, height, n_channels, data`` of decodable frames."""
    return frames.where(frame_reason().isNull()).select("image_id", "width", "height", "n_channels", "data")


def pixel_at(data: Column, width: Column, n_channels: Column, x: Column, y: Column) -> list[Column]:
    """``r, g, b, a`` of pixel (x, y) read straight from a frame's bytes."""
    return _channels(data, (y * width + x) * n_channels, n_channels)
