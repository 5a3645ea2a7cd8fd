import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import raster
from kestrel.plans import images
from kestrel.sources import images as src
from tests.oracle import assert_same


def _frame(spark, rows):
    return spark.createDataFrame(rows, "image_id long, origin string, height int, width int, "
                                       "n_channels int, mode int, data binary")


def test_decode_channels_and_quarantine(spark):
    bgra = bytes([1, 2, 3, 200, 10, 20, 30, 255])
    rows = [(1, "a", 1, 2, 4, 24, bytearray(bgra)), (2, "b", 1, 1, 3, 16, bytearray([5, 6, 7])),
            (3, "c", 1, 1, 1, 0, bytearray([9])), (4, "d", 2, 2, 3, 16, bytearray([1, 2]))]
    out = src.decode_frames(_frame(spark, rows)).collect()
    px = sorted((r.image_id, r.x, r.y, r.r, r.g, r.b, r.a) for r in out if r.kind == "pixel")
    assert px == [(1, 0, 0, 3, 2, 1, 200), (1, 1, 0, 30, 20, 10, 255), (2, 0, 0, 7, 6, 5, 255), (3, 0, 0, 9, 9, 9, 255)]
    assert [r.image_id for r in out if r.kind == "quarantine"] == [4]


def test_pack_roundtrip(spark):
    df = spark.createDataFrame([(255, 128, 1, 255), (0, 0, 0, 0)], "r int, g int, b int, a int")
    packed = df.select(raster.pack_rgba(*[F.col(c) for c in "rgba"]).alias("p"))
    vals = [r.p for r in packed.collect()]
    assert vals == [255 * 16777216 + 128 * 65536 + 256 + 255, 0]
    back = packed.select(*raster.unpack_rgba(F.col("p"))).collect()
    assert [tuple(r) for r in back] == [(255, 128, 1, 255), (0, 0, 0, 0)]


def test_box_blur_small(spark):
    rows = [(1, x, y, v, v, v, v) for y, line in enumerate([[0, 1, 2], [3, 4, 5], [6, 7, 8]])
            for x, v in enumerate(line)]
    px = spark.createDataFrame(rows, "image_id long, x int, y int, r int, g int, b int, a int")
    got = {(r.x, r.y): r.r for r in raster.box_blur(px, 1).collect()}
    assert [[got[(x, y)] for x in range(3)] for y in range(3)] == [[2, 2, 3], [3, 4, 4], [5, 5, 6]]
    same = sorted(map(tuple, raster.box_blur(px, 0).collect()))
    assert same == sorted(rows)


def test_lattice():
    pal = raster.lattice_palette(32)
    assert pal[0] == (0, 0, 0) and pal[1] == (0, 0, 128) and len(pal) == 32


def test_jobs_match_duckdb(spark, sf001):
    for name in ["decode_image_pixels", "pack_pixels", "image_box_blur", "pixel_nearest_lattice_color",
                 "lattice_palette_snr", "palette_update_step", "palette_stride_seeds"]:
        assert_same(getattr(images, name)(spark, sf001), getattr(images, name.upper() + "_SQL"), sf001, digits=6)


def _brute_palette(pix, k=32, eta=0.001, ratio=None):
    """Palette of one image by the rules alone, its pixels per entry and its ratio."""
    pts = [(r / 256, g / 256, b / 256) for _, _, r, g, b in sorted(pix)]
    n = len(pts)
    cands = []
    for R in range(0, 256, 32):
        for G in range(0, 256, 32):
            for B in range(0, 256, 32):
                inside = [p for p in pts if R / 255 <= p[0] <= (R + 32) / 255 and G / 255 <= p[1] <= (G + 32) / 255
                          and B / 255 <= p[2] <= (B + 32) / 255]
                m = len(inside)
                c = 3 * k * m // n
                if c >= 1:
                    cands += [inside[j * (m // c)] for j in range(c)]
    means = [cands[i * len(cands) // k] for i in range(k)]
    while True:
        groups = {}
        for p in pts:
            best = min(range(k), key=lambda i: (sum((a - b) ** 2 for a, b in zip(p, means[i])), i))
            groups.setdefault(best, []).append(p)
        new = [tuple(sum(v) / len(groups[i]) for v in zip(*groups[i])) if i in groups else means[i] for i in range(k)]
        moves = [sum((a - b) ** 2 for a, b in zip(o, m)) for o, m in zip(means, new)]
        means = new
        nearest = [min((sum((a - b) ** 2 for a, b in zip(p, m)), i) for i, m in enumerate(means)) for p in pts]
        noise = sum(math.sqrt(d) for d, _ in nearest)
        reached = sum(math.hypot(*p) for p in pts) / noise if noise else None
        if all(mv < eta for mv in moves) or (ratio and (reached is None or reached >= ratio)):
            return means, [sum(i == at for _, i in nearest) for at in range(k)], reached


def _brute_quantize(pix, k=32):
    means, _, _ = _brute_palette(pix, k)
    out = {}
    for x, y, r, g, b in pix:
        p = (r / 256, g / 256, b / 256)
        best = min(range(k), key=lambda i: (sum((a - c) ** 2 for a, c in zip(p, means[i])), i))
        out[(x, y)] = tuple(min(255, int(256 * v)) for v in means[best])
    return out


def test_quantize_matches_brute_force(spark):
    import random
    from kestrel.operators import palette
    rnd = random.Random(5)
    pix = [(x, y, rnd.randrange(256), rnd.randrange(0, 256, 17), (x * 40) % 256) for x in range(12) for y in range(9)]
    df = spark.createDataFrame([(1, x, y, r, g, b, 255) for x, y, r, g, b in pix],
                               "image_id long, x int, y int, r int, g int, b int, a int")
    seeds = palette.density_seeds(df)
    fitted = palette.fit_palettes(df, seeds)
    got = {(r.x, r.y): (r.r, r.g, r.b) for r in palette.repaint(df, fitted).collect()}
    assert got == _brute_quantize(pix)


@pytest.mark.parametrize("whole_image", [10**6, 0])
def test_palette_to_ratio(spark, whole_image):
    import random
    from kestrel.operators import palette
    rnd = random.Random(9)
    images = {
        1: [(x, y, rnd.randrange(256), rnd.randrange(256), 7 * y) for x in range(20) for y in range(20)],
        2: [(x, y, 16 * x, 200, 30) for x in range(6) for y in range(8)],  # fewer colours than entries
        3: [(x, y, rnd.choice([20, 25, 200]), 90, rnd.randrange(60)) for x in range(30) for y in range(9)],
    }
    rows = [(i, x, y, r, g, b, 255) for i, pix in images.items() for x, y, r, g, b in pix]
    df = spark.createDataFrame(rows, "image_id long, x int, y int, r int, g int, b int, a int")
    for ratio in (40, 12):
        fitted = palette.fit_palettes(df, palette.density_seeds(df), 1 / 65536, ratio, whole_image).collect()
        assert len(fitted) == 3
        for row in fitted:
            means, counts, reached = _brute_palette(images[row.image_id], eta=1 / 65536, ratio=ratio)
            assert row.palette == pytest.approx([v for m in means for v in m]) and row.counts == counts
            assert row.ratio == (reached and pytest.approx(reached))


def test_palette_job_covers_every_pixel(spark, sf001):
    entries = images.image_palette_to_ratio(spark, sf001).toPandas()
    pixels = images.decode_image_pixels(spark, sf001).groupBy("image_id").count().toPandas()
    assert (entries.groupby("image_id").size() == 32).all()
    assert entries.groupby("image_id").n_pixels.sum().to_dict() == dict(zip(pixels["image_id"], pixels["count"]))
