"""Jobs over n-body snapshots (``bodies``): bounding boxes, grid cells, quadtree
rollups, escaping bodies and accelerations per star system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import gravity, spatial
from kestrel.session import materialize


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.distinct_points(spark.read.parquet(f"{data_dir}/bodies.parquet"))


def _bodies_for_two_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bodies written once, since the system statistics and the per-body pass
    both read them (the input is then scanned and deduplicated a single time)."""
    return materialize(_bodies(spark, data_dir))


def system_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremes, width, height, centre and enclosing-square side of every system."""
    return spatial.bounding_boxes(_bodies(spark, data_dir))


def body_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every body's cell in the 8 x 8 grid over its system's bounding square."""
    bodies = _bodies_for_two_passes(spark, data_dir)
    cells = spatial.grid_cells(bodies, spatial.group_stats(bodies))
    return cells.select("system_id", "body_id", "cell_x", "cell_y")


def system_spatial_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mass and centre of mass of every non-empty quadtree cell, levels 0 to 3."""
    bodies = _bodies_for_two_passes(spark, data_dir)
    return spatial.spatial_rollup(bodies, spatial.group_stats(bodies))


def escaping_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies to drop as outliers: border cell, far from the centre, receding fast."""
    bodies = _bodies_for_two_passes(spark, data_dir)
    return spatial.escaping_points(bodies, spatial.group_stats(bodies))


def body_accelerations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pull on every body by the others of its system, as a vector and as the sum of strengths."""
    bodies = _bodies_for_two_passes(spark, data_dir)
    return gravity.accelerations(bodies, spatial.group_stats(bodies))


# The same results as DuckDB SQL, used to check the jobs; queries over ``bodies``.
_STATS_SQL = """
b AS (SELECT DISTINCT * FROM bodies),
s AS (
  SELECT system_id, count(*) AS n_bodies, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
         greatest(max(x) - min(x), max(y) - min(y)) AS size, sum(mass) AS m,
         sum(mass * x) AS smx, sum(mass * y) AS smy
  FROM b GROUP BY system_id
)"""

SYSTEM_BOUNDING_BOX_SQL = f"""
WITH {_STATS_SQL}
SELECT system_id, n_bodies::BIGINT AS n_bodies, min_x, max_x, min_y, max_y,
       max_x - min_x AS width, max_y - min_y AS height,
       min_x + (max_x - min_x) / 2 AS centre_x, min_y + (max_y - min_y) / 2 AS centre_y, size
FROM s
"""

BODY_GRID_CELLS_SQL = f"""
WITH {_STATS_SQL}
SELECT b.system_id, b.body_id,
  (CASE WHEN s.size > 0 THEN least(greatest(floor((b.x - s.min_x) / (s.size / 8)), 0), 7) ELSE 0 END)::INTEGER AS cell_x,
  (CASE WHEN s.size > 0 THEN least(greatest(floor((b.y - s.min_y) / (s.size / 8)), 0), 7) ELSE 0 END)::INTEGER AS cell_y
FROM b JOIN s USING (system_id)
"""

SYSTEM_SPATIAL_ROLLUP_SQL = f"""
WITH {_STATS_SQL},
c0 AS (
  SELECT b.system_id, b.mass, b.x, b.y, s.min_x, s.min_y, s.size, unnest([0, 1, 2, 3]) AS level
  FROM b JOIN s USING (system_id)
),
c AS (
  SELECT system_id, level, min_x, min_y, size / pow(2, level) AS side, mass, x, y,
    (CASE WHEN size > 0 THEN least(greatest(floor((x - min_x) / (size / pow(2, level))), 0),
                                   pow(2, level) - 1) ELSE 0 END)::INTEGER AS cell_x,
    (CASE WHEN size > 0 THEN least(greatest(floor((y - min_y) / (size / pow(2, level))), 0),
                                   pow(2, level) - 1) ELSE 0 END)::INTEGER AS cell_y
  FROM c0
)
SELECT system_id, level::INTEGER AS level, cell_x, cell_y, count(*)::BIGINT AS n_bodies, sum(mass) AS total_mass,
       CASE WHEN sum(mass) <> 0 THEN sum(mass * x) / sum(mass) ELSE any_value(min_x) + (cell_x + 0.5) * any_value(side) END AS mass_x,
       CASE WHEN sum(mass) <> 0 THEN sum(mass * y) / sum(mass) ELSE any_value(min_y) + (cell_y + 0.5) * any_value(side) END AS mass_y
FROM c GROUP BY system_id, level, cell_x, cell_y
"""

ESCAPING_BODIES_SQL = f"""
WITH {_STATS_SQL},
j AS (
  SELECT b.*, s.min_x, s.min_y, s.size, s.m, s.smx / s.m AS cx, s.smy / s.m AS cy
  FROM b JOIN s USING (system_id) WHERE s.m <> 0
),
k AS (
  SELECT *, sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)) AS d,
    (CASE WHEN size > 0 THEN least(greatest(floor((x - min_x) / (size / 8)), 0), 7) ELSE 0 END) AS gx,
    (CASE WHEN size > 0 THEN least(greatest(floor((y - min_y) / (size / 8)), 0), 7) ELSE 0 END) AS gy
  FROM j
)
SELECT system_id, body_id, d, ((x - cx) * vx + (y - cy) * vy) / d AS radial_speed
FROM k
WHERE d > 0 AND (gx IN (0, 7) OR gy IN (0, 7)) AND d > 0.5 * size
  AND ((x - cx) * vx + (y - cy) * vy) / d > 2 * sqrt(2 * 100 * m / d)
"""

# Exact values from all pairs; the job's may differ by 5 % of ``pull``.
BODY_ACCELERATIONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bodies),
p AS (
  SELECT a.body_id, o.x - a.x AS dx, o.y - a.y AS dy, o.mass AS m, sqrt(pow(o.x - a.x, 2) + pow(o.y - a.y, 2)) AS d
  FROM b a JOIN b o ON a.system_id = o.system_id AND a.body_id <> o.body_id
  WHERE sqrt(pow(o.x - a.x, 2) + pow(o.y - a.y, 2)) > 1
),
t AS (SELECT body_id, sum(100 * m * dx / pow(d, 3)) AS ax, sum(100 * m * dy / pow(d, 3)) AS ay, sum(100 * m / pow(d, 2)) AS pull
      FROM p GROUP BY body_id)
SELECT system_id, body_id, coalesce(ax, 0) AS ax, coalesce(ay, 0) AS ay, coalesce(pull, 0) AS pull FROM b LEFT JOIN t USING (body_id)
"""
