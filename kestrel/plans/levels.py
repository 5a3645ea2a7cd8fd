"""Puzzle-level jobs over ``level_rows``: cells, move graphs of a cell and of a rolling
block, distances from the start and shortest solutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import graph
from kestrel.sources import levels as src


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.level_cells(src.read_level_rows(spark, f"{data_dir}/level_rows.parquet"))


def parse_level_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell of every level: open or closed, and the S/T marker."""
    return _cells(spark, data_dir)


def level_grid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled unit moves between open cells of every level."""
    return graph.grid_edges(_cells(spark, data_dir))


def level_bfs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least number of moves from the level's start to every reachable open cell."""
    return graph.bfs_distances(_cells(spark, data_dir))


def level_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shortest move sequence from start to target of every solvable level."""
    return graph.shortest_paths(_cells(spark, data_dir))


def level_block_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal moves of a rolling two-cell block on every level, with the state it has before and after."""
    return graph.piece_edges(_cells(spark, data_dir), graph.BLOCK_MOVES, graph.BLOCK_FOOTPRINT)


def level_block_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shortest way to roll the block from standing on the start to standing on the target."""
    return graph.piece_solutions(_cells(spark, data_dir), graph.BLOCK_MOVES, graph.BLOCK_FOOTPRINT, "standing")


# The same results as DuckDB SQL, used to check the jobs; queries over ``level_rows``.
_CELLS_SQL = """
lines AS (SELECT DISTINCT level_id, row_no, line FROM level_rows),
sizes AS (SELECT level_id, max(row_no) + 1 AS height, max(length(line)) AS width FROM lines GROUP BY level_id),
rws AS (SELECT level_id, width, unnest(range(height)) AS row FROM sizes),
cls AS (SELECT r.level_id, r.row, l.line, unnest(range(r.width)) AS col
        FROM rws r LEFT JOIN lines l ON l.level_id = r.level_id AND l.row_no = r.row),
cells AS (
  SELECT level_id, row::INTEGER AS row, col::INTEGER AS col,
         coalesce(substr(line, col + 1, 1), '') NOT IN ('', '-') AS open,
         CASE WHEN substr(line, col + 1, 1) IN ('S', 'T') THEN substr(line, col + 1, 1) END AS marker
  FROM cls
)"""

PARSE_LEVEL_CELLS_SQL = f"WITH {_CELLS_SQL} SELECT level_id, row, col, open, marker FROM cells"

LEVEL_GRID_EDGES_SQL = f"""
WITH {_CELLS_SQL},
moves(label, dr, dc) AS (VALUES ('Left', 0, -1), ('Right', 0, 1), ('Up', -1, 0), ('Down', 1, 0)),
src AS (SELECT c.level_id, c.row, c.col, unnest([{{'label': 'Left', 'dr': 0, 'dc': -1}},
        {{'label': 'Right', 'dr': 0, 'dc': 1}}, {{'label': 'Up', 'dr': -1, 'dc': 0}},
        {{'label': 'Down', 'dr': 1, 'dc': 0}}]) AS m FROM cells c WHERE open)
SELECT s.level_id, s.row AS src_row, s.col AS src_col, s.m.label AS label,
       (s.row + s.m.dr)::INTEGER AS dst_row, (s.col + s.m.dc)::INTEGER AS dst_col
FROM src s JOIN cells d ON d.level_id = s.level_id AND d.row = s.row + s.m.dr AND d.col = s.col + s.m.dc
WHERE d.open
"""

# Covered cells of each state, and the places where all of them are open.
LEVEL_BLOCK_MOVES_SQL = f"""
WITH {_CELLS_SQL},
free AS (SELECT level_id, row, col FROM cells WHERE open),
places AS (
  SELECT level_id, row, col, 'standing' AS state FROM free
  UNION ALL
  SELECT a.level_id, a.row, a.col, 'across' FROM free a
  JOIN free b ON b.level_id = a.level_id AND b.row = a.row AND b.col = a.col + 1
  UNION ALL
  SELECT a.level_id, a.row, a.col, 'along' FROM free a
  JOIN free b ON b.level_id = a.level_id AND b.row = a.row + 1 AND b.col = a.col
),
moves(state, label, rows, cols, next_state) AS (VALUES
  ('standing', 'Left', 0, -2, 'across'), ('standing', 'Right', 0, 1, 'across'),
  ('standing', 'Up', -2, 0, 'along'), ('standing', 'Down', 1, 0, 'along'),
  ('across', 'Left', 0, -1, 'standing'), ('across', 'Right', 0, 2, 'standing'),
  ('across', 'Up', -1, 0, 'across'), ('across', 'Down', 1, 0, 'across'),
  ('along', 'Up', -1, 0, 'standing'), ('along', 'Down', 2, 0, 'standing'),
  ('along', 'Left', 0, -1, 'along'), ('along', 'Right', 0, 1, 'along'))
SELECT s.level_id, s.row AS src_row, s.col AS src_col, s.state AS src_state, m.label,
       d.row AS dst_row, d.col AS dst_col, d.state AS dst_state
FROM places s JOIN moves m ON m.state = s.state
JOIN places d ON d.level_id = s.level_id AND d.row = s.row + m.rows AND d.col = s.col + m.cols AND d.state = m.next_state
"""
