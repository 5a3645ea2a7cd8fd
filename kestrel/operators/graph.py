"""Move graphs over grid cells, and searches on them.

An edge table holds the moves of a move table at every place where they are legal.  The
move table is plain data: unit moves of a single cell, or moves of pieces that have several states
and cover several cells.  Searches on these tables are in ``search``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators import search

# The four unit moves: label, row change, column change.
UNIT_MOVES = [("Left", 0, -1), ("Right", 0, 1), ("Up", -1, 0), ("Down", 1, 0)]


class Move(NamedTuple):
    """A move of a piece in ``state``: its place changes by ``rows`` and ``cols``, its state to ``next_state``."""

    state: str
    label: str
    rows: int
    cols: int
    next_state: str


# A block of two cells that rolls over its edges.  The cells it covers, from its place.
BLOCK_FOOTPRINT = {"standing": [(0, 0)], "across": [(0, 0), (0, 1)], "along": [(0, 0), (1, 0)]}
BLOCK_MOVES = [
    Move("standing", "Left", 0, -2, "across"), Move("standing", "Right", 0, 1, "across"),
    Move("standing", "Up", -2, 0, "along"), Move("standing", "Down", 1, 0, "along"),
    Move("across", "Left", 0, -1, "standing"), Move("across", "Right", 0, 2, "standing"),
    Move("across", "Up", -1, 0, "across"), Move("across", "Down", 1, 0, "across"),
    Move("along", "Up", -1, 0, "standing"), Move("along", "Down", 2, 0, "standing"),
    Move("along", "Left", 0, -1, "along"), Move("along", "Right", 0, 1, "along"),
]


def _legal_moves(cells: DataFrame, moves: Sequence[tuple[dict, set[tuple[int, int]]]]) -> DataFrame:
    """``level_id, row, col, move``: each move wherever all cells that it needs are open.

    A move is its own columns and the cells it needs, as offsets from the piece's place.  Each
    open cell sets its bit in all places that may need it, so that places meet their cells in
    one aggregation: cells are many more than the lines they were cut from, and joining them
    would gather them on the driver whenever Spark takes them for as small as the lines.
    """
    offsets = sorted(set().union(*[needed for _, needed in moves]))
    bits = {offset: (at // 63, 1 << at % 63) for at, offset in enumerate(offsets)}
    parts = range(1 + (len(offsets) - 1) // 63)

    def mask(needed, part: int) -> int:
        return sum(bits[offset][1] for offset in needed if bits[offset][0] == part)

    votes = F.array(*[F.struct(F.lit(rows).alias("rows"), F.lit(cols).alias("cols"), *[
        F.lit(mask([(rows, cols)], part)).cast("long").alias(f"open_{part}") for part in parts]) for rows, cols in offsets])
    places = cells.where("open").select("level_id", "row", "col", F.explode(votes).alias("vote")).groupBy(
        "level_id", (F.col("row") - F.col("vote.rows")).alias("row"), (F.col("col") - F.col("vote.cols")).alias("col")
    ).agg(*[F.bit_or(f"vote.open_{part}").alias(f"open_{part}") for part in parts])
    table = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in move.items()], *[
        F.lit(mask(needed, part)).cast("long").alias(f"needs_{part}") for part in parts]) for move, needed in moves])
    legal = reduce(Column.__and__, [F.expr(f"open_{part} & move.needs_{part} = move.needs_{part}") for part in parts])
    return places.withColumn("move", F.explode(table)).where(legal).select("level_id", "row", "col", "move")


def grid_edges(cells: DataFrame, moves=UNIT_MOVES) -> DataFrame:
    """``level_id, src_row, src_col, label, dst_row, dst_col`` for every legal move:
    both cells open and inside the level."""
    legal = _legal_moves(cells, [({"label": label, "rows": rows, "cols": cols}, {(0, 0), (rows, cols)})
                                 for label, rows, cols in moves])
    return legal.select("level_id", F.col("row").alias("src_row"), F.col("col").alias("src_col"), "move.label",
                        (F.col("row") + F.col("move.rows")).alias("dst_row"),
                        (F.col("col") + F.col("move.cols")).alias("dst_col"))


def expand_frontier(frontier: DataFrame, edges: DataFrame, visited: DataFrame) -> DataFrame:
    """One hop of a level-synchronous search as Spark joins.

    ``frontier`` holds ``level_id, row, col, path`` (labels so far), ``edges`` the
    move graph and ``visited`` the ``level_id, row, col`` already reached.  Returns
    the newly reached cells, each with its smallest extended path.
    """
    stepped = frontier.join(
        edges.withColumnRenamed("src_row", "row").withColumnRenamed("src_col", "col"), ["level_id", "row", "col"]
    ).select("level_id", F.col("dst_row").alias("row"), F.col("dst_col").alias("col"),
             F.concat("path", F.array("label")).alias("path"))
    fresh = stepped.join(visited, ["level_id", "row", "col"], "left_anti")
    return fresh.groupBy("level_id", "row", "col").agg(F.min("path").alias("path"))


def piece_edges(cells: DataFrame, moves: Sequence[Move], footprint: Mapping[str, Sequence[tuple[int, int]]]) -> DataFrame:
    """Every legal move of a piece: ``level_id, src_row, src_col, src_state, label, dst_row, dst_col, dst_state``.

    ``footprint`` gives the cells that each state covers, as row and column offsets from
    the piece's place.  A move is legal if all cells covered before and after it are open.
    """
    legal = _legal_moves(cells, [(move._asdict(), {*footprint[move.state]} | {
        (move.rows + rows, move.cols + cols) for rows, cols in footprint[move.next_state]}) for move in moves])
    return legal.select(
        "level_id", F.col("row").alias("src_row"), F.col("col").alias("src_col"), F.col("move.state").alias("src_state"),
        "move.label", (F.col("row") + F.col("move.rows")).alias("dst_row"),
        (F.col("col") + F.col("move.cols")).alias("dst_col"), F.col("move.next_state").alias("dst_state"))


def _first_marked(cells: DataFrame, marker: str) -> DataFrame:
    """``level_id, node`` of each level's first cell with the marker, by row, then column."""
    return cells.where(F.col("marker") == marker).groupBy("level_id").agg(F.min(F.struct("row", "col")).alias("at")) \
        .select("level_id", search.node(F.col("at.row"), F.col("at.col")).alias("node"))


def _coded(edges: DataFrame) -> DataFrame:
    """Unit moves as edges between node numbers."""
    return edges.select("level_id", search.node(F.col("src_row"), F.col("src_col")).alias("src"), "label",
                        search.node(F.col("dst_row"), F.col("dst_col")).alias("dst"))


def bfs_distances(cells: DataFrame) -> DataFrame:
    """``level_id, row, col, hops``: open cells reachable from the level's first ``S``."""
    backwards = _coded(grid_edges(cells)).select("level_id", F.col("dst").alias("src"), "label", F.col("src").alias("dst"))
    steps = search.steps_to(backwards, _first_marked(cells, "S"))
    return steps.select("level_id", search.node_row(F.col("node")).alias("row"),
                        search.node_col(F.col("node")).alias("col"), F.col("hops").cast("int").alias("hops"))


def shortest_paths(cells: DataFrame) -> DataFrame:
    """``level_id, n_moves, moves``: a shortest move sequence from the first ``S`` to the
    first ``T``; among equally short ones, the smallest label list."""
    return search.ways_to(_coded(grid_edges(cells)), _first_marked(cells, "S"), _first_marked(cells, "T"))


def piece_solutions(cells: DataFrame, moves: Sequence[Move], footprint: Mapping[str, Sequence[tuple[int, int]]],
                    upright: str) -> DataFrame:
    """As ``shortest_paths`` for a piece that has to begin and end in the state ``upright``.

    The state must cover the piece's own place alone.
    """
    states = [upright, *sorted(footprint.keys() - {upright})]  # numbered from 0, as the marked cells' nodes are
    number = F.create_map(*[F.lit(part) for at, state in enumerate(states) for part in (state, at)])
    edges = piece_edges(cells, moves, footprint)
    coded = edges.select(
        "level_id", search.node(F.col("src_row"), F.col("src_col"), number[F.col("src_state")]).alias("src"), "label",
        search.node(F.col("dst_row"), F.col("dst_col"), number[F.col("dst_state")]).alias("dst"))
    return search.ways_to(coded, _first_marked(cells, "S"), _first_marked(cells, "T"))
