"""Shortest ways through move graphs of any size, searched tile by tile.

A graph is a table ``level_id, src, label, dst`` whose nodes carry their place on a grid
(see ``node``).  Every level is cut into square tiles, and each tile is searched in one
task.  What a tile finds at its border is handed to its neighbours, until nothing there
gets shorter: the number of rounds is that of the borders a way crosses, not of its
moves, and no task holds more than a tile.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import job_dir, write_table

# Functions of this module run inside Python workers; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE = 512  # rows and columns
FAR = np.iinfo(np.int64).max
ENTRY = "level_id long, tile long, node long, label string, next long, hops long"
STEP = "level_id long, tile long, node long, hops long, label string, next long"
WALK = "level_id long, part int, moves array<string>, next long"


def node(row: Column, col: Column, state: Column | int = 0) -> Column:
    """Number of a node: its row, then 24 bits for the column and 8 for the state."""
    state = state if isinstance(state, Column) else F.lit(state)
    return F.shiftleft(row.cast("long"), 32) + F.shiftleft(col.cast("long"), 8) + state.cast("long")


def node_row(code: Column) -> Column:
    return F.shiftright(code, 32).cast("int")


def node_col(code: Column) -> Column:
    return F.shiftright(code.bitwiseAND(F.lit(0xFFFFFFFF)), 8).cast("int")


def tile_of(code: Column, size: int) -> Column:
    return F.shiftleft(F.floor(node_row(code) / size), 32) + F.floor(node_col(code) / size)


def _tiles(codes: np.ndarray, size: int) -> np.ndarray:
    return (codes >> 32) // size << 32 | ((codes & 0xFFFFFFFF) >> 8) // size


def _tile_hops(src: np.ndarray, dst: np.ndarray, entry: np.ndarray, hops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of a tile and their least moves to a goal, given those of the ``entry`` nodes."""
    nodes = np.unique(np.concatenate([src, dst, entry]))
    src, dst, entry = (np.searchsorted(nodes, codes) for codes in (src, dst, entry))
    least = np.full(len(nodes), FAR)
    np.minimum.at(least, entry, hops)
    by_dst = np.argsort(dst, kind="stable")
    src, first = src[by_dst], np.searchsorted(dst[by_dst], np.arange(len(nodes) + 1))
    waiting = np.unique(least[entry])
    frontier, now, at = entry[:0], 0, 0
    while at < len(waiting) or len(frontier):
        if not len(frontier):
            now = waiting[at]
        if at < len(waiting) and waiting[at] == now:
            frontier, at = np.union1d(frontier, entry[least[entry] == now]), at + 1
        counts = first[frontier + 1] - first[frontier]
        edges = np.repeat(first[frontier] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        frontier = np.unique(src[edges][least[src[edges]] > now + 1])
        now += 1
        least[frontier] = now
    return nodes, least


def _searched(edges: pa.Table, entries: pa.Table, size: int):
    """A tile's edges as arrays, which of them begin in it, and its nodes with their least moves."""
    src, dst = edges["src"].to_numpy(), edges["dst"].to_numpy()
    entry, hops = entries["node"].to_numpy(), entries["hops"].to_numpy()
    inside = _tiles(src, size) == _tiles(dst, size)
    return src, dst, inside, *_tile_hops(src[inside], dst[inside], entry, hops)


def _messages(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(edges: pa.Table, entries: pa.Table) -> pa.Table:
        """Moves that lead into the tile from others, with the least number of moves they begin."""
        src, dst, inside, nodes, least = _searched(edges, entries, size)
        place = np.minimum(np.searchsorted(nodes, dst), len(nodes) - 1)
        known = (nodes[place] == dst) & (least[place] < FAR) if len(nodes) else np.zeros(len(dst), bool)
        sent = np.flatnonzero(~inside & known)
        return pa.table([edges["level_id"].take(sent), pa.array(_tiles(src[sent], size)), pa.array(src[sent]),
                         edges["label"].take(sent), pa.array(dst[sent]), pa.array(least[place[sent]] + 1)],
                        names=["level_id", "tile", "node", "label", "next", "hops"])

    return send


def _steps(size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def settle(edges: pa.Table, entries: pa.Table) -> pa.Table:
        """Every node that reaches a goal, with the smallest label among its shortest ways."""
        src, dst, inside, nodes, least = _searched(edges, entries, size)
        begin = np.concatenate([src[inside], entries["node"].to_numpy()])
        end = np.concatenate([dst[inside], entries["next"].fill_null(-1).to_numpy()])
        ahead = np.concatenate([least[np.searchsorted(nodes, dst[inside])], entries["hops"].to_numpy() - 1])
        labels = pa.chunked_array([*edges["label"].filter(pa.array(inside)).chunks, *entries["label"].chunks],
                                  pa.string()).combine_chunks().dictionary_encode()
        rank = np.argsort(np.argsort(np.array(labels.dictionary.to_pylist(), object))) if len(labels.dictionary) else []
        order = np.append(rank, len(labels.dictionary)).astype(np.int64)[
            labels.indices.fill_null(len(labels.dictionary)).to_numpy()]
        place = np.searchsorted(nodes, begin)
        shortest = np.flatnonzero((least[place] < FAR) & (ahead == least[place] - 1))
        shortest = shortest[np.lexsort((order[shortest], place[shortest]))]
        shortest = shortest[np.diff(place[shortest], prepend=-1) != 0]
        level = (edges if len(edges) else entries)["level_id"][0].as_py()
        codes, goal = begin[shortest], least[place[shortest]] == 0
        return pa.table([pa.array(np.full(len(codes), level)), pa.array(_tiles(codes, size)), pa.array(codes),
                         pa.array(least[place[shortest]]), labels.take(pa.array(shortest)).cast(pa.string()),
                         pa.array(end[shortest], mask=goal)],
                        names=["level_id", "tile", "node", "hops", "label", "next"])

    return settle


def steps_to(edges: DataFrame, goals: DataFrame, size: int = TILE) -> DataFrame:
    """Least number of moves from every node to its level's nearest goal, and the first of them.

    ``edges`` has ``level_id, src, label, dst`` and ``goals`` ``level_id, node``.  Returns
    ``level_id, tile, node, hops, label, next`` for the nodes that reach a goal; among
    equally short ways the move with the smallest label counts, and goals have none.
    """
    folder = job_dir(edges.sparkSession, "steps")
    edges = write_table(edges.select("level_id", "src", "label", "dst", tile_of(F.col("dst"), size).alias("tile")),
                        f"{folder}/edges")
    entries = goals.select("level_id", tile_of(F.col("node"), size).alias("tile"), "node",
                           F.lit(None).cast("string").alias("label"), F.lit(None).cast("long").alias("next"),
                           F.lit(0).cast("long").alias("hops"))
    if not edges.where(tile_of(F.col("src"), size) != F.col("tile")).isEmpty():
        entries = _settled_borders(edges, write_table(entries, f"{folder}/goals"), folder, size)
    return edges.groupBy("level_id", "tile").cogroup(entries.groupBy("level_id", "tile")).applyInArrow(_steps(size), STEP)


def _settled_borders(edges: DataFrame, entries: DataFrame, folder: str, size: int) -> DataFrame:
    """The goals and, for each move that leaves a tile, the least number of moves it begins."""
    move, fresh, turn = ["level_id", "tile", "node", "label", "next"], entries, 0
    while not fresh.isEmpty():
        touched = fresh.select("level_id", "tile").distinct()
        sent = edges.join(touched, ["level_id", "tile"], "left_semi").groupBy("level_id", "tile").cogroup(
            entries.join(touched, ["level_id", "tile"], "left_semi").groupBy("level_id", "tile")
        ).applyInArrow(_messages(size), ENTRY)
        # tables of borders are far larger than their files, by which Spark would gather them on the driver
        known = entries.select(*move, F.col("hops").alias("known")).hint("merge")
        fresh = write_table(sent.join(known, move, "left").where("known IS NULL OR hops < known").drop("known"),
                            f"{folder}/fresh-{turn}")
        entries = write_table(entries.unionByName(fresh).groupBy(*move).agg(F.min("hops").alias("hops")),
                              f"{folder}/entries-{turn}")
        turn += 1
    return entries


def _walk(steps: pa.Table, places: pa.Table) -> pa.Table:
    """Follow the steps from each place to the goal or out of the tile."""
    codes = steps["node"].to_numpy()
    order = np.argsort(codes)
    codes, after = codes[order], steps["next"].fill_null(-1).to_numpy()[order]
    labels = steps["label"].combine_chunks().dictionary_encode()
    names, label = labels.dictionary.to_pylist(), labels.indices.fill_null(-1).to_numpy()[order]
    at = np.minimum(np.searchsorted(codes, after), max(len(codes) - 1, 0))
    at = np.where(codes[at] == after, at, -1).tolist() if len(codes) else []
    found = []
    for place in places.to_pylist():
        here = int(np.searchsorted(codes, place["node"]))
        if here == len(codes) or codes[here] != place["node"]:
            continue  # no way from here
        moves, last = [], here
        while here >= 0 and after[here] >= 0:
            moves.append(names[label[here]])
            last, here = here, at[here]
        found.append((place["level_id"], place["part"], moves, None if here >= 0 else int(after[last])))
    columns = list(zip(*found)) or [()] * 4
    kinds = (pa.int64(), pa.int32(), pa.list_(pa.string()), pa.int64())
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    names=["level_id", "part", "moves", "next"])


def ways_to(edges: DataFrame, starts: DataFrame, goals: DataFrame, size: int = TILE) -> DataFrame:
    """``level_id, n_moves, moves``: a shortest way from each level's start to its nearest goal.

    ``starts`` has one ``node`` per ``level_id``.  Among equally short ways the one whose
    list of labels is smallest counts; levels without a way have no row.
    """
    folder = job_dir(edges.sparkSession, "ways")
    steps = write_table(steps_to(edges, goals, size), f"{folder}/steps")
    places = starts.select("level_id", "node", F.lit(0).alias("part"))
    parts, turn = [], 0
    while True:
        here = places.withColumn("tile", tile_of(F.col("node"), size))
        walked = write_table(
            steps.join(here, ["level_id", "tile"], "left_semi").groupBy("level_id", "tile")
            .cogroup(here.groupBy("level_id", "tile")).applyInArrow(_walk, WALK), f"{folder}/walked-{turn}")
        parts.append(f"{folder}/walked-{turn}")
        places = walked.where("next IS NOT NULL").select("level_id", F.col("next").alias("node"), F.col("part") + 1)
        places = places.toDF("level_id", "node", "part")
        turn += 1
        if places.isEmpty():
            break
    walked = edges.sparkSession.read.schema(WALK).parquet(*parts)
    ordered = walked.groupBy("level_id").agg(F.array_sort(F.collect_list(F.struct("part", "moves"))).alias("parts"))
    moves = F.flatten(F.col("parts.moves"))
    return ordered.select("level_id", F.size(moves).alias("n_moves"), moves.alias("moves"))
