import random

from kestrel.operators import graph, search
from kestrel.plans import levels
from kestrel.sources import levels as src
from tests.oracle import assert_same


def _rows(spark, level_lines):
    rows = [(lid, i, line) for lid, lines in level_lines.items() for i, line in enumerate(lines) if line is not None]
    return spark.createDataFrame(rows, "level_id long, row_no int, line string")


def test_cells_ragged_and_missing(spark):
    cells = src.level_cells(_rows(spark, {1: ["So-", "o", None, "oT"]})).collect()
    got = {(r.row, r.col): (r.open, r.marker) for r in cells}
    assert len(got) == 12
    assert got[(0, 0)] == (True, "S") and got[(0, 2)] == (False, None) and got[(1, 1)] == (False, None)
    assert got[(2, 0)] == (False, None) and got[(3, 1)] == (True, "T")


def test_search(spark):
    grid = {
        1: ["Sooo", "-o-o", "oooT"],     # two shortest paths of 5: pick the smaller label list
        2: ["So-T"],                     # unreachable
        3: ["oooo"],                     # no start
        4: ["S"],                        # start without target
    }
    cells = src.level_cells(_rows(spark, grid))
    paths = {r.level_id: (r.n_moves, list(r.moves)) for r in graph.shortest_paths(cells).collect()}
    assert paths == {1: (5, ["Right", "Down", "Down", "Right", "Right"])}
    dist = {(r.level_id, r.row, r.col): r.hops for r in graph.bfs_distances(cells).collect()}
    assert dist[(1, 2, 3)] == 5 and dist[(1, 0, 0)] == 0 and (2, 0, 3) not in dist
    assert dist[(4, 0, 0)] == 0 and not any(k[0] == 3 for k in dist)


def test_bfs_consistent_with_edges(spark, sf001):
    d = {(r.level_id, r.row, r.col): r.hops for r in levels.level_bfs_distances(spark, sf001).collect()}
    edges = levels.level_grid_edges(spark, sf001).collect()
    for e in edges:
        a, b = (e.level_id, e.src_row, e.src_col), (e.level_id, e.dst_row, e.dst_col)
        if a in d:
            assert b in d and abs(d[a] - d[b]) <= 1
    paths = levels.level_shortest_paths(spark, sf001).collect()
    assert paths and all(len(p.moves) == p.n_moves for p in paths)


def test_jobs_match_duckdb(spark, sf001):
    assert_same(levels.parse_level_cells(spark, sf001), levels.PARSE_LEVEL_CELLS_SQL, sf001)
    assert_same(levels.level_grid_edges(spark, sf001), levels.LEVEL_GRID_EDGES_SQL, sf001)
    assert_same(levels.level_block_moves(spark, sf001), levels.LEVEL_BLOCK_MOVES_SQL, sf001)


def test_expand_frontier_matches_search(spark):
    from pyspark.sql import functions as F
    cells = src.level_cells(_rows(spark, {1: ["Sooo", "-o-o", "oooT"]}))
    edges = graph.grid_edges(cells)
    frontier = spark.createDataFrame([(1, 0, 0)], "level_id long, row int, col int") \
        .withColumn("path", F.array().cast("array<string>"))
    visited = frontier.select("level_id", "row", "col")
    hops = {}
    depth = 0
    while not frontier.isEmpty():
        for r in frontier.collect():
            hops[(r.row, r.col)] = depth
        frontier = graph.expand_frontier(frontier, edges, visited).cache()
        visited = visited.unionByName(frontier.select("level_id", "row", "col")).cache()
        depth += 1
    bfs = {(r.row, r.col): r.hops for r in graph.bfs_distances(cells).collect()}
    assert hops == bfs


def _block_ways(lines):
    """Shortest ways of the rolling block by trying every move from every place reached."""
    free = {(r, c) for r, line in enumerate(lines) for c, mark in enumerate(line) if mark != "-"}
    marked = {mark: min((r, c) for r, c in free if lines[r][c] == mark) for mark in "ST"}
    reached, ways = set(), {(*marked["S"], "standing"): []}
    while ways:
        if (*marked["T"], "standing") in ways:
            return ways[*marked["T"], "standing"]
        reached |= ways.keys()
        further = {}
        for (row, col, state), moves in ways.items():
            for move in graph.BLOCK_MOVES:
                place = (row + move.rows, col + move.cols, move.next_state)
                covered = {(place[0] + r, place[1] + c) for r, c in graph.BLOCK_FOOTPRINT[move.next_state]}
                if move.state == state and covered <= free and place not in reached:
                    further[place] = min(further.get(place, ["~"]), moves + [move.label])
        ways = further
    return None


def test_rolling_block(spark):
    draw = random.Random(4)
    grids = {}
    for level in range(30):
        rows, cols = draw.randint(3, 9), draw.randint(3, 12)
        lines = [[draw.choice("oooooo-") for _ in range(cols)] for _ in range(rows)]
        lines[draw.randrange(rows - 1)][0], lines[rows - 1][draw.randrange(cols)] = "S", "T"
        grids[level] = ["".join(line) for line in lines]
    cells = src.level_cells(_rows(spark, grids)).cache()
    expected = {level: _block_ways(lines) for level, lines in grids.items()}
    found = graph.piece_solutions(cells, graph.BLOCK_MOVES, graph.BLOCK_FOOTPRINT, "standing").collect()
    assert {r.level_id: (r.n_moves, list(r.moves)) for r in found} == {
        level: (len(way), way) for level, way in expected.items() if way}


def test_any_move_table(spark):
    # a knight, and a two-cell piece that only slides down
    cells = src.level_cells(_rows(spark, {1: ["ooo", "ooo", "o-o"]}))
    jumps = [graph.Move("on", f"{r},{c}", r, c, "on") for r in (-2, -1, 1, 2) for c in (-2, -1, 1, 2) if abs(r) != abs(c)]
    edges = graph.piece_edges(cells, jumps, {"on": [(0, 0)]}).collect()
    assert len(edges) == 12 and all((e.dst_row, e.dst_col) not in [(1, 1), (2, 1)] for e in edges)
    slide = graph.piece_edges(cells, [graph.Move("flat", "Down", 1, 0, "flat")], {"flat": [(0, 0), (0, 1)]}).collect()
    assert sorted((e.src_row, e.src_col) for e in slide) == [(0, 0), (0, 1)]


def test_every_block_move_has_its_reverse(spark, sf001):
    moves = {tuple(row) for row in levels.level_block_moves(spark, sf001).collect()}
    back = {"Left": "Right", "Right": "Left", "Up": "Down", "Down": "Up"}
    assert moves == {(m[0], *m[5:8], back[m[4]], *m[1:4]) for m in moves}


def test_levels_larger_than_a_tile(spark):
    draw = random.Random(8)
    lines = [[draw.choice("oooo-") for _ in range(40)] for _ in range(30)]
    lines[0][0], lines[29][39] = "S", "T"
    cells = src.level_cells(_rows(spark, {1: ["".join(line) for line in lines], 2: ["SoT"]})).cache()
    edges = graph._coded(graph.grid_edges(cells)).cache()
    start, goal = graph._first_marked(cells, "S"), graph._first_marked(cells, "T")
    whole, tiled = ({(r.level_id, r.node): (r.hops, r.label) for r in search.steps_to(edges, goal, size).collect()}
                    for size in (512, 7))
    assert whole == tiled and len(whole) > 500
    ways = [sorted(map(str, search.ways_to(edges, start, goal, size).collect())) for size in (512, 7)]
    assert ways[0] == ways[1] and len(ways[0]) == 2


def test_moves_of_many_levels_are_not_gathered_on_the_driver(spark, tmp_path):
    _rows(spark, {1: ["Soo", "ooT"]}).write.parquet(str(tmp_path / "level_rows.parquet"))
    cells = src.level_cells(src.read_level_rows(spark, str(tmp_path / "level_rows.parquet"))).select("level_id", "row", "col", "open")
    lines_joined = cells._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")
    for edges in (graph.grid_edges(cells), graph.piece_edges(cells, graph.BLOCK_MOVES, graph.BLOCK_FOOTPRINT)):
        assert edges._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") <= lines_joined


def test_moves_that_need_more_cells_than_a_number_has_bits(spark):
    cells = src.level_cells(_rows(spark, {1: ["o" * 41] * 2, 2: ["o" * 40 + "-"] * 2}))
    flat = {"flat": [(r, c) for r in (0, 1) for c in range(40)]}
    edges = graph.piece_edges(cells, [graph.Move("flat", "Right", 0, 1, "flat")], flat).collect()
    assert [(e.level_id, e.src_row, e.src_col) for e in edges] == [(1, 0, 0)]
