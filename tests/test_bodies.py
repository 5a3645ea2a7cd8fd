from kestrel.operators import gravity, spatial
from kestrel.plans import bodies
from tests.oracle import assert_same, duckdb_rows


def test_centre_of_mass_and_cells(spark):
    df = spark.createDataFrame(
        [(1, 7, 123.0, 18.0, 26.0, 0.0, 0.0), (2, 7, 524.5, 24.5, 25.5, 0.0, 0.0),
         (3, 7, 245.0, 22.4, 41.0, 0.0, 0.0), (3, 7, 245.0, 22.4, 41.0, 0.0, 0.0)],
        "body_id long, system_id long, mass double, x double, y double, vx double, vy double")
    pts = spatial.distinct_points(df)
    stats = spatial.group_stats(pts).first()
    assert abs(stats.total_mass - 892.5) < 1e-9
    assert abs(stats.mass_x_sum / stats.total_mass - 23.02773) < 1e-4
    roll = spatial.spatial_rollup(pts, spatial.group_stats(pts)).where("level = 0").first()
    assert roll.n_bodies == 3 and abs(roll.mass_x - 23.02773) < 1e-4


def test_zero_size_and_massless(spark):
    df = spark.createDataFrame([(1, 1, 0.0, 5.0, 5.0, 0.0, 0.0)],
                               "body_id long, system_id long, mass double, x double, y double, vx double, vy double")
    cells = spatial.grid_cells(df, spatial.group_stats(df)).first()
    assert (cells.cell_x, cells.cell_y) == (0, 0)
    roll = spatial.spatial_rollup(df, spatial.group_stats(df)).collect()
    assert len(roll) == 4 and all(r.mass_x == 5.0 for r in roll)
    assert spatial.escaping_points(df, spatial.group_stats(df)).count() == 0


def test_jobs_match_duckdb(spark, sf001):
    for name in ["system_bounding_box", "body_grid_cells", "system_spatial_rollup", "escaping_bodies"]:
        assert_same(getattr(bodies, name)(spark, sf001), getattr(bodies, name.upper() + "_SQL"), sf001, digits=4)


def assert_near_exact(found, exact):
    wanted = {row[1]: row for row in exact}
    assert len(found) == len(wanted) and {row.body_id for row in found} == set(wanted)
    for row in found:
        system, _, ax, ay, pull = wanted[row.body_id]
        assert row.system_id == system
        assert max(abs(row.ax - ax), abs(row.ay - ay), abs(row.pull - pull)) <= 0.03 * pull


def test_accelerations_are_near_the_sums_over_all_pairs(spark, sf001):
    assert_near_exact(bodies.body_accelerations(spark, sf001).collect(), duckdb_rows(bodies.BODY_ACCELERATIONS_SQL, sf001))


def test_accelerations_of_dense_distant_and_lonely_bodies(spark, tmp_path):
    import random

    draw = random.Random(4)
    rows = [(n, 1, draw.random() * 9, draw.gauss(0, 2), draw.gauss(0, 2), 0.0, 0.0) for n in range(600)]
    rows += [(1000 + n, 1, 5.0, 1e6, -1e6, 0.0, 0.0) for n in range(200)]  # all at one place
    rows += [(2000, 1, 0.0, 1e6, -1e6 + 1.0000001, 0.0, 0.0), (3000, 2, 7.0, 3.0, 3.0, 0.0, 0.0)]
    rows += [(4000, 3, 7.0, 0.0, 0.0, 0.0, 0.0), (4001, 3, 0.0, 1.0, 0.0, 0.0, 0.0), (4002, 3, 0.0, 2.0, 0.0, 0.0, 0.0)]
    table = spark.createDataFrame(rows, "body_id long, system_id long, mass double, x double, y double, vx double, vy double")
    table.union(table.limit(5)).write.parquet(str(tmp_path / "bodies.parquet"))
    found = bodies.body_accelerations(spark, str(tmp_path)).collect()
    assert_near_exact(found, duckdb_rows(bodies.BODY_ACCELERATIONS_SQL, str(tmp_path)))
    own = {row.body_id: row[2:] for row in found}
    assert own[3000] == own[4000] == own[4001] == (0, 0, 0) and own[4002] == (-175, 0, 175)


def test_neighbouring_bodies_share_the_list_of_what_pulls_them(spark, tmp_path):
    points = spark.range(2000).selectExpr(
        "id as body_id", "1L as system_id", "1.0D as mass", "(id * 377 % 2000) * 1.0D as x", "id * 1.0D as y")
    placed = gravity._placed(points, spatial.group_stats(points)).cache()
    tree, last = gravity.cell_tree(placed, str(tmp_path))
    assert last < gravity.DEPTH / 2
    pulling = gravity._pulling_cells(tree, gravity._targets(tree), str(tmp_path))
    assert 0 < pulling.count() < 2 * 2000
