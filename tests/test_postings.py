
from kestrel.operators import kmeans, threads
from kestrel.plans import postings
from kestrel.sources import postings as src
from tests.oracle import assert_same


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_parse_rules(spark):
    lines = ["1,27233496,,,0,C#", "2,23,,27233496,3,", "2,24,,27233496,2", "", "1,x,,,0,C#",
             "1,5,,,99999999999,Java", "1,5,,,1,Java,extra", "1,6,, 7,1,Java", "1,7,,,+1,Java",
             "3,8,,,-4, Python"]
    parsed = src.parse_postings(_lines(spark, lines)).collect()
    good = [r for r in parsed if r.reason is None]
    assert [(r.posting_type, r.id, r.parent_id, r.score, r.tag) for r in good] == [
        (1, 27233496, None, 0, "C#"), (2, 23, 27233496, 3, None), (2, 24, 27233496, 2, None),
        (3, 8, None, -4, " Python")]
    assert len([r for r in parsed if r.reason]) == 6


def test_threads_and_scores(spark):
    lines = ["1,123,,,0,Haskell", "1,125,,,0,Ruby", "2,1,,123,2,", "2,2,,123,3,", "2,3,,999,9,",
             "1,130,,,0,Ruby", "2,4,,130,-5,", "2,4,,130,-5,"]
    ps = src.distinct_postings(_lines(spark, lines))
    pairs = sorted((r.question_id, r.answer_id) for r in threads.join_threads(ps).collect())
    assert pairs == [(123, 1), (123, 2), (130, 4)]
    best = {r.question_id: (r.n_answers, r.best_score) for r in threads.best_scores(ps).collect()}
    assert best == {123: (2, 3), 130: (1, 0)}
    vecs = sorted(tuple(r) for r in threads.score_vectors(threads.best_scores(ps)).collect())
    assert vecs == [(123, 550000, 3), (130, 300000, 0)]


def test_nearest_and_update(spark):
    pts = spark.createDataFrame([(1.0, 1.0, 0.0), (1.0, -1.0, 0.0), (-1.0, 1.0, 0.0), (-1.0, -1.0, 0.0)],
                                "x double, y double, z double")
    got = [r.c for r in pts.select(kmeans.nearest(["x", "y", "z"], [(1, 0, 0), (-1, 0, 0)])["cluster_id"].alias("c")).collect()]
    assert got == [0, 0, 1, 1]
    pts2 = spark.createDataFrame([(1.0, 8.0, -1.0), (2.0, 7.0, -2.0), (3.0, 6.0, -2.0), (4.0, 5.0, -2.0)],
                                 "x double, y double, z double")
    w = kmeans.weighted_points(pts2, ["x", "y", "z"])
    means, _ = kmeans.lloyd(w, ["x", "y", "z"], [(0, 0, 0), (100, 100, 100)], kmeans.every_move_below(0.0), 1)
    assert means[0] == (2.5, 6.5, -1.75) and means[1] == (100, 100, 100)
    tie = spark.createDataFrame([(0.0,)], "x double").select(kmeans.nearest(["x"], [(1,), (-1,)])["cluster_id"]).first()[0]
    assert tie == 0


def test_integer_means_truncate(spark):
    pts = spark.createDataFrame([(0, -3), (0, -4)], "x int, y int")
    means, _ = kmeans.lloyd(kmeans.weighted_points(pts, ["x", "y"]), ["x", "y"], [(0, 0)],
                            kmeans.total_move_below(0.0), 1, integer_means=True)
    assert means == [(0, -3)]


def test_seeds(spark, sf001):
    seeds = postings.question_seed_vectors(spark, sf001)
    rows = seeds.collect()
    assert len(rows) == 45 and len({r.question_id for r in rows}) == 45
    assert sorted({r.tag_index for r in rows}) == list(range(15))
    again = postings.question_seed_vectors(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    uni = postings.uniform_seed_vectors(spark, sf001).collect()
    assert len(uni) == 45 and len({r.question_id for r in uni}) == 45


def test_jobs_match_duckdb(spark, sf001):
    assert_same(postings.parse_postings(spark, sf001), postings.PARSE_POSTINGS_SQL, sf001)
    assert_same(postings.question_answer_threads(spark, sf001), postings.QUESTION_ANSWER_THREADS_SQL, sf001)
    assert_same(postings.question_best_scores(spark, sf001), postings.QUESTION_BEST_SCORES_SQL, sf001)
    assert_same(postings.question_score_vectors(spark, sf001), postings.QUESTION_SCORE_VECTORS_SQL, sf001)
    assert_same(postings.score_sum_and_max(spark, sf001), postings.SCORE_SUM_AND_MAX_SQL, sf001)
    assert_same(postings.tag_quantifiers(spark, sf001), postings.TAG_QUANTIFIERS_SQL, sf001)
    assert_same(postings.tag_accepted_answers(spark, sf001), postings.TAG_ACCEPTED_ANSWERS_SQL, sf001)


def test_report_median_and_dominant(spark):
    pts = spark.createDataFrame([(0, 1), (0, 2), (50000, 7), (0, 10)], "x int, y int")
    w = kmeans.weighted_points(pts, ["x", "y"])
    rep = postings.cluster_report(w, [(0, 0)]).collect()[0]
    assert rep.dominant_tag == "JavaScript" and rep.size == 4 and rep.median_score == 4
    assert abs(rep.dominant_percent - 75.0) < 1e-9


def test_clustering_job(spark, sf001):
    cents = postings.kmeans_score_vectors(spark, sf001).collect()
    assert len(cents) == 45
    report = postings.question_cluster_report(spark, sf001).collect()
    assert sum(r.size for r in report) == sum(r.size for r in cents)
