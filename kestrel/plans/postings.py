"""Q&A posting jobs: parsing with quarantine, threads, best scores, score
vectors, seeding, integer k-means and the cluster report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import kmeans, threads
from kestrel.operators.terms import LANGUAGES
from kestrel.session import job_dir, materialize, write_table
from kestrel.sources import postings as src

# Integer k-means defaults: 45 clusters, stop when summed squared moves < 20, at most 120 rounds.
KMEANS_K = 45
KMEANS_ETA = 20.0
KMEANS_MAX_ROUNDS = 120
SEED = 42


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_posting_lines(spark, f"{data_dir}/posting_lines.parquet")


def _distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.distinct_postings(_lines(spark, data_dir))


def parse_postings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed postings, one row per valid line; malformed lines written to a quarantine.

    One scan feeds both outputs through a write partitioned by ``kind``.
    """
    out = out or job_dir(spark, "parse_postings")
    parsed = src.parse_postings(_lines(spark, data_dir)).withColumn(
        "kind", F.when(F.col("reason").isNull(), F.lit("posting")).otherwise(F.lit("quarantine")))
    written = write_table(parsed, f"{out}/parsed", partition_by=["kind"])
    return written.where(F.col("kind") == "posting").select(*src.POSTING_COLUMNS)


def question_answer_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (question, answer) pair; identical lines count once.

    The deduplicated postings are written once and both sides of the join read
    them, instead of parsing and deduplicating the dump twice.
    """
    return threads.join_threads(materialize(_distinct_postings(spark, data_dir)))


def question_best_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best answer score (never below 0) and answer count of each answered question.

    Questions and per-parent answer aggregates both come from the deduplicated
    postings, written once so the dump is parsed and deduplicated a single time.
    """
    return threads.best_scores(materialize(_distinct_postings(spark, data_dir)))


def question_score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``question_id, x, y``: scaled tag index and best score of answered, listed-tag questions."""
    return threads.score_vectors(question_best_scores(spark, data_dir))


def _unique_vectors(vectors: DataFrame) -> DataFrame:
    # one vector per question id, so a sample never repeats an id
    best = vectors.groupBy("question_id").agg(F.min(F.struct("x", "y")).alias("v"))
    return best.select("question_id", "v.x", "v.y")


def draw_stratified_seeds(vectors: DataFrame, k: int = KMEANS_K, seed: int = SEED,
                          n_tags: int = len(LANGUAGES), spread: int = threads.TAG_SPREAD) -> DataFrame:
    """``tag_index, question_id, x, y``: exactly ``k / n_tags`` vectors from every tag.

    Raises ``ValueError`` when ``k`` is not a multiple of the tag count or a tag
    has too few vectors.
    """
    if k % n_tags:
        raise ValueError(f"k = {k} is not a multiple of the {n_tags} tags")
    per_tag = k // n_tags
    tagged = _unique_vectors(vectors).withColumn("tag_index", (F.col("x") / spread).cast("int"))
    drawn = kmeans.stratified_sample(tagged, "tag_index", "question_id", per_tag, seed)
    drawn = materialize(drawn.select("tag_index", "question_id", "x", "y"))
    counts = {r["tag_index"]: r["n"] for r in drawn.groupBy("tag_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    short = [LANGUAGES[i] if i < len(LANGUAGES) else str(i) for i in range(n_tags) if counts.get(i, 0) < per_tag]
    if short:
        raise ValueError(f"tags with fewer than {per_tag} score vectors: {', '.join(short)}")
    return drawn


def question_seed_vectors(spark: SparkSession, data_dir: str, k: int = KMEANS_K, seed: int = SEED) -> DataFrame:
    """Starting centroids for question clustering: ``k / 15`` vectors per listed tag."""
    return draw_stratified_seeds(question_score_vectors(spark, data_dir), k, seed)


def uniform_seed_vectors(spark: SparkSession, data_dir: str, k: int = KMEANS_K, seed: int = SEED) -> DataFrame:
    """``min(k, n)`` score vectors drawn uniformly without replacement."""
    vectors = _unique_vectors(question_score_vectors(spark, data_dir))
    return kmeans.uniform_sample(vectors, "question_id", k, seed)


def score_sum_and_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, 64-bit total and maximum of answer scores (answers with or without parent)."""
    ans = _distinct_postings(spark, data_dir).where(F.col("posting_type") == src.ANSWER)
    return threads.sum_and_max(ans, "score").select(
        F.col("n").alias("n_answers"), F.col("total").alias("total_score"), F.col("maximum").alias("max_score"))


def tag_quantifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed tag: whether all its questions score >= 0 and whether any scores >= 1000."""
    qs = threads.questions(_distinct_postings(spark, data_dir)).where(F.col("tag").isin(*LANGUAGES))
    flags = threads.quantifiers(qs, ["tag"], {
        "all_nonnegative": ("all", F.col("score") >= 0),
        "any_popular": ("any", F.col("score") >= 1000),
    })
    listed = spark.createDataFrame([(t,) for t in LANGUAGES], "tag string")
    return listed.join(F.broadcast(flags), "tag", "left").select(
        "tag", F.coalesce("n", F.lit(0)).cast("long").alias("n_questions"),
        F.coalesce("all_nonnegative", F.lit(True)).alias("all_nonnegative"),
        F.coalesce("any_popular", F.lit(False)).alias("any_popular"))


def cluster_vectors(spark: SparkSession, vectors: DataFrame, seeds: list[tuple[int, int]],
                    eta: float = KMEANS_ETA, max_rounds: int = KMEANS_MAX_ROUNDS):
    """Integer k-means over score vectors; returns (weighted points, centroids, rounds)."""
    points = kmeans.cache_points(kmeans.weighted_points(vectors, ["x", "y"]), ["x", "y"])
    means, rounds = kmeans.lloyd(points, ["x", "y"], seeds, kmeans.total_move_below(eta),
                                 max_rounds, integer_means=True)
    return points, means, rounds


def kmeans_score_vectors(spark: SparkSession, data_dir: str, k: int = KMEANS_K, seed: int = SEED) -> DataFrame:
    """Integer k-means of the score vectors from stratified seeds.

    Returns ``cluster_id, x, y, size, rounds`` for every centroid.
    """
    vectors = materialize(question_score_vectors(spark, data_dir))
    seeds = [(r["x"], r["y"]) for r in
             draw_stratified_seeds(vectors, k, seed).orderBy("tag_index", "question_id").collect()]
    points, means, rounds = cluster_vectors(spark, vectors, seeds)
    sizes = points.select(kmeans.nearest(["x", "y"], means)["cluster_id"].alias("cluster_id"), "w") \
        .groupBy("cluster_id").agg(F.sum("w").alias("size"))
    cents = kmeans.centroid_frame(spark, means, ["x", "y"], "int")
    return cents.join(sizes, "cluster_id", "left").select(
        "cluster_id", "x", "y", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.lit(rounds).alias("rounds"))


def cluster_report(points: DataFrame, means: list[tuple[int, int]],
                   spread: int = threads.TAG_SPREAD) -> DataFrame:
    """Per non-empty cluster: dominant tag, its percentage, size and median score.

    The dominant tag is the most common one (lowest tag index on ties).  For an
    even size the median is the mean of the two middle scores, truncated.
    Everything is computed from per-(cluster, value) counts, so no cluster is
    ever gathered into one array.
    """
    assigned = points.select(kmeans.nearest(["x", "y"], means)["cluster_id"].alias("cluster_id"), "x", "y", "w")
    by_tag = assigned.groupBy("cluster_id", "x").agg(F.sum("w").alias("n"))
    dominant = by_tag.groupBy("cluster_id").agg(
        F.sum("n").alias("size"),
        F.max(F.struct(F.col("n").alias("n"), (-F.col("x")).alias("neg_x"))).alias("top"))
    by_score = assigned.groupBy("cluster_id", "y").agg(F.sum("w").alias("n"))
    w = Window.partitionBy("cluster_id").orderBy("y")
    cum = by_score.withColumn("upto", F.sum("n").over(w)).withColumn("before", F.col("upto") - F.col("n"))
    sized = cum.join(dominant.select("cluster_id", "size"), "cluster_id")
    lo_idx = F.floor((F.col("size") - 1) / 2)
    hi_idx = F.floor(F.col("size") / 2)

    def covers(idx):
        return (F.col("before") <= idx) & (idx < F.col("upto"))

    medians = sized.groupBy("cluster_id").agg(
        F.max(F.when(covers(lo_idx), F.col("y"))).alias("lo"),
        F.max(F.when(covers(hi_idx), F.col("y"))).alias("hi"))
    tags = F.array(*[F.lit(t) for t in LANGUAGES])
    return dominant.join(medians, "cluster_id").select(
        "cluster_id",
        F.get(tags, (-F.col("top.neg_x") / spread).cast("int")).alias("dominant_tag"),
        (F.lit(100.0) * F.col("top.n") / F.col("size")).alias("dominant_percent"),
        F.col("size").cast("long").alias("size"),
        ((F.col("lo") + F.col("hi")) / 2).cast("int").alias("median_score"),
    )


def question_cluster_report(spark: SparkSession, data_dir: str, k: int = KMEANS_K, seed: int = SEED,
                            out: str | None = None) -> DataFrame:
    """Whole clustering job: parse, score, vectorize, seed, run k-means, report.

    Writes the report ordered by median score and returns it.
    """
    out = out or job_dir(spark, "question_cluster_report")
    vectors = write_table(question_score_vectors(spark, data_dir), f"{out}/vectors")
    seeds = [(r["x"], r["y"]) for r in
             draw_stratified_seeds(vectors, k, seed).orderBy("tag_index", "question_id").collect()]
    points, means, _ = cluster_vectors(spark, vectors, seeds)
    report = cluster_report(points, means).orderBy("median_score", "cluster_id")
    return write_table(report, f"{out}/report")


def tag_accepted_answers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per listed tag: questions, those answered, with a valid accepted answer, and with the best one accepted."""
    out = out or job_dir(spark, "tag_accepted_answers")
    counts = threads.accepted_answers(write_table(_distinct_postings(spark, data_dir), f"{out}/postings")) \
        .where(F.col("tag").isin(*LANGUAGES))
    listed = spark.createDataFrame([(t,) for t in LANGUAGES], "tag string")
    return listed.join(F.broadcast(counts), "tag", "left").na.fill(0)


# The same results as DuckDB SQL, used to check the jobs; queries over the raw ``posting_lines`` table.
_POSTINGS_SQL = r"""
fields AS (
  SELECT string_split(line, ',') AS f FROM posting_lines
), valid AS (
  SELECT DISTINCT
    f[1]::INTEGER AS posting_type, f[2]::BIGINT AS id,
    CASE WHEN f[3] = '' THEN NULL ELSE f[3]::BIGINT END AS accepted_answer,
    CASE WHEN f[4] = '' THEN NULL ELSE f[4]::BIGINT END AS parent_id,
    f[5]::INTEGER AS score,
    CASE WHEN len(f) = 6 AND f[6] <> '' THEN f[6] END AS tag
  FROM fields
  WHERE len(f) IN (5, 6)
    AND regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
    AND (f[3] = '' OR (regexp_full_match(f[3], '-?[0-9]+') AND try_cast(f[3] AS BIGINT) IS NOT NULL))
    AND (f[4] = '' OR (regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL))
    AND regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INTEGER) IS NOT NULL
)"""

QUESTION_ANSWER_THREADS_SQL = f"""
WITH {_POSTINGS_SQL}
SELECT q.id AS question_id, q.tag AS question_tag, q.score AS question_score,
       a.id AS answer_id, a.score AS answer_score
FROM valid q JOIN valid a ON a.parent_id = q.id
WHERE q.posting_type = 1 AND a.posting_type = 2
"""

QUESTION_BEST_SCORES_SQL = f"""
WITH {_POSTINGS_SQL}
SELECT q.id AS question_id, q.tag, count(*)::BIGINT AS n_answers,
       greatest(max(a.score), 0)::INTEGER AS best_score
FROM (SELECT DISTINCT * FROM valid WHERE posting_type = 1) q
JOIN valid a ON a.parent_id = q.id AND a.posting_type = 2
GROUP BY q.posting_type, q.id, q.accepted_answer, q.parent_id, q.score, q.tag
"""

QUESTION_SCORE_VECTORS_SQL = f"""
WITH {_POSTINGS_SQL}, tags(tag, idx) AS (
  VALUES ('JavaScript', 0), ('Java', 1), ('PHP', 2), ('Python', 3), ('C#', 4), ('C++', 5),
         ('Ruby', 6), ('CSS', 7), ('Objective-C', 8), ('Perl', 9), ('Scala', 10),
         ('Haskell', 11), ('MATLAB', 12), ('Clojure', 13), ('Groovy', 14)
), best AS (
  SELECT q.id AS question_id, q.tag, greatest(max(a.score), 0)::INTEGER AS best_score
  FROM (SELECT DISTINCT * FROM valid WHERE posting_type = 1) q
  JOIN valid a ON a.parent_id = q.id AND a.posting_type = 2
  GROUP BY q.posting_type, q.id, q.accepted_answer, q.parent_id, q.score, q.tag
)
SELECT question_id, (t.idx * 50000)::INTEGER AS x, best_score AS y
FROM best b JOIN tags t ON b.tag = t.tag
"""

SCORE_SUM_AND_MAX_SQL = f"""
WITH {_POSTINGS_SQL}
SELECT count(*)::BIGINT AS n_answers, coalesce(sum(score), 0)::BIGINT AS total_score,
       max(score) AS max_score
FROM valid WHERE posting_type = 2
"""

TAG_QUANTIFIERS_SQL = f"""
WITH {_POSTINGS_SQL}, tags(tag) AS (
  VALUES ('JavaScript'), ('Java'), ('PHP'), ('Python'), ('C#'), ('C++'), ('Ruby'), ('CSS'),
         ('Objective-C'), ('Perl'), ('Scala'), ('Haskell'), ('MATLAB'), ('Clojure'), ('Groovy')
)
SELECT t.tag, count(v.id)::BIGINT AS n_questions,
       coalesce(bool_and(v.score >= 0), true) AS all_nonnegative,
       coalesce(bool_or(v.score >= 1000), false) AS any_popular
FROM tags t LEFT JOIN valid v ON v.tag = t.tag AND v.posting_type = 1
GROUP BY t.tag
"""

PARSE_POSTINGS_SQL = _POSTINGS_SQL.replace("SELECT DISTINCT", "SELECT")
PARSE_POSTINGS_SQL = f"WITH {PARSE_POSTINGS_SQL} SELECT * FROM valid"

TAG_ACCEPTED_ANSWERS_SQL = f"""
WITH {_POSTINGS_SQL}, tags(tag) AS (
  VALUES ('JavaScript'), ('Java'), ('PHP'), ('Python'), ('C#'), ('C++'), ('Ruby'), ('CSS'), ('Objective-C'), ('Perl'),
         ('Scala'), ('Haskell'), ('MATLAB'), ('Clojure'), ('Groovy')
), ans AS (
  SELECT parent_id, id, score, max(score) OVER (PARTITION BY parent_id) AS top FROM valid
  WHERE posting_type = 2 AND parent_id IS NOT NULL
), marked AS (
  SELECT tag, id IN (SELECT parent_id FROM ans) AS answered,
         (id, accepted_answer) IN (SELECT (parent_id, id) FROM ans) AS accepted,
         (id, accepted_answer) IN (SELECT (parent_id, id) FROM ans WHERE score = top) AS best
  FROM valid WHERE posting_type = 1
)
SELECT t.tag, count(m.tag)::BIGINT AS n_questions, count(*) FILTER (WHERE answered)::BIGINT AS n_answered,
       count(*) FILTER (WHERE accepted)::BIGINT AS n_accepted, count(*) FILTER (WHERE best)::BIGINT AS n_accepted_best
FROM tags t LEFT JOIN marked m ON m.tag = t.tag GROUP BY t.tag
"""
