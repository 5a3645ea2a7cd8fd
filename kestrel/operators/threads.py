"""Question/answer threads, best answer scores and tag score vectors.

Answers are aggregated per parent before they meet the questions, so a
question with millions of answers becomes one partial-aggregated row per task
instead of a skewed join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.terms import LANGUAGES
from kestrel.sources.postings import ANSWER, QUESTION

# Distance between neighbouring tags on the x axis of a score vector.
TAG_SPREAD = 50000


def questions(postings: DataFrame) -> DataFrame:
    return postings.where(F.col("posting_type") == QUESTION)


def answers(postings: DataFrame) -> DataFrame:
    """Answers that name a parent; other posting kinds are dropped."""
    return postings.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull())


def join_threads(postings: DataFrame) -> DataFrame:
    """One row per (question, answer) pair; unanswered questions and orphans vanish."""
    q = questions(postings).select(
        F.col("id").alias("question_id"), F.col("tag").alias("question_tag"),
        F.col("score").alias("question_score"))
    a = answers(postings).select(
        F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"),
        F.col("score").alias("answer_score"))
    return q.join(a, "question_id")


def best_scores(postings: DataFrame, floor: int = 0) -> DataFrame:
    """``question_id, tag, n_answers, best_score`` for every answered question.

    ``best_score`` is the top answer score, never below ``floor``.  Answers are
    aggregated per parent first (combined map-side), so a question with millions
    of answers meets its question row as a single pre-aggregated row.
    """
    per_parent = answers(postings).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n_answers"), F.max("score").alias("top"))
    q = questions(postings).select(F.col("id").alias("question_id"), "tag")
    return q.join(per_parent.withColumnRenamed("parent_id", "question_id"), "question_id").select(
        "question_id", "tag", "n_answers",
        F.greatest(F.col("top"), F.lit(floor)).cast("int").alias("best_score"))


def accepted_answers(postings: DataFrame) -> DataFrame:
    """``tag, n_questions, n_answered, n_accepted, n_accepted_best`` per question tag.

    An accepted answer counts if it answers that very question; it is the best one if no
    answer of the question has a higher score.
    """
    by_id = answers(postings).groupBy("parent_id", "id").agg(F.max("score").alias("accepted_score"))
    best = answers(postings).groupBy("parent_id").agg(F.max("score").alias("best_score"))
    joined = questions(postings).select("tag", F.col("id").alias("parent_id"), F.col("accepted_answer").alias("id")) \
        .join(best, "parent_id", "left").join(by_id, ["parent_id", "id"], "left")
    return joined.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_questions"), F.count("best_score").alias("n_answered"),
        F.count("accepted_score").alias("n_accepted"),
        F.count_if(F.col("accepted_score") == F.col("best_score")).alias("n_accepted_best"))


def tag_index(tag, tags: Sequence[str] = LANGUAGES):
    """Zero-based position of ``tag`` in ``tags`` (exact match), or -1."""
    return F.array_position(F.array(*[F.lit(t) for t in tags]), tag).cast("int") - 1


def score_vectors(scored: DataFrame, tags: Sequence[str] = LANGUAGES, spread: int = TAG_SPREAD) -> DataFrame:
    """``question_id, x, y`` with ``x = tag index * spread``; unlisted tags dropped."""
    idx = tag_index(F.col("tag"), tags)
    return scored.where(idx >= 0).select(
        "question_id", (idx * spread).cast("int").alias("x"), F.col("best_score").cast("int").alias("y"))


def sum_and_max(df: DataFrame, col: str) -> DataFrame:
    """``n, total, maximum``: total is 0 and maximum null on empty input."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col(col).cast("long")), F.lit(0)).cast("long").alias("total"),
        F.max(col).alias("maximum"),
    )


def quantifiers(df: DataFrame, keys: Sequence[str], predicates: dict[str, tuple[str, object]]) -> DataFrame:
    """Per group, ``all`` / ``any`` flags of predicates; empty groups give true / false.

    ``predicates`` maps an output name to ``("all" | "any", Column)``.
    """
    aggs = []
    for name, (kind, pred) in predicates.items():
        if kind == "all":
            aggs.append(F.coalesce(F.bool_and(pred), F.lit(True)).alias(name))
        else:
            aggs.append(F.coalesce(F.bool_or(pred), F.lit(False)).alias(name))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *aggs)
