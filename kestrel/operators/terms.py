"""Term mentions, document-frequency rankings and the inverted index.

A document mentions a term when one of its tokens, splitting on the space
character U+0020 only, equals the term exactly: ``Java,``, ``java`` and
``JavaScript`` are not ``Java``.  All counting happens in one scan with
map-side partial aggregation, so a common term never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The fifteen language names ranked by default, in list order (ties keep this order).
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]


def space_tokens(text: Column) -> Column:
    """Tokens of ``text`` split on U+0020 only (empty tokens kept, as in the split)."""
    return F.split(text, " ", -1)


def mentions(text: Column, term: str) -> Column:
    """True when a space-separated token of ``text`` equals ``term`` exactly."""
    return F.array_contains(space_tokens(text), F.lit(term))


def mention_count(text: Column, term: str) -> Column:
    """Number of space-separated tokens of ``text`` equal to ``term``."""
    return F.size(F.filter(space_tokens(text), lambda t: t == F.lit(term)))


def mentioned_terms(text: Column, terms: Sequence[str]) -> Column:
    """Distinct listed terms that ``text`` mentions, as an array."""
    return F.array_intersect(space_tokens(text), F.array(*[F.lit(t) for t in terms]))


def count_mentions(docs: DataFrame, term: str, text_col: str = "text") -> DataFrame:
    """Number of documents that mention ``term`` (repeats inside a document count once)."""
    return docs.agg(F.count_if(mentions(F.col(text_col), term)).alias("n_articles"))


def articles_mentioning(docs: DataFrame, term: str, text_col: str = "text",
                        keep: Sequence[str] = ("title",)) -> DataFrame:
    """Documents mentioning ``term`` with ``n_mentions``, the number of equal tokens."""
    n = mention_count(F.col(text_col), term)
    return docs.select(*keep, n.cast("int").alias("n_mentions")).where(F.col("n_mentions") > 0)


def term_postings(docs: DataFrame, terms: Sequence[str], text_col: str = "text",
                  keep: Sequence[str] = ("title",)) -> DataFrame:
    """Inverted index as long rows: one ``(term, *keep)`` row per mentioning document."""
    return docs.select(
        F.explode(mentioned_terms(F.col(text_col), terms)).alias("term"), *keep
    )


def rank_counts(counts: DataFrame, terms: Sequence[str], count_col: str = "n_articles") -> DataFrame:
    """Add ``rank``: 1 for the largest count, ties broken by position in ``terms``.

    ``counts`` holds at most one row per listed term, so the ordering window
    runs over a bounded, term-list-sized input.
    """
    position = F.array_position(F.array(*[F.lit(t) for t in terms]), F.col("term"))
    order = Window.orderBy(F.col(count_col).desc(), position)
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def term_document_counts(docs: DataFrame, terms: Sequence[str], text_col: str = "text") -> DataFrame:
    """``term, n_articles`` for every listed term mentioned at least once (one pass)."""
    return (
        term_postings(docs, terms, text_col, keep=())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_articles"))
    )


def term_pairs(docs: DataFrame, terms: Sequence[str] = LANGUAGES, text_col: str = "text") -> DataFrame:
    """``term_a, term_b, n_articles, overlap`` for listed terms that some document mentions together.

    ``term_a`` comes first in ``terms``; ``overlap`` is the share of the documents with
    either term that have both.  Documents are counted by the set of terms they mention
    before pairs are formed, so the pairs do not grow with the documents.
    """
    listed = F.array(*[F.lit(t) for t in terms])
    sets = docs.select(F.array_intersect(listed, space_tokens(F.col(text_col))).alias("named")) \
        .where(F.size("named") > 0).groupBy("named").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("named")
    pairs = F.flatten(F.transform(named, lambda a, i: F.transform(  # a term with itself gives its own count
        F.slice(named, i + 1, F.size(named)), lambda b: F.struct(a.alias("term_a"), b.alias("term_b")))))
    counts = sets.select("n", F.explode(pairs).alias("pair")).groupBy("pair.term_a", "pair.term_b") \
        .agg(F.sum("n").alias("n_articles"))
    single = counts.where("term_a = term_b")
    first = single.select("term_a", F.col("n_articles").alias("n_a"))
    second = single.select("term_b", F.col("n_articles").alias("n_b"))
    return counts.where("term_a != term_b").join(first, "term_a").join(second, "term_b").select(
        "term_a", "term_b", "n_articles",
        (F.col("n_articles") / (F.col("n_a") + F.col("n_b") - F.col("n_articles"))).alias("overlap"))


def rank_terms(docs: DataFrame, terms: Sequence[str] = LANGUAGES, text_col: str = "text") -> DataFrame:
    """``term, n_articles, rank`` for the terms that some document mentions."""
    return rank_counts(term_document_counts(docs, terms, text_col), terms)


def rank_terms_with_zeros(docs: DataFrame, terms: Sequence[str] = LANGUAGES,
                          text_col: str = "text") -> DataFrame:
    """Like ``rank_terms`` but with one row per listed term, unmentioned ones at 0."""
    spark = docs.sparkSession
    listed = spark.createDataFrame([(t,) for t in terms], "term string")
    counts = term_document_counts(docs, terms, text_col)
    full = listed.join(F.broadcast(counts), "term", "left").select(
        "term", F.coalesce("n_articles", F.lit(0)).cast("long").alias("n_articles")
    )
    return rank_counts(full, terms)


def rank_from_index(index: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Rank terms by the size of their posting lists in a long-form index."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n_articles"))
    return rank_counts(counts, terms)
