"""Article jobs over a raw page dump (``wiki_lines``): term rankings, the inverted
index, token mentions and prefix-code statistics.

Jobs that must keep malformed lines aside do it in the same scan that feeds
their main output: every line becomes either posting rows or one quarantine
row, and both go out in one partitioned write.  The input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import prefix_code, terms
from kestrel.operators.terms import LANGUAGES
from kestrel.session import job_dir, write_table
from kestrel.sources import pages


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.read_page_lines(spark, f"{data_dir}/wiki_lines.parquet")


def split_postings_and_quarantine(spark: SparkSession, lines: DataFrame, out: str,
                                  term_list: Sequence[str] = LANGUAGES) -> tuple[DataFrame, DataFrame]:
    """One scan of ``lines`` written to ``out`` as postings and quarantined lines.

    Returns ``(postings, quarantine)`` read back: ``term, title`` for every
    (term, valid line) mention and ``line, reason`` for every malformed line.
    """
    parsed = pages.parse_pages(lines)
    valid = F.col("reason").isNull()

    def posting(term):
        return F.struct(
            F.lit("posting").alias("kind"), term.alias("term"), F.col("title").alias("title"),
            F.lit(None).cast("string").alias("line"), F.lit(None).cast("string").alias("reason"))

    rejected = F.struct(
        F.lit("quarantine").alias("kind"), F.lit(None).cast("string").alias("term"),
        F.lit(None).cast("string").alias("title"), F.col("line"), F.col("reason"))
    rows = F.when(valid, F.transform(terms.mentioned_terms(F.col("text"), term_list), posting)) \
        .otherwise(F.array(rejected))
    split = parsed.select(F.explode(rows).alias("r")).select("r.*")
    written = write_table(split, f"{out}/split", partition_by=["kind"])
    postings = written.where(F.col("kind") == "posting").select("term", "title")
    quarantine = written.where(F.col("kind") == "quarantine").select("line", "reason")
    return postings, quarantine


def article_term_ranking(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Whole ranking job: parse the dump, quarantine malformed lines, rank the
    languages by the number of articles that mention each, and write the ranking."""
    out = out or job_dir(spark, "article_term_ranking")
    postings, _ = split_postings_and_quarantine(spark, _lines(spark, data_dir), out)
    ranking = terms.rank_from_index(postings, LANGUAGES)
    return write_table(ranking.select("term", "n_articles", "rank"), f"{out}/ranking")


def article_inverted_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Inverted index ``term, title``: one row per (term, valid line) that mentions it."""
    out = out or job_dir(spark, "article_inverted_index")
    postings, _ = split_postings_and_quarantine(spark, _lines(spark, data_dir), out)
    return postings


def article_rank_from_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rank languages by posting-list size, from the inverted index written first."""
    index = article_inverted_index(spark, data_dir, out)
    return terms.rank_from_index(index, LANGUAGES).select("term", "n_articles", "rank")


def article_rank_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of all fifteen languages, zeros included, in rank order."""
    docs = pages.articles(_lines(spark, data_dir))
    return terms.rank_terms_with_zeros(docs, LANGUAGES).select("term", "n_articles", "rank")


def articles_mentioning_term(spark: SparkSession, data_dir: str, term: str = "Java") -> DataFrame:
    """Articles whose text has a token equal to ``term``, with the number of such tokens."""
    docs = pages.articles(_lines(spark, data_dir))
    return terms.articles_mentioning(docs, term)


def article_count_for_term(spark: SparkSession, data_dir: str, term: str = "Java") -> DataFrame:
    """Number of articles whose text has a token equal to ``term``."""
    docs = pages.articles(_lines(spark, data_dir))
    return terms.count_mentions(docs, term).select(F.lit(term).alias("term"), "n_articles")


def article_term_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which languages are written about together: articles that mention both of a pair."""
    return terms.term_pairs(pages.articles(_lines(spark, data_dir)))


def article_symbol_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every code point in the texts of valid articles."""
    docs = pages.articles(_lines(spark, data_dir))
    return prefix_code.symbol_frequencies(docs)


def article_prefix_code_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Huffman-coded size in bits of all article texts under their own frequencies."""
    return prefix_code.prefix_code_cost(article_symbol_frequencies(spark, data_dir))


def article_prefix_code_per_article(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Coded size of each article under one corpus-wide codebook; writes the codebook.

    Returns ``article_id, title, n_chars, n_bits, bits_per_char``; ``article_id``
    numbers the valid lines of the dump (repeated lines are separate articles).
    """
    out = out or job_dir(spark, "article_prefix_code_per_article")
    docs = pages.articles(_lines(spark, data_dir))
    book = write_table(prefix_code.codebook(spark, prefix_code.symbol_frequencies(docs)), f"{out}/codebook")
    numbered = docs.withColumn("article_id", F.monotonically_increasing_id())
    numbered = write_table(numbered, f"{out}/articles")
    sizes = prefix_code.coded_sizes(numbered, book, "article_id")
    result = numbered.select("article_id", "title").join(sizes, "article_id").select(
        "article_id", "title", "n_chars", "n_bits",
        F.when(F.col("n_chars") > 0, F.col("n_bits") / F.col("n_chars")).alias("bits_per_char"),
    )
    return write_table(result, f"{out}/sizes")


# The same results as DuckDB SQL, used to check the jobs; queries over the raw ``wiki_lines`` table.
_VALID_ARTICLES_SQL = """
pages AS (
  SELECT line, strpos(substr(line, 15), '</title><text>') AS p FROM wiki_lines
), articles AS (
  SELECT substr(line, 15, p - 1) AS title,
         substr(line, p + 28, length(line) - p - 43) AS text
  FROM pages
  WHERE starts_with(line, '<page> <title>') AND ends_with(line, '</text>  </page>') AND p > 0
), langs(term, pos) AS (
  VALUES ('JavaScript', 1), ('Java', 2), ('PHP', 3), ('Python', 4), ('C#', 5), ('C++', 6),
         ('Ruby', 7), ('CSS', 8), ('Objective-C', 9), ('Perl', 10), ('Scala', 11),
         ('Haskell', 12), ('MATLAB', 13), ('Clojure', 14), ('Groovy', 15)
), postings AS (
  SELECT l.term, l.pos, a.title
  FROM articles a JOIN langs l ON list_contains(string_split(a.text, ' '), l.term)
)"""

ARTICLE_TERM_RANKING_SQL = f"""
WITH {_VALID_ARTICLES_SQL}
SELECT term, count(*)::BIGINT AS n_articles,
       (row_number() OVER (ORDER BY count(*) DESC, min(pos)))::INTEGER AS rank
FROM postings GROUP BY term
"""

ARTICLE_INVERTED_INDEX_SQL = f"""
WITH {_VALID_ARTICLES_SQL}
SELECT term, title FROM postings
"""

ARTICLE_RANK_WITH_ZEROS_SQL = f"""
WITH {_VALID_ARTICLES_SQL}, counts AS (
  SELECT l.term, l.pos, count(p.title)::BIGINT AS n_articles
  FROM langs l LEFT JOIN postings p ON p.term = l.term GROUP BY l.term, l.pos
)
SELECT term, n_articles, (row_number() OVER (ORDER BY n_articles DESC, pos))::INTEGER AS rank
FROM counts
"""

ARTICLES_MENTIONING_JAVA_SQL = f"""
WITH {_VALID_ARTICLES_SQL}
SELECT title, len(list_filter(string_split(text, ' '), lambda t: t = 'Java'))::INTEGER AS n_mentions
FROM articles
WHERE list_contains(string_split(text, ' '), 'Java')
"""

ARTICLE_COUNT_FOR_JAVA_SQL = f"""
WITH {_VALID_ARTICLES_SQL}
SELECT 'Java' AS term, count(*)::BIGINT AS n_articles FROM articles WHERE list_contains(string_split(text, ' '), 'Java')
"""

ARTICLE_TERM_PAIRS_SQL = f"""
WITH {_VALID_ARTICLES_SQL}, numbered AS (
  SELECT row_number() OVER () AS n, text FROM articles
), named AS MATERIALIZED (
  SELECT n, term, pos FROM numbered JOIN langs ON list_contains(string_split(text, ' '), term)
), totals AS (
  SELECT term, count(*) AS n FROM named GROUP BY term
), pairs AS (
  SELECT a.term AS term_a, b.term AS term_b, count(*) AS n
  FROM named a JOIN named b ON a.n = b.n AND a.pos < b.pos GROUP BY ALL
)
SELECT term_a, term_b, p.n::BIGINT AS n_articles, p.n / (a.n + b.n - p.n) AS overlap
FROM pairs p JOIN totals a ON a.term = term_a JOIN totals b ON b.term = term_b
"""

ARTICLE_SYMBOL_FREQUENCIES_SQL = f"""
WITH {_VALID_ARTICLES_SQL}
SELECT symbol, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(text, '')) AS symbol FROM articles WHERE text <> '')
GROUP BY symbol
"""
