from pyspark.sql import functions as F

from kestrel.operators import prefix_code, terms
from kestrel.plans import articles
from kestrel.sources import pages
from tests.oracle import assert_same


def _lines(spark, texts):
    rows = [(f"<page> <title>{t}</title><text>{x}</text>  </page>",) for t, x in texts]
    return spark.createDataFrame(rows, "line string")


def test_parse_and_quarantine(spark):
    good = "<page> <title>A</title><text>x y</text>  </page>"
    rows = [(good,), ("<page> <title>B</title>no text  </page>",), ("garbage",), (good,)]
    parsed = pages.parse_pages(spark.createDataFrame(rows, "line string"))
    got = sorted(((r.title, r.text, r.reason) for r in parsed.collect()), key=str)
    assert got.count(("A", "x y", None)) == 2
    assert {r[2] for r in got if r[2]} == {"missing page prefix", "missing page suffix"}


def test_index_and_rankings(spark):
    docs = pages.articles(_lines(spark, [
        ("none", "nothing here"), ("both", "Scala and Java and Java, Java"), ("one", "Scala Scala"),
    ]))
    index = terms.term_postings(docs, terms.LANGUAGES)
    assert sorted(map(tuple, index.collect())) == [("Java", "both"), ("Scala", "both"), ("Scala", "one")]
    ranked = terms.rank_terms(docs).collect()
    assert [(r.term, r.n_articles, r.rank) for r in ranked] == [("Scala", 2, 1), ("Java", 1, 2)]
    zeros = terms.rank_terms_with_zeros(docs).orderBy("rank").collect()
    assert len(zeros) == 15 and zeros[2].term == "JavaScript" and zeros[2].n_articles == 0
    assert [tuple(r) for r in terms.rank_from_index(index).orderBy("rank").collect()] == \
        [tuple(r) for r in terms.rank_terms(docs).orderBy("rank").collect()]
    mentions = terms.articles_mentioning(docs, "Java").collect()
    assert [(r.title, r.n_mentions) for r in mentions] == [("both", 2)]


def test_huffman():
    assert prefix_code.huffman_codes([("a", 2), ("b", 3)]) == {"a": "0", "b": "1"}
    assert prefix_code.huffman_codes([("a", 5)]) == {"a": "0"}
    assert prefix_code.huffman_cost([5]) == 5
    assert prefix_code.huffman_cost([]) == 0
    codes = prefix_code.huffman_codes([("a", 8), ("b", 3), ("c", 1), ("d", 1), ("e", 1)])
    assert sum({"a": 8, "b": 3, "c": 1, "d": 1, "e": 1}[s] * len(c) for s, c in codes.items()) == \
        prefix_code.huffman_cost([8, 3, 1, 1, 1])


def test_symbol_frequencies_code_points(spark):
    docs = spark.createDataFrame([("aba😀",), ("",)], "text string")
    got = {r.symbol: r.n for r in prefix_code.symbol_frequencies(docs).collect()}
    assert got == {"a": 2, "b": 1, "😀": 1}


def test_jobs_match_duckdb(spark, sf001):
    assert_same(articles.article_term_ranking(spark, sf001), articles.ARTICLE_TERM_RANKING_SQL, sf001)
    assert_same(articles.article_inverted_index(spark, sf001), articles.ARTICLE_INVERTED_INDEX_SQL, sf001)
    assert_same(articles.article_rank_from_index(spark, sf001), articles.ARTICLE_TERM_RANKING_SQL, sf001)
    assert_same(articles.article_rank_with_zeros(spark, sf001), articles.ARTICLE_RANK_WITH_ZEROS_SQL, sf001)
    assert_same(articles.articles_mentioning_term(spark, sf001), articles.ARTICLES_MENTIONING_JAVA_SQL, sf001)
    assert_same(articles.article_symbol_frequencies(spark, sf001),
                articles.ARTICLE_SYMBOL_FREQUENCIES_SQL, sf001)


def test_prefix_code_cost_matches_codebook(spark, sf001):
    cost = articles.article_prefix_code_cost(spark, sf001).collect()[0]
    per = articles.article_prefix_code_per_article(spark, sf001)
    totals = per.agg(F.sum("n_bits"), F.sum("n_chars")).collect()[0]
    assert totals[0] == cost.total_bits and totals[1] == cost.n_chars
    assert_same(articles.article_count_for_term(spark, sf001), articles.ARTICLE_COUNT_FOR_JAVA_SQL, sf001)
    assert_same(articles.article_term_pairs(spark, sf001), articles.ARTICLE_TERM_PAIRS_SQL, sf001)


def test_term_pairs_in_list_order(spark):
    docs = spark.createDataFrame([("Scala Java Scala",), ("Java",), ("Java, Scala",), ("",)], "text string")
    assert [tuple(r) for r in terms.term_pairs(docs).collect()] == [("Java", "Scala", 1, 1 / 3)]
