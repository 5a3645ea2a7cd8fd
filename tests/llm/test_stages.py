"""Stages that filter or change documents lose nothing that they should keep."""

import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import language, passages, simhash


def words(seed, count, stock=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(stock)}" for _ in range(count))


@pytest.fixture(scope="module")
def shared():
    return words(1, 80)


def test_documents_without_languages_all_stay(documents):
    table = documents([(1, "some text"), (2, None)]).withColumn("lang", F.lit(None).cast("string"))
    assert language.keep_recognised(table).count() == 2


def test_different_texts_under_one_id_lose_their_own_passages_only(documents, shared):
    alone = words(2, 300)
    rows = [(1, shared), (5, f"{words(3, 40)} {shared} {words(4, 30)}"), (5, alone), (6, None), (None, shared)]
    table = documents(rows).drop("n_chars").withColumn("spans", F.lit("clash")).withColumn("touched", F.lit(7))
    found = passages.cut_repeated_passages(table)
    assert found.columns == table.columns and {(r.spans, r.touched) for r in found.collect()} == {("clash", 7)}
    texts = {(r.doc_id, " ".join(r.text.split()) if r.text else None) for r in found.collect()}
    assert texts == {(1, shared), (5, f"{words(3, 40)} {words(4, 30)}"), (5, alone), (6, None), (None, shared)}


def test_different_texts_under_one_id_are_no_near_duplicates(documents):
    first, second = words(5, 200), words(6, 200)
    rows = [(1, first), (2, second), (2, words(7, 200)), (2, words(7, 200)), (3, first), (None, first), (None, None)]
    table = documents(rows).withColumn("number", F.lit("clash"))
    found = simhash.keep_first_of_near_duplicates(table)
    assert found.columns == table.columns
    expected = [(1, first), (2, second), (2, words(7, 200)), (None, first), (None, None)]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(expected, key=str)
