"""Helpers shared by the tests of the text operators."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a small documents table from (doc_id, text) pairs, with the usual further columns."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")

    return make
