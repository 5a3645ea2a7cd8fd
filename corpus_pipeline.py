"""Preparing a text corpus for training, from raw documents to token ids.

Each stage works on what the one before kept; between stages the documents are written
as Parquet to the shared checkpoint folder, so a lost executor costs one stage at most.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table
from kestrel.llm.decontamination import drop_contaminated
from kestrel.llm.language import keep_recognised
from kestrel.llm.passages import cut_repeated_passages
from kestrel.llm.simhash import keep_first_of_near_duplicates
from kestrel.llm.word_bpe import coded_text
from kestrel.session import job_dir, write_table


TEXTS_PER_BATCH = 256


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python a few hundred at a time: with Spark's usual ten thousand, long texts fill the workers' memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognised language."""
    _small_batches(spark)
    return keep_recognised(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _small_batches(spark)
    return keep_first_of_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that earlier documents hold."""
    _small_batches(spark)
    return cut_repeated_passages(docs)


def benchmark_overlaps(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids and the text they decode to, in place of the text."""
    _small_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = docs.withColumn("coded", coded_text(spark, path)(F.col("text")))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", "coded.decoded")


STAGES = [
    ("recognised language", recognised_language),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark overlaps", benchmark_overlaps),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    folder, docs = job_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
