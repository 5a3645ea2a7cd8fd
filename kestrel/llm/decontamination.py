"""Documents that contain benchmark passages, found by spaced seeds.

A spaced seed hashes five words out of a short stretch and ignores the others, so it
still matches where ignored words were replaced.  Hashes of all stretches of the
benchmark items are joined with those of the documents, and around each match the
item's words are compared one by one.

Everything runs as Spark expressions.  A bitmap of fixed size with the benchmark's
hashes is part of the query, so that nearly all stretches of the documents are dropped
where they are read, before the join.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table, whole_text
from kestrel.llm.hash_filters import hash_filter

MASKS = ("110101001", "100110011")  # 1: the word counts, 0: any word may stand there
SPAN = 9
COMPARED_WORDS = 13
LEAST_WORDS = 5  # shorter items are everyday phrases
LEAST_SIMILARITY = 0.8
FILTER_BITS = 20


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; the first or last entry may be empty."""
    return F.split(F.lower(whole_text(text)), r"[^\p{L}\p{N}]+")


def _shapes(size: int) -> list[tuple[int, ...]]:
    """The word positions that each mask selects in an item of ``size`` words."""
    return sorted({tuple(at for at, bit in enumerate(mask) if bit == "1" and at < size) for mask in MASKS})


def _seed(start: str, shape: tuple[int, ...]) -> Column:
    """Hash of the words at some positions from ``start`` on, and of the positions; words past the end count as none."""
    return F.expr(f"xxhash64({sum(1 << at for at in shape)}, {', '.join(f'get(words, {start} + {at})' for at in shape)})")


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return benchmark.select(F.col(id_col).alias("item_id"), F.filter(words_of(F.col(text_col)), lambda w: w != "").alias("words")) \
        .where(F.size("words") >= LEAST_WORDS)


def benchmark_seeds(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Seeds of all items, one row for each stretch of 13 words around them that a document may match.

    Of items of fewer words than a mask spans, the mask selects only words that they have.
    """
    starts = _items(benchmark, id_col, text_col).select(
        "item_id", "words", F.explode(F.expr(f"sequence(0, greatest(size(words) - {SPAN}, 0))")).alias("at"))
    last = f"least(at, greatest(size(words) - {COMPARED_WORDS}, 0))"
    around = starts.withColumn("first", F.explode(F.expr(f"sequence(greatest(at - {COMPARED_WORDS - SPAN}, 0), {last})")))
    seeds = F.array(*[_seed("at", shape) for shape in _shapes(SPAN)])
    for size in range(LEAST_WORDS, SPAN):
        seeds = F.when(F.size("words") == size, F.array(*[_seed("at", shape) for shape in _shapes(size)])).otherwise(seeds)
    return around.select("item_id", F.expr(f"slice(words, first + 1, {COMPARED_WORDS})").alias("passage"),
                         F.expr("at - first").alias("before"), F.explode(seeds).alias("seed"))


def _may_match(seed: str, bitmap: str) -> str:
    """SQL for two bits of the bitmap that a benchmark seed always has set."""
    probes = [f"shiftright({seed}, {shift}) & {(1 << FILTER_BITS) - 1}" for shift in (0, FILTER_BITS)]
    return " and ".join(f"getbit({bitmap}[cast(({at}) div 64 as int)], cast(({at}) % 64 as int)) = 1" for at in probes)


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents and the benchmark items they overlap with, one row for each pair.

    An overlap is a stretch of 13 words of an item (or a whole shorter item) of which at
    least 80 % stand at the same places in the document, one of the seeds included.  Items
    of fewer than five words match nothing.
    ``similarity`` is the best stretch's share, ``doc_word`` the document's first word
    in any such stretch.  Case and punctuation do not count.  Null and empty texts
    match nothing; equal ids count as one document.
    """
    seeds = benchmark_seeds(benchmark)
    probes = seeds.select(F.explode(F.array("seed", F.shiftright("seed", FILTER_BITS))).alias("probe"))
    # a fixed number of bits, whatever the size of the benchmark
    numbers = ",".join(map(str, hash_filter(probes, FILTER_BITS).view(np.int64).tolist()))
    bitmap = F.split(F.lit(numbers), ",").cast("array<bigint>")
    words = documents.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words"))
    # documents are hashed for the item sizes that occur, at most one for each size below the masks' span
    sizes = _items(benchmark, "item_id", "text").select(F.least(F.size("words"), F.lit(SPAN))).distinct().collect()
    shapes = sorted({shape for row in sizes for shape in _shapes(row[0])} or _shapes(SPAN))
    names = [f"seed{number}" for number in range(len(shapes))]
    # shorter items are matched at any place, so stretches may run past a document's end
    stretches = words.select("doc_id", "words", F.explode(F.expr("sequence(0, size(words) - 1)")).alias("at"))
    hashed = stretches.select("doc_id", "words", "at", *[_seed("at", shape).alias(name) for name, shape in zip(names, shapes)],
                              bitmap.alias("bitmap"))
    hits = hashed.where(" or ".join(f"({_may_match(name, 'bitmap')})" for name in names))
    begin = f"greatest(at - {COMPARED_WORDS}, 0)"
    around = hits.select("doc_id", "at", F.expr(f"slice(words, {begin} + 1, {2 * COMPARED_WORDS})").alias("around"),
                         F.expr(begin).alias("begin"), F.explode(F.array(*names)).alias("seed"))
    agreeing = F.expr("size(filter(zip_with(passage, slice(around, at - before - begin + 1, size(passage)), "
                      "(a, b) -> a = b), same -> same))")
    compared = around.join(seeds, "seed").where("at >= before") \
        .withColumn("similarity", agreeing / F.size("passage")).where(F.col("similarity") >= LEAST_SIMILARITY)
    return compared.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"),
                                                     F.min(F.expr("at - before")).alias("doc_word"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, all columns kept; rows without an id stay."""
    found = contaminated_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def document_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlaps of all documents with all benchmark items."""
    return contaminated_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
