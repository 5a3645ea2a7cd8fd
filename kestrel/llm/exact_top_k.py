"""Exact top-k search by inner product through global score histograms.

Every query is scored against every vector, but scores are never stored.  Each
pass over the vectors counts, for each query, how many scores fall into the
buckets of its current value range; the bucket holding the k-th highest score
becomes the next, finer range.  When few enough scores lie at or above it, a last
pass keeps just those and ranks them.

Queries are handled in blocks of bounded size, each sent to all executors.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table, sent
from kestrel.session import job_dir, write_table

SCALE = 1024
BUCKETS = 1024
QUERIES_AT_ONCE = 2048
VECTORS_AT_ONCE = 1024


def integer_vectors(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and ``floor(1024 * x)`` of the vectors of ``width`` finite components; others are left out."""
    ids, vectors = batch.column(0), batch.column(1)
    right = pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(vectors), width), False)
    right = pa.compute.and_(right, ids.is_valid())
    ids, vectors = ids.filter(right), vectors.filter(right)
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), width)
    finite = np.isfinite(matrix).all(axis=1)
    return ids.to_numpy(zero_copy_only=False).astype(np.int64)[finite], np.floor(SCALE * matrix[finite])


class QueryBlock:
    """Queries with the score range that holds each one's k-th highest score."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, largest: float):
        self.ids, first = np.unique(ids, return_index=True)
        self.matrix = matrix[first]
        bounds = np.abs(self.matrix).sum(axis=1) * largest + 1
        self.exact = bool(bounds.max(initial=0) < 2**53)  # sums that doubles hold exactly
        top = np.minimum(bounds, 2.0**61).astype(np.int64)
        self.low = -top
        self.step = -(-2 * top // BUCKETS) + 1
        self.above = np.zeros(len(self.ids), np.int64)  # scores over the range

    def scores(self, ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores by query and vector, and which of them count: all but a query's own row."""
        kind = np.float64 if self.exact else np.int64
        scores = (self.matrix.astype(kind) @ matrix.T.astype(kind)).astype(np.int64)
        return scores, self.ids[:, None] != ids[None, :]


def _batches(source: Iterator[pa.RecordBatch], width: int):
    for batch in source:
        for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
            ids, matrix = integer_vectors(batch.slice(start, VECTORS_AT_ONCE), width)
            if len(ids):
                yield ids, matrix


def _histograms(vectors: DataFrame, width: int, block: QueryBlock, open_queries: np.ndarray, k: int) -> DataFrame:
    """Global count of scores by query and bucket, down to each task's own k-th highest bucket."""
    shared = sent(vectors.sparkSession, (block, open_queries))

    def count(source):
        block, open_queries = shared()
        total = np.zeros((len(block.ids), BUCKETS), np.int64)
        for ids, matrix in _batches(source, width):
            scores, counts = block.scores(ids, matrix)
            buckets = (scores - block.low[:, None]) // block.step[:, None]
            query, at = np.nonzero(counts & (buckets >= 0) & (buckets < BUCKETS) & open_queries[:, None])
            total += np.bincount(query * BUCKETS + buckets[query, at], minlength=total.size).reshape(total.shape)
        higher = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
        query, bucket = np.nonzero((total > 0) & (higher < k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bucket), pa.array(total[query, bucket])],
                                         ["query", "bucket", "n"])

    return vectors.mapInArrow(count, "query long, bucket long, n long").groupBy("query", "bucket").agg(F.sum("n").alias("n"))


def _narrow(vectors: DataFrame, width: int, block: QueryBlock, k: int) -> None:
    """Refine each query's range until at most ``4 * k`` scores, or one value, are left at its lower end."""
    open_queries = np.ones(len(block.ids), bool)
    downward = Window.partitionBy("query").orderBy(F.desc("bucket"))
    while open_queries.any():
        counts = _histograms(vectors, width, block, open_queries, k).withColumn("total", F.sum("n").over(downward))
        wanted = vectors.sparkSession.createDataFrame(
            [(int(q), int(k - block.above[q])) for q in np.flatnonzero(open_queries)], "query long, wanted long")
        held = counts.join(wanted, "query").where("total - n < wanted") \
            .groupBy("query").agg(F.min("bucket"), F.max("total"), F.max_by("n", "total")).collect()
        for query, bucket, total, inside in held:  # one row for each query of the block
            if total < k - block.above[query]:
                open_queries[query] = False  # fewer than k scores in all: every one is kept
                continue
            block.low[query] += bucket * block.step[query]
            block.above[query] += total - inside
            if block.step[query] == 1 or block.above[query] + inside <= 4 * k:
                open_queries[query] = False
            else:
                block.step[query] = -(-block.step[query] // BUCKETS)
        open_queries[np.setdiff1d(np.flatnonzero(open_queries), [row[0] for row in held])] = False


def _survivors(vectors: DataFrame, width: int, block: QueryBlock, k: int) -> DataFrame:
    """Scores at or above each query's lower end, at most ``k`` of each batch of vectors."""
    shared = sent(vectors.sparkSession, block)

    def keep(source):
        block = shared()
        for ids, matrix in _batches(source, width):
            scores, counts = block.scores(ids, matrix)
            query, at = np.nonzero(counts & (scores >= block.low[:, None]))
            score, vector = scores[query, at], ids[at]
            order = np.lexsort((vector, -score, query))
            query, score, vector = query[order], score[order], vector[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = place < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids[query[best]]), pa.array(vector[best]), pa.array(score[best])],
                ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(keep, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of every query with all rows but its own.

    Components count as ``floor(1024 * x)``; ties go to the smaller id, and a query
    with fewer partners gets them all.  Rows with a null id, a null vector, or a null
    or non-finite component take no part, and vectors are only compared with queries
    of their own length.  Of queries that repeat an id one is used; repeated vectors
    are separate partners.
    """
    spark, ids, column = vectors.sparkSession, F.col(id_col).cast("long"), F.col(vector_col)
    rows = vectors.select(ids.alias("vec_id"), column.alias("vector"))
    queries = vectors.where(is_query).select(ids.alias("vec_id"), column.alias("vector"))
    folder = job_dir(spark, "top-k")
    parts = []
    for width, amount in queries.groupBy(F.size("vector")).count().collect():  # one row for each vector length
        if width is None or width < 1:
            continue
        largest = rows.mapInArrow(_largest(width), "largest double").agg(F.max("largest")).first()[0] or 0.0
        blocks = -(-amount // QUERIES_AT_ONCE)
        for number in range(blocks):
            own = queries.where((F.size("vector") == width) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number))
            table = own.toArrow().combine_chunks()
            ids_matrix = [integer_vectors(batch, width) for batch in table.to_batches()]
            if not sum(len(found) for found, _ in ids_matrix):
                continue
            block = QueryBlock(np.concatenate([found for found, _ in ids_matrix]),
                               np.concatenate([matrix for _, matrix in ids_matrix]), largest)
            _narrow(rows, width, block, k)
            parts.append(write_table(_ranked(_survivors(rows, width, block, k), k), f"{folder}/{width}-{number}"))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, parts) if parts else empty


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _largest(width: int):
    def largest(source):
        found = [np.abs(matrix).max() for _, matrix in _batches(source, width)]
        yield pa.RecordBatch.from_arrays([pa.array([max(found, default=0.0)], pa.float64())], ["largest"])

    return largest


def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding, by integer inner product."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)
