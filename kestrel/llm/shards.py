"""Reproducible shuffling of a table into shards by a computable permutation.

Rows are numbered in id order.  A Feistel network permutes the numbers: it is a
bijection on the next power of four, and a number that lands outside the table
is permuted again until it falls inside ("cycle walking"), so the permutation
needs no stored order.  Position ``p`` lies in shard ``p mod shards`` at slot
``p div shards``; both can be computed from a row number, and the row number from
both.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kestrel.llm.columns import read_table, whole_text
from kestrel.operators.ranking import global_rank

SHARDS = 40
ROUNDS = 6
ROW_OVERHEAD = 16  # bytes counted for a row besides its text


def _mix(half: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finalizer with the round's key (splitmix64)."""
    x = half + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """The place of each row number of ``range(size)`` in the shuffled order, or the way back."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [seed * ROUNDS + turn + 1 for turn in range(ROUNDS)]
    result = np.array(numbers, np.uint64)
    outside = np.arange(len(result))
    while len(outside):
        left, right = result[outside] >> half, result[outside] & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ (_mix(left, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right, key) & mask)
        result[outside] = left << half | right
        outside = outside[result[outside] >= size]
    return result.astype(np.int64)


def row_number_at(shard: int, slot: int, size: int, shards: int = SHARDS, seed: int = 0) -> int:
    """The number of the row that lies at ``slot`` of ``shard``."""
    return int(permute(np.array([slot * shards + shard]), size, seed, inverse=True)[0])


def assign_shards(documents: DataFrame, shards: int = SHARDS, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Shard and slot of every row, with its size in bytes and the CRC-32 of its text.

    Shards hold equally many rows, or one more.  The order depends on the ids, the
    texts and ``seed`` alone; rows that are equal in id and text are interchangeable,
    and null ids come first.  Only ids, sizes and checksums are sorted, never texts.
    """
    text = whole_text(text_col)
    rows = documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered = global_rank(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "number")
    total = numbered.count()

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(permute(batch.to_numpy(zero_copy_only=False) - 1, total, seed), pa.int64())

    place_of = arrow_udf(place, "long")
    return numbered.withColumn("place", place_of("number")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal row counts."""
    return assign_shards(read_table(spark, data_dir, "documents"))
