"""Membership filters of fixed size that spare a shuffle of rows without a partner.

A filter is a bitmap over hashes.  It lets through every member and a few others, so
an exact join has to follow.  Its size does not grow with the data; it only lets more
rows pass when it fills up.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

FILTER_BITS = 27  # 16 MB
CHUNK_BYTES = 4096  # of the bitmaps that Spark aggregates


def hash_filter(hashes: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bitmap over the lowest ``bits`` bits of a table's only column, a long of well-mixed bits."""
    place = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    chunks = hashes.select(F.bitmap_bucket_number(place).alias("chunk"), F.bitmap_bit_position(place).alias("bit")) \
        .groupBy("chunk").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    found = np.zeros((-(-(1 << bits) // (8 * CHUNK_BYTES)), CHUNK_BYTES), np.uint8)
    for row in chunks.toLocalIterator():  # at most the filter's own size
        found[row.chunk - 1] = np.frombuffer(row.bitmap, np.uint8)
    return found.ravel()


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.astype(np.int64) & (8 * len(bitmap) - 1)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def may_be_in(members: DataFrame, column: Column, bits: int = FILTER_BITS) -> Column:
    """True for every value of ``column`` that the only column of ``members`` holds, and for few others."""
    hashed = members.select(F.xxhash64(F.col(members.columns[0]).cast("long")).alias("hash"))
    shared = members.sparkSession.sparkContext.broadcast(hash_filter(hashed, bits))

    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(passes(shared.value, batch.to_numpy(zero_copy_only=False)))

    return arrow_udf(test, "boolean")(F.xxhash64(column.cast("long")))
