"""Removal of lines that many documents share, over an index that documents can join and leave.

The index counts references: which documents hold which line.  Every change is added
to it as signed rows, so a document that leaves takes back exactly what it brought.
Beside the counts stand cuckoo filters, one for each shard of the line keys, holding
the keys that are common at present; a key is put in when enough documents hold it and
taken out when they no longer do.  Cleaning looks up exact counts only for lines that
pass the filters.

A line's key is a 16-byte hash of the line without surrounding white space and with
A-Z in lower case; lines under 20 characters have none and always stay.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kestrel.llm.columns import ROWS_AT_ONCE, read_table, whole_text
from kestrel.session import job_dir, write_table

LEAST_LENGTH = 20  # characters of a key
LEAST_DOCUMENTS = 3
WHITE_SPACE = " \t\n\v\f\r"
SHARDS = 1024
SLOTS = 4  # of a bucket
MOST_MOVES = 200  # of marks to their other bucket before a shard gets a further part
SPREAD = 0x5BD1E995  # odd factor that scatters marks over the buckets
SALTS = 32  # tasks that may share the lookups of one key
BROADCAST_BYTES = 64 << 20  # larger filters are left out, and all lines are looked up

FILTER = "shard int, buckets int, slots binary"


class LineIndex(NamedTuple):
    """Paths of an index's tables.  A change returns a new value; earlier ones stay valid."""

    changes: tuple[str, ...] = ()
    filters: str | None = None
    least_documents: int = LEAST_DOCUMENTS


def line_keys(texts: pa.Array) -> list[list[bytes | None]]:
    """The key of every line of each text, null for short lines."""
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_lower(pc.utf8_trim(lines.flatten(), characters=WHITE_SPACE))
    kept = pc.if_else(pc.greater_equal(pc.utf8_length(trimmed), LEAST_LENGTH), trimmed, None)
    keys = [line and blake2b(line.encode(), digest_size=16).digest() for line in kept.to_pylist()]
    ends = np.cumsum(lines.value_lengths().to_numpy()).tolist()
    return [keys[start:end] for start, end in zip([0, *ends], ends)]


# ---- cuckoo filters ------------------------------------------------------------------

def key_places(keys: np.ndarray, buckets: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark and both buckets of keys given as rows of eight 16-bit numbers."""
    marks = np.maximum(keys[:, 0].astype(np.int64), 1)
    one = (keys[:, 1].astype(np.int64) << 16 | keys[:, 2]) & (buckets - 1)
    return marks, one, one ^ (marks * SPREAD & (buckets - 1))


def key_shards(keys: np.ndarray) -> np.ndarray:
    return keys[:, 3].astype(np.int64) % SHARDS


def as_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint16).reshape(-1, 8)


def insert_mark(slots: list[int], buckets: int, mark: int, bucket: int) -> None:
    """Put a mark into one of its buckets, moving others to theirs; adds a part when it finds no room."""
    for part in range(0, len(slots), buckets * SLOTS):
        for move in range(MOST_MOVES):
            for place in (bucket, bucket ^ (mark * SPREAD & (buckets - 1))):
                start = part + place * SLOTS
                own = slots[start:start + SLOTS]
                if 0 in own:
                    slots[start + own.index(0)] = mark
                    return
            slots[start + move % SLOTS], mark = mark, own[move % SLOTS]
            bucket = place
    slots += [0] * (buckets * SLOTS)
    slots[bucket * SLOTS - buckets * SLOTS] = mark


def remove_mark(slots: list[int], buckets: int, mark: int, bucket: int) -> None:
    """Take out one copy of a mark that was put in; equal marks of the same buckets stand for each other."""
    for part in range(0, len(slots), buckets * SLOTS):
        for place in (bucket, bucket ^ (mark * SPREAD & (buckets - 1))):
            start = part + place * SLOTS
            if mark in slots[start:start + SLOTS]:
                slots[slots.index(mark, start)] = 0
                return


def updated_shard(stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after putting in and taking out the keys of ``changes``."""
    if len(stored):
        shard, buckets = int(stored["shard"][0]), int(stored["buckets"][0])
        slots = np.frombuffer(stored["slots"][0], np.uint16).tolist()
    else:
        shard, buckets = int(changes["shard"][0]), 1 << max(3, (len(changes) // 2).bit_length())
        slots = [0] * (buckets * SLOTS)
    if len(changes):
        marks, bucket, _ = key_places(as_numbers(list(changes["key"])), buckets)
        for mark, place, common in zip(marks.tolist(), bucket.tolist(), changes["common"]):
            (insert_mark if common else remove_mark)(slots, buckets, mark, place)
    return pd.DataFrame({"shard": [shard], "buckets": [buckets], "slots": [np.array(slots, np.uint16).tobytes()]})


def filter_test(rows: list) -> Callable[[list[bytes]], np.ndarray]:
    """A function saying which keys may be in the filters, given their ``shard, buckets, slots``."""
    buckets, parts, starts = (np.zeros(SHARDS, np.int64) for _ in range(3))
    slots = np.frombuffer(b"".join(row[2] for row in rows), np.uint16).reshape(-1, SLOTS)
    at = 0
    for shard, size, content in rows:
        buckets[shard], starts[shard] = size, at
        parts[shard] = len(content) // (2 * SLOTS * size)
        at += len(content) // (2 * SLOTS)

    def test(keys: list[bytes]) -> np.ndarray:
        found = np.zeros(len(keys), bool)
        if not len(slots) or not keys:
            return found
        numbers = as_numbers(keys)
        shards = key_shards(numbers)
        size = np.maximum(buckets[shards], 1)
        marks, *both = key_places(numbers, size)
        for part in range(int(parts.max())):
            for bucket in both:
                inside = np.flatnonzero(part < parts[shards])
                place = (starts[shards] + part * size + bucket)[inside]
                found[inside] |= (slots[place] == marks[inside, None]).any(axis=1)
        return found

    return test


# ---- the index -----------------------------------------------------------------------

def _references(spark: SparkSession, changes: tuple[str, ...]) -> DataFrame:
    return spark.read.schema("key binary, doc_id long, step int").parquet(*changes)


def _changed_index(spark: SparkSession, index: LineIndex, change: DataFrame) -> LineIndex:
    """The index after adding the signed references of ``change``."""
    folder = job_dir(spark, "line_index")
    change = write_table(change, f"{folder}/references")
    rows = change.select("*", F.lit(0).alias("earlier"))
    if index.changes:
        touched = _references(spark, index.changes).join(change.select("key").distinct(), "key", "left_semi")
        rows = rows.unionByName(touched.select("*", F.col("step").alias("earlier")))
    held = rows.groupBy("key", "doc_id").agg(F.sum("step").alias("now"), F.sum("earlier").alias("earlier"))
    common = [F.count_if(F.col(name) > 0) >= index.least_documents for name in ("now", "earlier")]
    crossed = held.groupBy("key").agg(common[0].alias("common"), common[1].alias("was_common")) \
        .where("common != was_common")
    shard = F.conv(F.hex(F.concat(F.substring("key", 8, 1), F.substring("key", 7, 1))), 16, 10).cast("int") % SHARDS
    stored = spark.read.schema(FILTER).parquet(index.filters) if index.filters else spark.createDataFrame([], FILTER)
    filters = stored.groupBy("shard").cogroup(
        crossed.select(shard.alias("shard"), "key", "common").groupBy("shard")).applyInPandas(updated_shard, FILTER)
    write_table(filters, f"{folder}/filters")
    return index._replace(changes=(*index.changes, f"{folder}/references"), filters=f"{folder}/filters")


def _in_slices(function: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """The function's result over a batch, computed a few rows at a time so that long texts do not pile up."""
    parts = [function(*(column.slice(start, ROWS_AT_ONCE) for column in columns))
             for start in range(0, max(len(columns[0]), 1), ROWS_AT_ONCE)]
    return pa.concat_arrays(parts)


def _distinct_keys(column: Column) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _in_slices(lambda part: pa.array([list({*keys} - {None}) for keys in line_keys(part)],
                                                   pa.list_(pa.binary())), texts)

    return arrow_udf(run, "array<binary>")(column)


def add_documents(documents: DataFrame, index: LineIndex = LineIndex(), id_col: str = "doc_id",
                  text_col: str = "text") -> LineIndex:
    """The index after the lines of ``documents`` joined it.  Rows of one id are one document."""
    lines = documents.select(F.col(id_col).cast("long").alias("doc_id"),
                             F.explode(_distinct_keys(whole_text(text_col))).alias("key"))
    return _changed_index(documents.sparkSession, index, lines.select("key", "doc_id", F.lit(1).alias("step")))


def remove_documents(ids: DataFrame, index: LineIndex) -> LineIndex:
    """The index without the documents whose ids the only column of ``ids`` holds; unknown ids change nothing."""
    if not index.changes:
        return index
    spark, gone = ids.sparkSession, ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id")).distinct()
    held = _references(spark, index.changes).join(gone, "doc_id", "left_semi") \
        .groupBy("key", "doc_id").agg(F.sum("step").alias("held")).where("held > 0")
    return _changed_index(spark, index, held.select("key", "doc_id", (-F.col("held")).cast("int").alias("step")))


def _may_be_common(spark: SparkSession, index: LineIndex) -> Callable[[Column], Column]:
    """A column function that keeps, of an array of keys, those that pass the index's filters."""
    filters = spark.read.schema(FILTER).parquet(index.filters)
    size = filters.agg(F.sum(F.octet_length("slots"))).first()[0] or 0
    if size > BROADCAST_BYTES:
        return lambda keys: keys
    shared = spark.sparkContext.broadcast([tuple(row) for row in filters.collect()])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        test = filter_test(shared.value)
        for keys in batches:
            flat = keys.flatten()
            passed = np.append(0, np.cumsum(test(flat.to_pylist())))
            ends = np.append(0, np.cumsum(keys.value_lengths().to_numpy()))
            kept = flat.filter(pa.array(np.diff(passed) > 0))
            yield pa.ListArray.from_arrays(pa.array(passed[ends], pa.int32()), kept)

    return arrow_udf(run, "array<binary>")


def _without_keys(texts: Column, dropped: Column) -> Column:
    """``text, n_lines, n_dropped`` after dropping the lines with the given keys."""

    def cut(text: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        some = np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False))
        keys = dict(zip(some.tolist(), line_keys(text.take(pa.array(some)))))
        for number, (own, keys_gone) in enumerate(zip(text.to_pylist(), gone.to_pylist())):
            lines = own.split("\n")
            if number in keys:
                keys_gone = {*keys_gone}
                kept = [line for line, key in zip(lines, keys[number]) if key not in keys_gone]
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            else:
                rows.append((own, len(lines), 0))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(values, kind) for values, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
            names=["text", "n_lines", "n_dropped"])

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, gone in batches:
            yield _in_slices(cut, text, gone)

    return arrow_udf(run, "text string, n_lines long, n_dropped long")(texts, dropped)


def drop_common_lines(documents: DataFrame, index: LineIndex, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Each row of ``documents`` as ``row``, with its ``text`` after dropping common lines, ``n_lines`` and ``n_dropped``.

    A line goes if enough documents of the index hold its key, unless the row's id is
    the largest of them.  Null and empty texts are one empty line; repeated rows stay,
    and lose the same lines.  Ids missing from the index are cleaned like the others.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.struct("*").alias("row"))
    text = whole_text(F.col("row").getField(text_col))
    if index.changes:
        passing = _may_be_common(spark, index)
        counted = _references(spark, index.changes).where(F.size(passing(F.array("key"))) > 0) \
            .groupBy("key", "doc_id").agg(F.sum("step").alias("held")).where("held > 0") \
            .groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")) \
            .where(F.col("n_docs") >= index.least_documents)
        # a key that most documents hold is dealt over several tasks
        counted = counted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        dropped = rows.select("doc_id", F.explode(passing(_distinct_keys(text))).alias("key")) \
            .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")) \
            .join(counted, ["key", "salt"]).where("doc_id != last_doc") \
            .groupBy("doc_id").agg(F.collect_set("key").alias("dropped"))
        rows = rows.join(dropped, "doc_id", "left")
    else:
        rows = rows.withColumn("dropped", F.lit(None).cast("array<binary>"))
    return rows.select("row", _without_keys(text, F.col("dropped")).alias("left")).select("row", "left.*")


def document_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines, of dropped lines, and the SHA-256 of what is left of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = drop_common_lines(documents, add_documents(documents))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
