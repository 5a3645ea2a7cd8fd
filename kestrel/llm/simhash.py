"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A BK-tree keeps each fingerprint under a parent, on an edge numbered by the Hamming
distance between the two.  A search at distance ``d`` from a node follows only edges
from ``d - radius`` to ``d + radius``.

Two fingerprints within the radius agree on at least three of ``radius + 3`` bit
blocks, so trees are built for fingerprints that share three blocks, and a search
visits only the trees of its own blocks.  Crowded trees are split into shards of
bounded size, every pair of which is compared in a task of its own.  Trees of a task
are built and searched together, level by level, in numpy.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table, text_function, whole_text
from kestrel.llm.components import connected_components, local_roots
from kestrel.operators.ranking import global_rank
from kestrel.session import job_dir, write_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHARED_BLOCKS = 3
SHARD_SIZE = 4096
STEPS_AT_ONCE = 1 << 20  # searches advanced together


def fingerprint_of(text: bytes, words_per_shingle: int) -> int:
    """Majority bits of the hashes of a text's word shingles, as a signed 64-bit number."""
    words = text.lower().split()  # of bytes: A-Z only, at ASCII white space
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    width = min(words_per_shingle, len(words))
    starts = [0, *ends[: len(words) - width].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[start:end], HASH_SEED) for start, end in zip(starts, (ends[width - 1:] - 1).tolist())]
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[first:first + (1 << 16)], ">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def simhash(words_per_shingle: int = SHINGLE_WORDS):
    """A column function giving a text's fingerprint; null and blank texts have fingerprint zero."""
    def make():
        return lambda texts: [(fingerprint_of(text, words_per_shingle),) for text in texts]

    function = text_function(make, "fingerprint long")
    return lambda text: function(whole_text(text).cast("binary"))["fingerprint"]


def block_keys(fingerprint: Column, radius: int) -> Column:
    """One key for every choice of three bit blocks, equal where the bits of those blocks are."""
    edges = [64 * number // (radius + SHARED_BLOCKS) for number in range(radius + SHARED_BLOCKS + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    chosen = [sum(some) for some in combinations(masks, SHARED_BLOCKS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]
    return F.array(*[F.xxhash64(F.lit(number), fingerprint.bitwiseAND(F.lit(mask).cast("long")))
                     for number, mask in enumerate(signed)])


class BKForest:
    """BK-trees over the fingerprints of many groups, one tree for each group."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        """``groups`` must be sorted."""
        self.prints = prints
        _, first, group = np.unique(groups, return_index=True, return_inverse=True)
        self.root_of = dict(zip(groups[first].tolist(), first.tolist()))
        node = first[group]
        waiting = np.setdiff1d(np.arange(len(prints)), first)
        keys, children = [], []
        while len(waiting):
            distance = np.bitwise_count(prints[waiting] ^ prints[node[waiting]])
            edge, place, which = np.unique(node[waiting] * 65 + distance, return_index=True, return_inverse=True)
            keys.append(edge)
            children.append(waiting[place])
            node[waiting] = waiting[place][which]
            waiting = np.delete(waiting, place)
        keys, children = (np.concatenate([np.empty(0, np.int64), *found]) for found in (keys, children))
        order = np.argsort(keys)
        self.edges, self.children = keys[order], children[order]

    def near(self, prints: np.ndarray, roots: np.ndarray, radius: int):
        """Yields (query, node) index pairs at a distance of at most ``radius``."""
        pending = [(np.arange(len(prints)), roots)]
        while pending:
            query, node = pending.pop()
            if len(query) > STEPS_AT_ONCE:
                half = len(query) // 2
                pending += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            hit = distance <= radius
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
            wide = high - low
            if wide.any():
                inside = np.arange(wide.sum()) - np.repeat(np.cumsum(wide) - wide, wide)
                pending.append((np.repeat(query, wide), self.children[np.repeat(low, wide) + inside]))


def _links_in(groups: np.ndarray, prints: np.ndarray, roles: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints of the same group, thinned to one for each linked fingerprint.

    Role 0 is in the tree, role 1 searches it, role 2 does both.
    """
    prints = prints.view(np.uint64)  # the bits of a negative number would be counted wrongly
    values, numbers = np.unique(prints, return_inverse=True)
    in_tree, searches = roles != 1, roles != 0
    forest = BKForest(groups[in_tree], prints[in_tree])
    tree_numbers = numbers[in_tree]
    searches &= np.isin(groups, groups[in_tree])
    roots = np.array([forest.root_of[group] for group in groups[searches].tolist()], np.int64)
    query_numbers, known = numbers[searches], np.arange(len(values))
    for query, node in forest.near(prints[searches], roots, radius):
        left, right = known[query_numbers[query]], known[tree_numbers[node]]
        known = local_roots(len(values), left, right)[known] if (left != right).any() else known
    moved = np.flatnonzero(known != np.arange(len(values)))
    return values[moved].view(np.int64), values[known[moved]].view(np.int64)


def near_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Not every near pair is listed, but each is connected through listed links.
    """
    keyed = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), radius)).alias("key"))
    crowds = keyed.groupBy("key").count().where("count > 1") \
        .select("key", F.ceil(F.col("count") / SHARD_SIZE).cast("int").alias("shards"))
    members = keyed.join(crowds, "key") \
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("shards")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    role = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    pairs = members.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("tree"),
                           "fingerprint", role.cast("int").alias("role"))

    def search(batches):
        held = None
        for batch in batches:
            rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            whole = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0  # the last tree may go on
            held = [column[whole:] for column in rows]
            if whole:
                yield links([column[:whole] for column in rows])
        if held is not None and len(held[0]):
            yield links(held)

    def links(rows):
        return pa.RecordBatch.from_arrays([pa.array(side) for side in _links_in(*rows, radius)], ["a", "b"])

    return pairs.repartition("tree").sortWithinPartitions("tree").mapInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, fingerprint and component of every row.

    Rows whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id a row reaches through links, itself included
    (null if no row of the component has an id).  Null and blank texts share
    fingerprint zero.  Repeated rows stay.
    """
    folder = job_dir(documents.sparkSession, "simhash")
    rows = write_table(documents.select(F.col(id_col).alias("doc_id"),
                                        simhash(words_per_shingle)(F.col(text_col)).alias("fingerprint")), f"{folder}/rows")
    prints = write_table(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")),
                         f"{folder}/prints")
    stars = connected_components(near_fingerprints(prints, radius))
    rooted = prints.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("size")).where("size > 1")
    shared = write_table(rooted.join(smallest, "root").select("fingerprint", "component_id"), f"{folder}/shared")
    return rows.join(shared, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first_of_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; all columns stay.

    Rows without an id always stay.  Rows that share an id are compared like any others,
    so different texts under one id both stay.
    """
    named = documents.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        found = near_duplicates(documents)
        return documents.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti") \
            .select(documents.columns)
    # numbers in the order of the ids take their place
    rows = global_rank(named.select("doc_id", "text", F.struct("*").alias("row")), [F.col("doc_id"), F.col("text")], "number")
    found = near_duplicates(rows, id_col="number")
    kept = rows.join(found.where("doc_id != component_id").select(F.col("doc_id").alias("number")), "number", "left_anti")
    return kept.select("row.*").unionByName(documents.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
