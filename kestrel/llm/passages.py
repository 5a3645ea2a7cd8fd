"""Passages that documents repeat from earlier ones, exactly or with small changes.

1. Seeds: hashes of five words in a row, sampled so that every nine neighbouring
   positions hold at least one (minimizers).
2. Seeds found in one document only are dropped.  Every other occurrence is matched
   with the first one, in the document with the smallest id, so a seed of any
   frequency yields one match for each occurrence, never all pairs.  Where a document
   repeats a seed, the n-th occurrence is also matched with the n-th one elsewhere:
   the first kind of match finds each copy of a passage, the second passages that
   repeat themselves.
3. Chains: ordered matches between two documents are joined at a cost for gaps; a
   Fenwick tree finds the best chain to continue.  Fifty equal words hold five seeds
   at least and ten on average, but with words replaced a single one may be left.  Most
   chains of one match are common phrases, so each seed carries one bit for each word
   around it, which tell where the texts surely part too soon; the others are aligned.
4. Chains are aligned word by word, which extends them to where the texts part, and
   stretches of a document that different sources cover are united.
"""

import re
from collections.abc import Iterator
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table, text_function, whole_text
from kestrel.llm.hash_filters import hash_filter, may_be_in, passes
from kestrel.session import job_dir, write_table

SEED_WORDS = 5
WINDOW = 9
LEAST_WORDS = 50
LEAST_AROUND = 20  # words that a single match must seem to reach over; any fewer are a common phrase
LEAST_SIMILARITY = 0.8
GAP_COST = 0.05  # for each word skipped in either text
FARTHEST = 40  # words between matches of one chain
REACH = 48  # words that an alignment may extend a chain by
BITS = 64  # words before a place, and from it on, that a seed carries one bit of each
DOCUMENTS_AT_ONCE = 8  # held as Python objects with all their chains
CHAINS_AT_ONCE = 1024
WORD = re.compile(rb"\S+")


def seeds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sampled seed hashes of a text and the number of the word where each begins."""
    words = np.fromiter(map(crc32, text.lower().split()), np.uint64)
    count = len(words) - SEED_WORDS + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = np.zeros(count, np.uint64)
    for offset in range(SEED_WORDS):
        mixed = (mixed ^ words[offset:offset + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    width = min(WINDOW, count)
    lowest = np.lib.stride_tricks.sliding_window_view(mixed, width).argmin(axis=1)
    places = np.unique(lowest + np.arange(len(lowest)))
    found = mixed[places]
    # the n-th time that a text repeats a seed, it stands for the n-th time in other texts, and for the first
    order = np.argsort(found, kind="stable")
    turn = np.empty(len(found), np.uint64)
    turn[order] = np.arange(len(found)) - np.searchsorted(found[order], found[order])
    again = turn > 0
    hashes = np.concatenate([found + turn * np.uint64(0xD6E8FEB86659FD93), found[again]])
    return hashes.view(np.int64), np.concatenate([places, places[again]])


def surroundings(text: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bit of each of the 64 words before every place, and of the 64 from it on."""
    if not len(places):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = np.fromiter(map(crc32, text.lower().split()), np.uint32) & 1
    # where the text has no words, bits of its own, so that ends of different texts do not look alike
    outside = np.unpackbits(np.frombuffer(blake2b(text, digest_size=BITS // 4).digest(), np.uint8))
    padded = np.concatenate([outside[:BITS], bits.astype(np.uint8), outside[BITS:]])
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * BITS)[places]
    packed = np.packbits(around, axis=1).view(np.int64)
    return packed[:, 0], packed[:, 1]


def reach(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Words that an alignment along each single match covers at most, from the bits in which the two texts differ."""
    covered = np.zeros(len(before), np.int64)
    for differing, backward in ((before, True), (after, False)):
        same = np.unpackbits(np.ascontiguousarray(differing, np.int64).view(np.uint8).reshape(-1, 8), axis=1) == 0
        same = (same[:, ::-1] if backward else same)[:, :REACH + SEED_WORDS]
        balance = np.cumsum(np.where(same, 1, -4), axis=1)
        balance = np.concatenate([np.zeros((len(balance), 1), balance.dtype), balance], axis=1)
        covered += balance.shape[1] - 1 - balance[:, ::-1].argmax(axis=1)
    return covered


class FenwickMaximum:
    """The highest value, and who has it, among all positions below a given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, position: int, value: float, owner: int) -> None:
        position += 1
        while position < len(self.best):
            if value > self.best[position][0]:
                self.best[position] = (value, owner)
            position += position & -position

    def below(self, position: int) -> tuple[float, int]:
        found = (0.0, -1)
        while position > 0:
            if self.best[position][0] > found[0]:
                found = self.best[position]
            position -= position & -position
        return found


def chains(here: list[int], there: list[int]) -> list[list[int]]:
    """Matches grouped into collinear chains, each as increasing indices.

    ``here`` and ``there`` are the word positions of each match in the two texts,
    ordered by ``here``.  A chain's worth is the words of its matches minus the cost of
    the words it skips, so a match continues the best chain that ends before it in both
    texts, unless starting anew is worth more.
    """
    ranks = {place: rank for rank, place in enumerate(sorted(set(there)))}
    tree, previous, following, start = FenwickMaximum(len(ranks)), [-1] * len(here), set(), 0
    worth = [0.0] * len(here)
    for at, (own, other) in enumerate(zip(here, there)):
        while here[start] < own:  # matches at the same word cannot follow each other
            tree.put(ranks[there[start]], worth[start] + GAP_COST * (here[start] + there[start]), start)
            start += 1
        value, before = tree.below(ranks[other])
        gain = value - GAP_COST * (own + other)
        worth[at] = SEED_WORDS + max(gain, 0.0)
        if gain > 0 and before not in following and own - here[before] <= FARTHEST and other - there[before] <= FARTHEST:
            previous[at] = before
            following.add(before)
    found = []
    for last in range(len(here)):
        if last not in following:
            chain = [last]
            while previous[chain[-1]] >= 0:
                chain.append(previous[chain[-1]])
            found.append(chain[::-1])
    return found


def aligned(here: np.ndarray, found: list[tuple[np.ndarray, list[tuple[int, int]]]]) -> list[tuple[int, int, int]]:
    """First word, end and number of equal words of ``here`` along each chain, aligned with the chain's source.

    Between two matches the texts may shift against each other once, where most words
    stay equal.  Beyond the ends, the alignment goes on while four of five words agree.
    """
    between = []
    for there, matches in found:
        equal = 0
        for (a, b), (c, d) in zip(matches, matches[1:]):
            size, other = c - a, d - b
            both = min(size, other)
            left = np.append(0, np.cumsum(here[a:a + both] == there[b:b + both]))
            right = np.append(0, np.cumsum((here[c - both:c] == there[d - both:d])[::-1]))[::-1]
            equal += int((left + right).max()) if size != other else int(left[-1])
        between.append(equal)
    # all ends at once: the sources lie in one array, apart from each other
    edge = np.full(REACH + SEED_WORDS, -1, np.int64)
    sources = np.concatenate([edge, *(part for there, _ in found for part in (there, edge))])
    starts = np.cumsum([len(edge), *(len(there) + len(edge) for there, _ in found)])[:-1]
    own = np.concatenate([edge - 1, here, edge - 1])
    first, first_there, last, last_there = np.array([(*matches[0], *matches[-1]) for _, matches in found]).T
    onward, back = np.arange(len(edge)), -1 - np.arange(len(edge))
    forward = _extents(own, sources, last + len(edge), starts + last_there, onward)
    backward = _extents(own, sources, first + len(edge), starts + first_there, back)
    return list(zip((first - backward[0]).tolist(), (last + forward[0]).tolist(),
                    (np.array(between) + forward[1] + backward[1]).tolist()))


def _extents(own: np.ndarray, sources: np.ndarray, here: np.ndarray, there: np.ndarray,
             steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far both texts agree from each pair of places, and in how many words."""
    same = own[here[:, None] + steps] == sources[there[:, None] + steps]
    none = np.zeros((len(same), 1), np.int64)
    balance = np.concatenate([none, np.cumsum(np.where(same, 1, -4), axis=1)], axis=1)
    best = balance.shape[1] - 1 - balance[:, ::-1].argmax(axis=1)
    return best, np.concatenate([none, np.cumsum(same, axis=1)], axis=1)[np.arange(len(best)), best]


def _seed_table(documents: DataFrame, bitmap: np.ndarray | None) -> DataFrame:
    """Seeds of every document; with a filter, only those that pass it, and where they are."""
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = []
                for own, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    hashes, places = seeds(text)
                    if shared.value is None:
                        found.append((np.unique(hashes),))
                    else:
                        kept = passes(shared.value, hashes)
                        hashes, places = hashes[kept], places[kept]
                        found.append((hashes, np.full(len(hashes), own), places, *surroundings(text, places)))
                columns = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "doc_id", "place", "before", "after"][:len(columns)])

    return documents.mapInArrow(find, "seed long" if bitmap is None else
                                "seed long, doc_id long, place long, before long, after long")


def _chain_table(matches: DataFrame) -> DataFrame:
    """One row for each chain that may be part of a passage, with its places in both documents."""
    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            if not len(rows[0]):
                continue
            borders = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            whole = int(borders[-1]) if len(borders) else 0  # the last pair of documents may go on
            held = [column[whole:] for column in rows]
            if whole:
                yield chained([column[:whole] for column in rows], borders[:-1])
        if held is not None and len(held[0]):
            yield chained(held, [])

    def chained(rows, borders) -> pa.RecordBatch:
        found, far = [], reach(rows[4], rows[5]) >= LEAST_AROUND
        for start, stop in zip([0, *borders], [*borders, len(rows[0])]):
            if stop - start > 1 or far[start]:
                here, there = rows[2][start:stop].tolist(), rows[3][start:stop].tolist()
                joined = chains(here, there)
                taken = {here[at] for chain in joined if len(chain) > 1 for at in chain}  # by a longer chain of the same texts
                found += [(rows[0][start], rows[1][start], [here[at] for at in chain], [there[at] for at in chain])
                          for chain in joined if len(chain) > 1 or far[start + chain[0]] and here[chain[0]] not in taken]
        names = ["doc_id", "source_id", "here", "there"]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in
             zip(zip(*found) if found else [()] * 4, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))], names)

    keys = ["doc_id", "source_id"]
    return matches.repartition(*keys).sortWithinPartitions(*keys, "here", "there") \
        .mapInArrow(join_up, "doc_id long, source_id long, here array<long>, there array<long>")


def _checksums(text: Column) -> Column:
    """Checksum of every word of a text, as the seeds are made of, in four bytes each."""
    blanks = " \t\n\x0b\f\r"
    plain = F.translate(F.ltrim(text.cast("string"), F.lit(blanks)), ascii_uppercase, ascii_lowercase)
    words = F.transform(F.split(plain, f"[{blanks}]+"), lambda word: F.lpad(F.hex(F.crc32(word.cast("binary"))), 8, "0"))
    return F.unhex(F.array_join(words, ""))


def _along(words: Column, there: Column) -> Column:
    """The source's words along a chain and a little beyond, and where they begin."""
    begin = F.greatest(there[0] - REACH, F.lit(0)).cast("int")
    length = (F.element_at(there, -1) + SEED_WORDS + REACH - begin).cast("int")
    return F.struct(F.substring(words, begin * 4 + 1, length * 4).alias("words"), begin.alias("begin"))


def _passages_in(least_words: int):
    """A worker function that aligns all chains of a document and unites what they cover."""
    def make():
        def find(rows):
            return [repeats(row["text"], row["chains"]) for row in rows]

        return find

    def repeats(text: bytes, found: list[dict]) -> tuple[list[int], ...]:
        spots = [match.span() for match in WORD.finditer(text)]
        words = np.fromiter(map(crc32, text.lower().split()), np.int64)
        # other chains belong to another row with the same id
        found = [chain for chain in found if chain["here"][-1] < len(words)]
        spans = []
        for begin in range(0, len(found), CHAINS_AT_ONCE):
            part = found[begin:begin + CHAINS_AT_ONCE]
            extents = aligned(words, [(np.frombuffer(chain["words"], ">u4").astype(np.int64),
                                       [(a, b - chain["begin"]) for a, b in zip(chain["here"], chain["there"])]) for chain in part])
            spans += [(start, end, equal, chain["source_id"]) for chain, (start, end, equal) in zip(part, extents)
                      if end > start and equal >= LEAST_SIMILARITY * (end - start)]
        united: list[list[int]] = []
        for start, end, equal, source in sorted(spans):
            if united and start <= united[-1][1]:
                last = united[-1]
                if end - start > last[3]:
                    last[2:] = [source, end - start]
                last[1] = max(last[1], end)
            else:
                united.append([start, end, source, end - start])
        kept = [span for span in united if span[1] - span[0] >= least_words]
        return ([span[0] for span in kept], [span[1] for span in kept], [span[2] for span in kept],
                [spots[span[0]][0] for span in kept], [spots[span[1] - 1][1] for span in kept])

    return text_function(make, "word_starts array<long>, word_ends array<long>, sources array<long>, "
                               "byte_starts array<long>, byte_ends array<long>", DOCUMENTS_AT_ONCE)


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Stretches of at least ``least_words`` words that documents with smaller ids hold too.

    One row for each stretch: its document, first word and end (counted in words split
    at ASCII white space), the same in bytes of the UTF-8 text, and the document that
    covers the longest part of it.  At least 80 % of the words agree; A-Z match in
    either case.  The first document to hold a passage is not listed for it.  Rows
    without id or text take no part; rows that share an id count as one document.
    """
    return _passages(documents, least_words, id_col, text_col).drop("text_key")


def _passages(documents: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """The repeated passages, each with a hash of the text it stands in as ``text_key``."""
    folder = job_dir(documents.sparkSession, "passages")
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).cast("binary").alias("text")) \
        .where("doc_id is not null")
    repeated = _seed_table(texts, None).groupBy("seed").count().where("count > 1").select("seed")
    places = write_table(_seed_table(texts, hash_filter(repeated)), f"{folder}/places")
    firsts = write_table(
        places.groupBy("seed").agg(F.min(F.struct("doc_id", "place", "before", "after")).alias("first"), F.max("doc_id").alias("last_id"))
        .where("last_id > first.doc_id").select("seed", "first.*")
        .withColumnsRenamed({"doc_id": "source_id", "place": "there", "before": "before_there", "after": "after_there"}),
        f"{folder}/firsts")
    matches = places.withColumnRenamed("place", "here").join(firsts, "seed").where("doc_id > source_id") \
        .select("doc_id", "source_id", "here", "there", F.col("before").bitwiseXOR(F.col("before_there")).alias("before"),
                F.col("after").bitwiseXOR(F.col("after_there")).alias("after"))
    found = write_table(_chain_table(matches), f"{folder}/chains")
    # a source is split once, however many chains lead to it
    sources = texts.where(may_be_in(found.select("source_id"), F.col("doc_id"))) \
        .select(F.col("doc_id").alias("source_id"), _checksums(F.col("text")).alias("words"))
    covered = found.join(sources, "source_id").withColumn("source", _along(F.col("words"), F.col("there"))) \
        .select("doc_id", F.struct("source_id", "here", "there", "source.words", "source.begin").alias("chain")) \
        .groupBy("doc_id").agg(F.collect_list("chain").alias("chains"))  # as many as the document has seeds, at most
    own = texts.where(may_be_in(found.select("doc_id"), F.col("doc_id")))
    spans = own.join(covered, "doc_id").select("doc_id", F.xxhash64("text").alias("text_key"), _passages_in(least_words)(F.struct("text", "chains")).alias("found"))
    names = ["word_starts", "word_ends", "sources", "byte_starts", "byte_ends"]
    return write_table(
        spans.select("doc_id", "text_key", F.explode(F.arrays_zip(*[F.col(f"found.{name}").alias(name) for name in names])).alias("span"))
        .select("doc_id", "text_key", *[F.col(f"span.{name}").alias(name.removesuffix("s")) for name in names])
        .withColumnRenamed("source", "source_id"), f"{folder}/passages")


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents without the passages that earlier ones hold; ``n_chars``, if there is one, follows the text.

    Each passage stays where it stands first.  No row is dropped, even if nothing of its
    text remains.  Of different texts that share an id, each loses its own passages only;
    repeated rows lose the same.  All other columns stay as they are.
    """
    key = ["doc_id", "text_key"]
    spans = _passages(documents).groupBy(*key).agg(F.sort_array(F.collect_set(F.struct("byte_start", "byte_end"))).alias("spans"))

    def make():
        def cut(rows):
            results = []
            for row in rows:  # Spark also sends the rows whose result it will not use, with null in them
                text, kept, at = row["text"] or b"", [], 0
                for span in row["spans"] or []:
                    kept.append(text[at:span["byte_start"]])
                    at = max(at, span["byte_end"])
                results.append((b"".join([*kept, text[at:]]).decode(errors="ignore"),))
            return results

        return cut

    touched = F.coalesce(may_be_in(spans.select("doc_id"), F.col("doc_id")), F.lit(False))
    marked = documents.select(F.struct("*").alias("row"), touched.alias("touched"))
    rows = marked.where("touched").select(
        "row", F.col("row.doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("row.text").cast("binary")).alias("text_key"))
    shorter = text_function(make, "text string")(F.struct(F.col("row.text").cast("binary").alias("text"), "spans"))["text"]
    joined = rows.join(spans, key, "left").withColumn("shorter", F.when(F.col("spans").isNotNull(), shorter))
    changed = {"text": F.coalesce("shorter", "row.text")}
    if "n_chars" in documents.columns:
        length = F.length("shorter").cast(documents.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("spans").isNotNull(), length).otherwise(F.col("row.n_chars"))
    cut_rows = joined.select(*[changed.get(name, F.col("row").getField(name)).alias(name) for name in documents.columns])
    return marked.where("not touched").select("row.*").unionByName(cut_rows)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that documents repeat from earlier documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
