"""Alignment of the tokens that two tokenizers give for the same texts.

Where a token of each ends at the same byte, a group of matching tokens ends.  Most
groups are one-to-one, so the two sorted lists of token ends are compared at the
current index shift in stretches of doubling length; only where they differ is a
group walked token by token, which then updates the shift.

The first tokenizer is a byte-level BPE file, the second a SentencePiece model with a
leading space.  Each table row counts as a document of its own.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kestrel.llm.columns import read_table, whole_text
from kestrel.session import job_dir, write_table

SPACE = "▁"  # how the pieces write a space
BYTE_PIECE = 6  # piece type of the model format
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # of byte-level BPE
LONG_GAP = re.compile(r"\s{1000}")  # the faster encoder overflows its stack on very long white space
TEXTS_AT_ONCE = 64
LARGE_GROUP = 4096  # links of a group, from which on equal tokens are counted instead of listed
COMMON_PAIRS = 1 << 20  # pairs whose counts are broadcast, 17 bytes each

ALIGNED = ("row long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<long>")


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


def load_vocabularies(byte_bpe_path: str, piece_path: str) -> dict:
    """Both files as plain values for the workers: encoder inputs and the bytes of each token.

    Raises ``ValueError`` if the byte-level file's ids do not follow its merges.
    """
    from sentencepiece import sentencepiece_model_pb2

    with open(byte_bpe_path, encoding="utf-8") as file:
        definition = file.read()
    model, byte_of = json.loads(definition)["model"], _byte_characters()
    ids, special = model["vocab"], {token["content"] for token in json.loads(definition)["added_tokens"]}
    merged = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if merged != sorted(set(merged)):
        raise ValueError(f"{byte_bpe_path}: token ids do not follow the order of merges")
    ranks = {bytes(byte_of[c] for c in token): number for token, number in ids.items() if token not in special}
    with open(piece_path, "rb") as file:
        pieces = file.read()
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(pieces)
    second = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE_PIECE else p.piece.replace(SPACE, " ").encode()
              for p in proto.pieces]
    first = [b""] * (max(ids.values()) + 1)
    for token, number in ranks.items():
        first[number] = token
    return {"definition": definition, "ranks": ranks, "pieces": pieces, "bytes_a": first, "bytes_b": second}


def uneven_groups(ends_a: list[int], ends_b: list[int]) -> np.ndarray:
    """First and last A token and first and last B token of each group that is not one-to-one.

    The ends must be ascending and the last ones equal.
    """
    found, at, shift, total = [], 0, 0, len(ends_a)
    while True:
        width = 1
        while at < total and ends_a[at:at + width] == ends_b[at + shift:at + shift + width]:
            at += width
            width *= 2
        while width > 1:  # the first difference lies within the last stretch
            width //= 2
            if ends_a[at:at + width] == ends_b[at + shift:at + shift + width]:
                at += width
        if at >= total:
            return np.array(found, np.int64).reshape(-1, 4)
        first_a, first_b = at, at + shift
        other, end_a, end_b = first_b, ends_a[first_a], ends_b[first_b]
        while end_a != end_b:
            if end_a < end_b:
                at += 1
                end_a = ends_a[at]
            else:
                other += 1
                end_b = ends_b[other]
        found += (first_a, at, first_b, other)
        shift = other - at
        at += 1


def _group_numbers(total: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Group of each of ``total`` tokens, those from ``first`` to ``last`` sharing one."""
    begins = np.ones(total, np.int64)
    sizes = last - first
    begins[np.repeat(first + 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())] = 0
    return np.cumsum(begins) - 1


def _links(ids_a, ids_b, group_a, group_b, sizes_a, sizes_b, owner) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, id pair (A id in the upper 32 bits) and number of every link, repeats possible."""
    large = sizes_a * sizes_b > LARGE_GROUP
    partners = np.where(large, 0, sizes_b)[group_a]
    token_a = np.repeat(np.arange(len(ids_a)), partners)
    begins = np.cumsum(partners) - partners
    starts_a, starts_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
    token_b = np.arange(len(token_a)) + (starts_b[group_a] - begins)[token_a]
    found = [(owner[group_a[token_a]], ids_a[token_a] << 32 | ids_b[token_b], np.ones(len(token_a), np.int64))]
    for group in np.flatnonzero(large):
        one, times_a = np.unique(ids_a[starts_a[group]:starts_a[group] + sizes_a[group]], return_counts=True)
        two, times_b = np.unique(ids_b[starts_b[group]:starts_b[group] + sizes_b[group]], return_counts=True)
        pairs = (one[:, None] << 32 | two[None, :]).ravel()
        found.append((np.full(len(pairs), owner[group]), pairs, (times_a[:, None] * times_b[None, :]).ravel()))
    return tuple(np.concatenate(column) for column in zip(*found))


def text_aligner(vocabularies: dict) -> Callable[[list[str]], list[tuple]]:
    """A function from texts to their ``n_a, n_b, n_groups, n_links, groups, pairs, times``."""
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocabularies["ranks"], special_tokens={})
    slow = Tokenizer.from_str(vocabularies["definition"])
    slow.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=vocabularies["pieces"])
    bytes_a, bytes_b = vocabularies["bytes_a"], vocabularies["bytes_b"]
    length_a, length_b = (np.array(list(map(len, table)), np.int64) for table in (bytes_a, bytes_b))
    # how tokens are written: followed by "," inside a group, else by "|" or ";"
    written = np.array([f"{n}{sign}" for table, signs in ((bytes_a, ",|"), (bytes_b, ",;"))
                        for sign in signs for n in range(len(table))], object)
    after_a = 2 * len(bytes_a)

    def encode(text: str) -> tuple[list[int], list[int]]:
        if not text:
            return [], []
        spaced = " " + text
        if LONG_GAP.search(spaced):
            a = slow.encode(spaced, add_special_tokens=False).ids
        else:
            a = fast.encode_ordinary(spaced)
        b, whole = second.encode(text), spaced.encode()
        same = b"".join(map(bytes_a.__getitem__, a)) == whole == b"".join(map(bytes_b.__getitem__, b))
        return (a, b) if same else ([], [])

    def align(texts: list[str]) -> list[tuple]:
        tokens = [encode(text) for text in texts]
        n_a, n_b = (np.array([len(pair[side]) for pair in tokens]) for side in (0, 1))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(pair[side] for pair in tokens), np.int64) for side in (0, 1))
        # texts lie end to end, so a group never reaches from one into the next
        uneven = uneven_groups(np.cumsum(length_a[ids_a]).tolist(), np.cumsum(length_b[ids_b]).tolist())
        group_a = _group_numbers(len(ids_a), uneven[:, 0], uneven[:, 1])
        group_b = _group_numbers(len(ids_b), uneven[:, 2], uneven[:, 3])
        sizes_a, sizes_b = np.bincount(group_a), np.bincount(group_b)
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        owner = np.repeat(np.arange(len(texts)), n_a)[ends_a - 1]

        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        last_a, last_b = (np.diff(group, append=-1) != 0 for group in (group_a, group_b))
        order[np.arange(len(ids_a)) + (ends_b - sizes_b)[group_a]] = ids_a + len(bytes_a) * last_a
        order[np.arange(len(ids_b)) + ends_a[group_b]] = after_a + ids_b + len(bytes_b) * last_b
        signs, ends = written[order].tolist(), np.cumsum(n_a + n_b).tolist()

        holder, pairs, number = _links(ids_a, ids_b, group_a, group_b, sizes_a, sizes_b, owner)
        by_pair = np.lexsort((pairs, holder))
        holder, pairs, number = holder[by_pair], pairs[by_pair], number[by_pair]
        new = np.flatnonzero((np.diff(holder, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
        times = np.add.reduceat(number, new) if len(new) else number
        holder, pairs = holder[new], pairs[new]
        cuts = np.searchsorted(holder, np.arange(len(texts) + 1))
        groups = np.bincount(owner, minlength=len(texts))
        return [(int(n_a[n]), int(n_b[n]), int(groups[n]), int(times[cuts[n]:cuts[n + 1]].sum()),
                 "".join(signs[end - n_a[n] - n_b[n]:end])[:-1], pairs[cuts[n]:cuts[n + 1]], times[cuts[n]:cuts[n + 1]])
                for n, end in enumerate(ends)]

    return align


def align_tokens(documents: DataFrame, byte_bpe_path: str, piece_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Aligned tokens of each row's text: ``doc_id``, token, group and link numbers, ``groups``, ``pairs``, ``times``.

    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    tokenizers.  ``pairs`` are the distinct linked id pairs, the first tokenizer's id in
    the upper 32 bits, and ``times`` says how many links join each.  Texts that are null
    or empty, or that the pieces cannot spell byte by byte, have no tokens.  Repeated
    rows stay; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_vocabularies(byte_bpe_path, piece_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = text_aligner(shared.value)
        kinds = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = [field.split()[0] for field in ALIGNED.split(", ")]
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                columns = zip(*align(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(column, kind) for column, kind in zip(columns, kinds))], names=names)

    rows = documents.select(F.col(id_col).cast("long").alias("row"), whole_text(text_col).alias("text"))
    return rows.mapInArrow(run, ALIGNED).withColumnRenamed("row", "doc_id")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked id pair the number of documents that hold it, and whether no pair with its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("a")).agg(F.max("n_docs").alias("highest"))
    return counts.withColumn("a", first).join(highest, "a").select(
        "pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best"))


def _least_common_count(counts: DataFrame, limit: int) -> int:
    """A count that at most ``limit`` pairs reach."""
    steps = [1 << power for power in range(63)]
    reached = counts.agg(*[F.count_if(F.col("n_docs") >= step) for step in steps]).first()
    return next(step for step, number in zip(steps, reached) if number <= limit)


def link_statistics(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``row, n_best, count_sum``: links whose pair is the best of its A id, and the sum of all links' counts.

    ``aligned`` needs a unique ``row`` beside its pairs.  Counts of the ``common_pairs``
    most frequent pairs are broadcast; the links of the others, which no large part
    of the documents can share, are joined.
    """
    least = _least_common_count(counts, common_pairs)
    common = counts.where(F.col("n_docs") >= least).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast(
        tuple(common[name].to_numpy() for name in ("pair", "n_docs", "best")))

    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        keys, numbers, best = shared.value
        keys, numbers, best = np.append(keys, -1), np.append(numbers, 0), np.append(best, False)
        for pairs, times in batches:
            flat, weight = (column.flatten().to_numpy() for column in (pairs, times))
            ends = np.cumsum(pairs.value_lengths().to_numpy())
            place = np.searchsorted(keys[:-1], flat)
            known = keys[place] == flat
            sums = [np.append(0, np.cumsum(values))[np.append(0, ends)]
                    for values in (weight * (known & best[place]), weight * numbers[place] * known, ~known)]
            rare = np.flatnonzero(~known)
            rare_lists = [pa.ListArray.from_arrays(pa.array(sums[2], pa.int32()), pa.array(values[rare]))
                          for values in (flat, weight)]
            yield pa.StructArray.from_arrays([pa.array(np.diff(sums[0])), pa.array(np.diff(sums[1])), *rare_lists],
                                             names=["n_best", "count_sum", "pairs", "times"])

    kind = "n_best long, count_sum long, pairs array<long>, times array<long>"
    found = aligned.select("row", arrow_udf(look_up, kind)("pairs", "times").alias("found"))
    rare = found.select("row", F.explode(F.arrays_zip("found.pairs", "found.times")).alias("link")) \
        .select("row", "link.pairs", "link.times") \
        .join(counts.where(F.col("n_docs") < least), F.col("pairs") == F.col("pair")) \
        .select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                (F.col("times") * F.col("n_docs")).alias("count_sum"))
    return found.select("row", "found.n_best", "found.count_sum").unionAll(rare) \
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links of every document between the two English vocabularies in ``TOKENIZER_DIR``.

    The groups are returned as their SHA-256, empty for texts without tokens.
    """
    folder, tokenizers = job_dir(spark, "token_alignment"), tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, data_dir, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                           os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = write_table(aligned.select(F.monotonically_increasing_id().alias("row"), "*",
                                         digest.alias("groups_sha256")).drop("groups"), f"{folder}/aligned")
    counts = write_table(pair_counts(aligned), f"{folder}/counts")
    return aligned.drop("pairs", "times").join(link_statistics(aligned, counts), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
