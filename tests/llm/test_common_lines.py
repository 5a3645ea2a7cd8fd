import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import common_lines
from kestrel.llm.common_lines import LineIndex, add_documents, drop_common_lines, remove_documents


def cleaned_by_definition(rows, held_by=None):
    """Expected text, lines and dropped lines of each row, for an index over ``held_by`` (default: the rows)."""

    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(set)
    for number, text in rows if held_by is None else held_by:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number)
    found = []
    for number, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == number]
        found.append((number, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found)


def collected(frame):
    return sorted((row.row.doc_id, row.text, row.n_lines, row.n_dropped) for row in frame.collect())


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)
    stock = [f"A shared LINE of text Ünï {n}" for n in range(30)] + ["short", "", "\t  ", "nineteen characters",
                                                                       "exactly twenty chars"]
    made_up = [(n, "\n".join(draw.choice([" ", "\x0b", ""]) + draw.choice(stock).swapcase()
                             for _ in range(draw.randint(1, 6)))) for n in range(120)]
    return made_up + [(200, None), (201, ""), (202, "\n\n"), (203, "\n".join(stock * 400)), (5, "another row of id 5"),
                      (7, made_up[7][1])]


def test_lines_drop_as_defined(documents, rows):
    table = documents(rows).withColumn("dropped", F.lit("clash")).withColumn("key", F.lit(1))
    found = drop_common_lines(table, add_documents(table))
    assert collected(found) == cleaned_by_definition(rows)
    assert found.select("row.*").columns == table.columns


def test_leaving_documents_take_their_references_back(spark, documents, rows):
    first, second = rows[:60], rows[60:]
    start = add_documents(documents(first))
    both = add_documents(documents(second), start)
    assert collected(drop_common_lines(documents(rows), both)) == cleaned_by_definition(rows)
    gone = {number for number, _ in second if number % 3} | {10, 11}
    left = remove_documents(spark.createDataFrame([(n,) for n in (*gone, 999)], "id long"), both)
    kept = [row for row in rows if row[0] not in gone]
    assert collected(drop_common_lines(documents(kept), left)) == cleaned_by_definition(kept)
    back = remove_documents(documents(second).select("doc_id"), both)
    only_first = [row for row in first if row[0] not in dict(second)]
    assert collected(drop_common_lines(documents(only_first), back)) == cleaned_by_definition(only_first)


def test_large_filters_are_left_out(documents, rows, monkeypatch):
    monkeypatch.setattr(common_lines, "BROADCAST_BYTES", 0)
    table = documents(rows)
    assert collected(drop_common_lines(table, add_documents(table))) == cleaned_by_definition(rows)


def test_empty_tables(documents):
    empty = add_documents(documents([]))
    assert collected(drop_common_lines(documents([(1, None)]), empty)) == [(1, "", 1, 0)]
    assert drop_common_lines(documents([]), LineIndex()).collect() == []


def test_filters_hold_every_key_until_it_leaves():
    import pandas as pd

    keys = [hashlib.md5(str(n).encode()).digest() for n in range(40_000)]
    keys = [key for key, shard in zip(keys, common_lines.key_shards(common_lines.as_numbers(keys))) if shard < 8]
    shards = common_lines.key_shards(common_lines.as_numbers(keys))

    def change(stored, part, common):
        made = []
        for shard in range(8):
            own = [key for key, number in zip(keys, shards) if number == shard][part]
            changes = pd.DataFrame({"shard": shard, "key": own, "common": common})
            made.append(common_lines.updated_shard(stored[shard] if stored else pd.DataFrame(), changes))
        return made

    def passing(stored):
        return common_lines.filter_test([tuple(frame.iloc[0]) for frame in stored])(keys)

    few = change(None, slice(0, 5), True)
    full = change(few, slice(5, None), True)  # grows far beyond its first size
    assert passing(full).all()
    rest = change(full, slice(10, None), False)
    left = np.concatenate([np.flatnonzero(shards == shard)[:10] for shard in range(8)])
    assert passing(rest)[left].all() and passing(rest).sum() < len(left) + 5


def test_whole_table_digests(spark, documents, rows, tmp_path):
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, common_lines.document_common_lines(spark, str(tmp_path)).collect()))
    assert found == sorted((number, lines, gone, hashlib.sha256(text.encode()).hexdigest())
                           for number, text, lines, gone in cleaned_by_definition(rows))
