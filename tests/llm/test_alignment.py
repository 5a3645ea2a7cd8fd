import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm import alignment


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made_up = ["", None, " ", "a", "\x00b", "x▁y", "naïve 😀 कि", "<|endoftext|> </s>", "  two  spaces\n\n\tand tabs ",
               " " * 5000 + "end", "=" * 3000, "1234567890" * 300, "the cat " * 5000, "the cat", "the cat"]
    return made_up + [" ".join("".join(draw.choices("abcdeiorst-", k=draw.randint(1, 12))) for _ in range(60))
                      for _ in range(40)]


def by_definition(texts, paths):
    """The expected rows, from tokens spelled out and compared end by end."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    spelled, found = alignment.load_vocabularies(*paths), []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a, bytes_b = [spelled["bytes_a"][n] for n in a], [spelled["bytes_b"][n] for n in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], []))
            continue
        groups, one, two, place_a, place_b = [], [], [], 0, 0
        rest = list(zip(b, bytes_b))
        for number, token in zip(a, bytes_a):
            one.append(number)
            place_a += len(token)
            while rest and place_b + len(rest[0][1]) <= place_a:
                piece = rest.pop(0)
                two.append(piece[0])
                place_b += len(piece[1])
            if place_a == place_b:
                groups.append((one, two))
                one, two = [], []
        found.append((a, b, groups))
    links = [Counter((x, y) for one, two in groups for x in one for y in two) for _, _, groups in found]
    counts = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (a, _), number in counts.items():
        best[a] = max(best[a], number)
    rows = []
    for (a, b, groups), own in zip(found, links):
        written = ";".join(",".join(map(str, one)) + "|" + ",".join(map(str, two)) for one, two in groups)
        rows.append((len(a), len(b), len(groups), sum(own.values()),
                     sum(n for pair, n in own.items() if counts[pair] == best[pair[0]]),
                     sum(n * counts[pair] for pair, n in own.items()),
                     hashlib.sha256(written.encode()).hexdigest() if written else ""))
    return rows


def test_documents_align_as_defined(spark, documents, texts, paths, tmp_path, tokenizer_dir):
    documents(enumerate(texts)).withColumn("pairs", F.lit("other")).write.parquet(str(tmp_path / "documents.parquet"))
    found = alignment.document_token_alignment(spark, str(tmp_path), tokenizer_dir).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in found] == by_definition(texts, paths)


def test_rare_pairs_are_joined(documents, texts, paths):
    aligned = alignment.align_tokens(documents(enumerate(texts)), *paths).withColumn("row", F.col("doc_id")).cache()
    counts = alignment.pair_counts(aligned).cache()
    found = alignment.link_statistics(aligned, counts, common_pairs=20).orderBy("row").collect()
    assert [(row.n_best, row.count_sum) for row in found] == [row[4:6] for row in by_definition(texts, paths)]


def test_empty_table_and_repeated_rows(documents, paths):
    assert alignment.align_tokens(documents([]), *paths).collect() == []
    rows = alignment.align_tokens(documents([(1, "same text"), (1, "same text")]), *paths).collect()
    assert len(rows) == 2 and rows[0] == rows[1]


def test_stretches_of_doubling_length_find_every_uneven_group():
    draw = random.Random(5)
    for _ in range(300):
        a, b = (sorted({*draw.sample(range(1, 60), draw.randint(1, 50)), 60}) for _ in range(2))
        common, expected, last = sorted(set(a) & set(b)), [], 0
        for end in common:
            own = [[n for n, place in enumerate(ends) if last < place <= end] for ends in (a, b)]
            if len(own[0]) > 1 or len(own[1]) > 1:
                expected.append([own[0][0], own[0][-1], own[1][0], own[1][-1]])
            last = end
        assert alignment.uneven_groups(a, b).tolist() == expected
