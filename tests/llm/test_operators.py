"""The text operators on small built tables, against brute force and the tokenizer libraries.

All texts are invented for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import decontamination, exact_top_k, language, passages, shards, simhash, token_counts, word_bpe
from kestrel.llm.toxicity import SpanTagger, fit_toxicity, toxic_spans, toxicity_of, whole_text_marginals

ODD = [None, "", " \n\t ", "A", "a" * 5000, "İstanbul Σ ΑΣ ß ﬁ\x00 漢字🙂", "x <|endoftext|> y <s> </s>", "same text", "same text"]


def words(seed, count, stock=4000):
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(stock)}" for _ in range(count))


@pytest.fixture(scope="module")
def odd(documents):
    return documents([*enumerate(ODD), (7, "same text"), (None, "no id")])


def test_token_counts_equal_the_library(odd, tokenizer_dir):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(odd, path).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else ODD[row.doc_id] or ""
        assert (row.n_tokens, row.n_bytes) == (len(library.encode(text)), len(text.encode()))


def test_word_ids_and_decoding_equal_the_library(odd, tokenizer_dir):
    import tokenizers
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    decode = word_bpe.decoded_text(odd.sparkSession, path)
    for row in word_bpe.encode_documents(odd, path).withColumn("text", decode(F.col("ids"))).collect():
        text = "no id" if row.doc_id is None else ODD[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (row.ids, row.text) == (ids, library.decode(ids, skip_special_tokens=False))
    both = odd.withColumn("coded", word_bpe.coded_text(odd.sparkSession, path)(F.col("text"))).select("text", "coded.*")
    for row in both.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_shards_are_even_and_computable(documents, odd):
    rows = shards.assign_shards(documents([(i, str(i)) for i in range(103)]), shards=10).collect()
    assert sorted((r.shard, r.slot) for r in rows) == sorted((n % 10, n // 10) for n in range(103))
    assert all(shards.row_number_at(r.shard, r.slot, 103, 10) == r.doc_id for r in rows)
    assert shards.assign_shards(odd).count() == len(ODD) + 2
    assert shards.assign_shards(odd.limit(0)).count() == 0


def test_top_k_equals_brute_force_with_ties_and_broken_vectors(spark):
    chosen = random.Random(3)
    vectors = [(i, [chosen.choice([-1.0, 0.5, 2.0]) for _ in range(4)]) for i in range(200)]
    broken = [(300, None), (301, [1.0, None, 1.0, 1.0]), (302, [float("nan")] * 4), (303, [1.0])]
    table = spark.createDataFrame(vectors + broken, "vec_id long, embedding array<float>")
    found = {tuple(r) for r in exact_top_k.top_k(table, table.vec_id % 50 == 0, 10).collect()}
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors}
    wanted = set()
    for query in range(0, 200, 50):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        wanted |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == wanted
    assert exact_top_k.top_k(table.limit(0), table.vec_id == 0, 10).count() == 0


def test_near_duplicate_components_equal_brute_force(documents, odd):
    texts = [words(i // 4, 400) + f" changed{i % 4 if i % 3 else ''}" for i in range(80)]
    rows = simhash.near_duplicates(documents(enumerate(texts))).collect()
    prints, component = {r.doc_id: int(r.fingerprint, 16) for r in rows}, {i: i for i in range(80)}
    for _ in range(80):
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == component
    assert len(set(component.values())) < 80
    kept = simhash.keep_first_of_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.where("text = 'same text'").count() == 1
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_repeated_passages_are_found_and_cut(documents, odd):
    shared = words(99, 60)
    edited = shared.split()
    edited[20], edited[40] = "other", "words"
    table = documents([(1, words(1, 80) + " " + shared), (2, words(2, 70) + "\n" + shared + "\n" + words(3, 30)),
                       (3, " ".join(edited)), (4, words(4, 200))])
    found = {r.doc_id: r for r in passages.repeated_passages(table).collect()}
    assert set(found) == {2, 3} and (found[2].word_start, found[2].word_end) == (70, 130)
    cut = {r.doc_id: r.text for r in passages.cut_repeated_passages(table).collect()}
    assert cut[2].split() == (words(2, 70) + " " + words(3, 30)).split() and cut[1].endswith(shared)
    assert passages.cut_repeated_passages(odd).count() == len(ODD) + 2
    assert passages.repeated_passages(odd.limit(0)).count() == 0


def test_every_copy_of_a_passage_is_found_where_the_source_holds_it_once(documents):
    shared = words(99, 60)
    table = documents([(1, words(1, 80) + " " + shared), (2, " ".join(words(i, 70) + " " + shared for i in (2, 3, 4)))])
    found = sorted((r.word_start, r.word_end) for r in passages.repeated_passages(table).collect())
    assert found == [(70, 130), (200, 260), (330, 390)]


def test_a_passage_with_a_single_seed_left_is_found(documents):
    shared = words(111, 60).split()
    edited = ["other" if at in (8, 15, 22, 29, 36, 43, 50) else word for at, word in enumerate(shared)]
    texts = [" ".join([words(1, 80), *shared, words(5, 80)]), " ".join([words(2, 70), *edited, words(3, 70)])]
    assert len(np.intersect1d(*[passages.seeds(text.encode())[0] for text in texts])) == 1
    assert [r.doc_id for r in passages.repeated_passages(documents([*enumerate(texts)])).collect()] == [1]


def test_documents_without_passages_stay_whole_where_the_filter_lets_them_through(documents, odd, monkeypatch):
    monkeypatch.setattr(passages, "may_be_in", lambda members, column: F.lit(True))
    shared = words(99, 60)
    table = odd.unionByName(documents([(101, shared), (102, shared), (103, words(4, 200))]))
    cut = passages.cut_repeated_passages(table).select("doc_id", "text").collect()
    wanted = [(row.doc_id, "" if row.doc_id == 102 else row.text) for row in table.collect()]
    assert sorted(map(repr, map(tuple, cut))) == sorted(map(repr, wanted))


def test_benchmark_overlaps_survive_replaced_words(spark, documents, odd):
    item = words(7, 30)
    changed = item.split()
    changed[5] = changed[17] = "replaced"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    table = documents([(1, words(8, 40) + " " + item.upper()), (2, " ".join(changed)), (3, words(9, 90))])
    assert {r.doc_id for r in decontamination.contaminated_passages(table, benchmark).collect()} == {1, 2}
    assert decontamination.drop_contaminated(odd, benchmark).count() == len(ODD) + 2
    assert decontamination.contaminated_passages(odd.limit(0), benchmark).count() == 0


def test_benchmark_overlaps_are_found_wherever_the_seed_lies_in_them(spark, documents):
    from itertools import combinations

    item, pairs = words(7, 30).split(), list(combinations(range(13), 2))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows, promised = [], set()
    for number, replaced in enumerate(pairs):
        part = ["replaced" if at in replaced else word for at, word in enumerate(item[8:21])]
        rows.append((number, " ".join([words(number + 100, 20), *part, words(number + 300, 20)])))
        if any(all(mask[at - start] == "0" for at in replaced if 0 <= at - start < len(mask))
               for mask in decontamination.MASKS for start in range(5)):
            promised.add(number)
    found = {r.doc_id for r in decontamination.contaminated_passages(documents(rows), benchmark).collect()}
    assert promised and promised <= found


def test_languages_are_told_apart_on_unseen_texts(spark, documents):
    stock = {"aa": ["kala", "mana", "saka", "lama"], "bb": ["ruste", "vint", "gorst", "plen"]}
    rows = [(i, " ".join(random.Random(i).choices(stock[name], k=20)), name, "web", 0) for i in range(60) for name in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    model = language.fit_languages(table.where("doc_id < 40"))
    of = language.language_of(spark, model)
    assert table.where("doc_id >= 40").select("lang", of(table.text)["lang_pred"].alias("found")).where("lang != found").count() == 0
    strange = documents([(1, None), (2, "12 34"), (3, "")])
    assert {r[0] for r in strange.select(of(strange.text)["lang_pred"]).collect()} == {"und"}
    assert language.fit_languages(table.limit(0))[0] == []


def test_texts_unlike_every_learned_language_are_rejected(documents):
    stock = ["the", "weather", "in", "town", "was", "fine", "and", "people", "went", "out", "to", "walk"]
    rows = [(i, " ".join(random.Random(i).choices(stock, k=30))) for i in range(40)] + [(100, "Сегодня в городе хорошая погода")]
    table = documents(rows).withColumn("lang", F.when(F.col("doc_id") < 30, "en"))
    assert {row.doc_id for row in language.keep_recognised(table).collect()} == set(range(40))
    few = documents([(1, "one text only"), (2, "quite another")]).withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    assert language.keep_recognised(few).count() == 2  # too little is known to call a text unlike


def test_toxic_words_are_tagged_and_scored(spark, documents, odd):
    sample = documents([(i, words(i, 30) + (" nastyword " if i % 2 else " fine ") + words(i + 500, 30)) for i in range(200)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, 1), (7, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    tagger = fit_toxicity(sample, labels)
    text = words(900, 20) + " nastyword " + words(901, 10)
    toxic, clean, empty = tagger.tagger()([text, words(902, 40), ""])
    assert tagger.score(toxic) > 0.5 > tagger.score(clean) and tagger.score(empty) < 0.5
    assert [text[a:b] for a, b in zip(*toxic_spans(text, toxic))] == ["nastyword"]
    assert SpanTagger().score(np.zeros(0)) < 0.5 and fit_toxicity(sample, labels.limit(0)).score(np.zeros(0)) < 0.5
    scored = odd.select(toxicity_of(spark, tagger)(odd.text).alias("found")).select("found.*").collect()
    assert len(scored) == len(ODD) + 2 and all(0 <= row.score < 0.5 and row.span_starts == [] for row in scored)


def test_tag_probabilities_equal_enumeration_also_across_stretches(monkeypatch):
    from itertools import product

    from kestrel.llm import toxicity

    monkeypatch.setattr(toxicity, "STRETCH", 3)
    random_state = np.random.default_rng(5)
    links, sizes = random_state.normal(size=(2, 2)), [0, 1, 3, 4, 9, 0, 11, 7]
    evidence = random_state.normal(size=sum(sizes)) * 2
    found, start = whole_text_marginals(evidence.tolist(), sizes, links), 0
    for size, own in zip(sizes, found):
        total, toxic = 0.0, np.zeros(size)
        for tags in product((0, 1), repeat=size):
            weight = np.exp(evidence[start:start + size] @ np.array(tags, float) + sum(links[a, b] for a, b in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * np.array(tags, float)
        assert np.allclose(own, toxic / total)
        start += size


def test_frequent_labels_are_sampled_as_if_all_ids_were_ranked(spark):
    from kestrel.llm.samples import labelled_sample

    rows = spark.range(5000).select("id", F.lit("text").alias("text"), F.when(F.col("id") % 50 == 0, "rare").otherwise("common").alias("label"))
    found = labelled_sample(rows.select("id", F.col("id").cast("string").alias("text")), rows.select("id", "label"), 60).collect()
    order = [(row.label, str(row.id)) for row in rows.orderBy(F.xxhash64("id")).collect()]
    wanted = {pair for label in ("rare", "common") for pair in [pair for pair in order if pair[0] == label][:60]}
    assert {(row.label, row.text) for row in found} == wanted and len(found) == 120


def test_short_benchmark_items_are_found_anywhere(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven"), (2, "the end")], "item_id long, text string")
    table = documents([(1, words(1, 40) + " one two three four five six seven " + words(2, 40)), (2, "the end"),
                       (3, words(3, 9) + " one two three four five six other " + words(4, 9)), (4, "one two three four"),
                       (5, words(5, 20) + " One, two: three four five six seven.")])
    assert {r.doc_id for r in decontamination.contaminated_passages(table, benchmark).collect()} >= {1, 5}
    assert {r.doc_id for r in decontamination.contaminated_passages(table, benchmark).collect()} <= {1, 3, 5}


def test_word_ids_equal_the_library_for_every_character(tokenizer_dir):
    import tokenizers

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, encode = tokenizers.Tokenizer.from_file(path), word_bpe.text_encoder(word_bpe.WordVocabulary(path))
    codes = [*range(0xD800), *range(0xE000, 0x32000), *range(0xE0000, 0xE0200)]
    texts = ["".join(f"{chr(code)}a{chr(code)}! " for code in codes[start:start + 100]) for start in range(0, len(codes), 100)]
    for text, found in zip(texts, encode(texts)):
        assert np.frombuffer(found, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, hex(ord(text[0]))


def ordered_texts(count, length=40, stock=300):
    """Made-up texts in which each word has only three possible followers."""
    chosen, texts = random.Random(5), []
    for _ in range(count):
        text = [chosen.randrange(stock)]
        while len(text) < length:
            text.append((text[-1] * 7 + chosen.randrange(3)) % stock)
        texts.append([f"w{word}" for word in text])
    return texts
