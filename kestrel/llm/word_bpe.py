"""Encoding and decoding with a word-level byte-pair vocabulary.

Words are cut wherever two neighbouring bytes never stand side by side inside
any vocabulary token: no merge can cross such a place.  The fragments are encoded
independently of each other and their ids concatenated, so a fragment shared by
many words is encoded once.
"""

import hashlib
import json
import os
import unicodedata

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table, remembered, sent, text_function, whole_text
from kestrel.llm.ragged_merges import PairTable, merge_all

CACHED_WORDS = 250_000


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, all others for the characters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class NewerCharacters:
    """What the tokenizers library makes of characters that Python's Unicode tables do not know yet.

    Each such character that ``regex`` knows is put to the library: its lower case, and
    whether it can be part of a word.
    """

    def __init__(self, path: str, pattern: str):
        from tokenizers import Regex, Tokenizer
        from tokenizers.pre_tokenizers import Split

        every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
        newer = [letter for letter in regex.findall(r"\P{Cn}", every) if unicodedata.category(letter) == "Cn"]
        lower = Tokenizer.from_file(path).normalizer.normalize_str
        self.lowered = {ord(letter): low for letter in newer if (low := lower(letter)) != letter}
        # a mark takes up a neighbouring character only if that is a mark too
        pieces = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str("".join(f" !{letter}" for letter in newer))
        self.marks = {ord(piece[1]): "!" for piece, _ in pieces if len(piece) == 2}
        self.known = {*self.lowered, *self.marks}

    def splitter(self, pattern: str):
        """A function from a normalized text to its words, split as the library does."""
        find, spans = regex.compile(pattern).findall, regex.compile(pattern).finditer
        starts = sorted(code for code in self.known if code - 1 not in self.known)
        ends = sorted(code for code in self.known if code + 1 not in self.known)
        present = regex.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends)) + "]").search if starts else None

        def split(text: str) -> list[str]:
            if text.isascii() or not present or not present(text):
                return find(text)
            text = text.translate(self.lowered)
            return [text[slice(*word.span())] for word in spans(text.translate(self.marks))]

        return split


class WordVocabulary:
    """A tokenizer file's vocabulary, merges and special tokens.

    Raises ``ValueError`` for files whose text rules differ from the ones built
    here: NFC, white space as one space, lower case, and words that end in a
    suffix.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, steps = content["model"], [step["type"] for step in content["normalizer"]["normalizers"]]
        if (steps != ["NFC", "Replace", "Lowercase"] or content["decoder"] or not model["end_of_word_suffix"]
                or model["continuing_subword_prefix"]):
            raise ValueError(f"{path}: unsupported text rules")
        self.suffix = model["end_of_word_suffix"]
        self.pattern = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in model["merges"]]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.newer = NewerCharacters(path, self.pattern)

    def token_texts(self) -> list[str]:
        texts = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, number in [*self.ids.items(), *self.special.items()]:
            texts[number] = token
        return texts

    def joined_bytes(self) -> np.ndarray:
        """``[a, b]`` is true if byte ``b`` directly follows byte ``a`` in some token."""
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        joined = np.zeros((256, 256), bool)
        for token in self.ids:
            inner = [byte_of[c] for c in token.removesuffix(self.suffix)]
            joined[inner[:-1], inner[1:]] = True
        return joined


def normalize(text: str) -> str:
    """Composed characters, single spaces, and each character's own lower case."""
    if not text.isascii():
        # a capital sigma becomes the same letter everywhere, also at the end of a word
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


def word_encoder(vocabulary: WordVocabulary):
    """A function from a list of words to the ids of each as little-endian 32-bit bytes."""
    ids, suffix = vocabulary.ids, vocabulary.suffix
    pairs = PairTable(*map(np.array, zip(*[(ids[a], ids[b], rank, ids[a + b])
                                          for rank, (a, b) in enumerate(vocabulary.merges)])))
    letters = byte_letters()
    inner = np.array([ids[letter] for letter in letters], np.int32)
    final = np.array([ids[letter + suffix] for letter in letters], np.int32)
    joined = vocabulary.joined_bytes()
    fragments: dict[bytes, bytes] = {}  # fragments that end a word carry a trailing zero byte

    def encode_fragments(parts: list[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join(parts), np.uint8)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(lengths) - 1
        last = data[ends] == 1  # the mark after a fragment: 1 at the end of a word, else 0
        symbols = inner[data]
        symbols[ends[last] - 1] = final[data[ends[last] - 1]]
        merged, sizes = merge_all(np.delete(symbols, ends), lengths - 1, pairs)
        raw, stops = merged.astype("<u4").tobytes(), (np.cumsum(sizes) * 4).tolist()
        return [raw[start:stop] for start, stop in zip([0, *stops], stops)]

    def encode(words: list[str]) -> list[bytes]:
        coded = [word.encode() for word in words]
        data = np.frombuffer(b"".join(coded), np.uint8)
        word_ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
        cut = np.append(~joined[data[:-1], data[1:]], True)
        cut[word_ends - 1] = True
        stops = np.flatnonzero(cut) + 1
        ends_word = np.isin(stops, word_ends)
        text = data.tobytes()
        parts = [text[start:stop] + (b"\x01" if end else b"\x00")
                 for start, stop, end in zip([0, *stops.tolist()], stops.tolist(), ends_word.tolist())]
        remembered(fragments, set(parts), encode_fragments, CACHED_WORDS)
        encoded, result, first = list(map(fragments.__getitem__, parts)), [], 0
        for last in (np.flatnonzero(ends_word) + 1).tolist():
            result.append(encoded[first] if last == first + 1 else b"".join(encoded[first:last]))
            first = last
        return result

    return encode


def text_encoder(vocabulary: WordVocabulary):
    """A function from texts to their ids as bytes; special tokens inside a text keep their own id."""
    encode = word_encoder(vocabulary)
    split = vocabulary.newer.splitter(vocabulary.pattern)
    special = {token: np.array([number], "<u4").tobytes() for token, number in vocabulary.special.items()}
    parts_of = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split
    cache: dict[str, bytes] = {}

    def words_of(text: str) -> list[str]:
        if "<|" not in text:
            return split(normalize(text))
        words = []
        for part in parts_of(text):
            words += [part] if part in special else split(normalize(part))
        return words

    def encode_words(words: list[str]) -> list[bytes]:
        plain = [word for word in words if word not in special]
        coded = dict(zip(plain, encode(plain))) if plain else {}
        return [coded.get(word) or special[word] for word in words]

    def encode_texts(texts: list[str]) -> list[bytes]:
        words = [words_of(text) for text in texts]
        remembered(cache, set().union(*words), encode_words, CACHED_WORDS)
        return [b"".join(map(cache.__getitem__, own)) for own in words]

    return encode_texts


def decode(ids: bytes, texts: list[str]) -> str:
    """The token texts of the ids, joined by spaces, as a vocabulary without a decoder gives them."""
    return " ".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoded_ids(spark: SparkSession, path: str):
    """A column function giving a text's token ids (null: none)."""
    shared = sent(spark, WordVocabulary(path))

    def make():
        encode = text_encoder(shared())
        return lambda texts: [(np.frombuffer(ids, "<u4").astype(np.int32),) for ids in encode(texts)]

    function = text_function(make, "ids array<int>")
    return lambda column: function(whole_text(column))["ids"]


def decoded_text(spark: SparkSession, path: str):
    """A column function giving the text of an array of token ids (null: empty)."""
    shared = sent(spark, WordVocabulary(path).token_texts())

    def make():
        texts = shared()
        return lambda rows: [(decode(np.array(ids or [], "<u4").tobytes(), texts),) for ids in rows]

    return lambda column: text_function(make, "text string")(column)["text"]


def coded_text(spark: SparkSession, path: str):
    """A column function giving ``ids``, a text's token ids, and ``decoded``, the text they stand for.

    Both come from one worker, which holds the vocabulary once.  A null text has no ids.
    """
    shared = sent(spark, WordVocabulary(path))

    def make():
        vocabulary = shared()
        encode, texts = text_encoder(vocabulary), vocabulary.token_texts()
        return lambda rows: [(np.frombuffer(ids, "<i4"), decode(ids, texts)) for ids in encode(rows)]

    function = text_function(make, "ids array<int>, decoded string")
    return lambda column: function(whole_text(column))


def round_trip(spark: SparkSession, path: str):
    """A column function that encodes a text, decodes the ids, and digests both.

    Both happen in one task, so the ids of long texts never leave the worker.
    """
    shared = sent(spark, WordVocabulary(path))

    def make():
        vocabulary = shared()
        encode, texts = text_encoder(vocabulary), vocabulary.token_texts()

        def digest(ids: bytes) -> tuple[int, str, str]:
            return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(decode(ids, texts).encode()).hexdigest())

        return lambda rows: [digest(ids) for ids in encode(rows)]

    function = text_function(make, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return lambda column: function(whole_text(column))


def encode_documents(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, token ids and their number for every row; null and empty texts have no tokens.

    Repeated rows stay, and columns other than the two named are ignored.
    """
    ids = encoded_ids(documents.sparkSession, path)(F.col(text_col))
    return documents.select(F.col(id_col).alias("doc_id"), ids.alias("ids")) \
        .withColumn("n_tokens", F.size("ids").cast("long"))


def document_round_trip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Digests of every document's ids and decoded text under the 49,000-word vocabulary in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, data_dir, "documents")
    return documents.select("doc_id", round_trip(spark, path)(F.col("text")).alias("coded")) \
        .select("doc_id", "coded.*")
