"""Token counts of texts under a SentencePiece byte-pair model.

A text is cut into pre-tokens where no vocabulary piece can reach across: before
a space that follows another character, and around characters that no piece
holds.  The distinct pre-tokens of a batch are merged together as ragged numpy
arrays (see ``ragged_merges``) and the surviving symbols are counted; a character
outside the vocabulary counts one token for each of its UTF-8 bytes.
"""

import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table, remembered, text_function, whole_text
from kestrel.llm.ragged_merges import PairTable, merge_all

SPACE = "▁"  # how the vocabulary writes a space
CODE_POINTS = 0x110000
CACHED_WORDS = 400_000
CONTEXT_TOKENS = 4096
NORMAL, USER_DEFINED, UNUSED = 1, 4, 5  # piece types of the model format


def load_model(path: str) -> dict:
    """Symbol and pair tables of a byte-pair model file with byte fallback.

    Raises ``ValueError`` for models that rewrite the text or lack byte pieces.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or any(p.type in (USER_DEFINED, UNUSED) for p in model.pieces)):
        raise ValueError(f"{path}: only plain byte-pair models with byte fallback are supported")
    scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
    inner = {c for piece in scores for c in piece}
    symbols = {piece: number for number, piece in enumerate([*scores, *sorted(inner - scores.keys())])}
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    pairs = [(symbols[piece[:cut]], symbols[piece[cut:]], order[score], symbols[piece])
             for piece, score in scores.items() for cut in range(1, len(piece))
             if piece[:cut] in symbols and piece[cut:] in symbols]
    # symbol of each code point; those outside the vocabulary share one symbol per UTF-8 length
    known = len(symbols)
    points = np.arange(CODE_POINTS)
    of_point = (known + 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int32)
    for character in inner:
        of_point[ord(character)] = symbols[character]
    of_point[ord(" ")] = symbols.get(SPACE, known + 3)
    weights = np.ones(known + 5, np.int64)
    weights[known:] = np.arange(5)
    for character in inner - scores.keys():
        weights[symbols[character]] = len(character.encode())
    if any(SPACE in piece.lstrip(SPACE) for piece in scores):
        pattern = r"(?s:.+)"  # pieces reach across spaces: nothing can be cut
    elif "\n" in inner:
        pattern = f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+"
    else:
        pattern = f"[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+|\n"
    return {"pairs": tuple(np.array(column) for column in zip(*pairs)), "of_point": of_point[:0x10000],
            "beyond": {ord(c): symbols[c] for c in inner if ord(c) > 0xFFFF}, "known": known,
            "weights": weights, "pattern": pattern}


def word_counter(model: dict):
    """A function from a list of non-empty pre-tokens to their token counts."""
    table = PairTable(*model["pairs"])
    of_point, weights, beyond = model["of_point"], model["weights"], model["beyond"]

    def count(words: list[str]) -> list[int]:
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = of_point[np.minimum(points, 0xFFFF)]
        for at in np.flatnonzero(points > 0xFFFF):
            symbols[at] = beyond.get(int(points[at]), model["known"] + 4)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        merged, sizes = merge_all(symbols, lengths, table)
        return np.add.reduceat(weights[merged], np.cumsum(sizes) - sizes).tolist()

    return count


def token_count(spark: SparkSession, model_path: str):
    """A column function giving the number of tokens of a text (null: 0)."""
    shared = spark.sparkContext.broadcast(load_model(model_path))

    def make():
        model = shared.value
        split, count, cache = re.compile(model["pattern"]).findall, word_counter(model), {}

        def count_texts(texts: list[str]) -> list[tuple[int]]:
            words = [split(" " + text) if text else [] for text in texts]
            remembered(cache, set().union(*words), count, CACHED_WORDS)
            return [(sum(map(cache.__getitem__, own)),) for own in words]

        return count_texts

    function = text_function(make, "n_tokens long")
    return lambda column: function(whole_text(column))["n_tokens"]


def count_tokens(documents: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``, for every row.

    Null and empty texts have no bytes and no tokens; repeated rows stay, and
    columns other than the two named are ignored.
    """
    counted = documents.select(
        F.col(id_col).alias("doc_id"), F.octet_length(whole_text(text_col)).cast("long").alias("n_bytes"),
        token_count(documents.sparkSession, model_path)(F.col(text_col)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document under the 32,000-piece model in ``TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
