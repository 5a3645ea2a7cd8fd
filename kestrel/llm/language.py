"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams of one to three
characters that both contain (a blended-spectrum presence kernel, scaled to one for
equal texts).  Kernel ridge regression with one machine per language is fitted on a
bounded sample, with a few of its texts as landmarks (Nyström approximation).

N-grams are hashed to a fixed number of places, so a batch of texts is a 0/1 matrix.
The landmarks' rows, weighted by their coefficients, add up to one weight per place
and language; a batch is scored by one matrix product.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table, text_function, whole_text
from kestrel.llm.samples import id_remainder, labelled_sample

PLACES = 1 << 16
LONGEST = 3
SAMPLE_PER_LANGUAGE = 300
LANDMARKS = 192
RIDGE = 1e-3
TEXTS_AT_ONCE = 64
UNKNOWN = "und"
LEAST_LIKENESS = 0.6


def spectrum(texts: list[str]) -> np.ndarray:
    """The 0/1 matrix of hashed n-grams that each text contains."""
    rows = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(rows, texts):
        letters = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
        codes = np.zeros(len(letters), np.uint32)
        for length in range(1, LONGEST + 1):
            if len(letters) < length:
                break
            codes = (codes[: len(letters) - length + 1] ^ letters[length - 1:]) * np.uint32(0x9E3779B1)
            codes ^= codes >> np.uint32(15)
            row[codes & np.uint32(PLACES - 1)] = 1
    return rows


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit_languages(documents: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language names, one weight per n-gram place and language, and how much each place speaks for likeness.

    At most ``per_language`` rows of each language are used; there are no languages
    if no row has one.
    """
    def packed():
        return lambda texts: [(np.packbits(row.astype(bool)).tobytes(),) for row in spectrum(texts)]

    named = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    sample = labelled_sample(named.select("id", "text"), named.select("id", "label"), per_language).where("text != ''")
    rows = sample.select("label", text_function(packed, "bits binary")(F.col("text"))["bits"].alias("bits")).collect()
    names = sorted({row.label for row in rows})
    if not names:
        return names, np.zeros((PLACES, 0), np.float32), np.zeros((PLACES, 0), np.float32)
    bits = np.stack([np.frombuffer(row.bits, np.uint8) for row in rows])
    target = np.array([[1.0 if row.label == name else -1.0 for name in names] for row in rows])
    landmarks = _scaled(np.unpackbits(bits[:LANDMARKS], axis=1).astype(np.float32))
    kernel = np.concatenate([_scaled(np.unpackbits(part, axis=1).astype(np.float32)) @ landmarks.T
                             for part in np.array_split(bits, -(-len(bits) // 100))]).astype(np.float64)
    own = kernel[: len(landmarks)]
    penalty = RIDGE * len(rows) * own + 1e-6 * np.eye(len(own))
    coefficients = np.linalg.solve(kernel.T @ kernel + penalty, kernel.T @ target)
    likeness = [_likeness_weights(np.unpackbits(bits[target[:, at] > 0], axis=1)) for at in range(len(names))]
    return names, landmarks.T @ coefficients.astype(np.float32), np.stack(likeness, axis=1)


def _likeness_weights(rows: np.ndarray) -> np.ndarray:
    """For each place that texts of a language fill, one over the share that such a text usually has in common with the others."""
    times = rows.sum(axis=0, dtype=np.int64)
    common = (rows @ (times > 1).astype(np.float32)) / np.maximum(rows.sum(axis=1), 1)
    return ((times > 0) / max(np.median(common), 0.01)).astype(np.float32)


def language_of(spark: SparkSession, model: tuple[list[str], np.ndarray, np.ndarray]):
    """A column function giving ``lang_pred``, ``score`` and ``likeness`` of a text.

    The score is the winning machine's output, moved from -1..1 to 0..1; the likeness is
    the share of the text's n-grams known from that language, up to 1 for what its texts
    usually have in common.  Texts that are null or hold no letter are ``und`` with zeros.
    """
    shared = spark.sparkContext.broadcast(model)

    def make():
        names, weights, known = shared.value

        def classify(texts: list[str]) -> list[tuple[str, float, float]]:
            found = []
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                rows = spectrum(texts[start:start + TEXTS_AT_ONCE])
                outputs = _scaled(rows) @ weights
                best = outputs.argmax(axis=1)
                alike = np.minimum((rows @ known)[np.arange(len(best)), best] / np.maximum(rows.sum(axis=1), 1), 1)
                scores = np.clip((outputs[np.arange(len(best)), best] + 1) / 2, 0, 1)
                found += [(names[winner], score, share) for winner, score, share in zip(best.tolist(), scores.tolist(), alike.tolist())]
            return found

        return classify if names else lambda texts: [(UNKNOWN, 0.0, 0.0)] * len(texts)

    function = text_function(make, "lang_pred string, score double, likeness double")

    def column(text: Column) -> Column:
        unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("likeness"))
        return F.when(whole_text(text).rlike(r"\p{L}"), function(whole_text(text))).otherwise(unknown)

    return column


def keep_recognised(documents: DataFrame, least_likeness: float = LEAST_LIKENESS) -> DataFrame:
    """The documents in which some language is recognised, all columns kept.

    Learns from the rows' own ``lang``.  A document goes if it has no letters or is
    unlike the texts of the language that suits it best.  Without any ``lang`` to learn
    from, every row stays; repeated rows stay or go together.
    """
    model = fit_languages(documents)
    if not model[0]:
        return documents
    found = language_of(documents.sparkSession, model)(F.col("text"))
    return documents.where((found["lang_pred"] != UNKNOWN) & (found["likeness"] >= least_likeness))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    fold = id_remainder("doc_id", 3)
    model = fit_languages(documents.where(fold != 1))
    return documents.select("doc_id", (fold == 1).alias("held_out"), language_of(spark, model)(F.col("text")).alias("found")) \
        .select("doc_id", "held_out", "found.*")
