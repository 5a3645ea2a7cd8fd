"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged clean or toxic.  A word's evidence is the sum of weights of its
spelling (the word, its first and last letters); a 2 x 2 table weighs neighbouring
tags.  The field is fitted on labelled words: in documents marked toxic, the words
whose spelling is found almost only in toxic documents.

Forward-backward passes over the whole text give each word's probability of being toxic.
Texts are laid out in stretches of 64 words, which are worked through side by side and hand
on what they know to their neighbours.  A logistic curve over their maximum, sum and share of all words
scores the document; runs of probable words are the offending spans.
"""

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.columns import read_table, remembered, sent, text_function, whole_text
from kestrel.llm.samples import id_remainder, labelled_sample
from kestrel.session import job_dir, write_table

WORD = re.compile(r"\w+")
PLACES = 1 << 18
STRETCH = 64
SAMPLE_PER_LABEL = 1500
TOXIC_STRETCHES = 2000  # the field is fitted on at most so many, and three times as many clean ones
STEPS = 60
CACHED_WORDS = 400_000


def spellings(word: str) -> list[str]:
    """The parts of a word that carry weights: whole, first three to six letters, last three."""
    word = word.lower()
    return [word + "$", *(word[:n] for n in (3, 4, 5, 6) if len(word) >= n), "-" + word[-3:]]


def places(words: list[str]) -> np.ndarray:
    """Hashed spelling places of each word, filled up with place 0, which always weighs nothing."""
    found = np.zeros((len(words), 6), np.int64)
    for row, word in zip(found, words):
        own = [crc32(part.encode()) % (PLACES - 1) + 1 for part in spellings(word)]
        row[: len(own)] = own
    return found


def _emissions(evidence: np.ndarray) -> np.ndarray:
    """Weight of both tags by position and stretch."""
    emit = np.ones((*evidence.T.shape, 2))
    emit[:, :, 1] = np.exp(np.clip(evidence, -30, 30)).T
    return emit


def marginals(evidence: np.ndarray, real: np.ndarray, links: np.ndarray, before: np.ndarray | float = 1.0,
              after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag by stretch and position, and expected counts of neighbouring tags.

    ``evidence`` holds a row for each stretch; ``real`` marks the positions that hold a word.
    ``before`` and ``after`` weigh the tags of its first and last word by the text around it.
    """
    weight, emit = np.exp(links), _emissions(evidence)
    length = len(emit)
    forward = np.empty_like(emit)
    backward = np.ones_like(emit)
    backward[-1] *= after
    forward[0] = emit[0] * before
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for at in range(1, length):
        step = (forward[at - 1] @ weight) * emit[at]
        step /= step.sum(axis=1, keepdims=True)
        forward[at] = np.where(real[:, at, None], step, forward[at - 1])
    for at in range(length - 2, -1, -1):
        step = (emit[at + 1] * backward[at + 1]) @ weight.T
        step /= step.sum(axis=1, keepdims=True)
        backward[at] = np.where(real[:, at + 1, None], step, backward[at + 1])
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    pairs = forward[:-1, :, :, None] * weight * (emit[1:] * backward[1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return np.where(real, both[:, :, 1].T, 0), (pairs * real.T[1:, :, None, None]).sum(axis=(0, 1))


def messages(evidence: np.ndarray, real: np.ndarray, links: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of each stretch's first and last tag by the rest of its text; ``rows`` counts each text's stretches."""
    weight, emit = np.exp(links), _emissions(evidence)
    before, after = np.ones((2, len(evidence), 2))
    if rows.max(initial=0) < 2:
        return before, after
    whole = emit[0][:, :, None] * np.eye(2)  # from the first word's tag to the last word's
    for at in range(1, len(emit)):
        step = (whole @ weight) * emit[at][:, None, :]
        step /= step.sum(axis=(1, 2), keepdims=True)
        whole = np.where(real[:, at, None, None], step, whole)
    first = np.cumsum(rows) - rows
    for number in range(1, rows.max()):
        longer = rows > number
        own = first[longer] + number
        step = (before[own - 1, None] @ whole[own - 1])[:, 0] @ weight
        before[own] = step / step.sum(axis=1, keepdims=True)
        own = (first + rows - 1)[longer] - number
        step = (whole[own + 1] @ after[own + 1, :, None])[:, :, 0] @ weight.T
        after[own] = step / step.sum(axis=1, keepdims=True)
    return before, after


def whole_text_marginals(evidence: list[float], sizes: list[int], links: np.ndarray) -> list[np.ndarray]:
    """Toxic probability of every word, for texts of ``sizes`` words whose evidence lies end to end."""
    lengths = np.array(sizes, np.int64)
    if not lengths.sum():
        return [np.zeros(0)] * len(sizes)
    rows = -(-lengths // STRETCH)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row, column = np.repeat(np.cumsum(rows) - rows, lengths) + inside // STRETCH, inside % STRETCH
    laid, real = np.zeros((rows.sum(), STRETCH)), np.zeros((rows.sum(), STRETCH), bool)
    laid[row, column], real[row, column] = evidence, True
    found, _ = marginals(laid, real, links, *messages(laid, real, links, rows))
    return np.split(found[row, column], np.cumsum(lengths)[:-1])


def toxic_spellings(sample: DataFrame) -> set[str]:
    """Spellings that several toxic texts hold, over twenty times as often as clean ones do."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for label, text in zip(*(column.to_pylist() for column in batch.columns)):
                for part in {part for word in set(WORD.findall(text)) for part in spellings(word)}:
                    seen.setdefault(part, [0, 0])[label] += 1
        clean, toxic = zip(*seen.values()) if seen else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())],
                                         ["part", "clean", "toxic"])

    texts, marked = sample.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    counts = sample.select("label", "text").mapInArrow(count, "part string, clean long, toxic long") \
        .groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    found = counts.where((F.length("part") >= 4) & ~F.startswith("part", F.lit("-")) & (F.col("toxic") >= 5)
                         & (F.col("toxic") * max(texts - marked, 1) > 20 * marked * (F.col("clean") + 0.5)))
    return {row.part for row in found.select("part").collect()}  # no more than the sample's words


def _stretches(sample: DataFrame, marks: set[str]) -> DataFrame:
    """Stretches of the sample's texts: each word's places and tag, and whether any tag is toxic."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, bytes] = {}
        for batch in batches:
            for label, text, place in zip(*(column.to_pylist() for column in batch.columns)):
                words = WORD.findall(text)
                remembered(cache, set(words), lambda new: [own.tobytes() for own in places(new).astype("<i4")], CACHED_WORDS)
                tags = bytes(label == 1 and not marks.isdisjoint(spellings(word)) for word in words)
                starts = range(0, len(words), STRETCH)
                own = [tags[start:start + STRETCH] for start in starts]
                yield pa.RecordBatch.from_arrays([
                    pa.array([place] * len(own), pa.int32()), pa.array(starts, pa.int64()), pa.array([1 in part for part in own], pa.bool_()),
                    pa.array([b"".join(map(cache.__getitem__, words[start:start + STRETCH])) for start in starts], pa.binary()),
                    pa.array(own, pa.binary())], ["place", "start", "toxic", "places", "tags"])

    return sample.select("label", "text", "place").mapInArrow(cut, "place int, start long, toxic boolean, places binary, tags binary")


def summary(found: np.ndarray) -> np.ndarray:
    """What the document score rests on: a constant, and the words' highest, total and average probability.

    Short texts count as ``STRETCH`` words, or a single unknown word would make a high average.
    """
    total = found.sum()
    return np.array([1, found.max(initial=0), np.log1p(total), np.log1p(1000 * total / max(len(found), STRETCH))])


class SpanTagger:
    """The field's weights and the logistic curve of document scores."""

    def __init__(self):
        self.weights = np.zeros(PLACES)
        self.prior = 0.0  # evidence of a word whose spelling says nothing
        self.links = np.zeros((2, 2))
        self.curve = np.array([-4.0, 0.0, 0.0, 0.0])

    def fit_field(self, stretches: list[tuple[bytes, bytes]]) -> None:
        """Learn the weights from stretches of words, given as their places and tags."""
        own, labels = np.zeros((len(stretches), STRETCH, 6), np.int64), np.zeros((len(stretches), STRETCH))
        real = np.zeros(labels.shape, bool)
        for row, (found, tags) in enumerate(stretches):
            own[row, :len(tags)] = np.frombuffer(found, "<i4").reshape(-1, 6)
            labels[row, :len(tags)], real[row, :len(tags)] = np.frombuffer(tags, np.uint8), True
        self.prior = float(np.log((labels.sum() + 0.5) / (real.sum() - labels.sum() + 0.5)))
        wanted = np.zeros((2, 2))
        tags, together = labels.astype(int), real[:, 1:]
        np.add.at(wanted, (tags[:, :-1][together], tags[:, 1:][together]), 1)
        squares, link_squares = np.full(PLACES, 1e-8), np.full((2, 2), 1e-8)
        for _ in range(STEPS):  # gradient steps, each weight with its own pace
            found, pairs = marginals(self.prior + self.weights[own].sum(axis=2), real, self.links)
            miss = np.where(real, labels - found, 0)
            slope = np.bincount(own.ravel(), np.repeat(miss.ravel(), own.shape[2]), PLACES) - 0.01 * self.weights
            slope[0] = 0
            squares += slope**2
            self.weights += 0.5 * slope / np.sqrt(squares)
            link_slope = wanted - pairs - 0.01 * self.links
            link_squares += link_slope**2
            self.links += 0.2 * link_slope / np.sqrt(link_squares)

    def fit_curve(self, target: np.ndarray, inputs: np.ndarray) -> None:
        """Learn the document score from each text's label and ``summary``."""
        curve = np.zeros(inputs.shape[1])
        for _ in range(25):  # Newton steps of a lightly penalized logistic regression
            chance = 1 / (1 + np.exp(-inputs @ curve))
            bend = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.05 * np.eye(len(curve))
            curve += np.linalg.solve(bend, inputs.T @ (target - chance) - 0.05 * curve)
        self.curve = curve

    def tagger(self):
        """A function from texts to the toxic probability of each one's words."""
        cache: dict[str, float] = {}

        def weigh(words: list[str]) -> list[float]:
            return (self.prior + self.weights[places(words)].sum(axis=1)).tolist()

        def tag(texts: list[str]) -> list[np.ndarray]:
            words = [WORD.findall(text) for text in texts]
            remembered(cache, set().union(*words), weigh, CACHED_WORDS)
            evidence = [cache[word] for own in words for word in own]
            return whole_text_marginals(evidence, [len(own) for own in words], self.links)

        return tag

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-self.curve @ summary(found))))


def toxic_spans(text: str, found: np.ndarray) -> tuple[list[int], list[int]]:
    """Character offsets of the runs of words that are more likely toxic than not."""
    starts, ends, previous = [], [], -2
    if found.max(initial=0) > 0.5:
        for number, word in enumerate(WORD.finditer(text)):
            if found[number] > 0.5:
                if previous == number - 1:
                    ends[-1] = word.end()
                else:
                    starts.append(word.start())
                    ends.append(word.end())
                previous = number
    return starts, ends


def toxicity_of(spark: SparkSession, tagger: SpanTagger):
    """A column function giving ``score`` and the offsets (``span_starts``, ``span_ends``) of a text."""
    shared = sent(spark, tagger)

    def make():
        tagger = shared()
        tag = tagger.tagger()
        return lambda texts: [(tagger.score(found), *toxic_spans(text, found))
                              for text, found in zip(texts, tag(texts))]

    function = text_function(make, "score double, span_starts array<int>, span_ends array<int>")
    return lambda column: function(whole_text(column))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> SpanTagger:
    """Fit on at most ``per_label`` documents of each label (1: toxic, 0: clean).

    Null labels and unmatched ids are ignored.  Without toxic examples every score stays
    low.  The driver gets counts and hashed stretches of the sample, no texts.
    """
    spark, tagger = documents.sparkSession, SpanTagger()
    sample = write_table(labelled_sample(
        documents.select(F.col("doc_id").alias("id"), "text"),
        labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label")).where("label in (0, 1)"), per_label),
        job_dir(spark, "toxicity"))
    marks = toxic_spellings(sample)
    if not marks:
        return tagger
    stretches, order = _stretches(sample, marks), [F.xxhash64("place", "start"), "place", "start", "places"]
    toxic = stretches.where("toxic").orderBy(*order).limit(TOXIC_STRETCHES).select("places", "tags").collect()
    clean = stretches.where("not toxic").orderBy(*order).limit(3 * len(toxic)).select("places", "tags").collect()
    tagger.fit_field([*toxic, *clean])
    shared = sent(spark, tagger)

    def make():
        tag = shared().tagger()
        return lambda texts: [(summary(found).tolist(),) for found in tag(texts)]

    inputs = sample.select("label", text_function(make, "inputs array<double>")(F.col("text"))["inputs"].alias("inputs")).collect()
    if inputs:
        inputs.sort()
        tagger.fit_curve(np.array([row.label for row in inputs], float), np.array([row.inputs for row in inputs]))
    return tagger


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    Null and empty texts have no spans and the score of a text without words.  Repeated rows stay.
    """
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    fold = id_remainder("doc_id", 5)
    tagger = fit_toxicity(documents, labels.where(fold != 0))
    return documents.select("doc_id", (fold == 0).alias("held_out"), toxicity_of(spark, tagger)(F.col("text")).alias("found")) \
        .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                "found.span_starts", "found.span_ends")
