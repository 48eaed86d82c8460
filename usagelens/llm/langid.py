"""Language identification: sparse multinomial regression on hashed character n-grams.

A text is the TF-IDF vector of its runs of one to three letters.  The weights
are trained with follow-the-regularised-leader steps under an elastic-net
penalty, which leaves most of them at zero.  A temperature fitted on rows that
the training did not see turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.common import read

UNKNOWN = "und"
BITS = 16
GRAMS = 1 << BITS
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)


@dataclass(frozen=True)
class Training:
    """How the model is fitted."""

    #: Labelled rows of each language that the weights are fitted on, at most, chosen by a hash of id and text.
    rows: int = 1500
    #: One row in so many of each language is left for the temperature.
    calibration: int = 5
    passes: int = 3
    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` hold a row for each hashed n-gram, with the inverse document frequency worked in."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 for a text without letters."""
        grams = letters(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        likely = softmax((self.weights.take(grams, axis=0).mean(axis=0) + self.bias) / self.temperature)
        best = int(likely.argmax())
        return self.languages[best], float(likely[best])


@cache
def _letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letters(text: str | None) -> np.ndarray:
    """Hashes of the n-grams of the letters in ``text``; other characters count as spaces."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    alphabetic = _letter_table()[points]
    if not alphabetic.any():
        return np.zeros(0, np.uint32)
    points = np.concatenate([[32], np.where(alphabetic, points, 32), [32]]).astype(np.uint32)
    found, mixed = [], np.zeros(len(points), np.uint32)
    for n, factor in enumerate(FACTORS):
        mixed = (mixed[:len(points) - n] + points[n:]) * np.uint32(factor)
        found.append(mixed >> np.uint32(32 - BITS))
    return np.concatenate(found)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of ``docs`` each hashed n-gram occurs, and the number of texts with letters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(GRAMS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                present = np.zeros(GRAMS, bool)
                present[letters(text)] = True
                seen[:GRAMS] += present
                seen[GRAMS] += present.any()
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["gram", "texts"])

    rows = (docs.select(F.col("text").cast("string")).mapInArrow(count, "gram long, texts long")
            .groupBy("gram").agg(F.sum("texts").alias("texts")).toPandas())
    totals = np.zeros(GRAMS + 1)
    totals[rows["gram"].to_numpy(int)] = rows["texts"]
    return totals[:GRAMS], int(totals[GRAMS])


def labelled_vectors(docs: DataFrame, rows: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, n-grams and their shares of the text, for at most ``rows`` texts of each language in a fixed random order."""
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams, counts = np.unique(letters(text), return_counts=True)
                if len(grams):
                    found.append({"lang": lang, "grams": grams.astype("<i4").tobytes(),
                                  "shares": (counts / counts.sum()).astype("<f4").tobytes()})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("lang", pa.string()), ("grams", pa.binary()), ("shares", pa.binary())]))

    place = F.xxhash64("doc_id", "text")
    labelled = (docs.where("lang is not null and text is not null").withColumn("text", F.col("text").cast("string"))
                .where(F.col("text").rlike(r"\p{L}")).select(F.col("lang").cast("string"), "text", place.alias("place")))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"), F.min("place").alias("least"))
    # Twice the rows wanted, by their hash, so that no task has to rank all rows of a language.
    share = F.col("place") / F.lit(2.0 ** 64) + 0.5
    near = labelled.join(F.broadcast(sizes), "lang").where((share * F.col("size") <= 2 * rows) | (F.col("place") == F.col("least")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = near.withColumn("rank", rank).where(F.col("rank") <= rows).orderBy("place", "lang").select("lang", "text")
    table = chosen.mapInArrow(vectors, "lang string, grams binary, shares binary").toArrow()
    return [(lang, np.frombuffer(g, "<i4"), np.frombuffer(s, "<f4"))
            for lang, g, s in zip(*(table.column(i).to_pylist() for i in range(3)), strict=True)]


def follow_leader(vectors: list[tuple[int, np.ndarray, np.ndarray]], classes: int,
                  rule: Training) -> np.ndarray:
    """Weights of a multinomial regression; the last row is the bias."""
    gradients, squares = np.zeros((2, GRAMS + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        z, n = gradients[at], squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - rule.l1, 0)
        return -shrunk / ((rule.smoothing + np.sqrt(n)) / rule.rate + rule.l2)

    for _ in range(rule.passes):
        for label, at, values in vectors:
            current = weights(at)
            error = softmax(values @ current)
            error[label] -= 1
            step = values[:, None] * error
            before, after = squares[at], squares[at] + step ** 2
            gradients[at] += step - (np.sqrt(after) - np.sqrt(before)) / rule.rate * current
            squares[at] = after
    return weights(np.arange(GRAMS + 1))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest.

    As if one more row had been seen that any language fits, so that a
    flawless model does not end up with boundless confidence.
    """
    if not len(labels):
        return 1.0
    wanted = np.full(scores.shape, 1 / (len(labels) + 1) / scores.shape[1])
    wanted[np.arange(len(labels)), labels] += len(labels) / (len(labels) + 1)
    choices = np.geomspace(0.05, 20, 200)
    losses = [-(wanted * np.log(softmax(scores / t) + 1e-300)).sum() for t in choices]
    return float(choices[int(np.argmin(losses))])


def train(docs: DataFrame, rule: Training = Training()) -> LanguageModel:
    """Fit a model on ``docs`` (doc_id, text, lang).

    Document frequencies cover all of ``docs``; the weights are fitted on at
    most ``rule.rows`` texts of each language, so every labelled one is learnt.  Rows with a null text or language
    don't take part in the fit.  Without any labelled text, the model answers
    ``und`` for everything.
    """
    texts, total = document_frequencies(docs)
    idf = np.append(np.log((1 + total) / (1 + texts)) + 1, 1.0)
    found = labelled_vectors(docs, rule.rows)
    languages = sorted({lang for lang, _, _ in found})
    if not languages:
        return LanguageModel([], np.zeros((GRAMS, 0), np.float32), np.zeros(0), 1.0)
    scale = 30.0  # shares are small; this brings a vector near length one
    vectors = [(languages.index(lang), np.append(at, np.int32(GRAMS)),
                np.append(scale * shares * idf[at], 1.0).astype(np.float32)) for lang, at, shares in found]
    kept, held, seen = [], [], [0] * len(languages)
    for v in vectors:
        seen[v[0]] += 1
        (kept if seen[v[0]] % rule.calibration or len(vectors) < 50 else held).append(v)
    weights = follow_leader(kept, len(languages), rule)
    scores = np.array([values @ weights[at] for _, at, values in held]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([label for label, _, _ in held], int))
    return LanguageModel(languages, (scale * idf[:GRAMS, None] * weights[:GRAMS]).astype(np.float32),
                         weights[GRAMS], temperature)


def with_language(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add to each row of ``docs`` a struct with the language (``lang``) of its whole text and a ``score`` from 0 to 1.

    A text that is null or has no letters gets ``und`` and 0.  All rows and
    columns are kept; a column named like the new one is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*map(sent.value.predict, texts.to_pylist()), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    return docs.withColumn(name, F.arrow_udf(predict, "lang string, score double")(F.col("text").cast("string")))


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document of a folder, after training on two thirds of them."""
    docs = read(spark, folder, "documents")
    model = train(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return (with_language(docs.select("doc_id", "text", held_out().alias("held_out")), model)
            .select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score"))
