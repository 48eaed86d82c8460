"""Grading texts with an ordinal regression on hashed words.

All grades share one set of weights, which turn a text into a single score;
ordered thresholds cut the scores into grades.  From them follow the expected
grade and the probability that a text reaches the best one, which decides
whether it is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read

SLOTS = 1 << 18
#: What a word counts, whatever its number; shares of shapes add up to SHAPE_VALUE.
WORD_VALUE, SHAPE_VALUE = 0.15, 4.0
OUTSIDE = re.compile(r"^\W+|\W+$")
SHAPES = ((re.compile(r"[^\W\d_a-z]{2,}"), "A"), (re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0"))


@dataclass(frozen=True)
class Fit:
    """How the weights are fitted."""

    #: Rated rows that take part, at most, chosen by a hash of their id.
    rows: int = 8000
    passes: int = 8
    rate: float = 0.4
    l1: float = 5.0


class Features(dict):
    """The slots of a written word: of the word itself and of its shape.

    The table is emptied when it holds ``most`` words.
    """

    most = 400_000

    def __missing__(self, written: str) -> tuple[int, int]:
        word, shape = OUTSIDE.sub("", written).lower(), written
        for pattern, sign in SHAPES:
            shape = pattern.sub(sign, shape)
        self[written] = found = crc32(word.encode("utf-8", "replace")) % SLOTS, crc32(f" {shape}".encode()) % SLOTS
        return found

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Slots and values of a text: its words, the shares of their shapes, and the share of words said twice in a row."""
        written = (text or "").split()
        if not written:
            return np.zeros(0, np.int64), np.zeros(0)
        if len(self) > self.most:
            self.clear()
        counts = Counter(written)
        slots = np.array([self[w] for w in counts])
        words = np.unique(slots[:, 0])
        shapes, at = np.unique(slots[:, 1], return_inverse=True)
        shares = np.bincount(at, list(counts.values())) / len(written)
        again = sum(map(eq, written, written[1:])) / len(written)
        return (np.concatenate([words, shapes, [SLOTS]]),
                np.concatenate([np.full(len(words), WORD_VALUE), SHAPE_VALUE * shares, [SHAPE_VALUE * again]]))


@dataclass(frozen=True)
class RatingModel:
    """Weights of the slots and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray
    features: Features = field(default_factory=Features, repr=False)

    def tails(self, text: str | None) -> np.ndarray:
        """The probability of more than each grade but the last."""
        slots, values = self.features.of(text)
        return sigmoid(values @ self.weights[slots] - self.thresholds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], grades: int, rule: Fit = Fit()) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds under which the grades of ``rows`` (grade, slots, values) are likeliest.

    Each step follows one row's gradient, less where a slot has moved much
    already; a penalty on their size keeps the weights of most words at zero.
    """
    sums, squares = np.zeros((2, SLOTS + 1))
    thresholds, moved = np.linspace(-1, 1, grades - 1), np.ones(grades - 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(sums[at]) * np.maximum(np.abs(sums[at]) - rule.l1, 0)
        return rule.rate * shrunk / (1 + np.sqrt(squares[at]))

    for _ in range(rule.passes):
        for grade, slots, values in rows:
            current = weights(slots)
            below = np.concatenate([[0], sigmoid(thresholds - values @ current), [1]])
            step = values * (below[grade + 1] + below[grade] - 1)
            after = squares[slots] + step ** 2
            sums[slots] += step + (np.sqrt(after) - np.sqrt(squares[slots])) / rule.rate * current
            squares[slots] = after
            slope = below * (1 - below) / max(below[grade + 1] - below[grade], 1e-9)
            pull = np.zeros(grades + 1)
            pull[grade + 1], pull[grade] = slope[grade + 1], -slope[grade]
            moved += pull[1:-1] ** 2
            thresholds = np.maximum.accumulate(thresholds + rule.rate * pull[1:-1] / np.sqrt(moved)
                                               + 1e-3 * np.arange(grades - 1))
    return weights(slice(None)), thresholds


def train(rated: DataFrame, grades: int = 3, rule: Fit = Fit()) -> RatingModel:
    """Fit a model on ``rated`` (doc_id, text, grade), grades counting from 0.

    All rows take part; :func:`graded` makes a bounded choice.  Rows with a
    null or blank text or without a valid grade are left out.  Without any
    row, every grade is about as likely.
    """
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            for place, grade, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slots, values = features.of(text)
                if len(slots):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([place]), pa.array([grade], pa.int32()), pa.array([slots.astype("<i4").tobytes()]),
                         pa.array([values.astype("<f4").tobytes()])], names=["place", "grade", "slots", "shares"])

    chosen = (rated.where(F.col("grade").between(0, grades - 1) & F.col("text").isNotNull())
              .select(F.xxhash64("doc_id", "text").alias("place"), F.col("grade").cast("int"), F.col("text").cast("string")))
    found = chosen.mapInArrow(vectors, "place long, grade int, slots binary, shares binary").collect()
    rows = [(row.grade, np.frombuffer(row.slots, "<i4"), np.frombuffer(row.shares, "<f4").astype(float))
            for row in sorted(found, key=lambda row: (row.place, row.grade))]
    return RatingModel(*fit(rows, grades, rule))


def with_rating(docs: DataFrame, model: RatingModel, name: str = "rating") -> DataFrame:
    """Add to each row of ``docs`` a struct with the ``expected`` grade of its whole text and the probability of the ``best``.

    A null or blank text has the lowest grade for certain.  All rows and
    columns are kept; a column named like the new one is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: pa.Array) -> pa.Array:
        tails = [sent.value.tails(t) if t and not t.isspace() else np.zeros(1) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([float(t.sum()) for t in tails], pa.float64()),
                                           pa.array([float(t[-1]) for t in tails], pa.float64())],
                                          names=["expected", "best"])

    return docs.withColumn(name, F.arrow_udf(rate, "expected double, best double")(F.col("text").cast("string")))


def graded(docs: DataFrame, labels: DataFrame, rule: Fit = Fit()) -> DataFrame:
    """Documents with the grade that their labels (doc_id, quality, toxic) give them, a bounded choice of them.

    The grade counts what a document passes: being well written and not being
    toxic.  One rated twice gets the lower grade; one with a missing label
    gets none.  The choice is made among the labels, so that only its ids
    travel to the texts.
    """
    grade = (F.col("quality") == 1).cast("int") + (F.col("toxic") == 0).cast("int")
    rated = (labels.select("doc_id", grade.alias("grade")).where("grade is not null")
             .groupBy("doc_id").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rule.rows))
    return docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")


def rated_documents(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Rate every document of a folder and keep those that are good with a probability of ``least`` or more."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = with_rating(docs, train(graded(docs, read(spark, folder, "labels"))))
    return found.select("doc_id", F.col("rating.expected").alias("expected_grade"), F.col("rating.best").alias("p_good"),
                        (F.col("rating.best") >= least).alias("kept"))
