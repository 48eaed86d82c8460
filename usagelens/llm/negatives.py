"""Mining hard negatives: rows of another label that score almost as high as an anchor's own kind.

An anchor's positives are the best rows of its label.  For each of them, the
negatives wanted are the best rows of other labels in a window below the
positive's score.  Both are searches for rows that reach a threshold, which
starts high and comes down until the windows are full.

The rows of a block are indexed by stretches of components, the heaviest
first.  A row is missing from the lists of those last stretches that could not
lift it to the threshold by themselves.  Scores are added up list by list; what
a pair can still gain is bounded by the norms of what remains, and rows that no
anchor can need any more are dropped.  The few pairs left are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.common import stored
from usagelens.llm.vectors import whole_rows

STRETCH = 16
#: How far above the lowest useful score each search starts, as a share of the way to the highest.
STEPS = (0.7, 0.45, 0.25, 0.1, 0.0)
#: Anchors whose partial scores are held together, and rows that are indexed together.
TOGETHER, BLOCK = 64, 2048


@dataclass(frozen=True)
class MiningRule:
    """What counts as a hard negative."""

    positives: int = 5
    negatives: int = 10
    #: The share of the positive's score that a negative must have, in percent.
    low: int = 30
    high: int = 90
    #: Components are multiplied by this and rounded down.
    scale: int = 256
    #: Anchors that are searched for in one pass over all rows; this bounds what is broadcast.
    anchors: int = 1 << 15


class Index:
    """The rows of a block by stretches of components."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = np.argsort(-np.square(rows, dtype=float).sum(axis=0), kind="stable")
        self.values, self.left = self.arranged(rows)

    def arranged(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors in the index's order of components, and the norm of what remains before each stretch and at the end."""
        values = vectors[:, self.order].astype(float)
        heads = np.arange(0, values.shape[1], STRETCH)
        energy = np.add.reduceat(np.square(values), heads, axis=1) if len(heads) else np.zeros((len(values), 0))
        left = np.zeros((len(values), len(heads) + 1))
        left[:, :-1] = np.sqrt(np.cumsum(energy[:, ::-1], axis=1)[:, ::-1])
        return values, left + 1e-6 * left[:, :1]  # more than rounding can take away

    def search(self, queries: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the rows that score ``least`` or more with it, and their scores."""
        values, rest = self.arranged(queries)
        rows, known, left = np.arange(len(self.rows)), self.values, self.left
        scores = np.zeros((len(queries), len(rows)))
        gain = np.outer(rest[:, 0], left[:, 0])
        for at in range(rest.shape[1] - 1):
            near = (scores + gain >= least[:, None]).any(axis=0)
            if 4 * np.count_nonzero(near) < 3 * len(near):  # fewer are not worth copying the others
                rows, known, left, scores, gain = rows[near], known[near], left[near], scores[:, near], gain[:, near]
            part = slice(at * STRETCH, (at + 1) * STRETCH)
            listed = rest[:, at].max() * left[:, at] >= max(least.min(), 0)
            if listed.all():
                scores += values[:, part] @ known[:, part].T
                gain = np.outer(rest[:, at + 1], left[:, at + 1])
            else:
                scores[:, listed] += values[:, part] @ known[listed, part].T
                gain[:, listed] = np.outer(rest[:, at + 1], left[listed, at + 1])
        for query, reach, floor in zip(queries, scores + gain >= least[:, None], least, strict=True):
            found = rows[reach]
            exact = self.rows[found] @ query
            yield found[exact >= floor], exact[exact >= floor]


@dataclass(frozen=True)
class Windows:
    """What is looked for: for each anchor, one or more ranges of scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    #: The anchor of each window, in ascending order, and its range, both ends included.
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: Whether rows of the anchor's own label are wanted, and how many for each window.
    same: bool
    most: int

    def fill(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray,
             best: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each window, its best rows in a block: (window, ids, scores), ties by smaller id.

        ``best`` holds the best scores of each window in earlier blocks,
        ascending, and is brought up to date.  What scores less than all of
        them is of no use, so once a window is full its threshold only rises.
        """
        index = Index(rows)
        low = np.maximum(self.low, best[:, 0])
        first = np.searchsorted(self.anchor, np.arange(len(self.ids) + 1))
        wanted = np.flatnonzero(np.diff(first))
        if not len(wanted) or not len(rows):
            return
        floors = np.minimum.reduceat(low, first[wanted])
        full = np.minimum.reduceat(best[:, 0], first[wanted]) >= 0
        tops = np.minimum(np.minimum.reduceat(self.high, first[wanted]),
                          np.linalg.norm(self.vectors[wanted].astype(float), axis=1) * index.left[:, 0].max())
        for start in range(0, len(wanted), TOGETHER):
            open_, floor, top = (a[start:start + TOGETHER] for a in (wanted, floors, tops))
            top = np.where(full[start:start + TOGETHER], floor, top)
            for step in STEPS:
                least = np.ceil(floor + step * np.maximum(top - floor, 0))
                missing = np.zeros(len(open_), bool)
                for i, (found, scores) in enumerate(index.search(self.vectors[open_], least)):
                    anchor = open_[i]
                    fits = ((labels[found] == self.labels[anchor]) == self.same) & (ids[found] != self.ids[anchor])
                    found, scores = found[fits], scores[fits]
                    order = np.lexsort((ids[found], -scores))
                    found, scores = found[order], scores[order]
                    chosen = []
                    for window in range(first[anchor], first[anchor + 1]):
                        inside = np.flatnonzero((scores >= low[window]) & (scores <= self.high[window]))[:self.most]
                        if len(inside):
                            chosen.append((window, ids[found[inside]], scores[inside]))
                        missing[i] |= len(inside) < self.most and least[i] > low[window]
                    if not missing[i]:
                        for window, _, reached in chosen:
                            best[window] = np.sort(np.append(best[window], reached))[-self.most:]
                        yield from chosen
                open_, floor, top = open_[missing], floor[missing], top[missing]
                if not len(open_):
                    break


def filled(embeddings: DataFrame, windows: Windows, rule: MiningRule) -> DataFrame:
    """The best rows of every window: (window, rank, vec_id, score), rank counting from 1."""
    width = windows.vectors.shape[1]
    sent = embeddings.sparkSession.sparkContext.broadcast(tuple(vars(windows).values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Windows(*sent.value)
        best = np.full((len(wanted.anchor), wanted.most), -1)
        for batch in (whole.slice(at, BLOCK) for whole in batches for at in range(0, len(whole), BLOCK)):
            places, rows = whole_rows(batch.column(2), rule.scale, width, shorter=True)
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False)[places] for i in (0, 1))
            found = list(wanted.fill(ids, labels, rows, best))
            if found:
                numbers, near, scores = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(numbers, np.int64), [len(n) for n in near])),
                     pa.array(np.concatenate(near)), pa.array(np.concatenate(scores))], names=["window", "vec_id", "score"])

    best = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    return (usable(embeddings).mapInArrow(run, "window long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= windows.most))


def usable(embeddings: DataFrame) -> DataFrame:
    return (embeddings.where("vec_id is not null and label is not null and embedding is not null")
            .selectExpr("cast(vec_id as long) vec_id", "cast(label as long) label", "embedding"))


def hard_negatives(embeddings: DataFrame, anchors: Column, rule: MiningRule = MiningRule()) -> DataFrame:
    """Hard negatives for those rows of ``embeddings`` (vec_id, label, embedding) on which ``anchors`` is true.

    Returns, for each anchor and positive, anchor_id, positive_id, ``rank``
    (from 1), negative_id, positive_score and negative_score; scores are inner
    products, and of equal ones the smaller vec_id comes first.  A positive
    with a negative score has an empty window.  Rows take no part if an id,
    label or vector is null or a component is null, not finite or beyond
    ``LARGEST`` once multiplied; shorter vectors count as filled up with
    zeros.  A repeated row takes a rank of its own, but is one anchor.
    """
    spark = embeddings.sparkSession
    asked = stored(usable(embeddings.where(anchors)).dropDuplicates(["vec_id"]), "anchors")
    width = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0
    blocks = -(-asked.count() // rule.anchors)
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        places, vectors = whole_rows(table["embedding"].combine_chunks(), rule.scale, width, shorter=True)
        ids, labels = (table[c].to_numpy()[places] for c in ("vec_id", "label"))
        every = np.arange(len(ids))
        positives = filled(embeddings, Windows(ids, labels, vectors, every, 0 * every, np.full(len(ids), 1 << 62), True,
                                               rule.positives), rule).toArrow().sort_by("window")
        anchor, near, score = (positives[c].to_numpy() for c in ("window", "vec_id", "score"))
        low, high = -(-rule.low * score // 100), rule.high * score // 100
        found = filled(embeddings, Windows(ids, labels, vectors, anchor, low, high, False, rule.negatives), rule)
        pairs = spark.createDataFrame(pa.table({"window": np.arange(len(anchor)), "anchor_id": ids[anchor],
                                                "positive_id": near, "positive_score": score}))
        result = result.union(stored(found.join(F.broadcast(pairs), "window").selectExpr(
            "anchor_id", "positive_id", "rank", "vec_id negative_id", "positive_score", "score negative_score"), "negatives"))
    return result
