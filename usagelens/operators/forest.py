"""A random forest for regression whose trees are grown to the end on tables of any size.

Near its root a tree has few nodes with many rows: there Spark adds up the
labels per node, feature and bin, and the best splits follow from these sums.
A node that has become small enough is a part: its rows travel to one task,
which grows the rest of that tree.  So no task holds a whole table, and the
Spark driver only the splits near the roots.

Labels are whole numbers of ``UNIT``, so sums are the same in any order, and a
forest depends on nothing but its rows and settings.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks get these functions with their code, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNIT = 1e-6
#: Values of a feature are told apart by this many bins.
BINS = 32
#: The bins are laid by the features of this many rows, those with the smallest keys.
BINNED_ROWS = 10_000
#: A node with more rows is split by sums over the cluster.
PART_ROWS = 50_000
#: Tasks that grow or read the parts.
TASKS = 96
#: Predictions of single trees are added up in this many steps per ``UNIT``.
STEPS = 1000

#: A tree is an array of nodes; the right child follows the left one, and a leaf has feature -1.
NODE = np.dtype([("feature", "i1"), ("cut", "u1"), ("left", "i4"), ("value", "f8")])
#: A node near the roots: its tree, its depth, and whether it stays a leaf whatever its size.
TOP = np.dtype([*NODE.descr, ("tree", "i4"), ("depth", "i4"), ("closed", "?")])
DRAWS = np.cumsum([np.exp(-1) / factorial(k) for k in range(16)])


def cut_points(values: np.ndarray) -> np.ndarray:
    """Where the bins of a feature end: between all its values, or at quantiles if there are too many."""
    known = np.unique(values)
    if len(known) <= BINS:
        return (known[1:] + known[:-1]) / 2
    return np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower"))


def binned(features: pa.ListArray, cuts: list[np.ndarray]) -> np.ndarray:
    """The bin of every feature of every row."""
    values = features.flatten().to_numpy().reshape(-1, len(cuts))
    return np.stack([np.searchsorted(cut, values[:, f]) for f, cut in enumerate(cuts)], 1).astype(np.uint8)


def drawn(keys: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """How often the bootstrap of each tree draws each row, from a hash of the row's key."""
    x = np.arange(1, trees + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)
    x = keys.view(np.uint64)[:, None] + x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(DRAWS, (x ^ (x >> np.uint64(31))) / 2.0**64, side="right")


def best_splits(sums: Iterable[tuple[np.ndarray, np.ndarray]], nodes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature, the last bin to the left and the gain of each node's best split; without one the gain is 0.

    ``sums`` holds, for each feature, the rows and the label totals by node and bin.
    """
    feature, cut, gain = np.zeros(nodes, np.int8), np.zeros(nodes, np.uint8), np.zeros(nodes)
    for f, (rows, total) in enumerate(sums):
        rows, total = rows.cumsum(1), total.cumsum(1)
        left, right = rows[:, :-1], rows[:, -1:] - rows[:, :-1]
        whole = total[:, -1:] ** 2 / rows[:, -1:]
        found = (total[:, :-1] ** 2 / np.maximum(left, 1) + (total[:, -1:] - total[:, :-1]) ** 2 / np.maximum(right, 1) - whole)
        found[(left == 0) | (right == 0) | (found <= 1e-12 * whole)] = 0  # what rounding leaves is no gain
        at = found.argmax(1)
        most = found[np.arange(nodes), at]
        better = most > gain
        feature[better], cut[better], gain[better] = f, at[better], most[better]
    return feature, cut, gain


def grown(bins: np.ndarray, rows: np.ndarray, total: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The tree over some rows, at most ``depth`` splits deep, and the gain from each feature."""
    width = bins.shape[1]
    levels, gains = [], np.zeros(width)
    at, start, count = np.zeros(len(bins), np.int64), 0, 1
    while count:
        nodes = np.zeros(count, NODE)
        nodes["value"] = np.bincount(at, total, count) / np.bincount(at, rows, count)
        nodes["feature"] = -1
        split = np.zeros(count, bool)
        if depth:
            sums = (tuple(np.bincount(at * BINS + bins[:, f], values, count * BINS).reshape(count, BINS)
                          for values in (rows, total)) for f in range(width))
            feature, cut, gain = best_splits(sums, count)
            split = gain > 0
            nodes["feature"][split], nodes["cut"] = feature[split], cut
            gains += np.bincount(feature[split], gain[split], width)
        child = 2 * (np.cumsum(split) - 1)
        nodes["left"] = start + count + child
        levels.append(nodes)
        stay = split[at]
        bins, rows, total, at = bins[stay], rows[stay], total[stay], at[stay]
        at = child[at] + (bins[np.arange(len(bins)), nodes["feature"][at]] > nodes["cut"][at])
        start, count, depth = start + count, 2 * int(split.sum()), depth - 1
    return np.concatenate(levels), gains * UNIT**2


def leaves(nodes: np.ndarray, at: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches from each of the nodes in its row of ``at``."""
    row = np.arange(len(bins))[:, None]
    while (inner := nodes["feature"][at] >= 0).any():
        right = bins[row, nodes["feature"][at]] > nodes["cut"][at]
        at = np.where(inner, nodes["left"][at] + right, at)
    return at


def by_part(part: np.ndarray, records: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The records of each part."""
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    yield from zip(found.tolist(), np.split(records[order], first[1:]), strict=True)


def packed(groups: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    groups = list(groups)
    return pa.RecordBatch.from_arrays(
        [pa.array([part for part, _ in groups], pa.int32()), pa.array([r.tobytes() for _, r in groups], pa.binary())],
        names=["part", "records"])


@dataclass
class Forest:
    """A fitted forest: the bins, the nodes near the roots, and the stored table of its parts."""

    cuts: list[np.ndarray]
    top: np.ndarray
    gains: np.ndarray
    parts: DataFrame

    @property
    def trees(self) -> int:
        return len(self.gains)

    def save(self, path: str) -> None:
        """Write what is not stored yet beside the parts, which ``fit`` has written to ``path``."""
        row = ([cut.tolist() for cut in self.cuts], self.top.tobytes(), self.gains.tolist())
        (self.parts.sparkSession.createDataFrame([row], "cuts array<array<double>>, top binary, gains array<array<double>>")
         .coalesce(1).write.parquet(f"{path}/top"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        row = spark.read.parquet(f"{path}/top").first()
        return cls([np.array(cut) for cut in row.cuts], np.frombuffer(row.top, TOP), np.array(row.gains),
                   spark.read.parquet(f"{path}/parts"))

    def importances(self) -> list[float]:
        """The share of each feature in the gain of a tree, on average over the trees."""
        width = len(self.cuts)
        exact = [F.sum(F.col("gains")[f].cast("decimal(28,12)")).cast("double") for f in range(width)]  # in any order
        gains = self.gains.copy()
        for tree, *found in self.parts.groupBy("tree").agg(*exact).collect():
            gains[tree] += found
        gains = gains[gains.sum(1) > 0]
        return (gains / gains.sum(1, keepdims=True)).mean(0).tolist() if len(gains) else [0.0] * width

    def predict(self, points: DataFrame) -> DataFrame:
        """The mean prediction of the trees for ``points`` (id, features), as (id, prediction)."""
        cuts, top, trees, width = self.cuts, self.top, self.trees, len(self.cuts)
        record = np.dtype([("id", "i8"), ("bins", "u1", (width,))])

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = np.zeros(batch.num_rows, record)
                points["id"], points["bins"] = batch.column(0).to_numpy(), binned(batch.column(1), cuts)
                part = leaves(top, np.tile(np.arange(trees), (len(points), 1)), points["bins"])
                yield packed(by_part(part.ravel(), np.repeat(points, trees)))

        def read(parts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
            points = np.frombuffer(b"".join(groups["records"]), record)
            if not len(parts):  # the tree drew no row
                points = points[:0]
                return pd.DataFrame({"id": points["id"], "value": points["id"]})
            nodes = np.frombuffer(parts["nodes"][0], NODE)
            leaf = leaves(nodes, np.zeros((len(points), 1), np.int64), points["bins"])[:, 0]
            return pd.DataFrame({"id": points["id"], "value": np.rint(nodes["value"][leaf] * STEPS).astype(np.int64)})

        groups = points.select("id", "features").mapInArrow(dealt, "part int, records binary")
        values = (self.parts.select("part", "nodes").repartition(TASKS, "part").groupBy("part")
                  .cogroup(groups.repartition(TASKS, "part").groupBy("part")).applyInPandas(read, "id long, value long"))
        return values.groupBy("id").agg((F.sum("value") / F.count("value") / (STEPS / UNIT)).alias("prediction"))


def _splits(rows: DataFrame, top: np.ndarray, split: np.ndarray, read: Callable, width: int) -> list:
    """The best split of each node in ``split``, with the number of rows on both sides."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(len(top), -1)
        place[split] = np.arange(len(split))
        total = np.zeros((len(split), 3, width, BINS))
        for batch in batches:
            part, found = read(batch, top)
            node = place[part]
            found, node = found[node >= 0], node[node >= 0]
            for f in range(width):
                at = node * BINS + found["bins"][:, f]
                for i, values in enumerate((None, found["rows"], found["total"])):
                    total[:, i, f] += np.bincount(at, values, len(split) * BINS).reshape(-1, BINS)
        yield packed(zip(split.tolist(), total, strict=True))

    def best(groups: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(r).reshape(3, width, BINS) for r in groups["records"])
        feature, cut, gain = best_splits(((total[1, f][None], total[2, f][None]) for f in range(width)), 1)
        size = total[0, feature[0]]
        left = size[:cut[0] + 1].sum()
        return pd.DataFrame({"part": groups["part"][:1], "feature": feature, "cut": cut, "gain": gain,
                             "left": left, "right": size.sum() - left})

    return (rows.mapInArrow(sums, "part int, records binary").groupBy("part")
            .applyInPandas(best, "part int, feature int, cut int, gain double, left double, right double")
            .orderBy("part").collect())


def fit(rows: DataFrame, path: str, trees: int, depth: int, seed: int, part_rows: int = PART_ROWS) -> Forest:
    """Grow a forest over ``rows`` and store its parts under ``path``.

    ``rows`` is a stored table of key (a hash that the bootstrap goes by),
    features, rows (the weight) and total (the sum of the labels, in whole
    ``UNIT``).  A row is drawn or left out with its whole weight.
    """
    rows = rows.select("key", "features", "rows", "total")
    first = rows.orderBy("key", "features").limit(BINNED_ROWS).select("features").collect()
    cuts = [cut_points(values) for values in np.array([row.features for row in first]).T]
    width = len(cuts)
    record = np.dtype([("bins", "u1", (width,)), ("rows", "f8"), ("total", "f8")])

    def read(batch: pa.RecordBatch, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part and the record of every row in every tree that draws it."""
        bins = binned(batch.column(1), cuts)
        times = drawn(batch.column(0).to_numpy(), trees, seed)
        part = leaves(top, np.tile(np.arange(trees), (len(bins), 1)), bins)
        row, tree = np.nonzero(times)
        found = np.zeros(len(row), record)
        found["bins"] = bins[row]
        for i, name in enumerate(("rows", "total"), 2):
            found[name] = batch.column(i).to_numpy()[row] * times[row, tree]
        return part[row, tree], found

    top = np.zeros(trees, TOP)
    top["feature"], top["tree"] = -1, np.arange(trees)
    gains = np.zeros((trees, width))
    split = np.arange(trees if rows.count() > part_rows else 0)
    while len(split):
        top["closed"][split] = True
        children = []
        for node, feature, cut, gain, *sizes in _splits(rows, top, split, read, width):
            if gain > 0:
                tree, below = top["tree"][node], top["depth"][node] + 1
                gains[tree, feature] += gain * UNIT**2
                top[node] = (feature, cut, len(top) + len(children), 0, tree, below - 1, False)
                children += [(-1, 0, 0, size, tree, below, below == depth) for size in sizes]
        new = np.array(children, TOP)
        split = len(top) + np.flatnonzero((new["value"] > part_rows) & ~new["closed"])
        top = np.concatenate([top, new])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = []
            for part, found in by_part(*read(batch, top)):
                if top["closed"][part]:  # one leaf, for which sums are enough
                    rows, total = found["rows"].sum(), found["total"].sum()
                    found = found[:1].copy()
                    found["rows"], found["total"] = rows, total
                groups.append((part, found))
            yield packed(groups)

    def grow(groups: pd.DataFrame) -> pd.DataFrame:
        part = int(groups["part"][0])
        found = np.frombuffer(b"".join(groups["records"]), record)
        left = 0 if top["closed"][part] else depth - int(top["depth"][part])
        nodes, gains = grown(found["bins"], found["rows"], found["total"], left)
        return pd.DataFrame({"tree": [int(top["tree"][part])], "part": [part], "nodes": [nodes.tobytes()], "gains": [gains]})

    (rows.mapInArrow(dealt, "part int, records binary").repartition(TASKS, "part").groupBy("part")
     .applyInPandas(grow, "tree int, part int, nodes binary, gains array<double>").write.parquet(f"{path}/parts"))
    return Forest(cuts, top, gains, rows.sparkSession.read.parquet(f"{path}/parts"))


@dataclass(frozen=True)
class RandomForestRegressor:
    """The settings of a forest that is still to be fitted."""

    trees: int
    depth: int
    seed: int
    part_rows: int = PART_ROWS

    def fit(self, rows: DataFrame, path: str) -> Forest:
        """Grow the forest over ``rows``, as ``fit`` of this module does."""
        return fit(rows, path, self.trees, self.depth, self.seed, self.part_rows)
