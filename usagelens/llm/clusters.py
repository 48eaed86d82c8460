"""Clustering vectors around centroids that are found by walking neighbour lists.

Every centroid keeps the others in order of their distance from it.  A vector
starts at one centroid and walks its list; as soon as it meets a closer
centroid it goes on with that one's list, and it stops where the next entry
lies more than twice as far from the centroid as the vector does: whatever
follows is farther away than the centroid itself.

Components are whole numbers, so that distances and means are exact and do not
depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read, stored
from usagelens.llm.vectors import whole_rows, whole_vectors


@dataclass(frozen=True)
class ClusterRule:
    """Which vectors are clustered, and how."""

    centroids: int = 16
    rounds: int = 3
    #: Vectors have exactly this many components, each multiplied by ``scale`` and rounded down.
    width: int = 64
    scale: int = 64
    #: Makes another choice of first centroids.
    seed: int = 1


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` from the same row of ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


@dataclass(frozen=True)
class Centroids:
    """Centroids with the list of the others that each of them keeps.

    Tasks get the arrays and put them together again.
    """

    points: np.ndarray
    #: For each centroid, all of them by distance from it, itself first.
    order: np.ndarray
    #: The squared distances in the same order.
    apart: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Centroids:
        apart = np.array([squares(points, np.broadcast_to(p, points.shape)) for p in points])
        apart = apart.reshape(len(points), len(points))
        order = np.argsort(apart, axis=1, kind="stable")
        return cls(points, order, np.take_along_axis(apart, order, 1))

    def sent(self, spark: SparkSession) -> Broadcast[tuple[np.ndarray, ...]]:
        return spark.sparkContext.broadcast((self.points, self.order, self.apart))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the smaller number if several are, and its squared distance."""
        count, most = len(vectors), len(self.points)
        best = np.zeros(count, np.int64)
        distance = squares(vectors, np.broadcast_to(self.points[0], vectors.shape))
        seen = np.zeros((count, most), bool)
        seen[:, 0] = True
        place = np.zeros(count, np.int64)
        walking = np.arange(count)
        while len(walking):
            at, step = best[walking], place[walking]
            going = (step < most) & (self.apart[at, np.minimum(step, most - 1)] <= 4 * distance[walking])
            walking, at, step = walking[going], at[going], step[going]
            other = self.order[at, step]
            place[walking] += 1
            new = ~seen[walking, other]
            rows, other = walking[new], other[new]
            seen[rows, other] = True
            found = squares(vectors[rows], self.points[other])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
        return best, distance


def first_centroids(embeddings: DataFrame, rule: ClusterRule) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these.

    Ids are chosen first, so that only the chosen vectors travel.  Of rows
    that share an id, one is taken.
    """
    place = F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.col("vec_id").cast("string")), 256)
    ids = whole_vectors(embeddings, rule.scale, rule.width).select("vec_id").where("vec_id is not null")
    chosen = [row.vec_id for row in ids.distinct().orderBy(place).limit(rule.centroids).collect()]
    rows = whole_vectors(embeddings.where(F.col("vec_id").isin(chosen)), rule.scale, rule.width)
    found = {row.vec_id: row.vector for row in rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).collect()}
    return np.array([found[i] for i in chosen], np.int64).reshape(len(chosen), rule.width)


def moved(embeddings: DataFrame, centroids: np.ndarray, rule: ClusterRule) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; those without any stay.

    A task sends one row of sums for each centroid.
    """
    sent = Centroids.of(centroids).sent(embeddings.sparkSession)
    names = [f"c{i}" for i in range(rule.width)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Centroids(*sent.value)
        total = np.zeros((len(known.points), rule.width + 1), np.int64)
        for batch in batches:
            _, rows = whole_rows(batch.column(0), rule.scale, rule.width)
            nearest, _ = known.nearest(rows)
            for cluster in np.unique(nearest).tolist():
                mine = rows[nearest == cluster]
                total[cluster] += np.append(mine.sum(axis=0), len(mine))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)],
                                         names=["cluster", *names, "size"])

    parts = embeddings.select("embedding").mapInArrow(sums, ", ".join(f"{c} long" for c in ["cluster", *names, "size"]))
    new = centroids.copy()
    for cluster, *total, size in parts.groupBy("cluster").agg(*map(F.sum, [*names, "size"])).collect():
        new[cluster] = [value // size for value in total]
    return new


def with_nearest(embeddings: DataFrame, centroids: np.ndarray, rule: ClusterRule) -> DataFrame:
    """The id of every vector with its ``cluster`` and its squared ``distance`` from that centroid."""
    sent = Centroids.of(centroids).sent(embeddings.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Centroids(*sent.value)
        for batch in batches:
            places, rows = whole_rows(batch.column(1), rule.scale, rule.width)
            nearest, distance = known.nearest(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    return embeddings.select("vec_id", "embedding").mapInArrow(run, "vec_id long, cluster int, distance long")


def clustered(embeddings: DataFrame, rule: ClusterRule = ClusterRule()) -> DataFrame:
    """Cluster the rows of ``embeddings`` (vec_id, embedding).

    Returns vec_id, ``cluster`` and ``distance`` (squared), the sums of the
    distances of the cluster and of all rows (``cluster_inertia``,
    ``inertia``), and ``centroid_sha256``, a digest of the final centroid.
    Rows with a null vector, another number of components or a component that
    is null, not finite or beyond ``LARGEST`` once multiplied are left out.
    Repeated rows all count and return.  With fewer different ids than
    centroids, each id has its own; without rows, nothing returns.  Other
    columns are ignored.
    """
    spark = embeddings.sparkSession
    centroids = first_centroids(embeddings, rule)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    for _ in range(rule.rounds):
        centroids = moved(embeddings, centroids, rule)
    rows = stored(with_nearest(embeddings, centroids, rule), "clusters")
    sums = {row.cluster: row.total for row in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame(
        [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (rows.join(F.broadcast(facts), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of a folder."""
    return clustered(read(spark, folder, "embeddings"))
