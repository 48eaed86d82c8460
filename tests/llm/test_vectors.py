"""Clustering and hard negatives against plain computations over all vectors."""

from __future__ import annotations

import random
from hashlib import sha256
from math import floor, isfinite

import pytest

from usagelens.llm.clusters import ClusterRule, clustered
from usagelens.llm.negatives import MiningRule, hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, cluster int, vector string"


def vectors(spark, rows):
    """Rows with columns named like those that the operators make."""
    return spark.createDataFrame([(i, v, label, 0, "x") for i, v, label in rows], ROWS)


def made(count, width, seed):
    rng = random.Random(seed)
    rows = [(i, [rng.choice([0.25, 0.5, -0.5]) if rng.random() < 0.3 else rng.gauss(0, 0.3) for _ in range(width)],
             rng.randrange(3)) for i in range(count)]
    rows[3:3] = [(900, None, 1), (901, [], 1), (902, [0.5] * (width - 1) + [None], 1), (903, [float("nan")] * width, 1),
                 (904, [float("inf")] + [0.0] * (width - 1), 2), (905, rows[0][1], None)]
    return rows + [(906, rows[1][1], 1), (907, rows[1][1], 1)]


def whole(vector, scale):
    """Components as exact whole numbers of 32-bit inputs, or None."""
    import numpy as np

    if vector is None or any(x is None or not isfinite(x) for x in vector):
        return None
    return [floor(scale * float(np.float32(x))) for x in vector]


@pytest.mark.parametrize(("count", "centroids"), [(300, 7), (3, 16)])
def test_clusters_match_a_plain_computation(spark, count, centroids):
    rule = ClusterRule(centroids=centroids, width=6)
    rows = made(count, 6, 1)
    kept = {i: v for i, v in ((i, whole(v, 64)) for i, v, _ in rows) if v is not None and len(v) == 6}
    points = [kept[i] for i in sorted(kept, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:centroids]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p, strict=True)), c) for c, p in enumerate(points))

    for _ in range(rule.rounds):
        found = {i: nearest(v)[1] for i, v in kept.items()}
        groups = [[kept[i] for i, c in found.items() if c == n] for n in range(len(points))]
        points = [[sum(column) // len(g) for column in zip(*g, strict=True)] if g else p
                  for g, p in zip(groups, points, strict=True)]
    final = {i: nearest(v) for i, v in kept.items()}
    want = sorted((i, c, d, sum(e for e, o in final.values() if o == c), sum(e for e, _ in final.values()),
                   sha256(",".join(map(str, points[c])).encode()).hexdigest()) for i, (d, c) in final.items())
    assert sorted(map(tuple, clustered(vectors(spark, rows), rule).collect())) == want


def test_hard_negatives_match_a_plain_computation(spark):
    rule = MiningRule(positives=3, negatives=4, anchors=20)
    rows = made(400, 11, 2)
    kept = [(i, label, v) for i, label, v in ((i, label, whole(v, 256)) for i, v, label in rows)
            if v is not None and label is not None]
    want = []
    for anchor, own, vector in kept:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, label) for i, label, v in kept if i != anchor)
        for positive, near, _ in [s for s in scored if s[2] == own][:3]:
            fits = [s for s in scored if s[2] != own and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:4]
            want += [(anchor, near, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    docs = vectors(spark, rows)
    assert len(want) > 300
    assert sorted(map(tuple, hard_negatives(docs, docs.vec_id % 10 == 0, rule).collect())) == sorted(want)


def test_without_vectors_nothing_returns(spark):
    for rows in ([], [(1, None, 1), (2, [float("nan")], 1)]):
        docs = vectors(spark, rows)
        assert clustered(docs).count() == 0
        assert hard_negatives(docs, docs.vec_id > 0).count() == 0
