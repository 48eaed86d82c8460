"""Toxicity on unseen texts, and the model of voters behind it."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm.toxicity import posteriors, toxicity, train


def test_unseen_texts(spark):
    rng = random.Random(3)

    def text(toxic):  # made up: a few bad words in toxic texts, some of them in no word list
        words = [f"{a}{b}" for a, b in zip(rng.choices("bdfglm", k=80), rng.choices(["ano", "iru", "ela", "opi"], k=80), strict=True)]
        for _ in range(2 * toxic):
            words[rng.randrange(80)] = rng.choice(["idiot", "worthless", f"grumplo{rng.choice('abcdefg')}x"])
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    rows += [(i, text(0), 1) for i in range(1500, 1520)]  # wrong labels
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs, docs.select("doc_id", "toxic").where("doc_id >= 500"))
    found = docs.where("doc_id < 500").select("toxic", toxicity(model, F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) >= 490


def test_voters_who_repeat_each_other_count_once():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    label, *votes = (np.where(rng.random(4000) < right, truth, ~truth).astype(float) for right in (0.9, 0.85, 0.8, 0.6))
    start = np.where(label == 1, 0.9, 0.1)
    once, often = (posteriors(np.array(v).T, np.ones(4000), start, 20) for v in (votes, votes + votes[2:] * 3))
    assert np.abs(once - often).max() < 0.02
    assert once[(label == 1) & (votes[0] == 1)].mean() > once[(label == 1) & (votes[0] == 0)].mean() + 0.05


@pytest.mark.parametrize("texts", [[], [None, "", " ", "word", "word", "long text. " * 50_000]])
def test_odd_texts_have_a_score(spark, texts):
    docs = spark.createDataFrame([(i, t, i % 2, 1) for i, t in enumerate(texts)], "doc_id long, text string, toxic int, total int")
    scores = docs.select(toxicity(train(docs, docs), F.col("text")).alias("score")).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
