"""The usage model: split stability, forest laws, metrics against a brute-force computation."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from usagelens.operators import forest, model
from usagelens.operators.entities import STAT_COLUMNS


def _training(spark, n=400, seed=7):
    """Made-up training rows whose usage grows with the stat total, plus noise."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        stats = [float(rng.randint(20, 150)) for _ in STAT_COLUMNS]
        total = sum(stats)
        usage = max(0.0, (total - 300.0) / 20.0 + rng.gauss(0, 0.5))
        rows.append((i, i % 50, i % 50, f"e{i % 50}", "F", "2025-07", usage, total, *stats,
                     rng.choice(["fire", "ice", None]), 1 + i % 9))
    schema = ("usage_id bigint, fact_entity_id bigint, dim_entity_id bigint, entity_name string, "
              "format string, month_year string, usage_percentage double, total_stats double, "
              + ", ".join(f"{c} double" for c in STAT_COLUMNS) + ", primary_type string, generation int")
    return spark.createDataFrame(rows, schema)


def test_split_is_stable_across_partitionings(spark):
    t = _training(spark, 2000)
    a = {tuple(r[:3]): r.split for r in model.train_test_split(t).collect()}
    b = {tuple(r[:3]): r.split for r in model.train_test_split(t.repartition(7)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) <= 3 / math.sqrt(len(a))


def test_type_codes_and_features(spark):
    t = _training(spark, 50)
    codes = {r.primary_type: r.type_encoded for r in model.type_codes(t).collect()}
    assert codes == {"fire": 0, "ice": 1, None: 2}
    feats = model.model_features(t).collect()
    assert all(len(r.features) == 12 and all(v == v for v in r.features) for r in feats)


def test_forest_laws_and_planted_signal(spark):
    t = _training(spark, 600)
    forest = model.UsageForest(t, num_trees=20, max_depth=6)
    preds = forest.test_predictions().collect()
    train_labels = [r.label for r in forest.features.where(F.col("split") == "train").collect()]
    assert all(min(train_labels) - 1e-9 <= r.predicted_usage <= max(train_labels) + 1e-9 for r in preds)
    imp = forest.importances().collect()
    assert len(imp) == 12 and abs(sum(r.importance for r in imp) - 1) < 1e-6
    assert [r.position for r in imp] == list(range(1, 13))
    metrics = model.regression_metrics(forest.test_predictions()).first()
    mean = sum(r.label for r in preds) / len(preds)
    sse = sum((r.label - r.predicted_usage) ** 2 for r in preds)
    sst = sum((r.label - mean) ** 2 for r in preds)
    assert math.isclose(metrics.mse, sse / len(preds), rel_tol=1e-9)
    assert math.isclose(metrics.r2, 1 - sse / sst, rel_tol=1e-9)
    assert metrics.r2 > 0.5                                  # beats predicting the mean
    again = model.UsageForest(t, num_trees=20, max_depth=6).test_predictions().collect()
    assert sorted(preds) == sorted(again)                    # same data and seed, same model


def test_forest_ignores_session_settings(spark):
    t = _training(spark, 200)
    first = sorted(model.UsageForest(t, num_trees=5).test_predictions().collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(model.UsageForest(t.repartition(5), num_trees=5).test_predictions().collect()) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forest_is_the_same_however_soon_its_trees_are_cut_into_parts(spark, scratch):
    whole = model.UsageForest(_training(spark, 600), num_trees=6)
    cut = forest.fit(whole.trained, f"{scratch}/cut", 6, whole.max_depth, whole.seed, part_rows=40)
    assert cut.parts.count() > 6 * 5 and (cut.top["feature"] >= 0).any()
    assert max(len(r.nodes) for r in cut.parts.collect()) <= 2 * 40 * forest.NODE.itemsize  # no task grows a whole tree
    assert sorted(cut.predict(whole.points).collect()) == sorted(whole.fit().predict(whole.points).collect())
    pairs = zip(cut.importances(), whole.fit().importances(), strict=True)
    assert all(math.isclose(a, b, rel_tol=1e-6) for a, b in pairs)


def test_too_few_rows_fit_nothing(spark):
    for n in (0, 4):
        forest = model.UsageForest(_training(spark, 5).where(F.col("usage_id") < n))
        assert forest.test_predictions().count() == forest.scores().count() == forest.importances().count() == 0
        assert model.regression_metrics(forest.test_predictions()).first().test_rows == 0


def test_constant_labels_give_null_r2(spark):
    preds = spark.createDataFrame([(1, 1, 1, 2.0, 2.0), (2, 2, 2, 2.0, 3.0)],
                                  "usage_id long, fact_entity_id long, dim_entity_id long, label double, "
                                  "predicted_usage double")
    m = model.regression_metrics(preds).first()
    assert m.r2 is None and m.test_rows == 2 and math.isclose(m.mse, 0.5)


def test_underrated_orders_by_prediction(spark):
    scores = spark.createDataFrame(
        [(i, i, i, f"e{i}", float(u), float(p)) for i, u, p in
         [(1, 1, 9), (2, 5, 8), (3, 1, 2), (4, 9, 1), (5, 0, 9), (6, 0, 3), (7, 0, 4)]],
        "usage_id long, fact_entity_id long, dim_entity_id long, entity_name string, "
        "usage_percentage double, predicted_usage double")
    got = [r.usage_id for r in model.underrated(scores).collect()]
    assert got == [1, 5, 2, 7, 6]


def test_fallback_modes(spark):
    t = _training(spark, 4)
    fact = t.select(F.col("usage_percentage").cast("decimal(8,4)").alias("usage_percentage"))
    assert model.model_fallback(t, fact).first().mode == "limited"
    assert model.model_fallback(_training(spark, 5), fact).first().mode == "model"
