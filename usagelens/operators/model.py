"""The usage model: training rows, features, a seeded split and a random forest.

Training data stays distributed: features are built with column
expressions, the split is a hash of each row's key, and the forest is grown
across the cluster.  Only model metadata (splits near the roots, feature
importances) and small results reach the Spark driver.
"""

from __future__ import annotations

from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions import ratio
from usagelens.operators import forest
from usagelens.operators.entities import STAT_COLUMNS
from usagelens.operators.forest import RandomForestRegressor
from usagelens.operators.ordering import top_k
from usagelens.operators.usage import FACT_CTES
from usagelens.session import work_dir
from usagelens.sources.sinks import read_optional, written

ROW_KEY = ("usage_id", "fact_entity_id", "dim_entity_id")
FEATURES = ("total_stats", *STAT_COLUMNS, "generation", "type_encoded", "offensive_ratio",
            "defensive_ratio", "speed_ratio")
SEED = 42
TEST_FRACTION = 0.3
NUM_TREES = 100
#: So deep that in effect the trees end where the data does.
MAX_DEPTH = 30
MIN_MATCHED_ROWS = 5
HIGH_USAGE = 10


def training_set(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows joined to the dimension by name key; the dimension's stats, type and generation win.

    A key held by k entities gives k * k rows (k fact copies times k entities).
    """
    d = dim.select(F.col("name_clean").alias("entity_name"), F.col("entity_id").alias("dim_entity_id"),
                   "total_stats", *STAT_COLUMNS, "primary_type", "generation")
    f = fact.select("usage_id", F.col("entity_id").alias("fact_entity_id"), "entity_name", "format",
                    "month_year", F.col("usage_percentage").cast("double").alias("usage_percentage"))
    return f.join(d, "entity_name", "inner").select(
        *ROW_KEY, "entity_name", "format", "month_year", "usage_percentage", "total_stats",
        *STAT_COLUMNS, "primary_type", "generation")


def type_codes(training: DataFrame) -> DataFrame:
    """0-based code of each distinct primary type in code-point order; null gets the next code.

    The numbering window runs over the distinct type values only.
    """
    types = training.select("primary_type").distinct()
    named = types.where(F.col("primary_type").isNotNull())
    coded = named.select("primary_type",
                         (F.row_number().over(Window.orderBy("primary_type")) - 1).cast("int")
                         .alias("type_encoded"))
    null_code = (types.where(F.col("primary_type").isNull())
                 .crossJoin(named.agg(F.count(F.lit(1)).cast("int").alias("type_encoded"))))
    return coded.unionByName(null_code)


def model_features(training: DataFrame, *carried: str) -> DataFrame:
    """Twelve numeric features (nulls and undefined ratios become 0), the usage label and the ``carried`` columns."""
    codes = type_codes(training)
    t = training.join(codes, training["primary_type"].eqNullSafe(codes["primary_type"]), "left").drop(
        codes["primary_type"])
    c = {name: F.col(name) for name in STAT_COLUMNS}
    total = F.col("total_stats")
    values = {
        "total_stats": total,
        **c,
        "generation": F.col("generation"),
        "type_encoded": F.col("type_encoded"),
        "offensive_ratio": ratio(c["attack"] + c["special_attack"], total),
        "defensive_ratio": ratio(c["defense"] + c["special_defense"] + c["hp"], total),
        "speed_ratio": ratio(c["speed"], total),
    }
    feats = F.array(*[F.coalesce(F.nanvl(values[n].cast("double"), F.lit(0.0)), F.lit(0.0))
                      for n in FEATURES])
    return t.select(*ROW_KEY, feats.alias("features"), F.col("usage_percentage").alias("label"), *carried)


def split_column(seed: int = SEED, test_fraction: float = TEST_FRACTION) -> F.Column:
    """'train' or 'test' from a seeded 64-bit hash of the row key, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in ROW_KEY])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return F.when(u < test_fraction, "test").otherwise("train")


def train_test_split(training: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """The split of every training row."""
    return training.select(*ROW_KEY, split_column(seed, test_fraction).alias("split"))


def model_fallback(training: DataFrame, fact: DataFrame, min_rows: int = MIN_MATCHED_ROWS) -> DataFrame:
    """'model' when at least ``min_rows`` training rows exist, else 'limited'."""
    m = training.agg(F.count(F.lit(1)).alias("matched_rows"))
    f = fact.agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("usage_percentage") >= HIGH_USAGE).alias("high_usage_count"))
    return m.crossJoin(f).select(
        "matched_rows", "total_rows",
        F.when(F.col("matched_rows") < min_rows, "limited").otherwise("model").alias("mode"),
        "high_usage_count")


class UsageForest:
    """A 100-tree regression forest predicting usage from the twelve features.

    ``fit`` trains on the 'train' split.  All features come from the entity,
    so very many rows have the same ones; they are fitted and predicted as one
    point, with the sum of their usage and their number as its weight.  The
    model is the same on every run over the same data, whatever the session's
    settings.

    With fewer than ``MIN_MATCHED_ROWS`` rows nothing is fitted, and all
    results are empty.

    With a ``store``, a folder, the fitted model is kept there under a
    fingerprint of its training data and settings, and a forest over the same
    data loads it instead of fitting anew.
    """

    def __init__(self, training: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                 seed: int = SEED, test_fraction: float = TEST_FRACTION, store: str | None = None):
        self.training, self.store = training, store
        self.features = model_features(training, "entity_name").withColumn("split", split_column(seed, test_fraction))
        self.num_trees, self.max_depth, self.seed = num_trees, max_depth, seed
        self.model: forest.Forest | None = None

    @cached_property
    def folder(self) -> str:
        """Where this run keeps its tables."""
        return work_dir(self.training.sparkSession, "usage_forest")

    @cached_property
    def points(self) -> DataFrame:
        """All different features, with the number of their training labels, the sum and both extremes."""
        label = F.when(F.col("split") == "train", F.col("label"))
        points = self.features.groupBy("features").agg(
            F.count(label).cast("double").alias("rows"), F.min(label).alias("low"), F.max(label).alias("high"),
            F.sum(F.round(label / forest.UNIT).cast("long")).cast("double").alias("total"))
        return written(points.withColumns({"id": F.monotonically_increasing_id(), "key": F.xxhash64("features")}),
                       self.folder, "points")

    @property
    def trained(self) -> DataFrame:
        return self.points.where("rows > 0")

    def fit(self) -> forest.Forest | None:
        if (self.model is None and self.training.limit(MIN_MATCHED_ROWS).count() == MIN_MATCHED_ROWS
                and not self.trained.isEmpty()):
            self.model = self._kept()
        return self.model

    def _kept(self) -> forest.Forest:
        """The stored model of this training data, else a new one, which is stored."""
        regressor = RandomForestRegressor(self.num_trees, self.max_depth, self.seed)
        if self.store is None:
            return regressor.fit(self.trained, f"{self.folder}/model")
        row = F.xxhash64("features", "rows", "total").cast("decimal(20,0)")
        data = self.trained.agg(F.count("*"), F.sum(row)).first()
        mark = sha256(repr((tuple(data), regressor, forest.BINS)).encode()).hexdigest()
        spark, log = self.training.sparkSession, f"{self.store}/forests"
        known = read_optional(spark, log, T.StructType.fromDDL("mark string, path string")).where(F.col("mark") == mark).first()
        if known is not None:
            return forest.Forest.load(spark, known.path)
        path = f"{self.store}/forest-{uuid4().hex}"
        model = regressor.fit(self.trained, path)
        model.save(path)
        # Only a model that is written whole gets into the log.
        spark.createDataFrame([(mark, path)], "mark string, path string").coalesce(1).write.mode("append").parquet(log)
        return model

    @cached_property
    def predictions(self) -> DataFrame:
        """The predicted usage of all different features, within the range of the training labels."""
        span = self.points.agg(F.min("low"), F.max("high")).first()
        usage = F.greatest(F.lit(span[0]), F.least(F.lit(span[1]), F.col("prediction")))
        found = self.fit().predict(self.points).join(self.points, "id").select("features", usage.alias("predicted_usage"))
        return written(found, self.folder, "predictions")

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` of the features with their predicted usage."""
        if self.fit() is None:
            return rows.where("false").withColumn("predicted_usage", F.lit(None).cast("double"))
        return rows.join(self.predictions, "features")

    def test_predictions(self) -> DataFrame:
        """Held-out rows with label and prediction."""
        test = self.features.where(F.col("split") == "test")
        return self.predict(test).select(*ROW_KEY, "label", "predicted_usage")

    def scores(self) -> DataFrame:
        """Prediction and absolute error for every training row, fitted rows included."""
        return self.predict(self.features).select(
            *ROW_KEY, "entity_name", F.col("label").alias("usage_percentage"), "predicted_usage",
            F.abs(F.col("predicted_usage") - F.col("label")).alias("usage_error"))

    def importances(self) -> DataFrame:
        """(feature, importance, position) of the fitted forest, largest first."""
        spark: SparkSession = self.training.sparkSession
        values = self.fit().importances() if self.fit() else []
        df = spark.createDataFrame([(n, float(v)) for n, v in zip(FEATURES, values, strict=False)],
                                   "feature string, importance double")
        return top_k(df, [F.col("importance").desc(), F.col("feature").asc()], None).select(
            "feature", "importance", "position")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Held-out MSE, RMSE and R^2 (null when the labels are constant)."""
    y, p = F.col("label"), F.col("predicted_usage")
    agg = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.var_pop(y).alias("var_y"),
    )
    sst = F.col("var_y") * F.col("test_rows")
    return agg.select("test_rows", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def underrated(scores: DataFrame, k: int = 5) -> DataFrame:
    """Rows predicted above their usage: the k with the highest prediction."""
    order = [F.col("predicted_usage").desc(), *[F.col(c).asc_nulls_last() for c in ROW_KEY]]
    return top_k(scores.where(F.col("predicted_usage") > F.col("usage_percentage")), order, k).select(
        "position", *ROW_KEY, "entity_name", "usage_percentage", "predicted_usage")


# -- result SQL for DuckDB, over views named after the raw tables ---------------

TRAINING_SET_SQL = "WITH " + FACT_CTES + """
SELECT f.usage_id, f.entity_id AS fact_entity_id, d.entity_id AS dim_entity_id, f.entity_name, f.format,
  f.month_year, f.usage_percentage::DOUBLE AS usage_percentage, d.total_stats, d.hp, d.attack, d.defense,
  d.special_attack, d.special_defense, d.speed, d.primary_type, d.generation
FROM fact f JOIN dim d ON f.entity_name = d.name_clean"""

TYPE_CODES_SQL = "WITH " + FACT_CTES + """,
t AS (SELECT DISTINCT d.primary_type FROM fact f JOIN dim d ON f.entity_name = d.name_clean)
SELECT primary_type, (row_number() OVER (ORDER BY primary_type) - 1)::INT AS type_encoded
FROM t WHERE primary_type IS NOT NULL
UNION ALL
SELECT NULL, (SELECT count(*) FROM t WHERE primary_type IS NOT NULL)::INT FROM t WHERE primary_type IS NULL"""
