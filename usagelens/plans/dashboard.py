"""The analysis run: marts to model, insights, KPIs and dashboard CSV datasets."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators import insights, marts, metrics, model
from usagelens.operators.usage import usage_with_types
from usagelens.sources.sinks import export_csv, read_optional, written

DATASETS = ("entity_dim", "usage_facts", "type_effectiveness", "meta_trends")


@dataclass
class Analysis:
    """Everything the insights need, computed from the dimension and the fact."""

    top_usage: DataFrame
    diversity: DataFrame
    top_types: DataFrame
    fallback: DataFrame
    metrics: DataFrame | None
    underrated: DataFrame | None
    importances: DataFrame | None
    centralization: DataFrame
    distribution: DataFrame
    coverage: DataFrame


def analyse(dim: DataFrame, fact: DataFrame, effectiveness: DataFrame, out_dir: str, store: str) -> Analysis:
    """Describe the meta and the types, and fit the usage model when there are enough rows.

    The fallback decision is one small count; only in 'model' mode is the
    forest fitted, once for metrics, scores and importances, and not at all if
    ``store`` holds one for the same rows.  The training set is written under
    ``out_dir``, since every step of the fit reads it.
    """
    training = written(model.training_set(fact, dim), out_dir, "training_set")
    fallback = model.model_fallback(training, fact)
    fitted = fallback.select("mode").first()["mode"] == "model"
    metrics_df = under = imp = None
    if fitted:
        forest = model.UsageForest(training, store=store)
        metrics_df = model.regression_metrics(forest.test_predictions())
        under = model.underrated(forest.scores())
        imp = forest.importances()
    return Analysis(
        top_usage=metrics.top_usage(fact),
        diversity=metrics.diversity_score(fact),
        top_types=marts.top_types(effectiveness),
        fallback=fallback,
        metrics=metrics_df,
        underrated=under,
        importances=imp,
        centralization=metrics.centralization(fact),
        distribution=metrics.usage_distribution(fact),
        coverage=metrics.type_coverage(usage_with_types(fact, dim), dim),
    )


def insight_lines(a: Analysis) -> DataFrame:
    spark = a.top_usage.sparkSession
    return insights.strategic_insights(spark, a.top_usage, a.diversity, a.top_types, a.fallback,
                                       a.metrics, a.underrated, a.importances, a.centralization)


def dashboard_export(spark: SparkSession, mart_dir: str, out_dir: str, as_of: dt.datetime,
                     schemas: dict[str, T.StructType], store: str) -> DataFrame:
    """Export each non-empty mart, the insights and the KPIs as CSV datasets; one row per dataset.

    ``schemas`` gives the schema of each mart so that a missing mart reads as
    an empty table instead of failing the run.  The usage distribution and the
    type coverage of the run are kept as tables beside the datasets.
    """
    tables = {name: read_optional(spark, f"{mart_dir.rstrip('/')}/{name}.parquet", schemas[name])
              for name in DATASETS}
    dim, fact, eff = tables["entity_dim"], tables["usage_facts"], tables["type_effectiveness"]
    datasets: list[tuple[str, str, int]] = []
    counts = {name: df.count() for name, df in tables.items()}
    for name in DATASETS:
        if counts[name] > 0:
            file_name = f"{name}_dashboard.csv"
            export_csv(tables[name], out_dir, file_name)
            datasets.append((name, file_name, counts[name]))

    a = analyse(dim, fact, eff, out_dir, store)
    written(a.distribution, out_dir, "usage_distribution")
    written(a.coverage, out_dir, "type_coverage")
    table = written(insights.insight_table(insight_lines(a), as_of), out_dir, "insight_table")
    n_insights = table.count()
    if n_insights > 0:
        export_csv(table, out_dir, "strategic_insights.csv")
        datasets.append(("strategic_insights", "strategic_insights.csv", n_insights))

    kpis = written(metrics.dashboard_kpis(fact, eff, as_of.date()), out_dir, "dashboard_kpis")
    n_kpis = kpis.count()
    if n_kpis > 0:
        export_csv(kpis, out_dir, "dashboard_kpis.csv")
        datasets.append(("dashboard_kpis", "dashboard_kpis.csv", n_kpis))
    return spark.createDataFrame(datasets, "dataset string, file_name string, row_count bigint").orderBy(
        F.col("dataset"))
