"""Mart build: raw entity and usage tables to the dimension, fact, type and trend marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.operators import entities as ent
from usagelens.operators import insights, marts, metrics
from usagelens.operators import usage as use
from usagelens.sources.sinks import read_written, write_table
from usagelens.sources.tables import Warehouse

MARTS = ("entity_dim", "usage_facts", "type_effectiveness", "meta_trends")


def refresh_marts(spark: SparkSession, warehouse: Warehouse, out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Build and overwrite the four marts and the run summary; return (mart, row_count) rows.

    The dimension is written first and read back for the fact, and the fact
    is read back for the marts, so each step starts from a stored table
    instead of recomputing its inputs.  Each mart is replaced whole, so a
    rerun over the same raw tables writes the same marts.
    """
    dim = ent.entity_dimension(warehouse.entities, warehouse.entity_types, warehouse.entity_stats)
    write_table(dim, out_dir, "entity_dim")
    dim = read_written(spark, out_dir, "entity_dim")

    pairs = use.usage_pairs(use.clean_usage(warehouse.usage_stats), dim)
    write_table(use.fact_from_pairs(pairs), out_dir, "usage_facts")
    fact = read_written(spark, out_dir, "usage_facts")

    matched = fact.where(F.col("entity_id").isNotNull()).select(
        "usage_id", "entity_id", "format", "usage_percentage", "viability_score").join(
        dim.select("entity_id", "primary_type", F.col("total_stats").alias("dim_total_stats")),
        "entity_id")
    write_table(marts.type_effectiveness(matched), out_dir, "type_effectiveness")
    write_table(marts.meta_trends(marts.monthly_top_usage(fact)), out_dir, "meta_trends")

    summary = insights.etl_summary(metrics.dimension_summary(dim), metrics.fact_summary(fact),
                                   metrics.top_viability(fact), as_of)
    write_table(summary, out_dir, "etl_summary")

    counts = [read_written(spark, out_dir, m).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(m).alias("mart"), "row_count") for m in MARTS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
