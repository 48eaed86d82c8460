"""The entity and usage loads: landed files to the raw tables, with gates and run summaries.

A load reads the current raw tables, merges the accepted batch into them and
writes the new tables into its output folder; the input folder is never
overwritten.  Running a load again on its own output with the same files
writes the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions import round_half_away
from usagelens.operators import insights, loads, metrics, quality
from usagelens.sources import docs as doc_ops
from usagelens.sources.reports import REQUESTED_SUFFIX, path_format
from usagelens.sources.sinks import read_written, write_table
from usagelens.sources.tables import Warehouse


def collect_entities(spark: SparkSession, entity_docs: DataFrame, warehouse: Warehouse,
                     out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Validate, shred and merge landed documents into the entity tables; return the run row.

    Writes ``entity_doc_quarantine``, ``entities``, ``entity_types``,
    ``entity_stats``, ``entity_abilities``, ``entity_gates`` and
    ``daily_summary`` under ``out_dir``.
    """
    checked = doc_ops.with_reason(entity_docs).drop("body")
    write_table(checked.select("doc_url", "entity_id", "fetched_at", "reason", "parsed", "doc"),
                out_dir, "entity_doc_checks")
    checked = read_written(spark, out_dir, "entity_doc_checks")
    write_table(checked.where(F.col("reason").isNotNull())
                .select("doc_url", "entity_id", "fetched_at", "reason"), out_dir, "entity_doc_quarantine")

    valid = checked.where(F.col("reason").isNull())
    winners = (valid.groupBy("entity_id")
               .agg(F.max_by(F.struct("fetched_at", "doc"), F.col("fetched_at")).alias("w"))
               .select("entity_id", F.col("w.fetched_at").alias("fetched_at"), F.col("w.doc").alias("doc")))
    header = doc_ops.shred_entities(winners)
    old_entities = warehouse.entities
    write_table(loads.merge_entities(old_entities, header, as_of), out_dir, "entities")
    loaded = header.select("id")
    for table, shred in (("entity_types", doc_ops.shred_types), ("entity_stats", doc_ops.shred_stats),
                         ("entity_abilities", doc_ops.shred_abilities)):
        write_table(loads.replace_children(warehouse.table(table), loaded, shred(winners)), out_dir, table)

    entities = read_written(spark, out_dir, "entities")
    types = read_written(spark, out_dir, "entity_types")
    gates = quality.completeness_gate(entities).unionByName(quality.blank_name_gate(entities))
    write_table(gates, out_dir, "entity_gates")
    write_table(metrics.daily_summary(entities, types, as_of.date()), out_dir, "daily_summary")

    new_ids = loaded.distinct().join(old_entities.select("id"), "id", "left_anti").agg(
        F.count(F.lit(1)).alias("new_entities"))
    run = checked.agg(
        F.count(F.lit(1)).alias("docs_read"),
        F.count_distinct("entity_id").alias("entities_attempted"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("entity_id"))).alias("entities_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("docs_rejected"),
    ).crossJoin(new_ids)
    run = run.withColumn("success_rate", round_half_away(
        F.try_divide(F.col("entities_loaded").cast("double"), F.col("entities_attempted")) * 100.0, 2))
    write_table(run.select("docs_read", "entities_attempted", "entities_loaded", "docs_rejected",
                           "new_entities", "success_rate"), out_dir, "entity_load_run")
    return read_written(spark, out_dir, "entity_load_run")


def collect_usage(spark: SparkSession, usage_reports: DataFrame, usage_stats: DataFrame,
                  out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Parse, validate and merge landed reports into usage_stats; return one row per format.

    Writes ``usage_report_rows`` (each report is parsed once),
    ``usage_report_quarantine``, ``usage_stats``, ``usage_ids``,
    ``usage_gates``, ``freshness``, ``usage_digest`` and ``viable_share``
    under ``out_dir``.
    """
    write_table(loads.explode_rows(usage_reports), out_dir, "usage_report_rows")
    rows = read_written(spark, out_dir, "usage_report_rows")
    write_table(loads.report_versions(usage_reports, rows), out_dir, "usage_report_versions")
    versions = read_written(spark, out_dir, "usage_report_versions")
    write_table(versions.where(F.col("reason").isNotNull())
                .select("report_path", "fetched_at", "reason", "rows_parsed"), out_dir, "usage_report_quarantine")

    writes = loads.latest_writes(loads.accepted_rows(rows, versions))
    write_table(writes, out_dir, "usage_writes")
    writes = read_written(spark, out_dir, "usage_writes")

    write_table(loads.known_keys(usage_stats, writes), out_dir, "usage_known_keys")
    merged, keys = loads.merge_usage(usage_stats, writes, as_of, existing=read_written(spark, out_dir, "usage_known_keys"))
    write_table(keys, out_dir, "usage_ids")
    write_table(merged, out_dir, "usage_stats")
    usage = read_written(spark, out_dir, "usage_stats")

    write_table(quality.usage_gate(usage), out_dir, "usage_gates")
    write_table(quality.freshness(usage, as_of), out_dir, "freshness")
    digest = insights.usage_digest(metrics.rank_leaderboard(usage, 10, 10),
                                   metrics.format_distribution(usage), usage, as_of)
    write_table(digest, out_dir, "usage_digest")
    write_table(metrics.viable_share(usage), out_dir, "viable_share")

    ids = read_written(spark, out_dir, "usage_ids")
    requested = versions.where(F.col("report_path").endswith(REQUESTED_SUFFIX)).withColumn(
        "format", path_format(F.col("report_path")))
    per_format = requested.groupBy("format").agg(
        F.count_distinct("report_path").alias("reports_attempted"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("report_path"))).alias("reports_loaded"))
    written = ids.groupBy("format").agg(
        F.count_distinct("entity_name", "month_year").alias("rows_upserted"),
        F.count_distinct(F.when(F.col("is_new"), F.struct("entity_name", "month_year"))).alias("new_keys"))
    out = per_format.join(written, "format", "left").select(
        "format", "reports_attempted", "reports_loaded",
        F.coalesce(F.col("rows_upserted"), F.lit(0).cast("bigint")).alias("rows_upserted"),
        F.coalesce(F.col("new_keys"), F.lit(0).cast("bigint")).alias("new_keys"),
        round_half_away(F.try_divide(F.col("reports_loaded").cast("double"),
                                     F.col("reports_attempted")) * 100.0, 2).alias("success_rate"))
    write_table(out, out_dir, "usage_load_run")
    return read_written(spark, out_dir, "usage_load_run")


def load_sufficiency(spark: SparkSession, entity_run: DataFrame, usage_run: DataFrame,
                     usage_after: DataFrame) -> DataFrame:
    """Warnings after both loads, from their run rows and the usage table they wrote."""
    e = entity_run.select(F.col("entities_loaded").alias("n"))
    r = usage_run.agg(F.coalesce(F.sum("reports_loaded"), F.lit(0)).alias("n"))
    return quality.load_sufficiency(e, r, usage_after)
