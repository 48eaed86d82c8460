"""Audit of both loads: what was wanted, what landed whole and what is new, per load and per format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.operators import loads
from usagelens.sources import docs as doc_ops
from usagelens.sources.reports import REQUESTED_SUFFIX, path_format


def _result(load: str, attempted: Column, accepted: Column, new_rows: Column) -> list[Column]:
    return [F.lit(load).alias("load"), F.col("format"), attempted.cast("long").alias("attempted"),
            accepted.cast("long").alias("accepted"), new_rows.cast("long").alias("new_rows"),
            (F.try_divide(accepted.cast("double"), attempted) * 100).alias("success_rate")]


def audit_entities(entity_docs: DataFrame, entities: DataFrame) -> DataFrame:
    """One row: entities asked for, those with a valid document, and those the catalog lacked."""
    valid = F.col("reason").isNull()
    asked = doc_ops.with_reason(entity_docs).groupBy("entity_id").agg(
        F.max_by(F.when(valid, F.col("doc.id")), F.when(valid, F.col("fetched_at"))).alias("id"))
    known = entities.select("id", F.lit(True).alias("known"))
    return (asked.join(known, "id", "left").withColumn("format", F.lit(None).cast("string")).groupBy()
            .agg(F.max("format").alias("format"), F.count("entity_id").alias("attempted"), F.count("id").alias("accepted"),
                 F.count_distinct(F.when(F.col("known").isNull(), F.col("id"))).alias("new_rows"))
            .select(*_result("entities", F.col("attempted"), F.col("accepted"), F.col("new_rows"))))


def audit_usage(manifest: DataFrame, rows: DataFrame, versions: DataFrame, usage_stats: DataFrame) -> DataFrame:
    """One row per format and one for the whole load, whose format is null.

    Attempted is every report that the manifest wants or that landed, so one
    that never came counts against its format.  ``rows`` are the parsed
    report lines and ``versions`` the judged report versions.
    """
    landed = versions.where(F.col("report_path").endswith(REQUESTED_SUFFIX)).select(
        F.col("report_path").alias("path"), F.col("reason").isNull().alias("accepted"))
    paths = (manifest.select("path", F.lit(False).alias("accepted")).unionByName(landed)
             .groupBy("path").agg(F.bool_or("accepted").alias("accepted"))
             .select(path_format(F.col("path")).alias("format"), F.lit(1).alias("attempted"),
                     F.col("accepted").cast("int").alias("accepted"), F.lit(0).alias("new_rows")))
    key = list(loads.USAGE_KEY)
    new = (loads.accepted_rows(rows, versions).select(*key).distinct().join(usage_stats.select(*key), key, "left_anti")
           .select("format", F.lit(0).alias("attempted"), F.lit(0).alias("accepted"), F.lit(1).alias("new_rows")))
    # Without any report, this row still gives the whole load one.
    nothing = manifest.sparkSession.createDataFrame([(None, 0, 0, 0)], "format string, attempted int, accepted int, new_rows int")
    sums = (paths.unionByName(new).unionByName(nothing).rollup("format")
            .agg(F.sum("attempted").alias("attempted"), F.sum("accepted").alias("accepted"),
                 F.sum("new_rows").alias("new_rows"), F.grouping("format").alias("whole")))
    return (sums.where("whole = 1 or format is not null")
            .select(*_result("usage", F.col("attempted"), F.col("accepted"), F.col("new_rows"))))
