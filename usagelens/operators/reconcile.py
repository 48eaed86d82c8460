"""Differences between the usage table and the newest accepted reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.loads import USAGE_KEY, accepted_rows
from usagelens.sources.reports import VERSION_KEY, path_format, path_month

VALUES = ("usage_percentage", "rank_position", "raw_count")
MONTH = ["format", "month_year"]


def newest_versions(reports: DataFrame, versions: DataFrame) -> DataFrame:
    """The accepted report version that counts for each format and month.

    Texts are compared only where path and time leave several versions.
    """
    accepted = versions.where("reason is null").select(
        *VERSION_KEY, path_format(F.col("report_path")).alias("format"), path_month(F.col("report_path")).alias("month_year"))
    stamp = F.struct("fetched_at", "report_path")
    newest = (accepted.groupBy(*MONTH).agg(F.max(stamp).alias("s")).select(*MONTH, "s.fetched_at", "s.report_path"))
    last = accepted.join(newest, [*MONTH, "fetched_at", "report_path"], "left_semi")
    several = last.groupBy(*MONTH).count().where("count > 1")
    texts = (reports.withColumn("content_hash", F.sha2("content", 256))
             .join(last.join(several, MONTH, "left_semi"), list(VERSION_KEY))
             .groupBy(*MONTH).agg(F.max_by("content_hash", "content").alias("chosen")))
    return last.join(texts, MONTH, "left").where("chosen is null or chosen = content_hash").drop("chosen")


def reconcile_usage(reports: DataFrame, rows: DataFrame, versions: DataFrame, usage: DataFrame) -> DataFrame:
    """Names that the newest report and the usage table disagree on, per format and month.

    ``rows`` are the parsed report lines and ``versions`` the judged versions.
    Months without an accepted report are not compared.
    """
    newest = newest_versions(reports, versions)
    landed = (accepted_rows(rows, versions).join(newest, list(VERSION_KEY), "left_semi").groupBy(*USAGE_KEY)
              .agg(F.max_by(F.struct("usage_percentage", F.col("rank").alias("rank_position"), "raw_count"), "line_no").alias("new")))
    stored = (usage.where("entity_name is not null").join(newest, MONTH, "left_semi")
              .select(*USAGE_KEY, F.struct(*VALUES).alias("old")))
    both = (stored.join(landed, list(USAGE_KEY), "full_outer").groupBy(*USAGE_KEY)
            .agg(F.first("new").alias("new"), F.count("old").alias("stored_rows"),
                 F.bool_or(~F.col("old").eqNullSafe(F.col("new"))).alias("differs")))
    status = F.when(F.col("stored_rows") == 0, "missing").when(F.col("new").isNull(), "stale").when(F.col("differs"), "changed")
    return both.withColumn("status", status).where("status is not null").select(
        *MONTH, "entity_name", "status", *(F.col(f"new.{c}") for c in VALUES), "stored_rows")
