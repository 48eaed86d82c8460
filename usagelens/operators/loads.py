"""Keyed loads: report acceptance, usage upsert with surrogate ids, entity upsert, child replacement.

All merges are set operations (joins and unions), never row-at-a-time
statements.  The existing table is joined to the batch, not the other way
round, so when the batch is small Spark broadcasts it and the large table is
scanned without a shuffle; when it is not, both sides shuffle on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import try_cast
from usagelens.sources.reports import REQUESTED_SUFFIX, VERSION_KEY, explode_rows

USAGE_KEY = ("entity_name", "format", "month_year")
USAGE_COLUMNS = ("id", "entity_name", "format", "usage_percentage", "rank_position", "month_year",
                 "raw_count", "created_at")
ENTITY_ATTRIBUTES = ("name", "height", "weight", "base_experience", "order_id", "is_default")
ENTITY_COLUMNS = ("id", *ENTITY_ATTRIBUTES, "created_at")
MAX_NAME_LENGTH = 100


# -- usage reports ------------------------------------------------------------

def report_versions(reports: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Distinct report versions (path, fetch time, content) with their verdict.

    ``reason`` is null for an accepted version, else the first rule it
    breaks: not requested, no parsed row, a name over 100 characters, or a
    usage that does not fit DECIMAL(8,4) after rounding to 4 places.  A
    version is named by the SHA-256 of its content, so neither the
    deduplication nor the per-version counts shuffle the file text.  A file
    landed twice has every row twice, so rows are divided by landed copies.
    ``rows`` are the reports' parsed rows, for callers that have stored them.
    """
    versions = reports.select("report_path", "fetched_at",
                              F.sha2(F.col("content"), 256).alias("content_hash")).groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).alias("copies"))
    stats = (explode_rows(reports) if rows is None else rows).groupBy(*VERSION_KEY).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.bool_or(F.char_length("entity_name") > MAX_NAME_LENGTH).alias("long_name"),
        F.bool_or(try_cast(F.col("usage_text"), "decimal(8,4)").isNull()).alias("overflow"))
    v = versions.join(stats, list(VERSION_KEY), "left")
    n = F.coalesce(F.expr("rows_landed div copies"), F.lit(0).cast("bigint"))
    reason = (F.when(~F.col("report_path").endswith(REQUESTED_SUFFIX), "not_requested")
              .when(n == 0, "empty")
              .when(F.col("long_name"), "name_too_long")
              .when(F.col("overflow"), "out_of_range"))
    return v.select(*VERSION_KEY, reason.alias("reason"), n.alias("rows_parsed"))


def quarantine_usage_reports(reports: DataFrame) -> DataFrame:
    """Report versions that must not land, with the first rule each breaks."""
    return report_versions(reports).where(F.col("reason").isNotNull()).select(
        "report_path", "fetched_at", "reason", "rows_parsed")


def accepted_rows(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Parsed rows of accepted versions, typed for the usage table."""
    accepted = versions.where(F.col("reason").isNull()).select(*VERSION_KEY)
    return (rows.join(accepted, list(VERSION_KEY), "left_semi")
            .withColumn("usage_percentage", try_cast(F.col("usage_text"), "decimal(8,4)")))


def latest_writes(rows: DataFrame) -> DataFrame:
    """Per usage key, the write that applies last: greatest (fetched_at, report_path, line_no).

    ``max_by`` combines map-side, so a key written by many versions costs
    one row per task before the shuffle.
    """
    order = F.struct("fetched_at", "report_path", "line_no")
    value = F.struct(F.col("usage_percentage"), F.col("rank").alias("rank_position"),
                     F.col("raw_count"), order.alias("stamp"))
    return (rows.groupBy(*USAGE_KEY).agg(F.max_by(value, order).alias("w"))
            .select(*USAGE_KEY, "w.usage_percentage", "w.rank_position", "w.raw_count", "w.stamp"))


def assign_new_ids(new_keys: DataFrame, base_id: DataFrame) -> DataFrame:
    """Give each new key an id above ``base_id`` (a one-row frame with column ``base``).

    Keys are numbered per (format, month) report group by name; each group's
    offset is the running total of the group sizes before it.  The group
    table has one row per report, so its window is small, and the numbering
    of one group is bounded by the length of one report.  The ids depend only
    on the keys, so a recomputed task gives the same ids.
    """
    groups = new_keys.groupBy("format", "month_year").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy("format", "month_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("format", "month_year",
                            F.coalesce(F.sum("n").over(running), F.lit(0)).alias("offset"))
    in_group = Window.partitionBy("format", "month_year").orderBy("entity_name")
    return (new_keys.join(offsets, ["format", "month_year"])
            .crossJoin(F.broadcast(base_id))
            .withColumn("id", F.col("base") + F.col("offset") + F.row_number().over(in_group))
            .drop("base", "offset"))


def known_keys(old: DataFrame, writes: DataFrame) -> DataFrame:
    """The written keys that the usage table has already, with their ids."""
    return old.select(*USAGE_KEY, "id").join(writes.select(*USAGE_KEY), list(USAGE_KEY), "inner")


def merge_usage(old: DataFrame, writes: DataFrame, as_of: dt.datetime, highest: int | None = None,
                existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply the latest write per key to the usage table.

    Returns (merged table, written keys with id and is_new).  Existing keys
    keep their id and take usage, rank, raw count and created_at = as_of; new
    keys get fresh ids; untouched rows, including rows with null key parts
    (which never match), stay as they are.  ``highest`` is the largest id given
    so far, if ``old`` is only a part of the table.  ``existing`` are the
    ``known_keys``, for callers that have stored them: new keys are then found
    without going through the usage table again.
    """
    ts = F.lit(as_of).cast("timestamp_ntz")
    w = writes.select(*USAGE_KEY, *[F.col(c).alias(f"new_{c}") for c in
                                    ("usage_percentage", "rank_position", "raw_count")],
                      F.lit(True).alias("hit"))
    joined = old.join(w, list(USAGE_KEY), "left")
    hit = F.coalesce(F.col("hit"), F.lit(False))
    updated = joined.select(
        "id", "entity_name", "format",
        F.when(hit, F.col("new_usage_percentage")).otherwise(F.col("usage_percentage")).alias("usage_percentage"),
        F.when(hit, F.col("new_rank_position")).otherwise(F.col("rank_position")).alias("rank_position"),
        "month_year",
        F.when(hit, F.col("new_raw_count")).otherwise(F.col("raw_count")).alias("raw_count"),
        F.when(hit, ts).otherwise(F.col("created_at")).alias("created_at"))
    existing = known_keys(old, writes) if existing is None else existing
    new = writes.join(existing.select(*USAGE_KEY), list(USAGE_KEY), "left_anti")
    known = F.coalesce(F.max("id"), F.lit(0)) if highest is None else F.lit(highest)
    base = old.agg(known.cast("bigint").alias("base"))
    new = assign_new_ids(new, base)
    inserted = new.select("id", "entity_name", "format", "usage_percentage", "rank_position",
                          "month_year", "raw_count", ts.alias("created_at"))
    merged = updated.unionByName(inserted)
    keys = (existing.select(*USAGE_KEY, "id", F.lit(False).alias("is_new"))
            .unionByName(new.select(*USAGE_KEY, "id", F.lit(True).alias("is_new"))))
    return merged, keys


def upsert_usage(old: DataFrame, reports: DataFrame, as_of: dt.datetime, rows: DataFrame | None = None) -> DataFrame:
    """The usage table after merging every accepted report version."""
    rows = explode_rows(reports) if rows is None else rows
    return merge_usage(old, latest_writes(accepted_rows(rows, report_versions(reports, rows))), as_of)[0]


def assign_usage_ids(old: DataFrame, reports: DataFrame, as_of: dt.datetime, rows: DataFrame | None = None) -> DataFrame:
    """Each key written by the load with its id: old keys keep theirs, new ones get fresh ids."""
    rows = explode_rows(reports) if rows is None else rows
    return merge_usage(old, latest_writes(accepted_rows(rows, report_versions(reports, rows))), as_of)[1]


# -- entities -----------------------------------------------------------------

def merge_entities(old: DataFrame, header: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert header rows by id: replace six attributes (nulls too), keep created_at, insert new ids."""
    batch = (header.groupBy("id")
             .agg(F.max_by(F.struct(*ENTITY_ATTRIBUTES), F.col("fetched_at")).alias("b"))
             .select("id", *[F.col(f"b.{c}").alias(f"new_{c}") for c in ENTITY_ATTRIBUTES],
                     F.lit(True).alias("hit")))
    joined = old.join(batch, "id", "left")
    hit = F.coalesce(F.col("hit"), F.lit(False))
    updated = joined.select(
        "id", *[F.when(hit, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in ENTITY_ATTRIBUTES],
        "created_at")
    inserted = batch.join(old.select("id"), "id", "left_anti").select(
        "id", *[F.col(f"new_{c}").alias(c) for c in ENTITY_ATTRIBUTES],
        F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
    return updated.unionByName(inserted)


def replace_children(old: DataFrame, loaded_ids: DataFrame, new: DataFrame) -> DataFrame:
    """Old child rows of entities not reloaded, plus every child row of the reloaded ones."""
    ids = loaded_ids.select(F.col("id").alias("entity_id")).distinct()
    return old.join(ids, "entity_id", "left_anti").unionByName(new.select(*old.columns))
