"""Data-quality checks as (check, observed, threshold, passed) rows.

Checks report and never raise.  ``raise_on_failure`` is the separate step a
scheduler calls to stop a run when any check failed; it collects only the
check rows, never data rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import name_key, ratio
from usagelens.operators.marts import mean_of_decimal

MIN_ENTITIES = 1
MIN_COMPLETENESS = 0.9
MIN_USAGE_ROWS = 100
MIN_USAGE_NAMES = 50
MAX_USAGE = 100
MIN_USAGE = 0
MAX_ENTITY_NAME = 100
MAX_USAGE_NAME = 100
MAX_FORMAT = 50
MAX_MONTH = 7


def _check(name: str, observed: Column, threshold: float | None, passed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check"),
        observed.cast("double").alias("observed"),
        F.lit(threshold).cast("double").alias("threshold"),
        passed.cast("boolean").alias("passed"))


def _rows(agg: DataFrame, checks: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*checks)))


def completeness_gate(entities: DataFrame, min_ratio: float = MIN_COMPLETENESS) -> DataFrame:
    """Not empty, and min(non-null heights, non-null weights) / rows at least ``min_ratio``."""
    agg = entities.agg(F.count(F.lit(1)).alias("n"), F.count("height").alias("h"),
                       F.count("weight").alias("w"))
    r = ratio(F.least("h", "w"), F.col("n"))
    return _rows(agg, [
        _check("entity_count", F.col("n"), MIN_ENTITIES, F.col("n") >= MIN_ENTITIES),
        _check("completeness_ratio", r, min_ratio, F.coalesce(r >= min_ratio, F.lit(False))),
    ])


def blank_name_gate(entities: DataFrame) -> DataFrame:
    """No entity name may be null or exactly empty (a name of spaces is not empty)."""
    agg = entities.agg(F.count_if(F.col("name").isNull() | (F.col("name") == "")).alias("blank"))
    return _rows(agg, [_check("blank_names", F.col("blank"), 0, F.col("blank") == 0)])


def usage_gate(usage: DataFrame, min_rows: int = MIN_USAGE_ROWS, min_names: int = MIN_USAGE_NAMES) -> DataFrame:
    """Enough rows and names, usage within 0..100; formats and mean usage reported only."""
    u = F.col("usage_percentage")
    agg = usage.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("entity_name").alias("names"),
                    F.max(u).alias("hi"), F.min(u).alias("lo"),
                    F.count_distinct("format").alias("formats"), mean_of_decimal(u).alias("mean"))
    none = F.lit(None).cast("boolean")
    return _rows(agg, [
        _check("total_records", F.col("n"), min_rows, F.col("n") >= min_rows),
        _check("unique_entities", F.col("names"), min_names, F.col("names") >= min_names),
        _check("max_usage", F.col("hi"), MAX_USAGE,
               F.coalesce((F.col("hi") > 0) & (F.col("hi") <= MAX_USAGE), F.lit(False))),
        _check("min_usage", F.col("lo"), MIN_USAGE, F.coalesce(F.col("lo") >= MIN_USAGE, F.lit(False))),
        _check("unique_formats", F.col("formats"), None, none),
        _check("avg_usage", F.col("mean"), None, none),
    ])


def freshness(usage: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows created within one day before ``as_of``; reported, never failing."""
    ts = F.lit(as_of).cast("timestamp_ntz")
    return usage.agg(
        F.count_if(F.col("created_at") >= ts - F.expr("INTERVAL 1 DAY")).alias("recent_count"),
        F.count(F.lit(1)).alias("total_count"),
    ).select(ts.alias("as_of"), "recent_count", "total_count")


def _key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key has a null part or is shared by another row."""
    any_null = None
    for k in key:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.first(any_null).alias("null_key"))
    return grouped.agg(F.coalesce(F.sum(F.when(F.col("null_key") | (F.col("n") > 1), F.col("n"))),
                                  F.lit(0)).cast("bigint").alias("violating_rows"))


def _orphans(child: DataFrame, parent: DataFrame) -> DataFrame:
    ids = parent.select(F.col("id").alias("entity_id")).where(F.col("entity_id").isNotNull()).distinct()
    return (child.where(F.col("entity_id").isNotNull()).join(ids, "entity_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("violating_rows")))


def _count_if(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("violating_rows"))


def constraint_violations(entities: DataFrame, types: DataFrame, stats: DataFrame,
                          abilities: DataFrame, usage: DataFrame) -> DataFrame:
    """Rows breaking each declared key, uniqueness, not-null, length and foreign-key rule.

    One row per rule, always present.  Every rule is a grouped count or a
    filter count; nothing is collected.
    """
    usage_key = ["entity_name", "format", "month_year"]
    full_key = usage.where(F.col("entity_name").isNotNull() & F.col("format").isNotNull()
                           & F.col("month_year").isNotNull())
    collisions = (entities.where(F.col("name").isNotNull())
                  .select(name_key("name").alias("k"), "id")
                  .groupBy("k").agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("n"))
                  .agg(F.coalesce(F.sum(F.when(F.col("ids") >= 2, F.col("n"))), F.lit(0))
                       .cast("bigint").alias("violating_rows")))
    rules = [
        ("entities_pk", _key_violations(entities, ["id"])),
        ("entities_name_null", _count_if(entities, F.col("name").isNull())),
        ("entities_name_length", _count_if(entities, F.char_length("name") > MAX_ENTITY_NAME)),
        ("types_pk", _key_violations(types, ["entity_id", "slot"])),
        ("stats_pk", _key_violations(stats, ["entity_id", "stat_name"])),
        ("abilities_pk", _key_violations(abilities, ["entity_id", "ability_id", "slot"])),
        ("types_fk", _orphans(types, entities)),
        ("stats_fk", _orphans(stats, entities)),
        ("abilities_fk", _orphans(abilities, entities)),
        ("usage_pk", _key_violations(usage, ["id"])),
        ("usage_key_unique", _key_violations(full_key, usage_key)),
        ("usage_name_length", _count_if(usage, F.char_length("entity_name") > MAX_USAGE_NAME)),
        ("usage_format_length", _count_if(usage, F.char_length("format") > MAX_FORMAT)),
        ("usage_month_length", _count_if(usage, F.char_length("month_year") > MAX_MONTH)),
        ("name_key_collision", collisions),
    ]
    out = None
    for rule, df in rules:
        part = df.select(F.lit(rule).alias("rule"), F.col("violating_rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def load_sufficiency(entities_loaded: DataFrame, reports_loaded: DataFrame, usage: DataFrame,
                     min_entities: int = 151, min_reports: int = 1, min_rows: int = MIN_USAGE_ROWS) -> DataFrame:
    """Warnings after the loads: too few entities, no report, or too few usage rows.

    ``entities_loaded`` and ``reports_loaded`` are one-row frames with a
    column ``n``; ``usage`` is the usage table after the load.
    """
    e = entities_loaded.select(F.col("n").cast("bigint").alias("e"))
    r = reports_loaded.select(F.col("n").cast("bigint").alias("r"))
    u = usage.agg(F.count(F.lit(1)).alias("u"))

    def row(name: str, observed: str, threshold: int, passed: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), F.col(observed).alias("observed"),
                        F.lit(threshold).cast("bigint").alias("threshold"), passed.alias("passed"))

    return e.crossJoin(r).crossJoin(u).select(F.inline(F.array(
        row("entities_loaded", "e", min_entities, F.col("e") >= min_entities),
        row("reports_loaded", "r", min_reports, F.col("r") >= min_reports),
        row("usage_rows", "u", min_rows, F.col("u") > min_rows),
    )))


def raise_on_failure(checks: DataFrame) -> None:
    """Raise when any check row has passed = false (the gate step of a scheduled run)."""
    failed = [r["check"] for r in checks.where(F.col("passed") == F.lit(False)).select("check").collect()]
    if failed:
        raise RuntimeError(f"quality checks failed: {', '.join(failed)}")


# -- result SQL for DuckDB, over views named after the raw tables ---------------

COMPLETENESS_GATE_SQL = """
WITH a AS (SELECT count(*) AS n, count(height) AS h, count(weight) AS w FROM entities)
SELECT 'entity_count' AS "check", n::DOUBLE AS observed, 1.0 AS threshold, n >= 1 AS passed FROM a
UNION ALL
SELECT 'completeness_ratio', least(h, w)::DOUBLE / nullif(n, 0), 0.9,
  coalesce(least(h, w)::DOUBLE / nullif(n, 0) >= 0.9, false) FROM a"""

BLANK_NAME_GATE_SQL = """
SELECT 'blank_names' AS "check", count(*) FILTER (WHERE name IS NULL OR name = '')::DOUBLE AS observed,
  0.0 AS threshold, count(*) FILTER (WHERE name IS NULL OR name = '') = 0 AS passed
FROM entities"""

USAGE_GATE_SQL = """
WITH a AS (SELECT count(*) AS n, count(DISTINCT entity_name) AS names, max(usage_percentage) AS hi,
                  min(usage_percentage) AS lo, count(DISTINCT format) AS formats,
                  sum(usage_percentage)::DOUBLE / nullif(count(usage_percentage), 0) AS mean
           FROM usage_stats)
SELECT 'total_records' AS "check", n::DOUBLE AS observed, 100.0 AS threshold, n >= 100 AS passed FROM a
UNION ALL SELECT 'unique_entities', names::DOUBLE, 50.0, names >= 50 FROM a
UNION ALL SELECT 'max_usage', hi::DOUBLE, 100.0, coalesce(hi > 0 AND hi <= 100, false) FROM a
UNION ALL SELECT 'min_usage', lo::DOUBLE, 0.0, coalesce(lo >= 0, false) FROM a
UNION ALL SELECT 'unique_formats', formats::DOUBLE, NULL, NULL FROM a
UNION ALL SELECT 'avg_usage', mean, NULL, NULL FROM a"""

FRESHNESS_SQL = """
SELECT TIMESTAMP '2026-02-01 00:00:00' AS as_of,
  count(*) FILTER (WHERE created_at >= TIMESTAMP '2026-02-01 00:00:00' - INTERVAL 1 DAY) AS recent_count,
  count(*) AS total_count
FROM usage_stats"""


def _key_violation_sql(table: str, key: list[str]) -> str:
    cols = ", ".join(key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return (f"(SELECT coalesce(sum(n) FILTER (WHERE null_key OR n > 1), 0) FROM "
            f"(SELECT count(*) AS n, bool_or({nulls}) AS null_key FROM {table} GROUP BY {cols}))")


def _orphan_sql(table: str) -> str:
    return (f"(SELECT count(*) FROM {table} c WHERE c.entity_id IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM entities e WHERE e.id = c.entity_id))")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, ({expr})::BIGINT AS violating_rows" for rule, expr in [
        ("entities_pk", _key_violation_sql("entities", ["id"])),
        ("entities_name_null", "(SELECT count(*) FROM entities WHERE name IS NULL)"),
        ("entities_name_length", "(SELECT count(*) FROM entities WHERE length(name) > 100)"),
        ("types_pk", _key_violation_sql("entity_types", ["entity_id", "slot"])),
        ("stats_pk", _key_violation_sql("entity_stats", ["entity_id", "stat_name"])),
        ("abilities_pk", _key_violation_sql("entity_abilities", ["entity_id", "ability_id", "slot"])),
        ("types_fk", _orphan_sql("entity_types")),
        ("stats_fk", _orphan_sql("entity_stats")),
        ("abilities_fk", _orphan_sql("entity_abilities")),
        ("usage_pk", _key_violation_sql("usage_stats", ["id"])),
        ("usage_key_unique", _key_violation_sql(
            "(SELECT * FROM usage_stats WHERE entity_name IS NOT NULL AND format IS NOT NULL "
            "AND month_year IS NOT NULL)", ["entity_name", "format", "month_year"])),
        ("usage_name_length", "(SELECT count(*) FROM usage_stats WHERE length(entity_name) > 100)"),
        ("usage_format_length", "(SELECT count(*) FROM usage_stats WHERE length(format) > 50)"),
        ("usage_month_length", "(SELECT count(*) FROM usage_stats WHERE length(month_year) > 7)"),
        ("name_key_collision", "(SELECT coalesce(sum(n) FILTER (WHERE ids >= 2), 0) FROM (SELECT "
         "regexp_replace(lower(name), '[^a-z0-9-]', '', 'g') AS k, count(DISTINCT id) AS ids, count(*) AS n "
         "FROM entities WHERE name IS NOT NULL GROUP BY 1))"),
    ])
