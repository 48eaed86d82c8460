"""Usage operators: cleaned usage rows, the usage fact and its joins to the dimension."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import meta_dominance, name_key, usage_tier
from usagelens.operators.entities import DIMENSION_CTES, NAME_KEY_SQL

# Weights of the viability score: (100 - rank) * RANK_WEIGHT + usage * USAGE_WEIGHT.
RANK_WEIGHT = Decimal("0.3")
USAGE_WEIGHT = Decimal("0.7")
USAGE_MIN, USAGE_MAX = 0, 100

CLEAN_USAGE_COLUMNS = (
    "usage_id", "entity_name_clean", "entity_name_original", "format", "usage_percentage",
    "rank_position", "month_year", "raw_count", "created_at", "usage_tier", "viability_score",
)

FACT_COLUMNS = (
    "usage_id", "entity_id", "entity_name", "format", "month_year", "usage_percentage",
    "rank_position", "raw_count", "usage_tier", "viability_score", "generation", "stat_tier",
    "total_stats", "created_at", "meta_dominance", "rank_percentile",
)


def viability_score(rank: F.Column, usage: F.Column) -> F.Column:
    """round((100 - rank) * 0.3 + usage * 0.7, 2), computed in decimals so that it is exact.

    Decimal rounding is half away from zero.  Large ranks give negative
    scores; nothing is clamped.  A null rank gives null.
    """
    rank_part = (F.lit(100) - rank.cast("decimal(12,0)")) * F.lit(RANK_WEIGHT)
    usage_part = usage * F.lit(USAGE_WEIGHT)
    return F.round(rank_part + usage_part, 2).cast("double")


def clean_usage(usage: DataFrame, keep_hyphen: bool = True) -> DataFrame:
    """Usage rows with name, format and usage present and usage within 0..100.

    Adds the name key, upper-cases the format, defaults raw_count to 0 and
    labels tier and viability.  The range filter is written on the stored
    column, so Catalyst pushes it into the Parquet scan.
    """
    usage_col = F.col("usage_percentage")
    return (usage.where(F.col("entity_name").isNotNull() & F.col("format").isNotNull()
                        & usage_col.isNotNull() & usage_col.between(USAGE_MIN, USAGE_MAX))
            .select(
                F.col("id").alias("usage_id"),
                name_key("entity_name", keep_hyphen).alias("entity_name_clean"),
                F.col("entity_name").alias("entity_name_original"),
                F.upper("format").alias("format"),
                usage_col,
                "rank_position",
                "month_year",
                F.coalesce(F.col("raw_count"), F.lit(0).cast("bigint")).alias("raw_count"),
                "created_at",
                usage_tier(usage_col).alias("usage_tier"),
                viability_score(F.col("rank_position"), usage_col).alias("viability_score"),
            ))


def usage_pairs(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Cleaned usage left-joined to the dimension by name key, carrying both sides.

    One row per (usage row, matching entity); an unmatched usage row appears
    once with null dimension columns.  The fact, the matched rows and the
    type marts all project this single join, so it is planned once per job.
    The dimension is the smaller side; Spark broadcasts it when its measured
    size is under the broadcast threshold and otherwise shuffles both sides,
    and adaptive execution splits a hot name key on the usage side.
    """
    d = dim.select(
        F.col("name_clean").alias("entity_name_clean"),
        "entity_id",
        F.col("generation").alias("dim_generation"),
        F.col("stat_tier").alias("dim_stat_tier"),
        F.col("total_stats").alias("dim_total_stats"),
        "primary_type",
        "secondary_type",
    )
    return clean.join(d, "entity_name_clean", "left")


def fact_from_pairs(pairs: DataFrame) -> DataFrame:
    rank = F.col("rank_position")
    return pairs.select(
        "usage_id",
        "entity_id",
        F.col("entity_name_clean").alias("entity_name"),
        "format",
        "month_year",
        "usage_percentage",
        "rank_position",
        "raw_count",
        "usage_tier",
        "viability_score",
        F.coalesce(F.col("dim_generation"), F.lit(0)).alias("generation"),
        F.coalesce(F.col("dim_stat_tier"), F.lit("Unknown")).alias("stat_tier"),
        F.coalesce(F.col("dim_total_stats"), F.lit(0.0)).alias("total_stats"),
        "created_at",
        meta_dominance(F.col("usage_percentage")).alias("meta_dominance"),
        F.round((F.lit(100) - rank).cast("double"), 1).alias("rank_percentile"),
    )


def usage_fact(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """The usage fact: cleaned usage matched to the dimension by name key.

    A usage row whose key k entities share appears k times; an unmatched row
    once with a null entity_id, generation 0, stat tier 'Unknown' and total 0.
    """
    return fact_from_pairs(usage_pairs(clean, dim))


def matched_usage_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("entity_id").isNotNull()).select(
        "usage_id", "entity_id", "format", "usage_percentage", "viability_score",
        "primary_type", "dim_total_stats")


def matched_usage(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows that matched an entity, with its primary type and dimension stat total.

    Joining the fact to the dimension on entity_id returns exactly the pairs
    of the name-key join whose entity is present, so this reuses that join
    instead of running a second one.
    """
    return matched_usage_from_pairs(usage_pairs(clean, dim))


def usage_with_types(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact row joined again to the dimension by name key (k fact rows x k entities)."""
    d = dim.select(
        F.col("name_clean").alias("entity_name"),
        F.col("entity_id").alias("dim_entity_id"),
        "primary_type",
        "secondary_type",
        F.col("total_stats").alias("dim_total_stats"),
    )
    return fact.select(
        "usage_id", F.col("entity_id").alias("fact_entity_id"), "entity_name", "format",
        "month_year", "usage_percentage",
    ).join(d, "entity_name", "left").select(
        "usage_id", "fact_entity_id", "dim_entity_id", "entity_name", "format", "month_year",
        "usage_percentage", "primary_type", "secondary_type", "dim_total_stats")


def normalize_names(entities: DataFrame, usage: DataFrame, keep_hyphen: bool = True) -> DataFrame:
    """Each distinct non-null name of the catalog or the usage table with its join key."""
    cat = entities.where(F.col("name").isNotNull()).select(
        F.col("name"), F.lit(True).alias("e"), F.lit(False).alias("u"))
    use = usage.where(F.col("entity_name").isNotNull()).select(
        F.col("entity_name").alias("name"), F.lit(False).alias("e"), F.lit(True).alias("u"))
    return (cat.unionByName(use).groupBy("name")
            .agg(F.bool_or("e").alias("in_entities"), F.bool_or("u").alias("in_usage"))
            .select("name", name_key("name", keep_hyphen).alias("name_key"),
                    "in_entities", "in_usage"))


def name_key_collisions(entities: DataFrame, usage: DataFrame, keep_hyphen: bool = True) -> DataFrame:
    """Name keys held by two or more catalog ids, with the usage rows each would multiply."""
    keys = (entities.where(F.col("name").isNotNull())
            .select(name_key("name", keep_hyphen).alias("name_key"), "id")
            .groupBy("name_key")
            .agg(F.count_distinct("id").alias("entity_count"),
                 F.array_sort(F.collect_set("id")).alias("entity_ids"))
            .where(F.col("entity_count") >= 2))
    usage_rows = (clean_usage(usage, keep_hyphen)
                  .groupBy(F.col("entity_name_clean").alias("name_key"))
                  .agg(F.count(F.lit(1)).alias("usage_rows")))
    return keys.join(usage_rows, "name_key", "left").select(
        "name_key", "entity_count", "entity_ids",
        F.coalesce(F.col("usage_rows"), F.lit(0).cast("bigint")).alias("usage_rows"))


# -- result SQL for DuckDB, over views named after the raw tables ---------------

CLEAN_USAGE_CTE = """clean_usage AS (
  SELECT id AS usage_id, """ + NAME_KEY_SQL.format("entity_name") + """ AS entity_name_clean,
    entity_name AS entity_name_original, upper(format) AS format, usage_percentage, rank_position,
    month_year, coalesce(raw_count, 0)::BIGINT AS raw_count, created_at,
    CASE WHEN usage_percentage >= 20 THEN 'S-Tier' WHEN usage_percentage >= 10 THEN 'A-Tier'
         WHEN usage_percentage >= 5 THEN 'B-Tier' WHEN usage_percentage >= 1 THEN 'C-Tier'
         ELSE 'D-Tier' END AS usage_tier,
    round((100 - rank_position::DECIMAL(12, 0)) * 0.3 + usage_percentage * 0.7, 2)::DOUBLE AS viability_score
  FROM usage_stats
  WHERE entity_name IS NOT NULL AND format IS NOT NULL AND usage_percentage IS NOT NULL
    AND usage_percentage BETWEEN 0 AND 100)"""

FACT_CTES = DIMENSION_CTES + ",\n" + CLEAN_USAGE_CTE + """,
fact AS (
  SELECT u.usage_id, d.entity_id, u.entity_name_clean AS entity_name, u.format, u.month_year,
    u.usage_percentage, u.rank_position, u.raw_count, u.usage_tier, u.viability_score,
    coalesce(d.generation, 0) AS generation, coalesce(d.stat_tier, 'Unknown') AS stat_tier,
    coalesce(d.total_stats, 0)::DOUBLE AS total_stats, u.created_at,
    CASE WHEN u.usage_percentage >= 30 THEN 'Dominant' WHEN u.usage_percentage >= 20 THEN 'Popular'
         WHEN u.usage_percentage >= 10 THEN 'Viable' WHEN u.usage_percentage >= 5 THEN 'Niche'
         ELSE 'Rare' END AS meta_dominance,
    (100 - u.rank_position)::DOUBLE AS rank_percentile
  FROM clean_usage u LEFT JOIN dim d ON u.entity_name_clean = d.name_clean),
matched AS (
  SELECT f.usage_id, f.entity_id, f.format, f.usage_percentage, f.viability_score, d.primary_type,
    d.total_stats AS dim_total_stats
  FROM fact f JOIN dim d ON f.entity_id = d.entity_id),
with_types AS (
  SELECT f.usage_id, f.entity_id AS fact_entity_id, d.entity_id AS dim_entity_id, f.entity_name, f.format,
    f.month_year, f.usage_percentage, d.primary_type, d.secondary_type, d.total_stats AS dim_total_stats
  FROM fact f LEFT JOIN dim d ON f.entity_name = d.name_clean)"""

CLEAN_USAGE_SQL = "WITH " + CLEAN_USAGE_CTE + " SELECT * FROM clean_usage"
USAGE_FACT_SQL = "WITH " + FACT_CTES + " SELECT * FROM fact"
MATCHED_USAGE_SQL = "WITH " + FACT_CTES + " SELECT * FROM matched"
USAGE_WITH_TYPES_SQL = "WITH " + FACT_CTES + " SELECT * FROM with_types"
NORMALIZE_NAMES_SQL = """
WITH names AS (
  SELECT name, true AS e, false AS u FROM entities WHERE name IS NOT NULL
  UNION ALL SELECT entity_name, false, true FROM usage_stats WHERE entity_name IS NOT NULL)
SELECT name, """ + NAME_KEY_SQL.format("name") + """ AS name_key, bool_or(e) AS in_entities,
  bool_or(u) AS in_usage
FROM names GROUP BY name"""
NAME_KEY_COLLISIONS_SQL = "WITH " + CLEAN_USAGE_CTE + """,
keys AS (
  SELECT """ + NAME_KEY_SQL.format("name") + """ AS name_key, count(DISTINCT id) AS entity_count,
    list_sort(list(DISTINCT id)) AS entity_ids
  FROM entities WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2)
SELECT k.name_key, k.entity_count, k.entity_ids,
  (SELECT count(*) FROM clean_usage u WHERE u.entity_name_clean = k.name_key) AS usage_rows
FROM keys k"""
