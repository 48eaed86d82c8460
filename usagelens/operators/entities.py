"""Catalog operators: cleaned header, pivoted stats, type slots and the entity dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import generation_bucket, name_key, stat_tier
from usagelens.functions.labels import LEGENDARY_TOTAL
from usagelens.operators.ordering import top_k

# Stat names as stored, in output order, and the column each one becomes.
STAT_NAMES = ("hp", "attack", "defense", "special-attack", "special-defense", "speed")
STAT_COLUMNS = tuple(s.replace("-", "_") for s in STAT_NAMES)


def clean_entities(entities: DataFrame, keep_hyphen: bool = True) -> DataFrame:
    """Cleaned catalog header: join key, metric units, base experience defaulted to 0.

    Entities with a null name are dropped; an empty name stays (its key is '').
    Height is stored in decimetres and weight in hectograms, so both divide by 10.
    """
    return entities.where(F.col("name").isNotNull()).select(
        F.col("id").alias("entity_id"),
        name_key("name", keep_hyphen).alias("name_clean"),
        F.col("name").alias("name_original"),
        (F.col("height") / 10.0).alias("height_m"),
        (F.col("weight") / 10.0).alias("weight_kg"),
        F.coalesce(F.col("base_experience"), F.lit(0)).alias("base_experience"),
        "order_id",
        "is_default",
        "created_at",
    )


def _stat_means(stats: DataFrame, fill_zero: bool) -> DataFrame:
    # One conditional average per stat in a single aggregate: one shuffle,
    # partial aggregation before it, and a stat absent from every row still
    # gets its column.
    aggs = []
    for name, col in zip(STAT_NAMES, STAT_COLUMNS):
        mean = F.avg(F.when(F.col("stat_name") == name, F.col("base_stat")))
        aggs.append((F.coalesce(mean, F.lit(0.0)) if fill_zero else mean).alias(col))
    return stats.groupBy("entity_id").agg(*aggs)


def pivot_stats(stats: DataFrame) -> DataFrame:
    """One wide row per entity: mean base_stat of each of the six stats, 0 when absent."""
    return _stat_means(stats, fill_zero=True)


def with_stat_profile(wide: DataFrame) -> DataFrame:
    """Add total_stats and the four composite powers to a frame holding the six stats."""
    c = {name: F.col(name) for name in STAT_COLUMNS}
    return wide.withColumns({
        "total_stats": c["hp"] + c["attack"] + c["defense"] + c["special_attack"]
        + c["special_defense"] + c["speed"],
        "physical_power": (c["attack"] + c["defense"]) / 2,
        "special_power": (c["special_attack"] + c["special_defense"]) / 2,
        "bulk": (c["hp"] + c["defense"] + c["special_defense"]) / 3,
        "offensive_power": (c["attack"] + c["special_attack"]) / 2,
    })


def entity_stat_profile(stats: DataFrame) -> DataFrame:
    """Pivoted stats plus total and composite powers, unrounded."""
    return with_stat_profile(pivot_stats(stats))


def entity_type_slots(types: DataFrame) -> DataFrame:
    """Primary and secondary type by slot order position, and the number of type rows.

    The first two rows by slot are found with ``row_number() <= 2``, which
    Spark plans as a group limit: every task keeps at most two rows per
    entity before the shuffle, so even an entity with very many type rows
    sends only a handful of rows to one task.  The row count is a separate
    partial aggregate; both sides come out hash-partitioned by entity_id, so
    joining them adds no shuffle.
    """
    w = Window.partitionBy("entity_id").orderBy(F.col("slot").asc_nulls_last())
    first_two = (types.select("entity_id", "type_name", "slot",
                              F.row_number().over(w).alias("pos"))
                 .where(F.col("pos") <= 2)
                 .groupBy("entity_id")
                 .agg(F.max(F.when(F.col("pos") == 1, F.col("type_name"))).alias("primary_type"),
                      F.max(F.when(F.col("pos") == 2, F.col("type_name"))).alias("secondary_type")))
    counts = types.groupBy("entity_id").agg(F.count(F.lit(1)).alias("type_count"))
    return first_two.join(counts, "entity_id").select(
        "entity_id", "primary_type", "secondary_type", "type_count")


DIMENSION_COLUMNS = (
    "entity_id", "name_clean", "name_original", "height_m", "weight_kg", "base_experience",
    "order_id", "is_default", "created_at", *STAT_COLUMNS, "total_stats", "physical_power",
    "special_power", "bulk", "offensive_power", "primary_type", "secondary_type",
    "type_combination", "generation", "is_legendary", "stat_tier",
)


def entity_dimension(entities: DataFrame, types: DataFrame, stats: DataFrame,
                     keep_hyphen: bool = True) -> DataFrame:
    """The entity dimension: cleaned header, stats and powers, types, generation and tier.

    An entity without stat rows keeps null stats (not zeros) and is tiered
    'Very Low'.  All three inputs meet on entity_id; the stat and type sides
    are already partitioned by it after their aggregates.
    """
    header = clean_entities(entities, keep_hyphen)
    profile = entity_stat_profile(stats)
    slots = entity_type_slots(types).drop("type_count")
    dim = header.join(profile, "entity_id", "left").join(slots, "entity_id", "left")
    total = F.col("total_stats")
    return dim.withColumns({
        "type_combination": F.when(
            F.col("primary_type").isNotNull() & F.col("secondary_type").isNotNull(),
            F.concat(F.col("primary_type"), F.lit("/"), F.col("secondary_type")),
        ).otherwise(F.col("primary_type")),
        "generation": generation_bucket(F.col("entity_id")),
        "is_legendary": F.coalesce(total >= LEGENDARY_TOTAL, F.lit(False)),
        "stat_tier": stat_tier(total),
    }).select(*DIMENSION_COLUMNS)


def top_total_stats(stats: DataFrame, k: int = 5) -> DataFrame:
    """The k entities with the highest stat total; a missing stat leaves the total null."""
    wide = with_stat_profile(_stat_means(stats, fill_zero=False))
    return top_k(wide, [F.col("total_stats").desc_nulls_last(), F.col("entity_id").asc()], k).select(
        "position", "entity_id", "total_stats", "hp", "attack", "defense")


# -- result SQL for DuckDB, over views named after the raw tables ---------------

NAME_KEY_SQL = "regexp_replace(lower({0}), '[^a-z0-9-]', '', 'g')"

STAT_MEANS_CTE = """stat_means AS (
  SELECT entity_id,
    coalesce(avg(CASE WHEN stat_name = 'hp' THEN base_stat END), 0)::DOUBLE AS hp,
    coalesce(avg(CASE WHEN stat_name = 'attack' THEN base_stat END), 0)::DOUBLE AS attack,
    coalesce(avg(CASE WHEN stat_name = 'defense' THEN base_stat END), 0)::DOUBLE AS defense,
    coalesce(avg(CASE WHEN stat_name = 'special-attack' THEN base_stat END), 0)::DOUBLE AS special_attack,
    coalesce(avg(CASE WHEN stat_name = 'special-defense' THEN base_stat END), 0)::DOUBLE AS special_defense,
    coalesce(avg(CASE WHEN stat_name = 'speed' THEN base_stat END), 0)::DOUBLE AS speed
  FROM entity_stats GROUP BY entity_id)"""

STAT_PROFILE_CTE = STAT_MEANS_CTE + """,
stat_profile AS (
  SELECT *, hp + attack + defense + special_attack + special_defense + speed AS total_stats,
    (attack + defense) / 2 AS physical_power, (special_attack + special_defense) / 2 AS special_power,
    (hp + defense + special_defense) / 3 AS bulk, (attack + special_attack) / 2 AS offensive_power
  FROM stat_means)"""

TYPE_SLOTS_CTE = """type_ranked AS (
  SELECT entity_id, type_name, row_number() OVER (PARTITION BY entity_id ORDER BY slot) AS pos
  FROM entity_types),
type_slots AS (
  SELECT entity_id, max(CASE WHEN pos = 1 THEN type_name END) AS primary_type,
    max(CASE WHEN pos = 2 THEN type_name END) AS secondary_type, count(*) AS type_count
  FROM type_ranked GROUP BY entity_id)"""

CLEAN_ENTITIES_CTE = """clean_entities AS (
  SELECT id AS entity_id, """ + NAME_KEY_SQL.format("name") + """ AS name_clean, name AS name_original,
    height::DOUBLE / 10 AS height_m, weight::DOUBLE / 10 AS weight_kg,
    coalesce(base_experience, 0) AS base_experience, order_id, is_default, created_at
  FROM entities WHERE name IS NOT NULL)"""

DIMENSION_CTES = ",\n".join([CLEAN_ENTITIES_CTE, STAT_PROFILE_CTE, TYPE_SLOTS_CTE]) + """,
dim AS (
  SELECT c.*, p.hp, p.attack, p.defense, p.special_attack, p.special_defense, p.speed, p.total_stats,
    p.physical_power, p.special_power, p.bulk, p.offensive_power, s.primary_type, s.secondary_type,
    CASE WHEN s.primary_type IS NOT NULL AND s.secondary_type IS NOT NULL
         THEN s.primary_type || '/' || s.secondary_type ELSE s.primary_type END AS type_combination,
    CASE WHEN c.entity_id <= 151 THEN 1 WHEN c.entity_id <= 251 THEN 2 WHEN c.entity_id <= 386 THEN 3
         WHEN c.entity_id <= 493 THEN 4 WHEN c.entity_id <= 649 THEN 5 WHEN c.entity_id <= 721 THEN 6
         WHEN c.entity_id <= 809 THEN 7 WHEN c.entity_id <= 905 THEN 8 ELSE 9 END AS generation,
    coalesce(p.total_stats >= 600, false) AS is_legendary,
    CASE WHEN p.total_stats >= 600 THEN 'Legendary' WHEN p.total_stats >= 520 THEN 'High'
         WHEN p.total_stats >= 450 THEN 'Medium' WHEN p.total_stats >= 350 THEN 'Low'
         ELSE 'Very Low' END AS stat_tier
  FROM clean_entities c LEFT JOIN stat_profile p USING (entity_id) LEFT JOIN type_slots s USING (entity_id))"""

CLEAN_ENTITIES_SQL = "WITH " + CLEAN_ENTITIES_CTE + " SELECT * FROM clean_entities"
PIVOT_STATS_SQL = "WITH " + STAT_MEANS_CTE + " SELECT * FROM stat_means"
ENTITY_STAT_PROFILE_SQL = "WITH " + STAT_PROFILE_CTE + " SELECT * FROM stat_profile"
ENTITY_TYPE_SLOTS_SQL = "WITH " + TYPE_SLOTS_CTE + " SELECT * FROM type_slots"
ENTITY_DIMENSION_SQL = "WITH " + DIMENSION_CTES + " SELECT * FROM dim"
TOP_TOTAL_STATS_SQL = """
WITH m AS (
  SELECT entity_id,
    avg(CASE WHEN stat_name = 'hp' THEN base_stat END)::DOUBLE AS hp,
    avg(CASE WHEN stat_name = 'attack' THEN base_stat END)::DOUBLE AS attack,
    avg(CASE WHEN stat_name = 'defense' THEN base_stat END)::DOUBLE AS defense,
    avg(CASE WHEN stat_name = 'special-attack' THEN base_stat END)::DOUBLE AS special_attack,
    avg(CASE WHEN stat_name = 'special-defense' THEN base_stat END)::DOUBLE AS special_defense,
    avg(CASE WHEN stat_name = 'speed' THEN base_stat END)::DOUBLE AS speed
  FROM entity_stats GROUP BY entity_id),
t AS (SELECT *, hp + attack + defense + special_attack + special_defense + speed AS total_stats FROM m)
SELECT row_number() OVER (ORDER BY total_stats DESC NULLS LAST, entity_id)::INT AS position,
  entity_id, total_stats, hp, attack, defense
FROM t ORDER BY total_stats DESC NULLS LAST, entity_id LIMIT 5"""
