"""The type-effectiveness and trend marts and the top-type ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import round_half_away, trend_direction
from usagelens.operators.ordering import top_k
from usagelens.operators.usage import FACT_CTES

# Weights of the type meta score: usage, viability and stat total (as percent of 600).
SCORE_WEIGHTS = (0.4, 0.3, 0.3)
STAT_SCALE = 600.0
TOP_RANK = 20


def mean_of_decimal(c: F.Column) -> F.Column:
    """Mean of a decimal column as a double: exact decimal sum divided by the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def type_effectiveness(matched: DataFrame, weights: tuple[float, float, float] = SCORE_WEIGHTS) -> DataFrame:
    """Per (primary_type, format): rows, mean and peak usage, mean viability and stat total, score.

    A single grouped aggregate with map-side partial aggregation; a null
    primary type forms its own group.  The score is null when any part is.
    """
    w_usage, w_viab, w_stats = weights
    agg = matched.groupBy("primary_type", "format").agg(
        F.count(F.lit(1)).alias("entity_count"),
        mean_of_decimal(F.col("usage_percentage")).alias("avg_usage"),
        F.avg("viability_score").alias("avg_viability"),
        F.max("usage_percentage").alias("max_usage"),
        F.avg("dim_total_stats").alias("avg_base_stats"),
    )
    score = (F.lit(w_usage) * F.col("avg_usage") + F.lit(w_viab) * F.col("avg_viability")
             + F.lit(w_stats) * (F.col("avg_base_stats") / STAT_SCALE * 100.0))
    return agg.withColumn("type_meta_score", round_half_away(score, 2))


def monthly_top_usage(fact: DataFrame, top_rank: int = TOP_RANK) -> DataFrame:
    """Monthly means of usage, rank and viability per (entity key, format) over top-ranked rows."""
    return (fact.where(F.col("rank_position") <= top_rank)
            .groupBy("entity_name", "format", "month_year")
            .agg(mean_of_decimal(F.col("usage_percentage")).alias("usage_percentage"),
                 F.avg("rank_position").alias("rank_position"),
                 F.avg("viability_score").alias("viability_score"),
                 F.count(F.lit(1)).alias("fact_rows")))


def meta_trends(monthly: DataFrame) -> DataFrame:
    """Month-over-month movement per (entity key, format) among its top-ranked months.

    ``lag`` over months in text order, so a month missing from the top
    ranks is jumped over.  A window group holds one row per month of one
    entity key in one format, so its size is bounded by the number of
    months, not by the size of the usage table.  A null month has no
    predecessor and is nobody's predecessor.
    """
    w = (Window.partitionBy("entity_name", "format", F.col("month_year").isNull())
         .orderBy("month_year"))
    prev_usage = F.lag("usage_percentage").over(w)
    prev_rank = F.lag("rank_position").over(w)
    out = monthly.select(
        "entity_name", "format", "month_year", "usage_percentage", "rank_position",
        "viability_score",
        prev_usage.alias("previous_usage"),
        prev_rank.alias("previous_rank"),
    ).withColumns({
        "usage_trend": F.coalesce(F.col("usage_percentage") - F.col("previous_usage"), F.lit(0.0)),
        "rank_trend": F.coalesce(F.col("previous_rank") - F.col("rank_position"), F.lit(0.0)),
    })
    return out.withColumn("trend_direction", trend_direction(F.col("usage_trend")))


def top_types(effectiveness: DataFrame, k: int = 5) -> DataFrame:
    """The k best (type, format) rows by meta score; a type can repeat across formats."""
    order = [F.col("type_meta_score").desc_nulls_last(), F.col("primary_type").asc_nulls_last(),
             F.col("format").asc_nulls_last()]
    return top_k(effectiveness, order, k).select(
        "position", "primary_type", "format", "entity_count", "avg_usage", "type_meta_score")


# -- result SQL for DuckDB, over views named after the raw tables ---------------

MART_CTES = FACT_CTES + """,
effectiveness AS (
  SELECT primary_type, format, count(*) AS entity_count,
    sum(usage_percentage)::DOUBLE / count(usage_percentage) AS avg_usage,
    avg(viability_score) AS avg_viability, max(usage_percentage) AS max_usage,
    avg(dim_total_stats) AS avg_base_stats
  FROM matched GROUP BY primary_type, format),
effectiveness_scored AS (
  SELECT *, round((0.4 * avg_usage + 0.3 * avg_viability + 0.3 * (avg_base_stats / 600.0 * 100.0))
                  ::DECIMAL(38, 18), 2)::DOUBLE AS type_meta_score
  FROM effectiveness),
monthly AS (
  SELECT entity_name, format, month_year,
    sum(usage_percentage)::DOUBLE / count(usage_percentage) AS usage_percentage,
    avg(rank_position) AS rank_position, avg(viability_score) AS viability_score, count(*) AS fact_rows
  FROM fact WHERE rank_position <= 20 GROUP BY entity_name, format, month_year),
trends_base AS (
  SELECT entity_name, format, month_year, usage_percentage, rank_position, viability_score,
    lag(usage_percentage) OVER w AS previous_usage, lag(rank_position) OVER w AS previous_rank
  FROM monthly
  WINDOW w AS (PARTITION BY entity_name, format, month_year IS NULL ORDER BY month_year)),
trends AS (
  SELECT *, coalesce(usage_percentage - previous_usage, 0) AS usage_trend,
    coalesce(previous_rank - rank_position, 0) AS rank_trend,
    CASE WHEN coalesce(usage_percentage - previous_usage, 0) > 0.5 THEN 'Rising'
         WHEN coalesce(usage_percentage - previous_usage, 0) < -0.5 THEN 'Falling'
         ELSE 'Stable' END AS trend_direction
  FROM trends_base)"""

TYPE_EFFECTIVENESS_SQL = "WITH " + MART_CTES + " SELECT * FROM effectiveness_scored"
MONTHLY_TOP_USAGE_SQL = "WITH " + MART_CTES + " SELECT * FROM monthly"
META_TRENDS_SQL = "WITH " + MART_CTES + " SELECT * FROM trends"
TOP_TYPES_SQL = "WITH " + MART_CTES + """
SELECT row_number() OVER (ORDER BY type_meta_score DESC NULLS LAST, primary_type NULLS LAST,
                                   format NULLS LAST)::INT AS position,
  primary_type, format, entity_count, avg_usage, type_meta_score
FROM effectiveness_scored
ORDER BY type_meta_score DESC NULLS LAST, primary_type NULLS LAST, format NULLS LAST LIMIT 5"""
