"""Descriptive metrics over the dimension, the fact, the marts and the raw tables.

Most results are one-row global aggregates: each task folds its rows into a
small buffer and only the buffers are merged, so the work spreads over the
cluster and a single task sees one buffer per partition, never the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions import ratio, round_half_away
from usagelens.operators.marts import MART_CTES, mean_of_decimal
from usagelens.operators.ordering import top_k

HIGH_USAGE = 10
MEDIUM_USAGE = 5
QUANTILES = (0.25, 0.5, 0.75, 0.99)
QUANTILE_COLUMNS = ("p25", "p50", "p75", "p99")
CENTRALIZED_BELOW = 0.1


def dimension_summary(dim: DataFrame) -> DataFrame:
    """Entities, distinct primary types, distinct generations and mean stat total (2 places)."""
    return dim.agg(
        F.count(F.lit(1)).alias("total_entities"),
        F.count_distinct("primary_type").alias("unique_primary_types"),
        F.count_distinct("generation").alias("generations"),
        round_half_away(F.avg("total_stats"), 2).alias("avg_total_stats"),
    )


def fact_summary(fact: DataFrame) -> DataFrame:
    """Fact rows, distinct formats, distinct entity keys and mean usage (2 places)."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_usage_records"),
        F.count_distinct("format").alias("unique_formats"),
        F.count_distinct("entity_name").alias("unique_entities"),
        round_half_away(mean_of_decimal(F.col("usage_percentage")), 2).alias("avg_usage"),
    )


def _nulls_last_keys(*cols: str) -> list:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_viability(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k fact rows with the highest viability score."""
    order = [F.col("viability_score").desc_nulls_last(), *_nulls_last_keys("usage_id", "entity_id")]
    return top_k(fact, order, k).select(
        "position", "usage_id", "entity_id", "entity_name", "format", "usage_percentage",
        "viability_score")


def top_usage(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k fact rows with the highest usage across formats and months."""
    order = [F.col("usage_percentage").desc_nulls_last(), *_nulls_last_keys("usage_id", "entity_id")]
    return top_k(fact, order, k).select(
        "position", "usage_id", "entity_name", "usage_percentage", "rank_position",
        "viability_score")


def usage_distribution(fact: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles and 99th percentile.

    The exact percentile is taken over the distinct values and their counts;
    usage has four decimals within 0..100, so there are at most about a
    million of them whatever the row count.  ``approximate=True``
    uses a quantile sketch with rank error 1/accuracy instead.
    """
    x = F.col("usage_percentage").cast("double")
    if approximate:
        quantiles = fact.agg(F.percentile_approx(x, list(QUANTILES), accuracy).alias("_q"))
    else:
        values = fact.groupBy(x.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        quantiles = values.agg(F.percentile("value", F.array(*map(F.lit, QUANTILES)), F.col("rows")).alias("_q"))
    agg = fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        mean_of_decimal(F.col("usage_percentage")).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).crossJoin(quantiles)
    cols = [F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(QUANTILE_COLUMNS)]
    return agg.select("row_count", "mean", "std", "min", *cols[:3], "max", cols[3])


def diversity_score(fact: DataFrame) -> DataFrame:
    """(3 * rows with usage >= 10 + 2 * rows with 5 <= usage < 10) / rows * 100, uncapped."""
    u = F.col("usage_percentage")
    agg = fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(u >= HIGH_USAGE).alias("high_usage_count"),
        F.count_if((u >= MEDIUM_USAGE) & (u < HIGH_USAGE)).alias("medium_usage_count"),
    )
    return agg.withColumn(
        "diversity_score",
        ratio(F.col("high_usage_count") * 3 + F.col("medium_usage_count") * 2, F.col("row_count")) * 100.0)


def top_type_mix(with_types: DataFrame, rows: int = 20, k: int = 5) -> DataFrame:
    """Primary-type counts among the highest-usage rows; share is count / rows * 100."""
    order = [F.col("usage_percentage").desc_nulls_last(),
             *_nulls_last_keys("usage_id", "fact_entity_id", "dim_entity_id")]
    head = with_types.orderBy(*order).limit(rows)
    counts = (head.where(F.col("primary_type").isNotNull()).groupBy("primary_type")
              .agg(F.count(F.lit(1)).alias("type_count"))
              .withColumn("share_percent", F.col("type_count") / F.lit(float(rows)) * 100.0))
    return top_k(counts, [F.col("type_count").desc(), F.col("primary_type").asc()], k).select(
        "position", "primary_type", "type_count", "share_percent")


def type_coverage(with_types: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct primary types in usage over distinct primary types in the catalog, in percent.

    A null type (unmatched or untyped) counts once on each side, by counting
    distinct one-field structs, which are never null themselves.
    """
    used = with_types.agg(F.count_distinct(F.struct("primary_type")).alias("used_types"))
    total = dim.agg(F.count_distinct(F.struct("primary_type")).alias("total_types"))
    return used.crossJoin(total).withColumn(
        "coverage_percent", ratio(F.col("used_types"), F.col("total_types")) * 100.0)


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of a column from its min to its max; the last bin is closed.

    Two passes: a one-row aggregate for min, max and mean, then a grouped
    count by bin number with that row broadcast (its size is one row).  The
    result always has ``bins`` rows, empty bins included, unless there are no
    values at all.
    """
    spark = values.sparkSession
    x = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean_value"),
                  F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1).cast("int")))
    counts = (x.crossJoin(F.broadcast(stats.select("lo", "w")))
              .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("row_count")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(stats))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col("row_count"), F.lit(0).cast("bigint")).alias("row_count"),
                    "mean_value")
            .orderBy("bin"))


def stats_usage_correlation(matched: DataFrame) -> DataFrame:
    """Pearson correlation of dimension stat total and usage over complete pairs.

    Null for fewer than two pairs or a side without variance, and clamped to
    [-1, 1] against rounding.
    """
    x = F.col("dim_total_stats").cast("double")
    y = F.col("usage_percentage").cast("double")
    pairs = matched.where(x.isNotNull() & y.isNotNull())
    agg = pairs.agg(F.count(F.lit(1)).alias("pair_count"), F.covar_samp(x, y).alias("cov"),
                    F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    r = F.when((F.col("pair_count") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0), r)
    return agg.select("pair_count", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)).alias("correlation"))


def trend_direction_share(trends: DataFrame) -> DataFrame:
    """Rows and percent of trend rows per direction label (at most three groups)."""
    counts = trends.groupBy("trend_direction").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("percent", F.col("row_count") / total * 100.0)


def centralization(fact: DataFrame, threshold: float = CENTRALIZED_BELOW) -> DataFrame:
    """Share of fact rows with usage >= 10; below the threshold the meta is 'Centralized'."""
    agg = fact.agg(F.count_if(F.col("usage_percentage") >= HIGH_USAGE).alias("high_count"),
                   F.count(F.lit(1)).alias("total_count"))
    share = ratio(F.col("high_count"), F.col("total_count"))
    return agg.select("high_count", "total_count", share.alias("high_share"),
                      F.when(share.isNull(), F.lit(None).cast("string"))
                      .when(share < threshold, "Centralized").otherwise("Diverse").alias("label"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, zero for an empty one."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def usage_inventory(usage: DataFrame) -> DataFrame:
    """Raw usage rows and distinct names, formats and months as exact strings."""
    return usage.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("entity_name").alias("unique_entities"),
        F.count_distinct("format").alias("unique_formats"),
        F.count_distinct("month_year").alias("unique_months"),
    )


def entity_profile(entities: DataFrame) -> DataFrame:
    """Entity count, mean raw height and weight, smallest and largest id."""
    return entities.agg(
        F.count(F.lit(1)).alias("entity_count"),
        F.avg("height").alias("avg_height"),
        F.avg("weight").alias("avg_weight"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def type_distribution(types: DataFrame) -> DataFrame:
    """Type rows per type name over all slots, most common first.

    The ranking window runs over the grouped result, one row per type name.
    """
    counts = types.groupBy("type_name").agg(F.count(F.lit(1)).alias("entity_count"))
    return top_k(counts, [F.col("entity_count").desc(), F.col("type_name").asc_nulls_last()], None)


def daily_summary(entities: DataFrame, types: DataFrame, run_date: dt.date) -> DataFrame:
    """Entities left-joined to their type rows: rows, mean height and weight, distinct types.

    An entity with two type rows counts twice, as the load summary always did.
    """
    joined = entities.select("id", "height", "weight").join(
        types.select(F.col("entity_id").alias("id"), "type_name"), "id", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("total_entities"),
        round_half_away(F.avg("height"), 2).alias("avg_height"),
        round_half_away(F.avg("weight"), 2).alias("avg_weight"),
        F.count_distinct("type_name").alias("unique_types"),
    ).select(F.lit(run_date).alias("run_date"), "*")


def format_distribution(usage: DataFrame) -> DataFrame:
    """Raw rows and mean usage per format (exact string), largest first."""
    counts = usage.groupBy("format").agg(
        F.count(F.lit(1)).alias("entity_count"),
        mean_of_decimal(F.col("usage_percentage")).alias("avg_usage"))
    return top_k(counts, [F.col("entity_count").desc(), F.col("format").asc_nulls_last()], None)


def rank_leaderboard(usage: DataFrame, k: int = 10, n: int | None = 10) -> DataFrame:
    """Highest-usage raw rows among rows ranked k or better in their report.

    With ``n=None`` every such row is numbered; there are at most k of them
    per report, so the count is bounded by the number of reports.
    """
    kept = usage.where(F.col("rank_position") <= k)
    order = [F.col("usage_percentage").desc_nulls_last(), F.col("id").asc()]
    return top_k(kept, order, n).select(
        "position", "id", "entity_name", "format", "usage_percentage", "rank_position")


def viable_share(usage: DataFrame) -> DataFrame:
    """Raw rows with usage >= 10 per distinct tracked name, in percent (1 place)."""
    agg = usage.agg(F.count_distinct("entity_name").alias("total_tracked"),
                    F.count_if(F.col("usage_percentage") >= HIGH_USAGE).alias("viable_rows"))
    return agg.withColumn(
        "diversity_percent",
        round_half_away(ratio(F.col("viable_rows"), F.col("total_tracked")) * 100.0, 1))


def dashboard_kpis(fact: DataFrame, effectiveness: DataFrame, analysis_date: dt.date) -> DataFrame:
    """Key figures as (metric, value, numeric_value) rows; no rows for an empty fact."""
    u = F.col("usage_percentage")
    agg = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(u >= HIGH_USAGE).alias("high"),
        mean_of_decimal(u).alias("mean"),
        F.max(u).cast("double").alias("top"),
    ).where(F.col("n") > 0).crossJoin(effectiveness.agg(F.count(F.lit(1)).alias("types")))

    def num(name: str, value: F.Column, integral: bool) -> F.Column:
        text = value.cast("bigint").cast("string") if integral else value.cast("string")
        return F.struct(F.lit(name).alias("metric"), text.alias("value"),
                        value.cast("double").alias("numeric_value"))

    rows = F.array(
        num("total_entity_tracked", F.col("n"), True),
        num("high_usage_entity", F.col("high"), True),
        num("average_usage_percentage", F.col("mean"), False),
        num("meta_leader_usage", F.col("top"), False),
        num("types_represented", F.col("types"), True),
        F.struct(F.lit("analysis_date").alias("metric"),
                 F.date_format(F.lit(analysis_date), "yyyy-MM-dd").alias("value"),
                 F.lit(None).cast("double").alias("numeric_value")),
    )
    return agg.select(F.inline(rows))



# -- result SQL for DuckDB, over views named after the raw tables ---------------

def _with_marts(select: str) -> str:
    return "WITH " + MART_CTES + "\n" + select


DIMENSION_SUMMARY_SQL = _with_marts("""
SELECT count(*) AS total_entities, count(DISTINCT primary_type) AS unique_primary_types,
  count(DISTINCT generation) AS generations,
  round(avg(total_stats)::DECIMAL(38, 18), 2)::DOUBLE AS avg_total_stats
FROM dim""")

FACT_SUMMARY_SQL = _with_marts("""
SELECT count(*) AS total_usage_records, count(DISTINCT format) AS unique_formats,
  count(DISTINCT entity_name) AS unique_entities,
  round((sum(usage_percentage)::DOUBLE / count(usage_percentage))::DECIMAL(38, 18), 2)::DOUBLE AS avg_usage
FROM fact""")

TOP_VIABILITY_SQL = _with_marts("""
SELECT row_number() OVER (ORDER BY viability_score DESC NULLS LAST, usage_id NULLS LAST,
                                   entity_id NULLS LAST)::INT AS position,
  usage_id, entity_id, entity_name, format, usage_percentage, viability_score
FROM fact ORDER BY viability_score DESC NULLS LAST, usage_id NULLS LAST, entity_id NULLS LAST LIMIT 5""")

TOP_USAGE_SQL = _with_marts("""
SELECT row_number() OVER (ORDER BY usage_percentage DESC NULLS LAST, usage_id NULLS LAST,
                                   entity_id NULLS LAST)::INT AS position,
  usage_id, entity_name, usage_percentage, rank_position, viability_score
FROM fact ORDER BY usage_percentage DESC NULLS LAST, usage_id NULLS LAST, entity_id NULLS LAST LIMIT 10""")

USAGE_DISTRIBUTION_SQL = _with_marts("""
SELECT count(*) AS row_count, sum(usage_percentage)::DOUBLE / count(usage_percentage) AS mean,
  stddev_samp(usage_percentage::DOUBLE) AS std, min(usage_percentage)::DOUBLE AS min,
  quantile_cont(usage_percentage::DOUBLE, 0.25) AS p25, quantile_cont(usage_percentage::DOUBLE, 0.5) AS p50,
  quantile_cont(usage_percentage::DOUBLE, 0.75) AS p75, max(usage_percentage)::DOUBLE AS max,
  quantile_cont(usage_percentage::DOUBLE, 0.99) AS p99
FROM fact""")

DIVERSITY_SCORE_SQL = _with_marts("""
SELECT count(*) AS row_count, count(*) FILTER (WHERE usage_percentage >= 10) AS high_usage_count,
  count(*) FILTER (WHERE usage_percentage >= 5 AND usage_percentage < 10) AS medium_usage_count,
  (3 * count(*) FILTER (WHERE usage_percentage >= 10)
   + 2 * count(*) FILTER (WHERE usage_percentage >= 5 AND usage_percentage < 10))::DOUBLE
   / nullif(count(*), 0) * 100 AS diversity_score
FROM fact""")

TOP_TYPE_MIX_SQL = _with_marts("""
, head AS (
  SELECT * FROM with_types
  ORDER BY usage_percentage DESC NULLS LAST, usage_id NULLS LAST, fact_entity_id NULLS LAST,
           dim_entity_id NULLS LAST LIMIT 20),
counts AS (SELECT primary_type, count(*) AS type_count FROM head WHERE primary_type IS NOT NULL
           GROUP BY primary_type)
SELECT row_number() OVER (ORDER BY type_count DESC, primary_type)::INT AS position, primary_type,
  type_count, type_count / 20.0 * 100 AS share_percent
FROM counts ORDER BY type_count DESC, primary_type LIMIT 5""")

TYPE_COVERAGE_SQL = _with_marts("""
SELECT u.n AS used_types, t.n AS total_types, u.n::DOUBLE / nullif(t.n, 0) * 100 AS coverage_percent
FROM (SELECT count(DISTINCT coalesce(primary_type, chr(0) || 'null')) AS n FROM with_types) u,
     (SELECT count(DISTINCT coalesce(primary_type, chr(0) || 'null')) AS n FROM dim) t""")


def _histogram_sql(column: str, bins: int) -> str:
    return _with_marts(f"""
, v AS (SELECT {column}::DOUBLE AS x FROM fact WHERE {column} IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS mean_value, (max(x) - min(x)) / {bins}.0 AS w
      FROM v HAVING count(*) > 0),
b AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least({bins}, floor((v.x - s.lo) / s.w)::INT + 1) END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS row_count FROM b GROUP BY bin)
SELECT g.bin::INT AS bin, s.lo + (g.bin - 1) * s.w AS lower, s.lo + g.bin * s.w AS upper,
  coalesce(c.row_count, 0) AS row_count, s.mean_value
FROM s, range(1, {bins} + 1) g(bin) LEFT JOIN c ON c.bin = g.bin""")


USAGE_HISTOGRAM_SQL = _histogram_sql("usage_percentage", 30)
VIABILITY_HISTOGRAM_SQL = _histogram_sql("viability_score", 20)

STATS_USAGE_CORRELATION_SQL = _with_marts("""
, p AS (SELECT dim_total_stats::DOUBLE AS x, usage_percentage::DOUBLE AS y FROM matched
        WHERE dim_total_stats IS NOT NULL AND usage_percentage IS NOT NULL)
SELECT count(*) AS pair_count,
  CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
       THEN greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END AS correlation
FROM p""")

TREND_DIRECTION_SHARE_SQL = _with_marts("""
SELECT trend_direction, count(*) AS row_count, count(*) * 100.0 / sum(count(*)) OVER () AS percent
FROM trends GROUP BY trend_direction""")

CENTRALIZATION_SQL = _with_marts("""
, a AS (SELECT count(*) FILTER (WHERE usage_percentage >= 10) AS high_count, count(*) AS total_count FROM fact)
SELECT high_count, total_count, high_count::DOUBLE / nullif(total_count, 0) AS high_share,
  CASE WHEN total_count = 0 THEN NULL WHEN high_count::DOUBLE / total_count < 0.1 THEN 'Centralized'
       ELSE 'Diverse' END AS label
FROM a""")

TABLE_COUNTS_SQL = """
SELECT 'entities' AS table_name, count(*) AS row_count FROM entities
UNION ALL SELECT 'entity_types', count(*) FROM entity_types
UNION ALL SELECT 'entity_stats', count(*) FROM entity_stats
UNION ALL SELECT 'entity_abilities', count(*) FROM entity_abilities
UNION ALL SELECT 'usage_stats', count(*) FROM usage_stats"""

USAGE_INVENTORY_SQL = """
SELECT count(*) AS total_records, count(DISTINCT entity_name) AS unique_entities,
  count(DISTINCT format) AS unique_formats, count(DISTINCT month_year) AS unique_months
FROM usage_stats"""

ENTITY_PROFILE_SQL = """
SELECT count(*) AS entity_count, avg(height) AS avg_height, avg(weight) AS avg_weight,
  min(id) AS min_id, max(id) AS max_id
FROM entities"""

TYPE_DISTRIBUTION_SQL = """
SELECT type_name, count(*) AS entity_count,
  row_number() OVER (ORDER BY count(*) DESC, type_name NULLS LAST)::INT AS position
FROM entity_types GROUP BY type_name"""

DAILY_SUMMARY_SQL = """
SELECT DATE '2026-02-01' AS run_date, count(*) AS total_entities,
  round(avg(e.height)::DECIMAL(38, 18), 2)::DOUBLE AS avg_height,
  round(avg(e.weight)::DECIMAL(38, 18), 2)::DOUBLE AS avg_weight,
  count(DISTINCT t.type_name) AS unique_types
FROM entities e LEFT JOIN entity_types t ON e.id = t.entity_id"""

FORMAT_DISTRIBUTION_SQL = """
SELECT format, count(*) AS entity_count,
  sum(usage_percentage)::DOUBLE / nullif(count(usage_percentage), 0) AS avg_usage,
  row_number() OVER (ORDER BY count(*) DESC, format NULLS LAST)::INT AS position
FROM usage_stats GROUP BY format"""

RANK_LEADERBOARD_SQL = """
SELECT row_number() OVER (ORDER BY usage_percentage DESC NULLS LAST, id)::INT AS position,
  id, entity_name, format, usage_percentage, rank_position
FROM usage_stats WHERE rank_position <= 10
ORDER BY usage_percentage DESC NULLS LAST, id LIMIT 10"""

VIABLE_SHARE_SQL = """
SELECT count(DISTINCT entity_name) AS total_tracked,
  count(*) FILTER (WHERE usage_percentage >= 10) AS viable_rows,
  round((count(*) FILTER (WHERE usage_percentage >= 10)::DOUBLE
         / nullif(count(DISTINCT entity_name), 0) * 100)::DECIMAL(38, 18), 1)::DOUBLE AS diversity_percent
FROM usage_stats"""

DASHBOARD_KPIS_SQL = _with_marts("""
, a AS (SELECT count(*) AS n, count(*) FILTER (WHERE usage_percentage >= 10) AS high,
               sum(usage_percentage)::DOUBLE / count(usage_percentage) AS mean,
               max(usage_percentage)::DOUBLE AS top FROM fact),
t AS (SELECT count(*) AS types FROM effectiveness_scored)
SELECT m.metric, m.value, m.numeric_value FROM a, t, LATERAL (VALUES
  ('total_entity_tracked', a.n::VARCHAR, a.n::DOUBLE),
  ('high_usage_entity', a.high::VARCHAR, a.high::DOUBLE),
  ('average_usage_percentage', a.mean::VARCHAR, a.mean),
  ('meta_leader_usage', a.top::VARCHAR, a.top),
  ('types_represented', t.types::VARCHAR, t.types::DOUBLE),
  ('analysis_date', '2026-02-01', NULL::DOUBLE)) m(metric, value, numeric_value)
WHERE a.n > 0""")
