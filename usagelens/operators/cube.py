"""Drill-down figures of matched usage for dashboards."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.months import calendar_month
from usagelens.operators.metrics import HIGH_USAGE

KEYS = ("format", "year", "month_year", "generation", "primary_type")
#: Every choice of keys to split by; months are only split within their year.
LEVELS = [sum(parts, ()) for parts in product(
    [(), ("format",)], [(), ("year",), ("year", "month_year")], [(), ("generation",)], [(), ("primary_type",)])]
#: Usage rows that one task takes on; it holds up to one sum per row and level.
TASK_ROWS = 100_000


def usage_cube(matched: DataFrame) -> DataFrame:
    """Usage at every level of format, time, generation and primary type.

    ``matched`` are stored usage rows with an entity_id, the keys but for the
    year, and usage_percentage.  ``drilled`` names the keys a row is split by;
    the others are null, and a null in a key that is split by is a group of its
    own.  All rows of an entity first go to one task, once.  There they are
    added up per entity for all levels, so that entities are counted without
    holding a set of them, and only the sums of each task travel again.
    """
    usage = F.col("usage_percentage")
    tasks = matched.count() // TASK_ROWS + 1
    rows = (matched.withColumn("month_year", calendar_month("month_year"))
            .withColumn("year", F.substring("month_year", 1, 4).cast("int"))
            .select(*KEYS, "entity_id", "usage_percentage").repartition(tasks, "entity_id"))
    bits = {key: F.col("level").bitwiseAND(1 << i) != 0 for i, key in enumerate(KEYS)}
    levels = F.array(*[F.lit(sum(1 << KEYS.index(key) for key in level)) for level in LEVELS])
    entities = (rows.withColumn("level", F.explode(levels))
                .withColumns({key: F.when(split, F.col(key)) for key, split in bits.items()})
                .groupBy("level", *KEYS, "entity_id")
                .agg(F.count("*").alias("rows"), F.sum(usage).alias("total"), F.max(usage).alias("top")))
    return (entities.groupBy("level", *KEYS)
            .agg(F.sum("rows").alias("usage_rows"), F.count("*").alias("entities"),
                 F.count_if(F.col("top") >= HIGH_USAGE).alias("viable_entities"),
                 (F.sum("total").cast("double") / F.sum("rows")).alias("average_usage"), F.max("top").alias("max_usage"))
            .select(F.concat_ws(",", *[F.when(split, key) for key, split in bits.items()]).alias("drilled"), *KEYS,
                    "usage_rows", "entities", "viable_entities", "average_usage", "max_usage"))
