"""Moves of the entities, and which of them the most-used entities have together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import name_key, url_id
from usagelens.sources.docs import with_reason

MOVES = "moves array<struct<move: struct<name: string, url: string>>>"


def winning_moves(docs: DataFrame) -> DataFrame:
    """The entity id, name and ``moves`` of each entity's newest valid document.

    The rest of a document is left behind before the newest one is chosen.
    """
    found = F.coalesce(F.from_json("body", MOVES)["moves"]["move"], F.array())
    state = F.struct("fetched_at", F.col("doc.id").alias("id"), F.col("doc.name").alias("name"), found.alias("moves"))
    return (with_reason(docs).where(F.col("reason").isNull()).groupBy("entity_id")
            .agg(F.max_by(state, "fetched_at").alias("w")).select(F.col("w.id").alias("entity_id"), "w.name", "w.moves"))


def entity_moves(winners: DataFrame) -> DataFrame:
    """One row per entity and named move."""
    return (winners.select("entity_id", F.explode("moves").alias("m")).where(F.col("m.name").isNotNull())
            .select("entity_id", url_id(F.col("m.url")).alias("move_id"), F.col("m.name").alias("move_name")).distinct())


def move_combinations(winners: DataFrame, usage: DataFrame) -> DataFrame:
    """Entities and their summed usage for each pair of moves, and for each move as a pair with itself.

    An entity weighs as much as its mean usage in the cleaned ``usage`` rows.
    Its pairs come from its own list of moves, so a move that most entities
    have needs no join and is counted map-side.  Weights are added as
    decimals, which gives the same sum in any order.
    """
    means = usage.groupBy("entity_name_clean").agg(F.avg("usage_percentage").cast("decimal(38,12)").alias("weight"))
    names = F.array_sort(F.array_distinct(F.filter(F.col("moves")["name"], lambda name: name.isNotNull())))
    weighted = (winners.select(name_key("name").alias("entity_name_clean"), names.alias("names"))
                .join(means, "entity_name_clean", "left"))
    pairs = (weighted.select("names", "weight", F.explode("names").alias("move_a"))
             .select("move_a", "weight", F.explode(F.filter("names", lambda name: name >= F.col("move_a"))).alias("move_b")))
    return pairs.groupBy("move_a", "move_b").agg(
        F.count("*").alias("entity_count"), F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("usage_weight"))
