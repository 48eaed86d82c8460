"""Links from the names in usage reports to catalog entities, whatever their spelling."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import name_key


def folded(name: Column) -> Column:
    """A name as letters a-z and digits only: accents are taken off, not the letters below them."""
    def fold(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", n).lower())
                         for n in names.to_pylist()], pa.string())

    return F.arrow_udf(fold, "string")(name)


def link_usage_names(entities: DataFrame, usage: DataFrame) -> DataFrame:
    """Every name in the usage table with the ids of the entities that it may mean.

    ``key_match`` tells whether the plain name key finds one too.  Only
    distinct names are folded: the usage rows are counted by name first.
    """
    names = (usage.where("entity_name is not null").groupBy("entity_name").agg(F.count("*").alias("usage_rows"))
             .withColumns({"fold": folded(F.col("entity_name")), "key": name_key("entity_name")}))
    ids = (entities.select("id", folded(F.col("name")).alias("fold")).where("fold != ''")
           .groupBy("fold").agg(F.sort_array(F.collect_list("id")).alias("entity_ids")))
    keys = entities.select(name_key("name").alias("key")).distinct().withColumn("key_match", F.lit(True))
    return names.join(ids, "fold", "left").join(keys, "key", "left").select(
        "entity_name", F.coalesce("entity_ids", F.array().cast("array<bigint>")).alias("entity_ids"),
        F.coalesce("key_match", F.lit(False)).alias("key_match"), "usage_rows")
