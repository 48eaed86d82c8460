"""History of the catalog: which values an entity had, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.sources.docs import with_reason


def entity_history(docs: DataFrame) -> DataFrame:
    """One row per entity and run of documents that say the same.

    A version ends where the next one starts; going back to old values starts
    a new one.  Of documents fetched at the same time, the greatest body
    counts.  Only valid documents are read.
    """
    d = F.col("doc")
    types = F.transform(F.array_sort(F.transform(d["types"], lambda t: F.struct(t["slot"], t["type"]["name"].alias("name")))),
                        lambda t: t["name"])
    stats = F.array_sort(F.transform(d["stats"], lambda s: F.struct(s["stat"]["name"].alias("stat_name"), s["base_stat"])))
    state = F.struct(d["name"], d["height"], d["weight"], d["base_experience"], d["order"].alias("order_id"), d["is_default"],
                     types.alias("types"), stats.alias("stats"))
    fetched = (with_reason(docs).where(F.col("reason").isNull()).select("entity_id", "fetched_at", "body", state.alias("state"))
               .groupBy("entity_id", "fetched_at").agg(F.max_by("state", "body").alias("state")))
    by_time = Window.partitionBy("entity_id").orderBy("fetched_at")
    before = F.lag("state").over(by_time)
    return (fetched.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("starts")
            .select("entity_id", F.row_number().over(by_time).alias("version_no"), F.col("fetched_at").alias("valid_from"),
                    F.lead("fetched_at").over(by_time).alias("valid_to"), "state.*"))
