"""Entity documents as a stream: each micro-batch is validated and merged into the entity tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.operators import loads
from usagelens.sources import docs as doc_ops
from usagelens.sources.sinks import read_written, write_table
from usagelens.streaming.versioned import VersionedTables, id_part, remove_folder

TABLES = ("entities", "entity_types", "entity_stats", "entity_abilities")
APPLIED = "applied_docs"


class EntityDocStream:
    """Applies micro-batches of landed documents to entity tables that are kept in buckets of ids.

    Besides the four entity tables the state keeps, per entity_id, the fetch
    time of the document applied last.  A batch document wins only when it is
    valid and newer than that, so an older document arriving late never
    overwrites a newer one, and reapplying a document changes nothing.  Only
    the buckets of the winning documents are read and written.
    """

    def __init__(self, spark: SparkSession, state_dir: str, base: dict[str, DataFrame], as_of: dt.datetime):
        applied = spark.createDataFrame([], "entity_id bigint, fetched_at timestamp_ntz")
        tables = {**base, APPLIED: applied}
        part = {name: id_part(F.col("id" if name == "entities" else "entity_id")) for name in tables}
        self.state = VersionedTables(spark, state_dir, tables, part)
        self.spark, self.state_dir, self.as_of = spark, state_dir.rstrip("/"), as_of

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the documents of one batch; a batch that is committed already changes nothing."""
        if batch_id <= self.state.last_batch():
            return
        work = f"{self.state_dir}/batch_{batch_id:010d}"
        write_table(doc_ops.with_reason(batch).select("doc_url", "entity_id", "fetched_at", "reason", "doc"), work, "checked")
        checked = read_written(self.spark, work, "checked")
        write_table(checked.where(F.col("reason").isNotNull())
                    .select("doc_url", "entity_id", "fetched_at", "reason"),
                    f"{self.state_dir}/quarantine", f"batch_{batch_id:010d}")
        winners = (checked.where(F.col("reason").isNull()).groupBy("entity_id")
                   .agg(F.max_by(F.struct("fetched_at", "doc"), F.col("fetched_at")).alias("w"))
                   .select("entity_id", F.col("w.fetched_at").alias("fetched_at"), F.col("w.doc").alias("doc")))
        prior = self.state.current(APPLIED, self.state.touched(APPLIED, checked)).withColumnRenamed("fetched_at", "applied_at")
        write_table(winners.join(prior, "entity_id", "left")
                    .where(F.col("applied_at").isNull() | (F.col("fetched_at") > F.col("applied_at")))
                    .drop("applied_at"), work, "newer")
        newer = read_written(self.spark, work, "newer")
        header = doc_ops.shred_entities(newer)
        loaded = header.select("id")
        buckets = self.state.touched("entities", header)
        asked = self.state.touched(APPLIED, newer)
        tables = {"entities": (loads.merge_entities(self.state.current("entities", buckets), header, self.as_of), buckets)}
        for name, shred in (("entity_types", doc_ops.shred_types), ("entity_stats", doc_ops.shred_stats),
                            ("entity_abilities", doc_ops.shred_abilities)):
            tables[name] = loads.replace_children(self.state.current(name, buckets), loaded, shred(newer)), buckets
        tables[APPLIED] = (self.state.current(APPLIED, asked).join(newer.select("entity_id"), "entity_id", "left_anti")
                           .unionByName(newer.select("entity_id", "fetched_at"))), asked
        self.state.write(batch_id, tables)
        remove_folder(self.spark, work)

    def table(self, name: str) -> DataFrame:
        return self.state.current(name)


def stream_entity_docs(spark: SparkSession, source: str, base: dict[str, DataFrame], state_dir: str,
                       checkpoint: str, as_of: dt.datetime, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the document stream over ``source`` until all landed files are applied; return entities.

    ``source`` is a folder (or file) of Parquet rows shaped like entity_docs.
    The query runs with ``availableNow``, so it processes what has landed
    and stops; running it again with the same checkpoint picks up only new
    files.
    """
    runner = EntityDocStream(spark, state_dir, base, as_of)
    reader = spark.readStream.schema(schemas.ENTITY_DOCS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(runner.apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return runner.table("entities")
