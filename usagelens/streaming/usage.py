"""Usage reports as a stream: each micro-batch is parsed, validated and merged into usage_stats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.operators import loads
from usagelens.sources.sinks import read_written, write_table
from usagelens.streaming.versioned import VersionedTables, month_part, remove_folder

STAMPS = "usage_stamps"


class UsageReportStream:
    """Applies batches of landed report files to a usage table that is kept by month.

    The state keeps, per usage key, the (fetched_at, report_path, line_no)
    stamp of the write applied last.  A batch write replaces a key only when
    its stamp is greater, so the final table does not depend on the order in
    which files arrive, and a key keeps the id it got when first written.
    Only the months that a batch writes are read and written.
    """

    def __init__(self, spark: SparkSession, state_dir: str, usage_stats: DataFrame, as_of: dt.datetime):
        stamps = spark.createDataFrame([], "entity_name string, format string, month_year string, "
                                           "stamp struct<fetched_at: timestamp_ntz, report_path: string, "
                                           "line_no: int>")
        month = month_part(F.col("month_year"))
        self.state = VersionedTables(spark, state_dir, {"usage_stats": usage_stats, STAMPS: stamps},
                                     {"usage_stats": month, STAMPS: month}, F.max("id"))
        self.spark, self.state_dir, self.as_of = spark, state_dir.rstrip("/"), as_of

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the reports of one batch; a batch that is committed already changes nothing."""
        last = self.state.last()
        if batch_id <= last.batch_id:
            return
        work = f"{self.state_dir}/batch_{batch_id:010d}"

        def stored(rows: DataFrame, name: str) -> DataFrame:
            write_table(rows, work, name)
            return read_written(self.spark, work, name)

        rows = stored(loads.explode_rows(batch), "rows")
        versions = stored(loads.report_versions(batch, rows), "versions")
        write_table(versions.where(F.col("reason").isNotNull())
                    .select("report_path", "fetched_at", "reason", "rows_parsed"),
                    f"{self.state_dir}/quarantine", f"batch_{batch_id:010d}")
        writes = stored(loads.latest_writes(loads.accepted_rows(rows, versions)), "writes")
        prior = self.state.current(STAMPS, self.state.touched(STAMPS, writes)).withColumnRenamed("stamp", "prior")
        newer = stored(writes.join(prior, list(loads.USAGE_KEY), "left")
                       .where(F.col("prior").isNull() | (F.col("stamp") > F.col("prior"))).drop("prior"), "newer")
        months = self.state.touched("usage_stats", newer)
        old = self.state.current("usage_stats", months)
        merged, _ = loads.merge_usage(old, newer, self.as_of, last.highest, stored(loads.known_keys(old, newer), "known"))
        stamps = (self.state.current(STAMPS, months).join(newer.select(*loads.USAGE_KEY), list(loads.USAGE_KEY), "left_anti")
                  .unionByName(newer.select(*loads.USAGE_KEY, "stamp")))
        self.state.write(batch_id, {"usage_stats": (merged, months), STAMPS: (stamps, months)}, "id")
        remove_folder(self.spark, work)

    def table(self) -> DataFrame:
        return self.state.current("usage_stats")


def merge_reports(spark: SparkSession, reports: DataFrame, usage_stats: DataFrame, state_dir: str,
                  as_of: dt.datetime) -> DataFrame:
    """Merge landed reports into the usage table under ``state_dir`` in one batch and return it.

    The first load starts from ``usage_stats``; later ones go on from what is
    there and write only the months that their reports change.
    """
    runner = UsageReportStream(spark, state_dir, usage_stats, as_of)
    runner.apply(reports, runner.state.last_batch() + 1)
    return runner.table()


def stream_usage_reports(spark: SparkSession, source: str, usage_stats: DataFrame, state_dir: str,
                         checkpoint: str, as_of: dt.datetime, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the report stream over ``source`` until all landed files are applied; return usage_stats."""
    runner = UsageReportStream(spark, state_dir, usage_stats, as_of)
    reader = spark.readStream.schema(schemas.USAGE_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream.foreachBatch(runner.apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return runner.table()
