"""Tables that are rewritten in parts, with a log of the version that each part is in.

Every table is split into parts, such as months or buckets of ids.  A batch
reads only the parts that it touches, writes them anew into a folder of its own
and then appends one row to the log: which version of which part now makes up
each table.  Parts that a batch doesn't touch keep their files.  Readers follow
the log, so a batch that failed half way is invisible and is written again when
it is replayed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
BUCKETS = 32
#: The batch that holds the tables as they were before any load.
FIRST = -1


def month_part(month: Column) -> Column:
    """The part of a month's rows; odd months share parts with others, which changes no result."""
    return F.concat(F.lit("m"), F.substring(F.regexp_replace(F.coalesce(month, F.lit("none")), "[^0-9A-Za-z-]", "_"), 1, 20))


def id_part(key: Column) -> Column:
    """One of a fixed number of parts for an id."""
    return F.concat(F.lit("b"), F.pmod(F.xxhash64(key), F.lit(BUCKETS)))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@dataclass
class Commit:
    """One row of the log: the batch, the highest id given so far, and the version of each part by (table, part)."""

    batch_id: int
    highest: int
    parts: dict[tuple[str, str], str] = field(default_factory=dict)


class VersionedTables:
    """Tables under ``root``, each with the column expression that names a row's part.

    Without a log, the tables given as ``base`` are written first.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame], part: dict[str, Column],
                 highest: Column | None = None):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part
        self.schemas = {name: df.schema for name, df in base.items()}
        self.made: set[tuple[str, str, str]] = set()
        if self.last() is None:
            first = next(iter(base.values())).agg(F.coalesce(highest, F.lit(0))).first()[0] if highest is not None else 0
            self._commit(Commit(FIRST, first), base, {})

    def last(self) -> Commit | None:
        """The last row of the log."""
        try:
            log = self.spark.read.parquet(f"{self.root}/{COMMITS}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        row = log.orderBy(F.desc("batch_id")).first()
        return Commit(row.batch_id, row.highest, {(p.name, p.part): p.version for p in row.parts})

    def last_batch(self) -> int:
        return self.last().batch_id

    def touched(self, name: str, rows: DataFrame) -> list[str]:
        """The parts of table ``name`` that ``rows`` belong to."""
        return [row.part for row in rows.select(self.part[name].alias("part")).distinct().collect()]

    def current(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The committed table, or only some of its parts."""
        paths = [f"{self.root}/{version}/{name}/part={part}" for (table, part), version in self.last().parts.items()
                 if table == name and (parts is None or part in parts)]
        return (self.spark.read.schema(self.schemas[name]).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.schemas[name]))

    def write(self, batch_id: int, tables: dict[str, tuple[DataFrame, list[str]]], highest: str | None = None) -> None:
        """Replace the given parts of each table and commit.

        A table's rows must be all rows of these parts.  ``highest`` names the
        id column of the first table, whose largest value is kept in the log.
        Files that neither this version nor the one before it needs are removed
        if this object wrote them.
        """
        before = self.last()
        kept = {at: version for at, version in before.parts.items() if at[1] not in tables.get(at[0], (None, []))[1]}
        after = Commit(batch_id, before.highest, kept)
        self._commit(after, {name: rows for name, (rows, parts) in tables.items() if parts}, before.parts, highest)

    def _commit(self, commit: Commit, tables: dict[str, DataFrame], before: dict[tuple[str, str], str],
                highest: str | None = None) -> None:
        version = f"v{commit.batch_id:010d}"
        for name, rows in tables.items():
            path = f"{self.root}/{version}/{name}"
            (rows.select(*self.schemas[name].names).withColumn("part", self.part[name]).hint("rebalance", "part")
             .write.mode("overwrite").partitionBy("part").parquet(path))
            written = self.spark.read.schema(f"{highest} long, part string" if highest else "part string").parquet(path)
            for part, most in written.groupBy("part").agg(F.max(highest) if highest else F.lit(0)).collect():
                commit.parts[name, part] = version
                self.made.add((name, part, version))
                commit.highest = max(commit.highest, most or 0)
            highest = None
        parts = [(name, part, version) for (name, part), version in sorted(commit.parts.items())]
        (self.spark.createDataFrame([(commit.batch_id, commit.highest, parts)], "batch_id long, highest long, "
                                    "parts array<struct<name: string, part: string, version: string>>")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}"))
        needed = {(*at, version) for parts in (before, commit.parts) for at, version in parts.items()}
        for name, part, version in self.made - needed:
            remove_folder(self.spark, f"{self.root}/{version}/{name}/part={part}")
        self.made &= needed
