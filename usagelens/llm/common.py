"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from usagelens.session import work_dir
from usagelens.sources.tables import table_path

#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Whether Spark removes the shuffle files of a query as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder that each table returned by ``stored`` was written to.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(table_path(folder, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared work folder and read it back.

    This cuts the lineage: what follows starts from files that outlive the
    executors which made them.  The shuffle files of the write are of no more
    use then, and are removed with it.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables written by ``stored`` in this run, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it for as long as ``df`` has such a column."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of a slice hold at most ``most`` bytes, or one row."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
