"""Sinks: Parquet tables, dashboard CSV datasets and JDBC writes.

Writes are distributed: every task writes its own part file.  A "table" is a
folder ``{root}/{name}.parquet`` so that a written warehouse can be read back
with :class:`usagelens.sources.tables.Warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.sources.tables import table_path


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Overwrite table ``name`` under ``root`` with ``df`` and return its path.

    The target must not be a table the plan reads; the jobs write each run
    into a fresh folder, so a rerun never overwrites its own input.
    """
    path = table_path(root, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``root`` and return the stored table."""
    write_table(df, root, name)
    return read_written(df.sparkSession, root, name)


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table, or a typed empty frame when it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def export_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as a CSV dataset with a header line in each part file.

    The dataset is a folder named ``file_name``; every task writes its own
    part, so no single task or the Spark driver ever holds the whole table.
    Nested columns are written as JSON text.
    """
    flat = df
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            flat = flat.withColumn(f.name, F.to_json(F.col(f.name)))
    path = f"{folder.rstrip('/')}/{file_name}"
    flat.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, batch_size: int = 10000) -> None:
    """Write a table over JDBC with batched inserts, one connection per task."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
