"""Reading warehouse tables with declared schemas.

A warehouse folder holds one Parquet dataset per table, named
``{table}.parquet`` (a file or a folder of part files).  Filters and column
selections written downstream reach the Parquet scan through Catalyst, so a
query that needs two columns reads two columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagelens import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly one table, file or folder.

    The file stream source takes a folder, or a glob; a table stored as a
    single Parquet file is streamed through a one-name glob.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a warehouse folder with its declared schema."""
    schema = schema or schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed empty DataFrame for a table that is absent."""
    return spark.createDataFrame([], schemas.ALL_TABLES[name])


@dataclass(frozen=True)
class Warehouse:
    """Lazy handles on the raw and landed tables of one warehouse folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def entities(self) -> DataFrame:
        return self.table("entities")

    @property
    def entity_types(self) -> DataFrame:
        return self.table("entity_types")

    @property
    def entity_stats(self) -> DataFrame:
        return self.table("entity_stats")

    @property
    def entity_abilities(self) -> DataFrame:
        return self.table("entity_abilities")

    @property
    def usage_stats(self) -> DataFrame:
        return self.table("usage_stats")

    @property
    def usage_reports(self) -> DataFrame:
        return self.table("usage_reports")

    @property
    def entity_docs(self) -> DataFrame:
        return self.table("entity_docs")

    @property
    def index_pages(self) -> DataFrame:
        return self.table("index_pages")


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Parallel JDBC scan of a raw table.

    With a numeric partition column and its bounds the read splits into
    ``num_partitions`` range queries that run as parallel tasks, instead of
    one task pulling the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
