"""Layer and catalog I/O: bronze batches, silver versions, path queries and
registered gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge.schemas import STAGING_NAMES
from starforge.sources import fs


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table exported as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def batch_folder(bronze_root: str, lo: str) -> str:
    """Bronze folder of the batch extracted above mark ``lo``.

    It is named from the old mark alone, so a retry after staging has grown
    replaces the same folder instead of adding a second copy.
    """
    return f"{bronze_root.rstrip('/')}/batch_lo={lo}"


def write_bronze(df: DataFrame, bronze_root: str, lo: str) -> str:
    """Write the extracted batch unchanged as Parquet, replacing an earlier write."""
    path = batch_folder(bronze_root, lo)
    df.write.mode("overwrite").parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Read every batch folder below a layer root as one table.

    The batch folder name is a partition column that is not part of the
    record, so only the record columns are returned.
    """
    df = spark.read.parquet(root)
    return df.select(*(columns or STAGING_NAMES))


def query_path(spark: SparkSession, path: str) -> DataFrame:
    """Query a Parquet dataset by its path in SQL, with no table registered."""
    escaped = path.replace("`", "``")
    return spark.sql(f"SELECT * FROM parquet.`{escaped}`")


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{loc}")


def create_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` at an explicit path and register it under ``name``."""
    df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
    return spark.table(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table by name."""
    return spark.table(name)


def table_or_empty(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The registered table ``name``, or an empty relation of ``schema``."""
    if spark.catalog.tableExists(name):
        df = spark.table(name)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.createDataFrame([], schema)


def path_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet data at ``path``, or an empty relation of ``schema``."""
    if fs.exists(spark, path):
        df = spark.read.parquet(path)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.createDataFrame([], schema)
