"""Helpers shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.incremental import read_mark
from starforge.session import run_folder
from starforge.sources.store import TableStore
from starforge.sources.tables import read_export

# SQL fragments shared by the reference queries: a guarded ratio, and the
# text of a model ID before its first hyphen.
RATIO_SQL = ("CASE WHEN {u} IS NULL OR {r} IS NULL OR {u} = 0 THEN NULL "
             "ELSE CAST({r} AS DOUBLE) / CAST({u} AS DOUBLE) END")
BATCH_SQL = ("SELECT * FROM source_cars "
             "WHERE Date_ID > (SELECT max(last_load) FROM water_table)")


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export(spark, tables_dir, "source_cars")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_export(spark, tables_dir, name)


def seeded_store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    """A fresh table store whose tables start as the exports in ``tables_dir``."""
    return TableStore(spark, f"{run_folder(spark, label)}/gold", seed=tables_dir)


def stored_mark(spark: SparkSession, tables_dir: str) -> str:
    """The high-water mark stored in ``tables_dir`` (the seed when there is none)."""
    return read_mark(seeded_store(spark, tables_dir, "mark"))
