"""Jobs over the landing zone: parse landed feed lines, stage them, set bad
lines aside, and audit the files.

Lines come from the landing table (``source_file, line_no, landed_at, line``)
or from landed files read by :func:`starforge.sources.landing.read_landed_files`;
both have the same shape, so every job works on either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.feed import (
    STAGING_LAYOUT, Layout, apply_mapping, classify_lines, mapped_strings, rows_and_quarantine,
    staged_columns, staged_rows)
from starforge.operators.feed_audit import file_audit, late_lines, redelivered_files as _redelivered
from starforge.operators.feed_audit import schema_check as _schema_check
from starforge.plans.common import table
from starforge.schemas import STAGING_NAMES
from starforge.session import run_folder
from starforge.sources.landing import read_landed_files

LANDING = "landing_lines"


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, LANDING)


def read_feed(lines: DataFrame) -> DataFrame:
    """Feed rows as twelve strings mapped by header name, with their file."""
    return mapped_strings(classify_lines(lines)).select("source_file", *STAGING_NAMES)


def read_feed_files(spark: SparkSession, path: str, file_column: str | None = None
                    ) -> DataFrame:
    """Read landed CSV files below ``path`` into twelve string columns."""
    return read_feed(read_landed_files(spark, path, file_column))


def map_and_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed feed rows converted to staging types, NULL on failure, with a failure count."""
    strings = read_feed(landing(spark, tables_dir))
    return apply_mapping(strings, on_error="null", failures_as="conversion_failures")


def stage_feed(lines: DataFrame, staging_path: str, quarantine_path: str,
               on_error: str = "fail", layouts: list[Layout] | None = None,
               load_id: str | None = None, keep_source: bool = False
               ) -> tuple[DataFrame, DataFrame]:
    """Append the typed rows of landed lines to staging and set bad lines aside.

    Each load has its own folder in both tables, named by ``load_id`` (a new one
    by default).  Loads add up, with no key check; a load that stopped half-way
    and runs again under its own ``load_id`` replaces what it had written.  Lines
    that give no row, or give one with a number that does not convert, go to the
    quarantine with their reason.  Returns both tables as read back.
    """
    spark = lines.sparkSession
    load = f"load_id={load_id or uuid.uuid4().hex}"
    source = ["source_file"] if keep_source else []
    rows, aside = rows_and_quarantine(lines, on_error, layouts)
    rows.select(*source, *staged_columns(layouts)).write.mode("overwrite").parquet(f"{staging_path}/{load}")
    aside.write.mode("overwrite").parquet(f"{quarantine_path}/{load}")
    return (spark.read.parquet(staging_path).select(*source, *staged_columns(layouts)),
            spark.read.parquet(quarantine_path).select(*aside.columns))


def source_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every landed feed line (NULL mode for bad numbers); return the staged rows."""
    root = run_folder(spark, "source-prep")
    staged, _ = stage_feed(landing(spark, tables_dir), f"{root}/source_cars",
                           f"{root}/quarantine", on_error="null")
    return staged


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot be staged cleanly, with their reason; written beside staging."""
    root = run_folder(spark, "quarantine")
    _, aside = stage_feed(landing(spark, tables_dir), f"{root}/source_cars",
                          f"{root}/quarantine", on_error="null")
    return aside


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, blanks, staged rows, quarantined lines and date span."""
    return file_audit(landing(spark, tables_dir))


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: staging columns missing or extra in its header, and bad values."""
    return _schema_check(landing(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file line for line."""
    return _redelivered(landing(spark, tables_dir))


def late_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows dated at or before a day an earlier file already delivered."""
    return late_lines(landing(spark, tables_dir))


def staged_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed rows with their file, NULL mode: the staging view of the landing zone."""
    return staged_rows(landing(spark, tables_dir), on_error="null", keep_source=True)


# The staging columns under their own names, and with units spelled as one word.
FEED_LAYOUTS = [STAGING_LAYOUT,
                [("UnitsSold" if source == "Units_Sold" else source, name, kind)
                 for source, name, kind in STAGING_LAYOUT]]


def multi_layout_staging(spark: SparkSession, tables_dir: str,
                         layouts: list[Layout] | None = None) -> DataFrame:
    """Stage feed files of several layouts, each through its own column mapping."""
    root = run_folder(spark, "layouts")
    staged, _ = stage_feed(landing(spark, tables_dir), f"{root}/source_cars", f"{root}/quarantine",
                           on_error="null", layouts=layouts or FEED_LAYOUTS, keep_source=True)
    return staged
