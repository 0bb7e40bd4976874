"""From landed feed files to the loaded star, in one run.

Each file counts once: a table of the files seen so far, with their fingerprints,
tells which files a run can skip and which new ones repeat a file already staged,
whatever their landing time.  It is written after the rows, so a run that stops
before stages the same files again into the same folder, and no row counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.feed_audit import fingerprints, repeated_files
from starforge.plans.common import staging
from starforge.plans.feed_jobs import landing, stage_feed
from starforge.plans.star_load import LoadResult, StarLocations, load_batch, refreshed_fact
from starforge.schemas import STAGING_NAMES, STAGING_SCHEMA
from starforge.session import run_folder, written

SEEN_FILES = "seen_files"
# Up to so many new files are named in a filter that the scan itself can apply.
NAMED_FILES = 1000


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the given files (one column, source_file)."""
    names = [row["source_file"] for row in files.limit(NAMED_FILES + 1).collect()]
    if len(names) <= NAMED_FILES:
        return lines.where(F.col("source_file").isin(names))
    return lines.join(files, "source_file", "left_semi")


def stage_new_files(lines: DataFrame, where: StarLocations, staging_root: str) -> DataFrame:
    """Stage the files that no earlier run has seen; return all rows staged so far."""
    spark, store = lines.sparkSession, where.store
    seen = store.read(SEEN_FILES)
    names = lines.select("source_file").distinct()
    if seen is not None:
        names = names.join(seen, "source_file", "left_anti")
    names = written(names, "new-files")
    folder = f"{staging_root.rstrip('/')}/source_cars"
    if not names.isEmpty():
        prints = written(fingerprints(lines_of(lines, names)), "file-prints")
        staged = None if seen is None else seen.where("staged").drop("staged")
        copies = repeated_files(lines, prints, staged).select("source_file", F.lit(True).alias("copy"))
        new = written(prints.join(copies, "source_file", "left")
                      .withColumn("staged", F.col("copy").isNull()).drop("copy"), "files-to-stage")
        load = "first" if seen is None else store.current_path(SEEN_FILES).rpartition("/")[2]
        stage_feed(lines_of(lines, new.where("staged").select("source_file")), folder,
                   f"{staging_root.rstrip('/')}/quarantine", "null", load_id=f"after-{load}")
        store.write(SEEN_FILES, new if seen is None else new.unionByName(seen))
    if store.read(SEEN_FILES) is None:
        return spark.createDataFrame([], STAGING_SCHEMA)
    return spark.read.parquet(folder).select(*STAGING_NAMES)


def load_landed(spark: SparkSession, lines: DataFrame, history: DataFrame, where: StarLocations,
                staging_root: str) -> LoadResult:
    """Stage new landed files beside ``history`` and load what lies above the mark."""
    staged = stage_new_files(lines, where, staging_root)
    return load_batch(spark, history.select(*STAGING_NAMES).unionByName(staged), where)


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the landed files through staging into the star; return the fact with IDs."""
    root = run_folder(spark, "daily")
    where = StarLocations.under(spark, root, seed=tables_dir)
    load_landed(spark, landing(spark, tables_dir), staging(spark, tables_dir), where,
                f"{root}/staging")
    return refreshed_fact(where)
