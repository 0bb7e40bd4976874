"""Take feed files back out of staging and the star, as if they had never landed.

Staged feed rows keep the file they came from and are stored in parts by landing
day, so a recall rewrites the days of its files and no others.  In the star it
rewrites the date ranges of the grains that those files had reached: a grain takes
the sum of the rows left, or, if none is left, what it held before the load.

The star is mended first and staging last.  A recall that stops in between finds the
files' rows again and repeats the same steps; after a finished one nothing is left
to do.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.dimensions import latest_members
from starforge.operators.facts import (
    DATE_RANGE, batch_grains, of_grains, resolve_keys, touched_ranges, with_date_range)
from starforge.operators.feed import apply_mapping, classify_lines, mapped_strings
from starforge.operators.incremental import between_marks, read_mark
from starforge.operators.star_versions import star_version
from starforge.plans.common import staging
from starforge.plans.feed_jobs import landing
from starforge.plans.star_load import (
    StarLocations, current_dimensions, lay_out_fact, load_batch, merge_dimensions, refreshed_fact,
    register_star)
from starforge.schemas import SALES_STAR, STAGING_NAMES, STAGING_SCHEMA, StarSpec
from starforge.session import run_folder, written
from starforge.sources.store import TableStore

STAGED_FEED = "staged_feed"
LANDED_DAY = "landed_day"
_FILE = ["source_file", "landed_at"]
_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                        T.StructField("landed_at", T.TimestampType()), *STAGING_SCHEMA])


def staged_feed(store: TableStore, days: list | None = None) -> DataFrame:
    """Staged feed rows with their file; ``days`` limits them to files landed then."""
    return store.read_or_empty(STAGED_FEED, _SCHEMA, days)


def _landing_days(files: DataFrame) -> list:
    """The days on which files landed, one value for each day of the calendar at most."""
    return [r[0] for r in files.select(F.to_date("landed_at")).distinct().collect()]


def _replace_files(store: TableStore, files: DataFrame, rows: DataFrame | None = None) -> None:
    """Publish staging without the rows of ``files``, and with ``rows`` instead."""
    days = _landing_days(files)
    kept = staged_feed(store, days).join(files.select("source_file"), "source_file", "left_anti")
    kept = kept if rows is None else kept.unionByName(rows)
    store.write_parts(STAGED_FEED, kept.withColumn(LANDED_DAY, F.to_date("landed_at"))
                      .hint("rebalance", LANDED_DAY), LANDED_DAY, replacing=days)


def stage_files(lines: DataFrame, store: TableStore) -> None:
    """Stage landed files under their names; a file staged again replaces its own rows."""
    files = written(lines.select(*_FILE).distinct(), "landed-files")
    _replace_files(store, files, apply_mapping(mapped_strings(classify_lines(lines)), "null", keep=_FILE))


def recall_files(files: DataFrame, history: DataFrame, where: StarLocations, lo: str,
                 before: dict[str, str | None], star: StarSpec = SALES_STAR) -> None:
    """Remove ``files`` (source_file, landed_at) from staging and from the star.

    ``history`` holds the staged rows that came from no feed file.  ``lo`` and
    ``before`` are the mark and the :func:`star_version` from which the load of the
    files started.  Members that only these files named stay in their dimensions,
    without sales.
    """
    store = where.store
    spark, ids = store.spark, star.business_keys
    mark = read_mark(store, star.control_table)
    names = files.select("source_file")
    recalled = between_marks(
        staged_feed(store, _landing_days(files)).join(names, "source_file", "left_semi"),
        lo, mark, star.cursor)
    grains = written(recalled.select(*ids).distinct(), "recalled-grains")
    # One value for each day of the calendar at most.
    days = [r[0] for r in grains.select(star.cursor).distinct().collect()]
    if days:
        left = staged_feed(store).join(names, "source_file", "left_anti")
        left = between_marks(history.select(*STAGING_NAMES).unionByName(left.select(*STAGING_NAMES)),
                             lo, mark, star.cursor)
        is_recent = F.col(star.cursor) >= F.lit(min(days))

        def members_of(spec) -> DataFrame:
            """Members of the recalled rows with their latest name in other rows, or their old one.

            Rows before the first recalled day are read only for members without a later row.
            """
            touched = grains.select(spec.business_key).dropna().distinct()

            def latest_of(members: DataFrame, rows: DataFrame) -> DataFrame:
                return latest_members(rows.join(members, spec.business_key, "left_semi"), spec, star.cursor)

            latest = written(latest_of(touched, left.where(is_recent)), f"recent-{spec.name}")
            missing = touched.join(latest, spec.business_key, "left_anti")
            if not missing.isEmpty():
                latest = latest.unionByName(latest_of(missing, left.where(~is_recent)))
            if before[spec.table] is None:
                return latest
            old = spark.read.parquet(before[spec.table]).select(*latest.columns)
            return latest.unionByName(old.join(touched, spec.business_key, "left_semi")
                                      .join(latest, spec.business_key, "left_anti"))

        merge_dimensions(store, members_of, star,
                         [d for d in star.dimensions if d.attributes and not d.derived_from_key])
        _restore_grains(store, grains, left.where(F.col(star.cursor).isin(days)), before[star.fact_table], star)
        if where.catalog_schema:
            register_star(spark, store, where.catalog_schema, star)
    _replace_files(store, files)


def _restore_grains(store: TableStore, grains: DataFrame, left: DataFrame, before: str | None,
                    star: StarSpec) -> None:
    """Give ``grains`` the sums of the rows left, or else their fact rows of version ``before``."""
    dims = current_dimensions(store, star)
    keys = written(resolve_keys(grains, dims, star).select(*star.keys), "recalled-keys")
    ranges = touched_ranges(keys, star)
    sums = written(batch_grains(of_grains(left, grains, star.business_keys), dims, star)
                   .select(*star.fact_columns), "grains-left")
    now = store.read_or_empty(star.fact_table, star.fact_schema(), ranges)
    fact = of_grains(now, keys, star.keys, "left_anti").unionByName(sums)
    parts = store.parts(star.fact_table, before) if before else {}
    wanted = {None if r is None else str(r) for r in ranges}
    folders = [folder for part, folder in parts.items() if part in wanted]
    if folders:
        old = of_grains(store.spark.read.parquet(*folders), keys, star.keys)
        fact = fact.unionByName(of_grains(old, sums, star.keys, "left_anti").select(*star.fact_columns))
    store.write_parts(star.fact_table, with_date_range(fact, star), DATE_RANGE, replacing=ranges)


def feed_recall(spark: SparkSession, tables_dir: str, source_files: list[str] | None = None
                ) -> DataFrame:
    """Load history and all landed files, recall some, and return the fact with IDs.

    By default the file that landed last is recalled.
    """
    where = StarLocations.under(spark, run_folder(spark, "recall"), seed=tables_dir)
    store, lines, history = where.store, landing(spark, tables_dir), staging(spark, tables_dir)
    with ThreadPoolExecutor(max_workers=2) as pool:  # two tables that do not need each other
        for step in [pool.submit(stage_files, lines, store), pool.submit(lay_out_fact, store)]:
            step.result()
    lo, before = read_mark(store), star_version(store)
    load_batch(spark, history.select(*STAGING_NAMES).unionByName(
        staged_feed(store).select(*STAGING_NAMES)), where)
    landed = lines.select(*_FILE).distinct()
    files = (landed.orderBy(F.desc("landed_at"), F.desc("source_file")).limit(1)
             if source_files is None else landed.where(F.col("source_file").isin(source_files)))
    recall_files(written(files, "files-to-recall"), history, where, lo, before)
    return refreshed_fact(where)
