"""Physical-plan properties: cursor filters reach the Parquet scan, scans read
only the needed columns, and no job evaluates Python per row."""

import os

import pytest

from starforge.plans import feed_jobs, staging_jobs, star_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_bounds_are_pushed_to_the_scan(spark, data_root):
    text = plan(staging_jobs.cursor_range_filter(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(Date_ID), GreaterThan(Date_ID,DT02200)" in text
    assert "LessThanOrEqual(Date_ID,DT02300)" in text


def test_report_reads_only_its_columns(spark, data_root):
    text = plan(staging_jobs.units_by_year_branch(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<Units_Sold:bigint,Year:int,BranchName:string>" in text


@pytest.mark.parametrize("job", [
    staging_jobs.units_by_year_branch, staging_jobs.fact_grain_rollup, star_jobs.fact_star_join,
    star_jobs.dim_key_lookup, star_jobs.branch_performance, feed_jobs.map_and_cast,
    feed_jobs.feed_file_audit, feed_jobs.late_feed_lines, feed_jobs.redelivered_files,
    feed_jobs.schema_check])
def test_no_python_in_plans(spark, data_root, job):
    text = plan(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_profile_estimates_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F
    tables = os.path.join(data_root, "sf0.01")
    prof = {r["column_name"]: r for r in staging_jobs.feed_profile(spark, tables).collect()}
    df = spark.read.parquet(os.path.join(tables, "source_cars.parquet"))
    exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
    total = df.count()
    for c in df.columns:
        assert abs(prof[c]["approx_distinct"] - exact[c]) <= 0.05 * exact[c]
        assert prof[c]["rows"] == total
        assert prof[c]["nulls"] == df.where(F.col(c).isNull()).count()


LINES = "source_file string, line_no long, landed_at timestamp, line string"


@pytest.fixture
def no_small_tables(spark):
    """Spark sends no table to the tasks on its own account, as with tables too large for that."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, old)


def test_lines_do_not_move_to_their_headers(spark, no_small_tables):
    from starforge.operators.feed import classify_lines

    lines = spark.createDataFrame([("a.csv", 1, None, "x"), ("a.csv", 2, None, "1")], LINES)
    text = plan(classify_lines(lines))
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_only_touched_grains_are_summed_with_all_their_rows(spark):
    from pyspark.sql import functions as F
    from starforge.operators.facts import touched_grains
    from starforge.schemas import SALES_STAR

    ids = SALES_STAR.business_keys
    rows = spark.createDataFrame(
        [(*key, revenue, 1, new) for key, revenue, new in [
            (("a",) * 4, 1, False), (("a",) * 4, 2, True), (("b",) * 4, 4, False),
            ((None,) * 4, 8, False), ((None,) * 4, 16, True)]],
        ", ".join(f"{i} string" for i in ids) + ", Revenue long, Units_Sold long, new boolean")
    dims = {d.name: spark.createDataFrame([("a", 1), ("b", 2)], f"{d.business_key} string, {d.surrogate_key} long")
            for d in SALES_STAR.dimensions}
    got = touched_grains(rows, F.col("new"), dims).collect()
    assert sorted((r["Revenue"], r["dim_date_key"]) for r in got) == [(3, 1), (24, None)]
