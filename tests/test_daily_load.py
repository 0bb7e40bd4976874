"""From landed lines to the star: layouts as data, repeated files, stops and reruns."""

import os
from collections import Counter

import pandas as pd
import pytest

import feed_reference as ref
from oracle import compare, duck
from starforge.operators.feed import STAGING_LAYOUT, staged_columns, staged_rows
from starforge.plans import daily_load as daily
from starforge.plans import feed_jobs
from starforge.plans.star_sql import INCREMENTAL_REFRESH_SQL

LINES = "source_file string, line_no long, landed_at timestamp, line string"


def _parsed(lines, spark):
    """Staged rows of every file but later copies of another, read in plain Python."""
    rows = [tuple(r) for r in lines.select("source_file", "line_no", "landed_at", "line").collect()]
    content, landed = {}, {}
    for file, number, at, line in rows:
        content.setdefault(file, set()).add((number, line))
        landed[file] = at
    originals = {}
    for file in sorted(content, key=lambda f: (landed[f], f)):
        originals.setdefault(frozenset(content[file]), file)
    kept = set(originals.values())
    return [r[1:] for r in ref.read([r for r in rows if r[0] in kept])[0]]


def test_daily_load_equals_loading_history_and_feed_at_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    feed = pd.DataFrame(_parsed(feed_jobs.landing(spark, tables), spark), columns=ref.STAGING_NAMES)
    for name, kind in ref.TYPES.items():
        if kind != "string":
            feed[name] = feed[name].astype("Int64")
    con = duck(tables)
    con.register("feed", feed)
    con.execute(f"CREATE VIEW history AS SELECT * FROM read_parquet('{tables}/source_cars.parquet')")
    con.execute("CREATE OR REPLACE VIEW source_cars AS SELECT * FROM history UNION ALL BY NAME "
                "SELECT * FROM feed")
    ok, message = compare(daily.daily_load(spark, tables), con, INCREMENTAL_REFRESH_SQL)
    assert ok, message


def test_layouts_map_source_names_to_staging_columns(spark):
    # made-up landed files in three layouts, one of them unknown
    own = [("shop", "Branch_ID", "string"), ("takings", "Revenue", "bigint"),
           ("till", "Till", "int")]
    files = {"usual": [",".join(ref.STAGING_NAMES), "B1,D1,M-1,5,2,DT00001,1,1,2020,b,d,p"],
             "shops": ["till,shop,takings", "7,B2,90", "8,B3,x", "1,2", "till,shop,takings"],
             "odd": ["what", "ever"]}
    lines = spark.createDataFrame([(f, i + 1, None, text) for f, texts in files.items()
                                   for i, text in enumerate(texts)], LINES)
    found = staged_rows(lines, "null", keep_source=True, layouts=[STAGING_LAYOUT, own])
    assert found.columns == ["source_file", *ref.STAGING_NAMES, "Till"]
    got = {(r.source_file, r.Branch_ID, r.Revenue, r.Till, r.Date_ID) for r in found.collect()}
    assert got == {("usual", "B1", 5, None, "DT00001"), ("shops", "B2", 90, 7, None),
                   ("shops", "B3", None, 8, None)}
    with pytest.raises(ValueError):
        staged_columns([STAGING_LAYOUT, [("x", "Revenue", "int")]])


def test_second_layout_reads_files_that_spell_units_as_one_word(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    lines = feed_jobs.landing(spark, tables)
    rows = [(r.source_file, r.line_no, r.landed_at,
             r.line.replace("UnitsSold", "Units_Sold") if r.line_no == 1 else r.line)
            for r in lines.collect()]
    spelled = {r.source_file for r in lines.where("line_no = 1").collect() if "UnitsSold" in r.line}
    want = Counter(ref.read(rows)[0])
    got = Counter(tuple(r) for r in feed_jobs.multi_layout_staging(spark, tables).collect())
    # A header repeated in a renamed file still has the old spelling here.
    differing = {r[0] for r in (want - got) + (got - want)}
    assert differing <= spelled


def test_parsing_moves_no_lines(spark, data_root):
    lines = feed_jobs.landing(spark, os.path.join(data_root, "sf0.01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")
    try:
        plan = staged_rows(lines, "null")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
