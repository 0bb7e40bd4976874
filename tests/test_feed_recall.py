"""Feed files taken back out of staging and the star; the small files are made up."""

import os
from datetime import datetime

import pandas as pd
import pytest

import feed_reference as ref
from oracle import compare, duck
from starforge.plans import feed_recall as recall
from starforge.plans.feed_jobs import landing
from starforge.plans.star_sql import INCREMENTAL_REFRESH_SQL

LINES = "source_file string, line_no long, landed_at timestamp, line string"


def test_recall_equals_a_load_without_the_last_file(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in landing(spark, tables).select("source_file", "line_no", "landed_at", "line")
            .distinct().collect()]
    _, last = max((r[2], r[0]) for r in rows)
    feed = pd.DataFrame([r[1:] for r in ref.read([r for r in rows if r[0] != last])[0]],
                        columns=ref.STAGING_NAMES)
    for name, kind in ref.TYPES.items():
        if kind != "string":
            feed[name] = feed[name].astype("Int64")
    con = duck(tables)
    con.register("feed", feed)
    con.execute(f"CREATE VIEW history AS SELECT * FROM read_parquet('{tables}/source_cars.parquet')")
    con.execute("CREATE OR REPLACE VIEW source_cars AS SELECT * FROM history UNION ALL BY NAME "
                "SELECT * FROM feed")
    ok, message = compare(recall.feed_recall(spark, tables), con, INCREMENTAL_REFRESH_SQL)
    assert ok, message


def landed(name, day, *sales):
    rows = [",".join(ref.STAGING_NAMES)] + [f"{b},D1,M-1,5,{u},{d},1,1,2020,{n},d,p" for b, u, d, n in sales]
    return [(name, i, datetime(2024, 1, day), line) for i, line in enumerate(rows, 1)]
