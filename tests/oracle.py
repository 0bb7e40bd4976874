"""Compare a Spark job's rows with a reference SQL query run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["source_cars", "water_table", "gold_dim_branch", "gold_dim_dealer", "gold_dim_model",
          "gold_dim_date", "gold_factsales", "landing_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got_rows = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    want_rows = rel.fetchall()
    got_cols = list(spark_df.columns)
    want_cols = list(rel.columns)
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    g, w = bag(got_rows), bag(want_rows)
    if g == w:
        return True, f"{len(got_rows)} rows"
    extra = list((g - w).items())[:3]
    missing = list((w - g).items())[:3]
    return False, (f"got {len(got_rows)} want {len(want_rows)}; extra {extra}; "
                   f"missing {missing}")
