"""Staging tables in a SQL database over JDBC.

Reads are split into parallel cursor ranges: one predicate per range, the
ranges covering the cursor without gap or overlap, so the result does not
depend on how many ranges are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def cursor_predicates(cursor: str, lo: str | None, bounds: list[str],
                      mark: str = '"') -> list[str]:
    """Predicates for the ranges ``(lo, b1], (b1, b2], ..., (bn, +inf)``.

    Spark creates columns with quoted names, so the cursor's name is quoted
    too, with ``mark`` (a backtick for some databases).

    ``bounds`` are split points in ascending order.  Every non-NULL cursor
    above ``lo`` satisfies exactly one predicate; NULL satisfies none.
    """
    cursor = f"{mark}{cursor.replace(mark, 2 * mark)}{mark}"
    edges = sorted(set(b for b in bounds if lo is None or b > lo))
    lows: list[str | None] = [lo, *edges]
    highs: list[str | None] = [*edges, None]
    preds = []
    for a, b in zip(lows, highs):
        parts = [f"{cursor} IS NOT NULL"]
        if a is not None:
            parts.append(f"{cursor} > {_quote(a)}")
        if b is not None:
            parts.append(f"{cursor} <= {_quote(b)}")
        preds.append(" AND ".join(parts))
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, cursor: str = "Date_ID",
              lo: str | None = None, bounds: list[str] | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read the rows of ``table`` whose cursor lies above ``lo``, in parallel ranges."""
    preds = cursor_predicates(cursor, lo, bounds or [])
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None) -> None:
    """Append all rows to ``table`` with no key check, creating it when missing.

    A new table gets the database's own types for Spark's, which hold text of
    any length, unless ``column_types`` declares others.
    """
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
