"""High-water-mark extraction.

The mark is the greatest cursor (``Date_ID``) already loaded.  Cursor bounds
are fetched once as scalars and then applied as literal predicates, so they
reach the Parquet scan as pushed filters.  Cursors compare as binary strings,
which orders the fixed-width ``DTnnnnn`` IDs by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.schemas import CONTROL_SCHEMA, CURSOR, MARK_COLUMN, SEED_MARK
from starforge.sources.store import TableStore


def between_marks(df: DataFrame, lo: str | None, hi: str | None = None,
                  cursor: str = CURSOR, include_hi: bool = True) -> DataFrame:
    """Rows with ``lo < cursor <= hi`` (``< hi`` when ``include_hi`` is false).

    A missing bound is open; a NULL cursor never passes.
    """
    c = F.col(cursor)
    cond: Column = c.isNotNull()
    if lo is not None:
        cond = cond & (c > F.lit(lo))
    if hi is not None:
        cond = cond & ((c <= F.lit(hi)) if include_hi else (c < F.lit(hi)))
    return df.where(cond)


def max_cursor(df: DataFrame, cursor: str = CURSOR, alias: str = "max_date") -> DataFrame:
    """One row: the greatest non-NULL cursor, NULL when there is none."""
    return df.agg(F.max(cursor).alias(alias))


def min_cursor(df: DataFrame, cursor: str = CURSOR, alias: str = "min_date") -> DataFrame:
    """One row: the least non-NULL cursor, NULL when there is none."""
    return df.agg(F.min(cursor).alias(alias))


def pending_rows(df: DataFrame, lo: str, cursor: str = CURSOR) -> DataFrame:
    """One row: how many rows lie above the mark, each copy counted."""
    return between_marks(df, lo, None, cursor).agg(F.count(F.lit(1)).alias("pending_rows"))


def cursor_bounds(df: DataFrame, cursor: str = CURSOR) -> tuple[str | None, str | None]:
    """Least and greatest cursor in one pass, as driver-side scalars."""
    row = df.agg(F.min(cursor).alias("lo"), F.max(cursor).alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def read_mark(store: TableStore, table: str = "water_table", seed: str = SEED_MARK) -> str:
    """The last loaded cursor; the control table is created with ``seed`` if missing or empty."""
    df = store.read(table)
    row = None if df is None else df.where(F.col(MARK_COLUMN).isNotNull()).agg(
        F.max(MARK_COLUMN).alias("m")).first()
    if row is None or row["m"] is None:
        write_mark(store, seed, table)
        return seed
    return row["m"]


def write_mark(store: TableStore, mark: str, table: str = "water_table") -> None:
    store.write(table, store.spark.createDataFrame([(mark,)], CONTROL_SCHEMA).coalesce(1))


def next_mark(old: str | None, batch_max: str | None) -> str | None:
    """The mark after a load: never lower, never NULL while a value exists."""
    if batch_max is None:
        return old
    if old is None:
        return batch_max
    return max(old, batch_max, key=lambda s: s.encode("utf-8"))


def advance_mark(store: TableStore, batch_max: str | None, table: str = "water_table",
                 old: str | None = None) -> str:
    """Publish ``greatest(stored mark, batch_max)`` as a new control-table version.

    ``old`` is the stored mark when the caller already holds it.  Call this
    only after every other write of the load has succeeded.
    """
    if old is None:
        old = read_mark(store, table)
    new = next_mark(old, batch_max)
    if new != old:
        write_mark(store, new, table)
    return new


def extract_increment(staging: DataFrame, lo: str, cursor: str = CURSOR,
                      include_hi: bool = True, hi: str | None = None
                      ) -> tuple[DataFrame, str | None]:
    """The staged rows above ``lo`` up to the current greatest cursor, and that bound.

    ``hi`` is fixed once before the rows are read, so rows staged meanwhile
    wait for the next load.  No rows when ``hi`` is NULL or not above ``lo``.
    """
    if hi is None:
        hi = staging.agg(F.max(cursor).alias("hi")).first()["hi"]
    if hi is None or next_mark(lo, hi) == lo:
        return staging.limit(0), hi
    return between_marks(staging, lo, hi, cursor, include_hi), hi


def mark_frame(spark: SparkSession, mark: str) -> DataFrame:
    return spark.createDataFrame([(mark,)], CONTROL_SCHEMA)
