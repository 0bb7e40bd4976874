"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import written

__all__ = ["WORD", "first_texts", "in_slices", "unused", "word_count", "written"]

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each prefixed with underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        found.append(name)
    return found


def in_slices(of: Callable[..., pa.Array], rows: int = 256) -> Callable[..., pa.Array]:
    """``of`` as a function that handles a few rows of its arrays at a time.

    Spark hands over thousands of texts at once; what Python makes of them on the
    way to a result then takes memory for a few only.
    """
    def whole(first: pa.Array, *more: pa.Array) -> pa.Array:
        return pa.concat_arrays([of(*(a.slice(at, rows) for a in (first, *more)))
                                 for at in range(0, max(len(first), 1), rows)])

    return whole


def first_texts(texts: DataFrame, n: int, *by: str) -> DataFrame:
    """Of each group ``by``, the ``n`` distinct values of ``text`` that come first by hash.

    Only hashes are compared across the table, so copies of a text cost little.
    Hashes are spread evenly, so a group's number of them tells below which one its
    first ``n`` lie, with ample room; only those are put in order.
    """
    hashed = texts.select(*by, "text", F.xxhash64("text").alias("hash"))
    share = (2 * n + 100) / F.greatest(F.approx_count_distinct("hash"), F.lit(1))
    limits = written(hashed.groupBy(*by).agg(share.alias("share")), "hash-limits")
    near = F.col("hash") / F.lit(2.0 ** 64) + 0.5 <= F.col("share")
    first = (hashed.join(limits, list(by)) if by else hashed.crossJoin(F.broadcast(limits))
             ).where(near).select(*by, "hash").distinct()
    if by:
        place = F.row_number().over(Window.partitionBy(*by).orderBy("hash"))
        first = first.withColumn("place", place).where(F.col("place") <= n).drop("place")
    else:
        first = first.orderBy("hash").limit(n)
    return (hashed.join(F.broadcast(first), [*by, "hash"]).groupBy(*by, "hash")
            .agg(F.min("text").alias("text")).orderBy("hash", *by).select("text", *by))


def word_count(text: str | Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(WORD)), F.lit(0)).cast("long")
