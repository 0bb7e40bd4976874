"""Type-1 dimensions with stable surrogate keys.

A load takes the batch's members (one row per non-NULL business key, with
the attributes of its latest row), looks up their stored keys, gives new
members keys above the stored maximum, and upserts the result on the
surrogate key.  Stored members keep their keys forever; batch attributes
overwrite stored ones; nothing is deleted and no history is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import prefix_before
from starforge.operators.keys import assign_keys
from starforge.schemas import CURSOR, DimensionSpec


def distinct_members(df: DataFrame, business_key: str, attributes: list[str]) -> DataFrame:
    """Distinct (business key, attributes) rows; NULL counts as a value."""
    return df.select(business_key, *attributes).distinct()


def latest_members(df: DataFrame, spec: DimensionSpec, cursor: str = CURSOR) -> DataFrame:
    """One row per non-NULL business key with the attributes of its latest row.

    Latest means the greatest cursor, ties going to the greatest attributes
    with NULL lowest: the maximum of a struct of both.  The cursors, one for each
    day of the calendar, are numbered first: Spark sorts all rows to find the greatest
    text, but finds the greatest number of each key and name in a hash table.  Map
    tasks then shuffle one row per key and name, so a key that carries a large share
    of the rows never reaches one task whole.
    """
    bk = spec.business_key
    rows = df.where(F.col(bk).isNotNull())
    if spec.derived_from_key:
        members = rows.select(bk).distinct()
        return members.select(bk, prefix_before(bk).alias(spec.attributes[0]))
    if not spec.attributes:
        return rows.select(bk).distinct()
    attrs = list(spec.attributes)
    days = df.select(cursor).distinct().withColumn("_day", F.row_number().over(Window.orderBy(cursor)))
    names = (rows.select(bk, cursor, *attrs).join(F.broadcast(days), cursor, "left")
             .groupBy(bk, *attrs).agg(F.max("_day").alias("_day")))
    latest = F.max(F.struct("_day", *attrs)).alias("_latest")
    return names.groupBy(bk).agg(latest).select(
        bk, *[F.col("_latest")[a].alias(a) for a in attrs])


def lookup_keys(members: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Attach the stored surrogate key, or NULL, to each incoming member."""
    stored = dim.select(spec.business_key, spec.surrogate_key)
    return members.join(stored, spec.business_key, "left")


def existing_members(lookup: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members that found a key: new attributes with the old key."""
    return lookup.where(F.col(spec.surrogate_key).isNotNull())


def new_members(lookup: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members that found no key, without the key column."""
    return lookup.where(F.col(spec.surrogate_key).isNull()).drop(spec.surrogate_key)


def max_key(dim: DataFrame, key: str) -> DataFrame:
    """One row: the greatest surrogate key, 0 for an empty dimension."""
    return dim.agg(F.coalesce(F.max(F.col(key).cast("bigint")), F.lit(0).cast("bigint"))
                   .alias("max_key"))


def key_base(dim: DataFrame, key: str) -> int:
    return int(max_key(dim, key).first()["max_key"])


def key_base_and_count(dim: DataFrame, new: DataFrame, key: str) -> tuple[int, int]:
    """The greatest stored key (0 if none) and the number of new members, in one job."""
    stored = dim.select(F.col(key).cast("bigint").alias("_k"), F.lit(0).alias("_new"))
    incoming = new.select(F.lit(None).cast("bigint").alias("_k"), F.lit(1).alias("_new"))
    row = stored.unionByName(incoming).agg(
        F.coalesce(F.max("_k"), F.lit(0).cast("bigint")).alias("base"),
        F.coalesce(F.sum("_new"), F.lit(0)).alias("n")).first()
    return int(row["base"]), int(row["n"])


def combine(new: DataFrame, existing: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Newly keyed and existing members: the merge source of the dimension."""
    cols = spec.columns
    return new.select(*cols).unionByName(existing.select(*cols))


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Type-1 upsert on ``key``: matches are overwritten, the rest inserted.

    Target rows whose key matches no source row stay unchanged.
    """
    cols = target.columns
    kept = target.join(source.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(source.select(*cols))


def merge_source(members: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keyed members of a batch: stored keys for known IDs, fresh keys for new ones."""
    lookup = lookup_keys(members, dim, spec)
    existing = existing_members(lookup, spec)
    if spec.derived_from_key:
        # Derived attributes of stored members stay as stored.
        existing = (existing.select(spec.business_key, spec.surrogate_key)
                    .join(dim.select(*spec.columns).drop(spec.surrogate_key),
                          spec.business_key))
    fresh = new_members(lookup, spec).select(spec.business_key, *spec.attributes)
    base, n = key_base_and_count(dim, fresh, spec.surrogate_key)
    new = assign_keys(fresh, spec.business_key, spec.surrogate_key, base, count=n)
    return combine(new, existing, spec)


def merge_dimension(members: DataFrame, dim: DataFrame, spec: DimensionSpec
                    ) -> tuple[DataFrame, DataFrame]:
    """Merge a batch's members into a stored dimension.

    Returns ``(merged dimension, merge source)``.
    """
    source = merge_source(members, dim, spec)
    merged = upsert(dim.select(*spec.columns), source, spec.surrogate_key)
    return merged, source
