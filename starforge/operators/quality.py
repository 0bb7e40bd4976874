"""Data-quality checks over staging and the stored star.

Each check is one distributed aggregate: counts are taken in a single pass,
wide results are unpivoted afterwards, and nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import strict_integer
from starforge.schemas import STAGING_COLUMNS, StarSpec, SALES_STAR


def _unpivot(wide: DataFrame, names: list[str], value: str, name_col: str = "column_name"
             ) -> DataFrame:
    return wide.unpivot([], names, name_col, value)


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column with its NULL count, in one pass over the rows."""
    cols = cols or df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _unpivot(wide, cols, "null_count").select(
        "column_name", F.col("null_count").cast("bigint"))


def duplicate_rows(df: DataFrame, cols: list[str] | None = None,
                   count_as: str = "occurrences") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies."""
    cols = cols or df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_as))
              .where(F.col(count_as) > 1))


# Tasks that merge a profile's sketches before the last one does.
SLOTS = 256


def profile(df: DataFrame, typed_columns: list[tuple[str, str]] = STAGING_COLUMNS,
            lg_config_k: int = 14) -> DataFrame:
    """Row count, NULLs, approximate distinct count, least and greatest value.

    Distinct values are estimated with mergeable HyperLogLog sketches of
    ``2**lg_config_k`` buckets (relative standard error about 0.8% at the default),
    well within 5%.  Sketches combine in each map task, then in up to ``SLOTS``
    tasks, so the last one merges few of them however large the table is.  Numbers
    compare as numbers and are written as decimal text.
    """
    names = [n for n, _ in typed_columns]
    text = {n for n, t in typed_columns if t == "string"}
    first, last = [F.count(F.lit(1)).alias("_rows")], [F.sum("_rows").alias("_rows")]
    for n in names:
        # The sketch skips empty strings, which are values: count one if present.
        empty = (F.col(n) == "").cast("int") if n in text else F.lit(0)
        first += [F.count_if(F.col(n).isNull()).alias(f"{n}__nulls"),
                  F.hll_sketch_agg(F.col(n), lg_config_k).alias(f"{n}__sketch"),
                  F.max(empty).alias(f"{n}__empty"), F.min(n).alias(f"{n}__min"),
                  F.max(n).alias(f"{n}__max")]
        distinct = F.hll_sketch_estimate(F.hll_union_agg(f"{n}__sketch"))
        last += [F.sum(f"{n}__nulls").alias(f"{n}__nulls"),
                 (distinct + F.coalesce(F.max(f"{n}__empty"), F.lit(0))).alias(f"{n}__distinct"),
                 F.min(f"{n}__min").cast("string").alias(f"{n}__min"),
                 F.max(f"{n}__max").cast("string").alias(f"{n}__max")]
    slot = (F.spark_partition_id() % SLOTS).alias("_slot")
    wide = df.select(*names, slot).groupBy("_slot").agg(*first).agg(*last).fillna(0)
    stack = ", ".join(
        f"'{n}', `{n}__nulls`, `{n}__distinct`, `{n}__min`, `{n}__max`" for n in names)
    long = wide.selectExpr(
        "_rows", f"stack({len(names)}, {stack}) as (column_name, nulls, approx_distinct, "
                 "min_value, max_value)")
    return long.select("column_name", F.col("_rows").cast("bigint").alias("rows"),
                       F.col("nulls").cast("bigint"),
                       F.col("approx_distinct").cast("double"), "min_value", "max_value")


def date_conflicts(df: DataFrame) -> DataFrame:
    """Date IDs staged with two or more distinct (Day, Month, Year) triples."""
    rows = df.where(F.col("Date_ID").isNotNull())
    per_triple = rows.groupBy("Date_ID", "Day", "Month", "Year").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_triple.groupBy("Date_ID").agg(F.count(F.lit(1)).alias("variants"),
                                            F.sum("n").alias("row_count"))
    return out.where(F.col("variants") > 1).select(
        "Date_ID", F.col("variants").cast("bigint"), F.col("row_count").cast("bigint"))


def shared_names(df: DataFrame, name: str = "BranchName", key: str = "Branch_ID",
                 ids_as: str = "branch_ids") -> DataFrame:
    """Names carried by two or more distinct IDs, with their row counts."""
    rows = df.where(F.col(name).isNotNull() & F.col(key).isNotNull())
    per_pair = rows.groupBy(name, key).agg(F.count(F.lit(1)).alias("n"))
    out = per_pair.groupBy(name).agg(F.count(F.lit(1)).alias(ids_as),
                                     F.sum("n").alias("row_count"))
    return out.where(F.col(ids_as) > 1).select(
        name, F.col(ids_as).cast("bigint"), F.col("row_count").cast("bigint"))


def grain_duplicates(fact: DataFrame, star: StarSpec = SALES_STAR) -> DataFrame:
    """Fact grains held by more than one row, with their summed measures."""
    out = fact.groupBy(*star.keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(m).cast("bigint").alias(m) for m in star.measures])
    return out.where(F.col("row_count") > 1).select(
        *star.keys, F.col("row_count").cast("bigint"), *star.measures)


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame],
                star: StarSpec = SALES_STAR) -> DataFrame:
    """Per dimension, fact key values that are NULL or absent from the dimension.

    Fact rows are counted per key value first, so only distinct keys meet
    the dimension in an anti join.
    """
    parts = []
    for spec in star.dimensions:
        key = spec.surrogate_key
        counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        held = dims[spec.name].select(key).where(F.col(key).isNotNull())
        missing = counts.join(held, key, "left_anti")
        parts.append(missing.select(F.lit(spec.name).alias("dimension"),
                                    F.col(key).cast("bigint").alias("key_value"),
                                    F.col("fact_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def conversion_failures(df: DataFrame, typed_columns: list[tuple[str, str]] = STAGING_COLUMNS
                        ) -> DataFrame:
    """Per numeric column, non-NULL text values that do not convert strictly."""
    numeric = [(n, t) for n, t in typed_columns if t != "string"]
    wide = df.agg(*[F.count_if(F.col(n).isNotNull() & strict_integer(n, t).isNull()).alias(n)
                    for n, t in numeric])
    return _unpivot(wide, [n for n, _ in numeric], "bad_values")
