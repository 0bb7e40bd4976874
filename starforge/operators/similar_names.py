"""Names that are probably one name spelt in two ways.

Two names at most ``n`` edits apart become equal when up to ``n`` characters are
deleted from each.  So names meet on what is left after such deletions, and only
those that meet are compared: every close pair is found without comparing all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_deleted(text: Column) -> Column:
    """``text`` without its first, second, ... character (code point); none if it is empty."""
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0)
    return F.transform(places, lambda i: F.concat(
        F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def deletions(text: Column, edits: int) -> Column:
    """Everything that is left of ``text`` after deleting up to ``edits`` characters."""
    def further(found: Column, _: int) -> Column:
        return F.array_distinct(F.concat(found, F.flatten(F.transform(found, _one_deleted))))

    return reduce(further, range(edits), F.array(text))


def similar_names(rows: DataFrame, name: str = "BranchName", key: str = "Branch_ID",
                  edits: int = 2) -> DataFrame:
    """Pairs of distinct names at most ``edits`` edits apart, with their rows and shared keys.

    Outer spaces do not count as edits.  Blank and NULL names are left out.
    """
    per_key = rows.where(F.trim(name) != "").groupBy(F.col(name).alias("name"), key).agg(
        F.count(F.lit(1)).alias("rows"))
    names = per_key.groupBy("name").agg(F.sum("rows").alias("rows"))
    short = names.select("name", F.trim("name").alias("short"))
    near = short.select("name", "short", F.explode(deletions(F.col("short"), edits)).alias("left"))
    a = near.select(F.col("name").alias("name_a"), F.col("short").alias("short_a"), "left")
    b = near.select(F.col("name").alias("name_b"), F.col("short").alias("short_b"), "left")
    pairs = (a.join(b, "left").where("name_a < name_b").drop("left").distinct()
             .withColumn("edit_distance", F.levenshtein("short_a", "short_b"))
             .where(F.col("edit_distance") <= edits))

    keys = per_key.where(F.col(key).isNotNull())
    shared = (pairs.join(keys.select(F.col("name").alias("name_a"), key), "name_a")
              .join(keys.select(F.col("name").alias("name_b"), key), ["name_b", key])
              .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared")))
    return (pairs.join(names.select(F.col("name").alias("name_a"), F.col("rows").alias("rows_a")),
                       "name_a")
            .join(names.select(F.col("name").alias("name_b"), F.col("rows").alias("rows_b")),
                  "name_b")
            .join(shared, ["name_a", "name_b"], "left")
            .select("name_a", "name_b", "edit_distance", "rows_a", "rows_b",
                    F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared_branches")))
