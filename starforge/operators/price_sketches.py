"""Quantiles of revenue per unit for any span of days, from stored daily sketches.

A day's values of a category become one quantile sketch of bounded size.  Sketches
merge without losing accuracy, so a span is answered from its days' sketches alone,
and new days are added without reading older rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With this size a quantile's rank is off by less than half a percent.
SKETCH_SIZE = 1000


def daily_prices(silver: DataFrame) -> DataFrame:
    """One row per Date_ID and Model_category: its number of priced rows and their sketch."""
    priced = silver.where("Date_ID is not null and RevPerUnit is not null")
    return priced.groupBy("Date_ID", "Model_category").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.kll_sketch_agg_double("RevPerUnit", SKETCH_SIZE).alias("prices"))


def price_quantiles(daily: DataFrame, first: str | None = None, last: str | None = None
                    ) -> DataFrame:
    """Median and 95th percentile per category over the days ``first`` to ``last``, both included."""
    if first is not None:
        daily = daily.where(F.col("Date_ID") >= first)
    if last is not None:
        daily = daily.where(F.col("Date_ID") <= last)
    merged = daily.groupBy("Model_category").agg(
        F.sum("priced_rows").alias("priced_rows"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select("Model_category", "priced_rows", *[
        F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name)
        for name, q in (("median", 0.5), ("p95", 0.95))])
