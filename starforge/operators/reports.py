"""Business reports over silver and the stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import ratio
from starforge.operators.keys import assign_keys
from starforge.operators.levels import sums_at_every_level
from starforge.operators.transform import SILVER_NAMES
from starforge.schemas import DimensionSpec
from starforge.session import written


def units_by_year_branch(silver: DataFrame) -> DataFrame:
    """Total units per (Year, BranchName), in the report's total order.

    Branches sharing a name are merged; NULL is a group of its own; the sum
    is NULL when a group has no units.
    """
    report = silver.groupBy("Year", "BranchName").agg(
        F.sum("Units_Sold").cast("bigint").alias("Total_Units"))
    return report_sort(report)


def report_order() -> list:
    """Year ascending, Total_Units descending, BranchName ascending (binary).

    NULL comes first in Year and BranchName and last in Total_Units.
    """
    return [F.col("Year").asc_nulls_first(), F.col("Total_Units").desc_nulls_last(),
            F.col("BranchName").asc_nulls_first()]


def report_sort(report: DataFrame) -> DataFrame:
    return report.orderBy(*report_order())


def report_positions(report: DataFrame) -> DataFrame:
    """Each report row with its 1-based place in the total order.

    (Year, BranchName) is unique in the report, so the order is total and the
    positions are numbered like dense keys: in one sorted task for a report of
    ordinary size, by range partitions with offsets for a very large one.
    """
    return assign_keys(report, report_order(), "position", 0)


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a total order: every column ascending, NULL first.

    Spark plans this as a top-k (``TakeOrderedAndProject``): each task keeps
    its best ``n`` rows, so no full sort happens.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def silver_preview(silver: DataFrame, n: int = 10) -> DataFrame:
    return preview(silver.select(*SILVER_NAMES), n)


def performance(fact: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Revenue, units and revenue per unit per member of one dimension.

    Fact rows are summed per surrogate key first (a map-side combine that
    collapses hot keys), and only the per-key sums meet the dimension.  Keys
    that are NULL or unknown to the dimension form one row with NULL
    business columns.  The ratio divides the sums, never averages ratios.
    """
    key = spec.surrogate_key
    per_key = fact.groupBy(key).agg(F.sum("Revenue").alias("Revenue"),
                                    F.sum("Units_Sold").alias("Units_Sold"))
    members = dim.select(key, spec.business_key, *spec.attributes)
    joined = per_key.join(members, key, "left")
    out = joined.groupBy(spec.business_key, *spec.attributes).agg(
        F.sum("Revenue").cast("bigint").alias("Revenue"),
        F.sum("Units_Sold").cast("bigint").alias("Units_Sold"))
    return out.select(spec.business_key, *spec.attributes, "Revenue", "Units_Sold",
                      ratio("Revenue", "Units_Sold").alias("RevPerUnit"))


def sales_by_month_category(silver: DataFrame) -> DataFrame:
    """Revenue, units and revenue per unit per (Year, Month, Model_category).

    The ratio divides the sums; groups follow the calendar the rows were sent
    with, NULL forming its own group.
    """
    out = silver.groupBy("Year", "Month", "Model_category").agg(
        F.sum("Revenue").cast("bigint").alias("Revenue"),
        F.sum("Units_Sold").cast("bigint").alias("Units_Sold"))
    return out.select("Year", "Month", "Model_category", "Revenue", "Units_Sold",
                      ratio("Revenue", "Units_Sold").alias("RevPerUnit"))


def name_history(rows: DataFrame, key: str = "Branch_ID", name: str = "BranchName"
                 ) -> DataFrame:
    """Every name a member was sent with, with the first and last Date_ID and row count.

    A type-1 dimension keeps only the latest name; this recovers the renames
    from staging.  Rows without a key or a Date_ID are left out.
    """
    dated = rows.where(F.col(key).isNotNull() & F.col("Date_ID").isNotNull())
    return dated.groupBy(key, name).agg(
        F.min("Date_ID").alias("first_date_id"), F.max("Date_ID").alias("last_date_id"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"))


def top_by_year(rows: DataFrame, key: str = "Model_ID", n: int = 5) -> DataFrame:
    """The ``n`` members with the greatest revenue in each year, ties by key.

    Rows are summed per (Year, member) first, so each year's ranking window
    holds one row per member, not one per sale.
    """
    per = rows.groupBy("Year", key).agg(F.sum("Revenue").cast("bigint").alias("Revenue"))
    w = Window.partitionBy("Year").orderBy(F.col("Revenue").desc_nulls_last(),
                                           F.col(key).asc_nulls_first())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= n).select("Year", "rank", key, "Revenue")


def sales_cube(silver: DataFrame, levels: tuple[str, ...] = ("Year", "Model_category", "Branch_ID",
                                                             "Dealer_ID")) -> DataFrame:
    """Rows, revenue, units and revenue per unit for every subset of ``levels``.

    ``grouped_by`` names the subset; columns outside it are NULL.  Rows are summed
    at the finest level first, and each other level from a smaller one above it.
    """
    finest = silver.groupBy(*levels).agg(
        F.count(F.lit(1)).alias("sale_rows"), F.sum("Revenue").alias("Revenue"),
        F.sum("Units_Sold").alias("Units_Sold"))
    sums = sums_at_every_level(finest, levels, ("sale_rows", "Revenue", "Units_Sold"))
    # The grand total of no rows is no row.
    return sums.where("sale_rows is not null").select(
        "grouped_by", *levels, "sale_rows", "Revenue", "Units_Sold",
        ratio("Revenue", "Units_Sold").alias("RevPerUnit"))


def year_over_year(rows: DataFrame, members: dict[str, str]) -> DataFrame:
    """Monthly revenue and units of each member beside those of the same month a year earlier.

    ``members`` maps a dimension's name to its ID column.  A member is listed for
    a month in which it has rows or had some a year earlier, up to the latest
    month of ``rows``.
    """
    rows = rows.where("Year is not null and Month is not null")
    latest = rows.agg(F.max(F.struct("Year", "Month")).alias("m")).select("m.*").first()
    ids = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("member_id"))
                    for d, c in members.items()])
    month = ["dimension", "member_id", "Year", "Month"]
    sums = (rows.select("Year", "Month", "Revenue", "Units_Sold", F.inline(ids))
            .where("member_id is not null")
            .groupBy(*month).agg(F.sum("Revenue").alias("Revenue"),
                                 F.sum("Units_Sold").alias("Units_Sold")))
    sums = written(sums, "monthly-sums")
    year, last = latest["Year"] or 0, latest["Month"] or 0
    # Only months that a year later are not past the latest one have a successor.
    before = sums.where((F.col("Year") < year - 1)
                        | ((F.col("Year") == year - 1) & (F.col("Month") <= last)))
    nothing = F.lit(None).cast("bigint")
    both = sums.select(*month, "Revenue", "Units_Sold", nothing.alias("prior_revenue"),
                       nothing.alias("prior_units")).union(before.select(
        "dimension", "member_id", (F.col("Year") + 1).alias("Year"), "Month", nothing, nothing,
        "Revenue", "Units_Sold"))
    measures = ["Revenue", "prior_revenue", "Units_Sold", "prior_units"]
    return (both.groupBy(*month).agg(*[F.max(m).alias(m) for m in measures])
            .withColumn("revenue_change",
                        ratio(F.col("Revenue") - F.col("prior_revenue"), "prior_revenue")))
