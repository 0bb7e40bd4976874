"""Branches over the days of the calendar: names as of a day, gaps, unusual days, forecasts.

Rows are first reduced to one per branch and day.  A branch then has as many rows
as the calendar has days, however much it sells, so windows over its days stay
small for the largest branch too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import trim_spaces_to_null
from starforge.session import written

BRANCH, DATE, NAME = "Branch_ID", "Date_ID", "BranchName"


def numbered_days(rows: DataFrame) -> DataFrame:
    """The rows with a branch and a Date_ID of ``DT`` and five digits, and its number as ``day``."""
    return (rows.where(F.col(BRANCH).isNotNull() & F.col(DATE).rlike(r"^DT[0-9]{5}\z"))
            .withColumn("day", F.substring(DATE, 3, 5).cast("int")))


def date_id(day: Column) -> Column:
    return F.format_string("DT%05d", day)


def names_at(sales: DataFrame, staged: DataFrame) -> DataFrame:
    """``sales`` with ``name_at_sale``, the branch's staged name as of the sale's Date_ID.

    That is the name of the latest staged row dated at or before the sale, or else
    the earliest name known; of one day's names the greatest counts.  Outer spaces
    are dropped and blank names are no names.  Without any, or without a Date_ID,
    it is the sale's own BranchName.

    The days of sales and of names are put in order and each name is carried
    forward to the next, so no sale meets more than one name.
    """
    named = (staged.select(BRANCH, DATE, trim_spaces_to_null(NAME).alias("name")).dropna()
             .groupBy(BRANCH, DATE).agg(F.max("name").alias("name")))
    asked = sales.select(BRANCH, DATE, F.lit(None).cast("string").alias("name")).dropna(
        subset=[BRANCH, DATE]).distinct()
    days = named.unionByName(asked).groupBy(BRANCH, DATE).agg(F.max("name").alias("name"))
    order = Window.partitionBy(BRANCH).orderBy(DATE)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    as_of = days.select(BRANCH, DATE, F.coalesce(
        F.last("name", ignorenulls=True).over(order),
        F.first("name", ignorenulls=True).over(onward)).alias("known"))
    return (sales.join(as_of, [BRANCH, DATE], "left")
            .withColumn("name_at_sale", F.coalesce("known", NAME)).drop("known"))


def longest_gaps(rows: DataFrame) -> DataFrame:
    """Each branch's longest spell of days without a row, up to the latest day of any branch."""
    days = numbered_days(rows).select(BRANCH, "day").distinct()
    latest = days.agg(F.max("day")).first()[0] or 0
    after = F.coalesce(F.lead("day").over(Window.partitionBy(BRANCH).orderBy("day")),
                       F.lit(latest + 1))
    gaps = days.select(BRANCH, F.struct((after - F.col("day") - 1).alias("days"),
                                        (F.col("day") + 1).alias("first")).alias("gap"))
    last = F.expr("gap.first + gap.days - 1")
    return (gaps.where("gap.days > 0").groupBy(BRANCH).agg(F.max("gap").alias("gap"))
            .select(BRANCH, date_id(F.col("gap.first")).alias("first_day"),
                    date_id(last).alias("last_day"), F.col("gap.days").cast("bigint").alias("days"),
                    (last == latest).alias("ongoing")))


def unusual_days(rows: DataFrame, window: int = 28, times: int = 3) -> DataFrame:
    """Days on which a branch's units differ from their mean over the last ``window`` days
    by more than ``times`` their standard deviation.

    Days without rows count as zero units.  The test runs in whole numbers, so a
    difference of exactly the limit is never listed.
    """
    sums = numbered_days(rows).groupBy(BRANCH, "day").agg(
        F.coalesce(F.sum("Units_Sold"), F.lit(0)).alias("units"))
    latest = sums.agg(F.max("day")).first()[0] or 0
    calendar = sums.groupBy(BRANCH).agg(F.min("day").alias("first")).select(
        BRANCH, "first", F.explode(F.sequence("first", F.lit(latest))).alias("day"))
    before = Window.partitionBy(BRANCH).orderBy("day").rowsBetween(-window, -1)
    units = F.col("units").cast("decimal(19,0)")
    judged = (calendar.join(sums, [BRANCH, "day"], "left").fillna(0, ["units"])
              .withColumn("total", F.sum(units).over(before).cast("decimal(38,0)"))
              .withColumn("squares", F.sum(units * units).over(before).cast("decimal(38,0)"))
              .where(F.col("day") >= F.col("first") + window)
              .withColumn("spread", F.expr(f"{window} * squares - total * total"))
              .withColumn("apart", F.expr(f"{window} * cast(units as decimal(38,0)) - total")))
    return judged.where(f"apart * apart > {times * times} * spread").select(
        BRANCH, date_id(F.col("day")).alias(DATE), "units",
        (F.col("total").cast("double") / window).alias("usual_units"),
        (F.sqrt(F.col("spread").cast("double")) / window).alias("deviation"))


# Spans of days whose mean may serve as a forecast, and how many past forecasts judge them.
MEAN_DAYS = (7, 14, 28, 56, 84)
PAST_FORECASTS = 3


def forecast_units(rows: DataFrame, ahead: int = 28) -> DataFrame:
    """Each branch's expected units on each of the next ``ahead`` days, made twice.

    One forecast is made on the latest day of any branch, the other ``ahead`` days
    before it from what was known then, so its days show both ``actual_units`` and
    ``expected_units``.  A forecast covers the branches with a row in the ``ahead``
    days up to the one it is made on.

    Half of what is expected is the branch's mean over the last ``ahead`` days.  The
    other half is its mean over the span that would have forecast all branches best
    the last times, so it follows a trend where there is one and evens out noise
    where there is none.
    """
    daily = written(numbered_days(rows).groupBy(BRANCH, "day").agg(
        F.coalesce(F.sum("Units_Sold"), F.lit(0)).cast("bigint").alias("units")), "branch-days")
    latest = daily.agg(F.max("day")).first()[0] or 0
    known = (daily.withColumn("made", F.explode(F.array(F.lit(latest - ahead), F.lit(latest))))
             .withColumn("age", F.col("made") - F.col("day")).where("age >= 0"))
    units = F.col("units").cast("double")

    def over(first_age: int, days: int, value: Column) -> Column:
        inside = (F.col("age") >= first_age) & (F.col("age") < first_age + days)
        return F.coalesce(F.sum(F.when(inside, value)), F.lit(0.0))

    # Means and squares of each span, as of ``made`` and as of each past forecast.
    spans = sorted({*MEAN_DAYS, ahead})
    past = range(1, PAST_FORECASTS + 1)
    means = known.groupBy("made", BRANCH).agg(
        F.min("age").alias("idle"),
        *[(over(k * ahead, n, units) / n).alias(f"mean_{k}_{n}") for k in (0, *past) for n in spans],
        *[over((k - 1) * ahead, ahead, units * units).alias(f"squares_{k}") for k in past])
    means = written(means, "branch-means")

    def error(k: int, n: int) -> Column:
        """Squared error of the mean over ``n`` days in the ``ahead`` days after forecast ``k``."""
        mean, came = F.col(f"mean_{k}_{n}"), F.col(f"mean_{k - 1}_{ahead}")
        return F.col(f"squares_{k}") + ahead * mean * (mean - 2 * came)

    errors = means.groupBy("made").agg(*[
        F.sum(sum((error(k, n) for k in past), F.lit(0.0))).alias(str(n)) for n in spans]).collect()
    best = {row["made"]: min(spans, key=lambda n: row[str(n)]) for row in errors}
    chosen = F.coalesce(*[F.when(F.col("made") == made, F.col(f"mean_0_{n}"))
                          for made, n in best.items()], F.lit(0.0))
    expected = means.where(F.col("idle") < ahead).select(
        BRANCH, F.explode(F.sequence(F.col("made") + 1, F.col("made") + ahead)).alias("day"),
        F.greatest((F.col(f"mean_0_{ahead}") + chosen) / 2, F.lit(0.0)).alias("expected_units"))
    return expected.join(daily, [BRANCH, "day"], "left").select(
        BRANCH, date_id(F.col("day")).alias(DATE),
        F.when(F.col("day") <= latest, F.coalesce("units", F.lit(0))).alias("actual_units"),
        "expected_units")
