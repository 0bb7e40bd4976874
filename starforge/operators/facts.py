"""Fact maintenance: key resolution, roll-up to the grain and the upsert.

The grain is the four surrogate keys.  NULL is a value of a key: rows with a
NULL business key keep a NULL surrogate key, group together, and match
null-safely in the merge.  Measures of a grain are replaced, never added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import ratio
from starforge.schemas import SALES_STAR, StarSpec


def rollup(rows: DataFrame, grain: list[str], star: StarSpec = SALES_STAR,
           count_as: str | None = None) -> DataFrame:
    """Sum the measures per grain (NULL when a group has no value) and
    recompute the ratio from the sums."""
    num, den = star.measures[0], star.measures[1]
    rpu = ratio(F.col(num), F.col(den)).alias(star.ratio)
    aggs = [F.sum(m).cast("bigint").alias(m) for m in star.measures]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(*grain).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*grain, *star.measures, rpu, *extra)


def resolve_keys(rows: DataFrame, dims: dict[str, DataFrame],
                 star: StarSpec = SALES_STAR) -> DataFrame:
    """Left-join each dimension on its business key to attach its surrogate key.

    ``dims`` maps a dimension name to a frame with unique business keys.  A
    NULL or unknown business key gives a NULL surrogate key.
    """
    out = rows
    for spec in star.dimensions:
        keyed = dims[spec.name].select(spec.business_key, spec.surrogate_key)
        out = out.join(keyed, spec.business_key, "left")
    return out


def star_join(rows: DataFrame, dims: dict[str, DataFrame],
              star: StarSpec = SALES_STAR) -> DataFrame:
    """Every row with its measures, ratio and four keys; nothing aggregated."""
    num, den = star.measures[0], star.measures[1]
    resolved = resolve_keys(rows, dims, star)
    return resolved.select(*star.measures, ratio(num, den).alias(star.ratio), *star.keys)


def batch_grains(rows: DataFrame, dims: dict[str, DataFrame],
                 star: StarSpec = SALES_STAR) -> DataFrame:
    """Batch rows summed per grain of four surrogate keys, one row for each.

    Rows take their keys first, so that the sums group and move integers, not IDs.
    """
    resolved = resolve_keys(rows.select(*star.business_keys, *star.measures), dims, star)
    return rollup(resolved, star.keys, star).select(*star.fact_columns)


def touched_grains(rows: DataFrame, touched: Column, dims: dict[str, DataFrame],
                   star: StarSpec = SALES_STAR) -> DataFrame:
    """:func:`batch_grains` of those grains of which at least one row is ``touched``.

    The sums tell which grains those are, so rows are not joined with a list of them.
    """
    num, den = star.measures[0], star.measures[1]
    resolved = resolve_keys(
        rows.select(*star.business_keys, *star.measures, touched.alias("_touched")), dims, star)
    sums = resolved.groupBy(*star.keys).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in star.measures], F.bool_or("_touched").alias("_touched"))
    return (sums.where("_touched").withColumn(star.ratio, ratio(F.col(num), F.col(den)))
            .select(*star.fact_columns))


def of_grains(rows: DataFrame, grains: DataFrame, columns: list[str], how: str = "left_semi"
              ) -> DataFrame:
    """The rows that share a grain with ``grains``, NULL matching NULL; ``left_anti`` for the others."""
    r, g = rows.alias("r"), grains.alias("g")
    return r.join(g, [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in columns], how)


def upsert_fact(target: DataFrame, source: DataFrame, star: StarSpec = SALES_STAR,
                on_duplicate: str = "sum") -> DataFrame:
    """Replace every target row of a source grain; keep the other target rows.

    Source rows are first rolled up to the grain (``on_duplicate='sum'``) or
    must already be unique per grain (``'error'`` raises otherwise).  Keys
    match null-safely.
    """
    keys = star.keys
    if on_duplicate == "error":
        dup = source.groupBy(*keys).count().where("count > 1").limit(1).collect()
        if dup:
            raise ValueError(f"source holds a grain more than once: {dup[0].asDict()}")
        grains = source.select(*star.fact_columns)
    elif on_duplicate == "sum":
        grains = rollup(source, keys, star).select(*star.fact_columns)
    else:
        raise ValueError("on_duplicate must be 'sum' or 'error'")
    return replace_grains(target, grains, star)


def replace_grains(target: DataFrame, grains: DataFrame, star: StarSpec = SALES_STAR) -> DataFrame:
    """``grains``, unique already, and the target rows of all other grains."""
    kept = of_grains(target.select(*star.fact_columns), grains, star.keys, "left_anti")
    return kept.unionByName(grains)


def fact_with_ids(fact: DataFrame, dims: dict[str, DataFrame],
                  star: StarSpec = SALES_STAR, attributes: bool = False) -> DataFrame:
    """Fact rows with business IDs (and optionally attributes) in place of keys.

    A NULL key, or one no dimension holds, gives NULL columns.
    """
    out = fact
    cols = []
    for spec in star.dimensions:
        keep = [spec.business_key, *(spec.attributes if attributes else ())]
        d = dims[spec.name].select(spec.surrogate_key, *keep)
        out = out.join(d, spec.surrogate_key, "left")
        cols += keep
    return out.select(*cols, *star.measures, star.ratio)


# Width, in date keys, of one stored partition of the fact.
DATE_RANGE_WIDTH = 32
DATE_RANGE = "date_range"


def date_range(key_col: str, width: int = DATE_RANGE_WIDTH):
    """The stored partition of a date key: ``key div width`` (NULL stays NULL)."""
    return F.floor(F.col(key_col) / F.lit(width)).cast("bigint")


def touched_ranges(grains: DataFrame, star: StarSpec = SALES_STAR,
                   width: int = DATE_RANGE_WIDTH) -> list:
    """The date ranges a set of grains falls in, as driver-side values.

    There is at most one value per ``width`` days of the calendar, so the list
    is small however many rows the grains hold.
    """
    date_key = star.keys[-1]
    rows = grains.select(date_range(date_key, width).alias("r")).distinct().collect()
    return [r["r"] for r in rows]


def in_ranges(ranges: list, star: StarSpec = SALES_STAR, width: int = DATE_RANGE_WIDTH) -> Column:
    """Whether a fact row lies in one of the date ranges, which may hold None."""
    found = date_range(star.keys[-1], width)
    return F.when(found.isNull(), F.lit(None in ranges)).otherwise(
        found.isin([r for r in ranges if r is not None]))


def with_date_range(fact: DataFrame, star: StarSpec = SALES_STAR,
                    width: int = DATE_RANGE_WIDTH) -> DataFrame:
    """Fact rows with their stored partition, laid out for writing.

    The rebalance hint shuffles rows by date range, so each range is written
    by few tasks into few files, and lets adaptive execution split a hot range
    across several tasks and merge small ones, with no sampling pass.
    """
    out = fact.select(*star.fact_columns).withColumn(
        DATE_RANGE, date_range(star.keys[-1], width))
    return out.hint("rebalance", DATE_RANGE)


def drift(staged: DataFrame, fact: DataFrame, star: StarSpec = SALES_STAR) -> DataFrame:
    """Grains of ``staged`` that ``fact`` (with business IDs) lacks or sums differently.

    Both sides are summed in one aggregate, which combines before its shuffle, so
    a hot branch costs no more than others.
    """
    revenue, units = star.measures
    nothing = F.lit(None).cast("bigint")
    rows = staged.select(*star.business_keys, F.col(revenue).alias("staged_revenue"),
                         nothing.alias("fact_revenue"), F.col(units).alias("staged_units"),
                         nothing.alias("fact_units"), F.lit(0).alias("fact_rows"))
    held = fact.select(*star.business_keys, nothing, F.col(revenue), nothing, F.col(units), F.lit(1))
    sums = ["staged_revenue", "fact_revenue", "staged_units", "fact_units", "fact_rows"]
    return (rows.union(held).groupBy(*star.business_keys)
            .agg(*[F.sum(c).alias(c) for c in sums],
                 F.count_if(F.col("fact_rows") == 0).alias("staged_rows"))
            .where((F.col("staged_rows") > 0)
                   & ((F.col("fact_rows") == 0)
                      | ~F.col("staged_revenue").eqNullSafe(F.col("fact_revenue"))
                      | ~F.col("staged_units").eqNullSafe(F.col("fact_units"))))
            .drop("staged_rows"))
