"""Jobs over the staging table: cursors, silver, reports and quality checks.

Each ``*_SQL`` constant states the same result in plain SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import prefix_before, ratio
from starforge.operators.dimensions import distinct_members as _distinct_members
from starforge.operators.facts import rollup
from starforge.operators.incremental import (
    between_marks, extract_increment, max_cursor as _max_cursor,
    mark_frame, min_cursor as _min_cursor, pending_rows, read_mark, advance_mark)
from starforge.operators.quality import (
    date_conflicts, duplicate_rows, null_counts, profile, shared_names)
from starforge.operators.reports import (
    name_history, report_positions, sales_by_month_category as _sales_by_month_category,
    sales_cube as _sales_cube, silver_preview, top_by_year, units_by_year_branch as _units,
    year_over_year as _year_over_year)
from starforge.operators.transform import SILVER_NAMES, enrich, standardize
from starforge.plans.common import BATCH_SQL, RATIO_SQL, seeded_store, staging, stored_mark
from starforge.schemas import STAGING_NAMES, STRING_COLUMNS
from starforge.session import run_folder
from starforge.sources.store import TableStore

_RPU = RATIO_SQL.format(r="Revenue", u="Units_Sold")
_ALL = ", ".join(STAGING_NAMES)


def distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (Branch_ID, BranchName) pairs of staging: a dimension's raw input."""
    return _distinct_members(staging(spark, tables_dir), "Branch_ID", ["BranchName"])


DISTINCT_MEMBERS_SQL = "SELECT DISTINCT Branch_ID, BranchName FROM source_cars"


def model_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staged Model_ID with its category (text before the first '-')."""
    ids = staging(spark, tables_dir).select("Model_ID").distinct()
    return ids.select("Model_ID", prefix_before("Model_ID").alias("Model_category"))


MODEL_CATEGORY_SQL = ("SELECT Model_ID, split_part(Model_ID, '-', 1) AS Model_category "
                      "FROM (SELECT DISTINCT Model_ID FROM source_cars)")


def revenue_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per unit of every staged row, NULL for zero or missing units."""
    return staging(spark, tables_dir).select(
        "Revenue", "Units_Sold", ratio("Revenue", "Units_Sold").alias("RevPerUnit"))


REVENUE_PER_UNIT_SQL = f"SELECT Revenue, Units_Sold, {_RPU} AS RevPerUnit FROM source_cars"

SILVER_SQL = (f"SELECT {_ALL}, split_part(Model_ID, '-', 1) AS Model_category, "
              f"{_RPU} AS RevPerUnit FROM source_cars")


def silver_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every staged row and write it as the new silver version; read it back."""
    store = TableStore(spark, run_folder(spark, "silver"))
    store.write("silver", enrich(staging(spark, tables_dir)))
    return store.read("silver")


SILVER_ENRICH_SQL = SILVER_SQL


def silver_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver from rows up to the mark, then replace it with all rows.

    Each write is a new version; readers see exactly one version.
    """
    mark = stored_mark(spark, tables_dir)
    rows = staging(spark, tables_dir)
    store = TableStore(spark, run_folder(spark, "silver"))
    first = rows.where(F.col("Date_ID") <= F.lit(mark))
    store.write("silver", enrich(first))
    store.write("silver", enrich(rows))
    return store.read("silver")


SILVER_OVERWRITE_SQL = SILVER_SQL


def fact_grain_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with a Date_ID summed per (model, branch, dealer, date)."""
    rows = staging(spark, tables_dir).where(F.col("Date_ID").isNotNull())
    return rollup(rows, ["Model_ID", "Branch_ID", "Dealer_ID", "Date_ID"],
                  count_as="source_rows")


FACT_GRAIN_ROLLUP_SQL = f"""
SELECT Model_ID, Branch_ID, Dealer_ID, Date_ID, Revenue, Units_Sold,
       {RATIO_SQL.format(r='Revenue', u='Units_Sold')} AS RevPerUnit, source_rows
FROM (SELECT Model_ID, Branch_ID, Dealer_ID, Date_ID,
             CAST(sum(Revenue) AS BIGINT) AS Revenue, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold,
             count(*) AS source_rows
      FROM source_cars WHERE Date_ID IS NOT NULL
      GROUP BY Model_ID, Branch_ID, Dealer_ID, Date_ID)
"""

RANGE_LO, RANGE_HI = "DT02200", "DT02300"


def cursor_range_filter(spark: SparkSession, tables_dir: str, lo: str = RANGE_LO,
                        hi: str = RANGE_HI, include_hi: bool = True) -> DataFrame:
    """Staged rows with lo < Date_ID <= hi (or < hi when include_hi is false)."""
    return between_marks(staging(spark, tables_dir), lo, hi, include_hi=include_hi)


CURSOR_RANGE_FILTER_SQL = (f"SELECT * FROM source_cars WHERE Date_ID > '{RANGE_LO}' "
                           f"AND Date_ID <= '{RANGE_HI}'")


def max_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest staged Date_ID: the next high-water mark."""
    return _max_cursor(staging(spark, tables_dir))


MAX_CURSOR_SQL = "SELECT max(Date_ID) AS max_date FROM source_cars"


def min_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least staged Date_ID."""
    return _min_cursor(staging(spark, tables_dir))


MIN_CURSOR_SQL = "SELECT min(Date_ID) AS min_date FROM source_cars"


def pending_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many staged rows lie above the stored mark."""
    return pending_rows(staging(spark, tables_dir), stored_mark(spark, tables_dir))


PENDING_ROW_COUNT_SQL = f"SELECT count(*) AS pending_rows FROM ({BATCH_SQL})"


def source_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load position: mark, least and greatest Date_ID, rows waiting above the mark."""
    mark = stored_mark(spark, tables_dir)
    c = F.col("Date_ID")
    return staging(spark, tables_dir).agg(
        F.lit(mark).alias("last_load"), F.min(c).alias("min_date_id"),
        F.max(c).alias("max_date_id"),
        F.count_if(c > F.lit(mark)).cast("bigint").alias("pending_rows"))


SOURCE_ANALYSIS_SQL = """
SELECT (SELECT max(last_load) FROM water_table) AS last_load,
       min(Date_ID) AS min_date_id, max(Date_ID) AS max_date_id,
       count(*) FILTER (WHERE Date_ID > (SELECT max(last_load) FROM water_table)) AS pending_rows
FROM source_cars
"""


def null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every staging column."""
    return null_counts(staging(spark, tables_dir), STAGING_NAMES)


NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM source_cars" for c in STAGING_NAMES)


def duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows that occur more than once, with their number of copies."""
    return duplicate_rows(staging(spark, tables_dir), STAGING_NAMES)


DUPLICATE_CHECK_SQL = (f"SELECT {_ALL}, count(*) AS occurrences FROM source_cars "
                       f"GROUP BY {_ALL} HAVING count(*) > 1")


def cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with text trimmed of spaces and blanks turned into NULL."""
    return standardize(staging(spark, tables_dir), STRING_COLUMNS)


CLEANSE_SQL = "SELECT " + ", ".join(
    f"nullif(trim({c}, ' '), '') AS {c}" if c in STRING_COLUMNS else c
    for c in STAGING_NAMES) + " FROM source_cars"


def date_conflict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date IDs staged with more than one (Day, Month, Year)."""
    return date_conflicts(staging(spark, tables_dir))


DATE_CONFLICT_CHECK_SQL = """
SELECT Date_ID, count(*) AS variants, CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT Date_ID, "Day", "Month", "Year", count(*) AS n FROM source_cars
      WHERE Date_ID IS NOT NULL GROUP BY Date_ID, "Day", "Month", "Year")
GROUP BY Date_ID HAVING count(*) > 1
"""


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging column: rows, NULLs, approximate distinct values, min and max."""
    return profile(staging(spark, tables_dir))


def units_by_year_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per year and branch name over silver, in the report's order."""
    return _units(enrich(staging(spark, tables_dir)))


UNITS_BY_YEAR_BRANCH_SQL = """
SELECT "Year", BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
FROM source_cars GROUP BY "Year", BranchName
ORDER BY "Year" ASC NULLS FIRST, Total_Units DESC NULLS LAST, BranchName ASC NULLS FIRST
"""


def report_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The units report with each row's 1-based position in its total order."""
    report = _units(enrich(staging(spark, tables_dir)))
    return report_positions(report).select("Year", "BranchName", "Total_Units", "position")


REPORT_SORT_SQL = """
SELECT "Year", BranchName, Total_Units,
       row_number() OVER (ORDER BY "Year" ASC NULLS FIRST, Total_Units DESC NULLS LAST,
                          BranchName ASC NULLS FIRST) AS position
FROM (SELECT "Year", BranchName, CAST(sum(Units_Sold) AS BIGINT) AS Total_Units
      FROM source_cars GROUP BY "Year", BranchName)
"""


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten silver rows, first in the order of all columns ascending, NULL first."""
    return silver_preview(enrich(staging(spark, tables_dir)), 10)


PREVIEW_LIMIT_SQL = (f"SELECT * FROM ({SILVER_SQL}) ORDER BY " +
                     ", ".join(f'"{c}" ASC NULLS FIRST' for c in SILVER_NAMES) + " LIMIT 10")


def shared_branch_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch names carried by two or more branch IDs."""
    return shared_names(staging(spark, tables_dir))


SHARED_BRANCH_NAMES_SQL = """
SELECT BranchName, count(*) AS branch_ids, CAST(sum(n) AS BIGINT) AS row_count
FROM (SELECT BranchName, Branch_ID, count(*) AS n FROM source_cars
      WHERE BranchName IS NOT NULL AND Branch_ID IS NOT NULL GROUP BY BranchName, Branch_ID)
GROUP BY BranchName HAVING count(*) > 1
"""


def row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of staging and each layer of an incremental load, in one pass."""
    mark = stored_mark(spark, tables_dir)
    rows = staging(spark, tables_dir)
    in_batch = F.col("Date_ID") > F.lit(mark)
    grain = F.struct("Model_ID", "Branch_ID", "Dealer_ID", "Date_ID")
    both = rows.agg(F.count(F.lit(1)).alias("staging"),
                    F.count_if(in_batch).alias("batch"),
                    F.count_distinct(F.when(in_batch, grain)).alias("fact"))
    layers = both.selectExpr(
        "staging",
        "stack(5, 'staging', staging, 'bronze', batch, 'silver', batch, "
        "'skipped', staging - batch, 'fact', fact) as (layer, row_count)")
    return layers.select("layer", F.col("row_count").cast("bigint"),
                         (F.col("row_count") - F.col("staging")).cast("bigint")
                         .alias("difference"))


ROW_COUNT_CHECK_SQL = f"""
WITH s AS (SELECT count(*) AS n FROM source_cars),
     b AS (SELECT count(*) AS n FROM ({BATCH_SQL})),
     f AS (SELECT count(*) AS n FROM (SELECT DISTINCT Model_ID, Branch_ID, Dealer_ID, Date_ID
                                      FROM ({BATCH_SQL})))
SELECT layer, row_count, row_count - (SELECT n FROM s) AS difference FROM (
  SELECT 'staging' AS layer, (SELECT n FROM s) AS row_count
  UNION ALL SELECT 'bronze', (SELECT n FROM b)
  UNION ALL SELECT 'silver', (SELECT n FROM b)
  UNION ALL SELECT 'skipped', (SELECT n FROM s) - (SELECT n FROM b)
  UNION ALL SELECT 'fact', (SELECT n FROM f))
"""


def incremental_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows between the stored mark and the current greatest Date_ID, with that bound."""
    lo = stored_mark(spark, tables_dir)
    batch, hi = extract_increment(staging(spark, tables_dir), lo)
    return batch.withColumn("hi", F.lit(hi).cast("string"))


INCREMENTAL_EXTRACT_SQL = f"""
SELECT *, (SELECT max(Date_ID) FROM source_cars) AS hi FROM ({BATCH_SQL})
WHERE Date_ID <= (SELECT max(Date_ID) FROM source_cars)
"""


def watermark_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored high-water mark; the control table is seeded when missing."""
    store = seeded_store(spark, tables_dir, "mark")
    return mark_frame(spark, read_mark(store))


WATERMARK_READ_SQL = "SELECT max(last_load) AS last_load FROM water_table"


def watermark_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance the stored mark to the batch's greatest Date_ID, never lowering it."""
    store = seeded_store(spark, tables_dir, "mark")
    lo = read_mark(store)
    batch_max = between_marks(staging(spark, tables_dir), lo).agg(
        F.max("Date_ID").alias("m")).first()["m"]
    advance_mark(store, batch_max)
    return store.read("water_table")


WATERMARK_ADVANCE_SQL = f"""
SELECT CASE WHEN m IS NULL OR m <= lo THEN lo ELSE m END AS last_load
FROM (SELECT (SELECT max(last_load) FROM water_table) AS lo,
             (SELECT max(Date_ID) FROM ({BATCH_SQL})) AS m)
"""



def sales_by_month_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and revenue per unit per year, month and model category."""
    return _sales_by_month_category(enrich(staging(spark, tables_dir)))


SALES_BY_MONTH_CATEGORY_SQL = f"""
SELECT "Year", "Month", Model_category, Revenue, Units_Sold,
       {RATIO_SQL.format(r='Revenue', u='Units_Sold')} AS RevPerUnit
FROM (SELECT "Year", "Month", split_part(Model_ID, '-', 1) AS Model_category,
             CAST(sum(Revenue) AS BIGINT) AS Revenue, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold
      FROM source_cars GROUP BY "Year", "Month", split_part(Model_ID, '-', 1))
"""


def branch_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name each branch was staged with, with its first and last Date_ID."""
    return name_history(staging(spark, tables_dir))


BRANCH_NAME_HISTORY_SQL = """
SELECT Branch_ID, BranchName, min(Date_ID) AS first_date_id, max(Date_ID) AS last_date_id,
       count(*) AS row_count
FROM source_cars WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL
GROUP BY Branch_ID, BranchName
"""

TOP_MODELS = 5


def top_models_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five models with the greatest staged revenue in each year."""
    return top_by_year(staging(spark, tables_dir), "Model_ID", TOP_MODELS)


TOP_MODELS_BY_YEAR_SQL = f"""
SELECT "Year", rank, Model_ID, Revenue FROM (
  SELECT "Year", Model_ID, Revenue,
         row_number() OVER (PARTITION BY "Year" ORDER BY Revenue DESC NULLS LAST,
                            Model_ID ASC NULLS FIRST) AS rank
  FROM (SELECT "Year", Model_ID, CAST(sum(Revenue) AS BIGINT) AS Revenue
        FROM source_cars GROUP BY "Year", Model_ID))
WHERE rank <= {TOP_MODELS}
"""


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary table of sales by year, category, branch and dealer; read it back."""
    store = TableStore(spark, f"{run_folder(spark, 'summary')}/gold")
    store.write("sales_cube", _sales_cube(enrich(staging(spark, tables_dir))))
    return store.read("sales_cube")


_CUBE = ["Year", "Model_category", "Branch_ID", "Dealer_ID"]
SALES_CUBE_SQL = f"""
SELECT concat_ws(',', {', '.join(f"CASE WHEN GROUPING({c}) = 0 THEN '{c}' END" for c in _CUBE)})
         AS grouped_by, {', '.join(_CUBE)}, count(*) AS sale_rows,
       CAST(sum(Revenue) AS BIGINT) AS Revenue, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold,
       {RATIO_SQL.format(r='sum(Revenue)', u='sum(Units_Sold)')} AS RevPerUnit
FROM (SELECT *, split_part(Model_ID, '-', 1) AS Model_category FROM source_cars)
GROUP BY CUBE ({', '.join(_CUBE)})
"""

_MEMBERS = {"branch": "Branch_ID", "dealer": "Dealer_ID", "model": "Model_ID"}


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of every branch, dealer and model against a year earlier."""
    return _year_over_year(staging(spark, tables_dir), _MEMBERS)


_MONTHS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {column} AS member_id, Year, Month, "
    f"CAST(sum(Revenue) AS BIGINT) AS Revenue, CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold "
    f"FROM dated WHERE {column} IS NOT NULL GROUP BY ALL" for name, column in _MEMBERS.items())
YEAR_OVER_YEAR_SQL = f"""
WITH dated AS (SELECT * FROM source_cars WHERE Year IS NOT NULL AND Month IS NOT NULL),
months AS ({_MONTHS_SQL}),
later AS (SELECT dimension, member_id, Year + 1 AS Year, Month, Revenue AS prior_revenue,
                 Units_Sold AS prior_units FROM months)
SELECT dimension, member_id, Year, Month, Revenue, prior_revenue, Units_Sold, prior_units,
       CASE WHEN prior_revenue <> 0 THEN
         CAST(Revenue - prior_revenue AS DOUBLE) / CAST(prior_revenue AS DOUBLE) END
         AS revenue_change
FROM months FULL JOIN later USING (dimension, member_id, Year, Month)
WHERE (Year, Month) <= (SELECT (Year, Month) FROM dated ORDER BY Year DESC, Month DESC LIMIT 1)
"""
