"""Jobs over the stored star: dimension merges, key lookups, fact merges,
integrity checks and performance reports.

The stored star is read from the exports in ``tables_dir``; jobs that write
publish new versions into a fresh table store seeded from those exports, so
the exports themselves are never modified.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.dimensions import (
    assign_keys, existing_members as _existing, key_base, latest_members, lookup_keys,
    merge_dimension, merge_source, new_members as _new, upsert)
from starforge.operators.facts import batch_grains, drift, fact_with_ids, star_join
from starforge.operators.incremental import between_marks
from starforge.operators.quality import grain_duplicates, orphan_keys
from starforge.operators.reports import performance
from starforge.plans import star_sql
from starforge.plans.common import BATCH_SQL, RATIO_SQL, seeded_store, staging, stored_mark, table
from starforge.plans.star_load import (
    StarLocations, catch_up, initial_load as _initial_load, load_batch, merge_fact,
    publish_stored, read_fact, refreshed_fact, restate)
from starforge.schemas import SALES_STAR, DimensionSpec
from starforge.session import run_folder, written
from starforge.sources.tables import (
    create_schema, create_table, path_or_empty, write_bronze)

STAR = SALES_STAR


def _batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return between_marks(staging(spark, tables_dir), stored_mark(spark, tables_dir))


def _stored_dim(spark: SparkSession, tables_dir: str, spec: DimensionSpec) -> DataFrame:
    return path_or_empty(spark, f"{tables_dir.rstrip('/')}/{spec.table}.parquet", spec.schema())


def _merge_and_write(spark: SparkSession, tables_dir: str, spec: DimensionSpec) -> DataFrame:
    store = seeded_store(spark, tables_dir, f"dim_{spec.name}")
    stored = store.read_or_empty(spec.table, spec.schema())
    merged, _ = merge_dimension(latest_members(_batch(spark, tables_dir), spec), stored, spec)
    store.write(spec.table, merged)
    return store.read(spec.table)


def dim_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch's models, with their category, into the model dimension."""
    return _merge_and_write(spark, tables_dir, STAR.dimension("model"))


def dim_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch's branches into the branch dimension (type 1)."""
    return _merge_and_write(spark, tables_dir, STAR.dimension("branch"))


def dim_dealer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch's dealers into the dealer dimension (type 1)."""
    return _merge_and_write(spark, tables_dir, STAR.dimension("dealer"))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the batch's new dates to the date dimension."""
    return _merge_and_write(spark, tables_dir, STAR.dimension("date"))


DIM_MODEL_SQL = star_sql.merged_sql(STAR.dimension("model"))
DIM_BRANCH_SQL = star_sql.merged_sql(STAR.dimension("branch"))
DIM_DEALER_SQL = star_sql.merged_sql(STAR.dimension("dealer"))
DIM_DATE_SQL = star_sql.merged_sql(STAR.dimension("date"))

_DEALER = STAR.dimension("dealer")
_BRANCH = STAR.dimension("branch")


def _dealer_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = latest_members(_batch(spark, tables_dir), _DEALER)
    return lookup_keys(members, _stored_dim(spark, tables_dir, _DEALER), _DEALER)


def dim_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dealer of the batch, with its latest name and its stored key or NULL."""
    return _dealer_lookup(spark, tables_dir).select(*_DEALER.columns)


_DEALER_MEMBERS = star_sql.members_sql(_DEALER, BATCH_SQL)
DIM_KEY_LOOKUP_SQL = (f"SELECT m.Dealer_ID, m.DealerName, d.dim_dealer_key FROM "
                      f"({_DEALER_MEMBERS}) m LEFT JOIN gold_dim_dealer d "
                      f"ON d.Dealer_ID = m.Dealer_ID")


def existing_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch dealers the dimension already holds: new name, old key."""
    return _existing(_dealer_lookup(spark, tables_dir), _DEALER).select(*_DEALER.columns)


EXISTING_MEMBERS_SQL = f"SELECT * FROM ({DIM_KEY_LOOKUP_SQL}) WHERE dim_dealer_key IS NOT NULL"


def new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch dealers the dimension does not hold yet, without a key."""
    return _new(_dealer_lookup(spark, tables_dir), _DEALER).select("Dealer_ID", "DealerName")


NEW_MEMBERS_SQL = (f"SELECT Dealer_ID, DealerName FROM ({DIM_KEY_LOOKUP_SQL}) "
                   f"WHERE dim_dealer_key IS NULL")


def union_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing and newly keyed dealers of the batch: the dimension's merge source."""
    members = latest_members(_batch(spark, tables_dir), _DEALER)
    return merge_source(members, _stored_dim(spark, tables_dir, _DEALER), _DEALER)


UNION_MEMBERS_SQL = star_sql.source_sql(_DEALER)


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh keys for the batch's new branches, above the stored maximum."""
    stored = _stored_dim(spark, tables_dir, _BRANCH)
    ids = _batch(spark, tables_dir).where(F.col("Branch_ID").isNotNull()) \
        .select("Branch_ID").distinct()
    new = ids.join(stored.select("Branch_ID"), "Branch_ID", "left_anti")
    return assign_keys(new, "Branch_ID", "dim_branch_key", key_base(stored, "dim_branch_key"))


SURROGATE_KEYS_SQL = """
SELECT Branch_ID, (SELECT coalesce(max(dim_branch_key), 0) FROM gold_dim_branch)
                  + row_number() OVER (ORDER BY Branch_ID) AS dim_branch_key
FROM (SELECT DISTINCT Branch_ID FROM source_cars
      WHERE Date_ID > (SELECT max(last_load) FROM water_table) AND Branch_ID IS NOT NULL) m
WHERE NOT EXISTS (SELECT 1 FROM gold_dim_branch d WHERE d.Branch_ID = m.Branch_ID)
"""


def max_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest stored key of each dimension, 0 when empty or missing."""
    parts = []
    for spec in STAR.dimensions:
        dim = _stored_dim(spark, tables_dir, spec)
        parts.append(dim.agg(F.lit(spec.name).alias("dimension"),
                             F.coalesce(F.max(F.col(spec.surrogate_key).cast("bigint")),
                                        F.lit(0).cast("bigint")).alias("max_key")))
    return reduce(DataFrame.unionByName, parts)


MAX_SURROGATE_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS dimension, coalesce(max({s.surrogate_key}), 0) AS max_key "
    f"FROM {s.table}" for s in STAR.dimensions)


def member_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored branch and dealer names that the next merge will overwrite."""
    batch = _batch(spark, tables_dir)
    parts = []
    for spec in (_BRANCH, _DEALER):
        attr = spec.attributes[0]
        members = latest_members(batch, spec).select(
            spec.business_key, F.col(attr).alias("new_value"))
        stored = _stored_dim(spark, tables_dir, spec).select(
            spec.business_key, F.col(attr).alias("old_value"))
        changed = stored.join(members, spec.business_key).where(
            ~F.col("old_value").eqNullSafe(F.col("new_value")))
        parts.append(changed.select(F.lit(spec.name).alias("dimension"),
                                    F.col(spec.business_key).alias("member_id"),
                                    "old_value", "new_value"))
    return reduce(DataFrame.unionByName, parts)


MEMBER_CHANGES_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS dimension, d.{s.business_key} AS member_id, "
    f"d.{s.attributes[0]} AS old_value, m.{s.attributes[0]} AS new_value "
    f"FROM {s.table} d JOIN ({star_sql.members_sql(s, BATCH_SQL)}) m "
    f"ON m.{s.business_key} = d.{s.business_key} "
    f"WHERE d.{s.attributes[0]} IS DISTINCT FROM m.{s.attributes[0]}"
    for s in (_BRANCH, _DEALER))


def _batch_keys(spark: SparkSession, tables_dir: str, batch: DataFrame
                ) -> dict[str, DataFrame]:
    """Per dimension, the batch's members with the keys the merged dimension gives them.

    Every business key of the batch is in its merge source, so resolving batch
    rows against the source equals resolving them against the whole merged
    dimension, with smaller joins.  They are written once, so that joins are
    planned from their true size and do not compute them again.
    """
    def keyed(spec: DimensionSpec) -> DataFrame:
        stored = _stored_dim(spark, tables_dir, spec)
        return written(merge_source(latest_members(batch, spec), stored, spec),
                       f"members-{spec.name}")

    with ThreadPoolExecutor(len(STAR.dimensions)) as pool:  # side by side: they share no table
        return dict(zip([s.name for s in STAR.dimensions], pool.map(keyed, STAR.dimensions)))


def fact_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch row with its measures and four keys from the merged dimensions."""
    batch = _batch(spark, tables_dir)
    return star_join(batch, _batch_keys(spark, tables_dir, batch))


FACT_STAR_JOIN_SQL = star_sql.FACT_STAR_JOIN_SQL


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch into the stored fact at its grain; write it as a new version."""
    store = seeded_store(spark, tables_dir, "fact_sales")
    batch = _batch(spark, tables_dir)
    grains = batch_grains(batch, _batch_keys(spark, tables_dir, batch))
    merge_fact(store, grains)
    return read_fact(store)


FACT_SALES_SQL = star_sql.FACT_SALES_SQL


def measure_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch totals of Revenue and Units_Sold against the fact rows written for them."""
    batch = _batch(spark, tables_dir)
    grains = batch_grains(batch, _batch_keys(spark, tables_dir, batch))
    measures = list(STAR.measures)

    def totals(df: DataFrame, name: str) -> DataFrame:
        wide = df.agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
        return wide.unpivot([], measures, "measure", name)

    joined = totals(batch, "staging_total").join(totals(grains, "fact_total"), "measure")
    return joined.select("measure", "staging_total", "fact_total",
                         (F.col("fact_total") - F.col("staging_total")).alias("difference"))


MEASURE_RECONCILIATION_SQL = star_sql.MEASURE_RECONCILIATION_SQL


def fact_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply staged corrections dated at or below the mark to the stored fact."""
    store = seeded_store(spark, tables_dir, "fact_restatement")
    restate(staging(spark, tables_dir), store)
    return read_fact(store)


def _fact_restatement_sql() -> str:
    cond = " AND ".join(
        f"b.{s.business_key} IN (SELECT {s.business_key} FROM {s.table})"
        for s in STAR.dimensions)
    rows = ("SELECT b.* FROM source_cars b WHERE b.Date_ID IS NOT NULL AND "
            f"b.Date_ID <= (SELECT max(last_load) FROM water_table) AND {cond}")
    dims = ",\n".join(f"dim_{s.name} AS (SELECT * FROM {s.table})" for s in STAR.dimensions)
    return (f"WITH corr AS ({rows}),\n{dims},\ngrains AS ({star_sql.grains_body('corr')})\n"
            f"{star_sql.merged_fact_body()}")


FACT_RESTATEMENT_SQL = _fact_restatement_sql()


def fact_grain_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact grains stored more than once."""
    return grain_duplicates(table(spark, tables_dir, STAR.fact_table))


FACT_GRAIN_DUPLICATES_SQL = f"""
SELECT {', '.join(STAR.keys)}, count(*) AS row_count, CAST(sum(Revenue) AS BIGINT) AS Revenue,
       CAST(sum(Units_Sold) AS BIGINT) AS Units_Sold
FROM gold_factsales GROUP BY {', '.join(STAR.keys)} HAVING count(*) > 1
"""


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact key values that are NULL or held by no dimension, per dimension."""
    dims = {s.name: _stored_dim(spark, tables_dir, s) for s in STAR.dimensions}
    return orphan_keys(table(spark, tables_dir, STAR.fact_table), dims)


ORPHAN_FACT_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{s.name}' AS dimension, {s.surrogate_key} AS key_value, count(*) AS fact_rows "
    f"FROM gold_factsales f WHERE NOT EXISTS (SELECT 1 FROM {s.table} d "
    f"WHERE d.{s.surrogate_key} = f.{s.surrogate_key}) GROUP BY {s.surrogate_key}"
    for s in STAR.dimensions)


def _performance(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    spec = STAR.dimension(name)
    return performance(table(spark, tables_dir, STAR.fact_table),
                       _stored_dim(spark, tables_dir, spec), spec)


def model_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and revenue per unit per model, with its category."""
    return _performance(spark, tables_dir, "model")


def dealer_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and revenue per unit per dealer."""
    return _performance(spark, tables_dir, "dealer")


def branch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and revenue per unit per branch."""
    return _performance(spark, tables_dir, "branch")


def _performance_sql(spec: DimensionSpec) -> str:
    cols = ", ".join(f"d.{c}" for c in [spec.business_key, *spec.attributes])
    return (f"SELECT {cols.replace('d.', '')}, Revenue, Units_Sold, "
            f"{RATIO_SQL.format(r='Revenue', u='Units_Sold')} AS RevPerUnit FROM ("
            f"SELECT {cols}, CAST(sum(f.Revenue) AS BIGINT) AS Revenue, "
            f"CAST(sum(f.Units_Sold) AS BIGINT) AS Units_Sold FROM gold_factsales f "
            f"LEFT JOIN {spec.table} d ON d.{spec.surrogate_key} = f.{spec.surrogate_key} "
            f"GROUP BY {cols})")


MODEL_PERFORMANCE_SQL = _performance_sql(STAR.dimension("model"))
DEALER_PERFORMANCE_SQL = _performance_sql(STAR.dimension("dealer"))
BRANCH_PERFORMANCE_SQL = _performance_sql(STAR.dimension("branch"))


def fact_business_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact with business IDs and names in place of surrogate keys."""
    dims = {s.name: _stored_dim(spark, tables_dir, s) for s in STAR.dimensions}
    out = fact_with_ids(table(spark, tables_dir, STAR.fact_table), dims, attributes=True)
    return out.select("Model_ID", "Model_category", "Branch_ID", "BranchName", "Dealer_ID",
                      "DealerName", "Date_ID", "Revenue", "Units_Sold", "RevPerUnit")


FACT_BUSINESS_VIEW_SQL = """
SELECT m.Model_ID, m.Model_category, b.Branch_ID, b.BranchName, d.Dealer_ID, d.DealerName,
       t.Date_ID, f.Revenue, f.Units_Sold, f.RevPerUnit
FROM gold_factsales f
LEFT JOIN gold_dim_model m ON m.dim_model_key = f.dim_model_key
LEFT JOIN gold_dim_branch b ON b.dim_branch_key = f.dim_branch_key
LEFT JOIN gold_dim_dealer d ON d.dim_dealer_key = f.dim_dealer_key
LEFT JOIN gold_dim_date t ON t.dim_date_key = f.dim_date_key
"""


def table_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored dealer dimension, or an empty relation of its shape if missing."""
    return _stored_dim(spark, tables_dir, _DEALER)


TABLE_OR_EMPTY_SQL = "SELECT Dealer_ID, DealerName, dim_dealer_key FROM gold_dim_dealer"


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load staged rows above the stored mark into the star; return the fact with IDs."""
    where = StarLocations.under(spark, run_folder(spark, "refresh"), seed=tables_dir)
    load_batch(spark, staging(spark, tables_dir), where)
    return refreshed_fact(where)


INCREMENTAL_REFRESH_SQL = star_sql.INCREMENTAL_REFRESH_SQL

CATCH_UP_WINDOW_DAYS = 30


def catch_up_refresh(spark: SparkSession, tables_dir: str,
                     window_days: int = CATCH_UP_WINDOW_DAYS) -> DataFrame:
    """Bring the star up to date in windows of ``window_days`` days."""
    where = StarLocations.under(spark, run_folder(spark, "catch-up"), seed=tables_dir)
    catch_up(spark, staging(spark, tables_dir), where, window_days)
    return refreshed_fact(where)


CATCH_UP_REFRESH_SQL = star_sql.CATCH_UP_REFRESH_SQL


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver, the four dimensions and the fact from nothing; return the fact."""
    where = StarLocations.under(spark, run_folder(spark, "initial"))
    _initial_load(spark, staging(spark, tables_dir), where, catalog_schema="gold")
    return read_fact(where.store)


INITIAL_LOAD_SQL = star_sql.INITIAL_LOAD_SQL


def table_create(spark: SparkSession, tables_dir: str, schema: str = "gold") -> DataFrame:
    """Build the branch dimension from all dated rows, write it at a path and register it."""
    spec = _BRANCH
    rows = staging(spark, tables_dir).where(F.col("Date_ID").isNotNull())
    empty = spark.createDataFrame([], spec.schema())
    merged, _ = merge_dimension(latest_members(rows, spec), empty, spec)
    root = run_folder(spark, "table-create")
    create_schema(spark, schema, f"{root}/{schema}.db")
    return create_table(spark, merged, f"{schema}.dim_branch", f"{root}/dim_branch")


TABLE_CREATE_SQL = star_sql.TABLE_CREATE_SQL


def bronze_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the batch above the mark under a folder named by the mark; read it back."""
    lo = stored_mark(spark, tables_dir)
    root = f"{run_folder(spark, 'bronze')}/bronze"
    path = write_bronze(between_marks(staging(spark, tables_dir), lo), root, lo)
    return spark.read.parquet(path)


BRONZE_WRITE_SQL = BATCH_SQL


def scd1_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the batch's keyed dealers into the dealer dimension on the surrogate key."""
    store = seeded_store(spark, tables_dir, "scd1")
    target = store.read_or_empty(_DEALER.table, _DEALER.schema())
    source = union_members(spark, tables_dir)
    store.write(_DEALER.table, upsert(target, source, _DEALER.surrogate_key))
    return store.read(_DEALER.table)


SCD1_MERGE_SQL = star_sql.merged_sql(_DEALER)


def fact_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After an incremental load, the grains on which staging and the fact disagree."""
    return drift(staging(spark, tables_dir), incremental_refresh(spark, tables_dir))


_IDS = ", ".join(STAR.business_keys)
_SAME_IDS = " AND ".join(f"s.{k} IS NOT DISTINCT FROM f.{k}" for k in STAR.business_keys)
FACT_DRIFT_SQL = f"""
WITH s AS (SELECT {_IDS}, CAST(sum(Revenue) AS BIGINT) AS staged_revenue,
                  CAST(sum(Units_Sold) AS BIGINT) AS staged_units FROM source_cars GROUP BY ALL),
f AS (SELECT {_IDS}, CAST(sum(Revenue) AS BIGINT) AS fact_revenue,
             CAST(sum(Units_Sold) AS BIGINT) AS fact_units, count(*) AS fact_rows
      FROM ({INCREMENTAL_REFRESH_SQL}) GROUP BY ALL)
SELECT {', '.join(f's.{k}' for k in STAR.business_keys)}, staged_revenue, fact_revenue,
       staged_units, fact_units, coalesce(fact_rows, 0) AS fact_rows
FROM s LEFT JOIN f ON {_SAME_IDS}
WHERE fact_rows IS NULL OR staged_revenue IS DISTINCT FROM fact_revenue
      OR staged_units IS DISTINCT FROM fact_units
"""


def refreshed_business_view(spark: SparkSession, tables_dir: str, schema: str = "gold"
                            ) -> DataFrame:
    """Load new rows into a registered star; read the fact with IDs and names by table name."""
    where = StarLocations.under(spark, run_folder(spark, "registered"), seed=tables_dir,
                                catalog_schema=schema)
    publish_stored(spark, where)
    load_batch(spark, staging(spark, tables_dir), where)
    dims = {s.name: spark.table(f"{schema}.dim_{s.name}") for s in STAR.dimensions}
    return fact_with_ids(spark.table(f"{schema}.factsales"), dims, attributes=True)


REFRESHED_BUSINESS_VIEW_SQL = star_sql.REFRESHED_BUSINESS_VIEW_SQL
