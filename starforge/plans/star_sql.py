"""Reference SQL for the star: merged dimensions, batch grains and the merged
fact, written as plain SQL over tables registered under their own names.

The jobs in :mod:`starforge.plans.star_jobs` and the pipeline compute the
same results with DataFrames; the tests compare the two.
"""

from __future__ import annotations

from starforge.plans.common import BATCH_SQL, RATIO_SQL
from starforge.schemas import SALES_STAR, DimensionSpec

KEYS = SALES_STAR.keys


def members_sql(spec: DimensionSpec, rows: str) -> str:
    """One row per non-NULL business key of ``rows`` with its latest attributes."""
    bk = spec.business_key
    if spec.derived_from_key:
        return (f"SELECT DISTINCT {bk}, split_part({bk}, '-', 1) AS {spec.attributes[0]} "
                f"FROM ({rows}) WHERE {bk} IS NOT NULL")
    if not spec.attributes:
        return f"SELECT DISTINCT {bk} FROM ({rows}) WHERE {bk} IS NOT NULL"
    attr = spec.attributes[0]
    return (f"SELECT {bk}, {attr} FROM (SELECT {bk}, {attr}, row_number() OVER ("
            f"PARTITION BY {bk} ORDER BY Date_ID DESC, {attr} DESC NULLS LAST) AS rn "
            f"FROM ({rows}) WHERE {bk} IS NOT NULL) WHERE rn = 1")


def source_sql(spec: DimensionSpec, rows: str = BATCH_SQL, stored: str | None = None) -> str:
    """Keyed members of a batch: stored keys, or fresh keys above the stored maximum."""
    bk, sk = spec.business_key, spec.surrogate_key
    stored = stored or spec.table
    attrs = "".join(f", m.{a}" for a in spec.attributes)
    stored_attrs = "".join(f", d.{a}" for a in spec.attributes) if spec.derived_from_key \
        else attrs
    return f"""
SELECT m.{bk}{stored_attrs}, d.{sk} FROM ({members_sql(spec, rows)}) m
JOIN {stored} d ON d.{bk} = m.{bk}
UNION ALL
SELECT m.{bk}{attrs},
       (SELECT coalesce(max({sk}), 0) FROM {stored}) + row_number() OVER (ORDER BY m.{bk}) AS {sk}
FROM ({members_sql(spec, rows)}) m
WHERE NOT EXISTS (SELECT 1 FROM {stored} d WHERE d.{bk} = m.{bk})
"""


def merged_sql(spec: DimensionSpec, rows: str = BATCH_SQL, stored: str | None = None) -> str:
    """The stored dimension after a type-1 merge of the batch's members."""
    sk = spec.surrogate_key
    stored = stored or spec.table
    cols = ", ".join(spec.columns)
    return f"""
SELECT {cols} FROM {stored} d
WHERE NOT EXISTS (SELECT 1 FROM ({source_sql(spec, rows, stored)}) s WHERE s.{sk} = d.{sk})
UNION ALL SELECT {cols} FROM ({source_sql(spec, rows, stored)})
"""


def dims_cte(rows: str = BATCH_SQL, stored: bool = True) -> str:
    """CTEs ``dim_<name>`` holding each merged dimension."""
    parts = []
    for spec in SALES_STAR.dimensions:
        if stored:
            parts.append(f"dim_{spec.name} AS ({merged_sql(spec, rows)})")
        else:
            parts.append(f"dim_{spec.name} AS ({source_sql(spec, rows, 'empty_' + spec.name)})")
    return ",\n".join(parts)


def empty_dims_cte() -> str:
    out = []
    for spec in SALES_STAR.dimensions:
        cols = ", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in
                         [spec.business_key, *spec.attributes])
        out.append(f"empty_{spec.name} AS (SELECT {cols}, CAST(NULL AS BIGINT) AS "
                   f"{spec.surrogate_key} WHERE false)")
    return ",\n".join(out)


def star_join_body(rows: str = "batch") -> str:
    joins = " ".join(
        f"LEFT JOIN dim_{s.name} ON dim_{s.name}.{s.business_key} = b.{s.business_key}"
        for s in SALES_STAR.dimensions)
    keys = ", ".join(f"dim_{s.name}.{s.surrogate_key}" for s in SALES_STAR.dimensions)
    return (f"SELECT b.Revenue, b.Units_Sold, {RATIO_SQL.format(r='b.Revenue', u='b.Units_Sold')}"
            f" AS RevPerUnit, {keys} FROM {rows} b {joins}")


def grains_body(rows: str = "batch") -> str:
    keys = ", ".join(KEYS)
    return (f"SELECT CAST(sum(Revenue) AS BIGINT) AS Revenue, CAST(sum(Units_Sold) AS BIGINT) "
            f"AS Units_Sold, {keys} FROM ({star_join_body(rows)}) GROUP BY {keys}")


def merged_fact_body(fact: str = "gold_factsales", grains: str = "grains") -> str:
    keys = ", ".join(KEYS)
    match = " AND ".join(f"g.{k} IS NOT DISTINCT FROM f.{k}" for k in KEYS)
    rpu = RATIO_SQL.format(r="Revenue", u="Units_Sold")
    return (f"SELECT Revenue, Units_Sold, RevPerUnit, {keys} FROM {fact} f "
            f"WHERE NOT EXISTS (SELECT 1 FROM {grains} g WHERE {match}) "
            f"UNION ALL SELECT Revenue, Units_Sold, {rpu} AS RevPerUnit, {keys} FROM {grains}")


def with_ids_body(fact: str = "merged", attributes: bool = False) -> str:
    joins = " ".join(
        f"LEFT JOIN dim_{s.name} ON dim_{s.name}.{s.surrogate_key} = f.{s.surrogate_key}"
        for s in SALES_STAR.dimensions)
    ids = ", ".join(f"dim_{s.name}.{c}" for s in SALES_STAR.dimensions
                    for c in [s.business_key, *(s.attributes if attributes else ())])
    return f"SELECT {ids}, f.Revenue, f.Units_Sold, f.RevPerUnit FROM {fact} f {joins}"


FACT_STAR_JOIN_SQL = f"WITH batch AS ({BATCH_SQL}),\n{dims_cte()}\n{star_join_body()}"

FACT_SALES_SQL = (f"WITH batch AS ({BATCH_SQL}),\n{dims_cte()},\ngrains AS ({grains_body()})\n"
                  f"{merged_fact_body()}")

INCREMENTAL_REFRESH_SQL = (
    f"WITH batch AS ({BATCH_SQL}),\n{dims_cte()},\ngrains AS ({grains_body()}),\n"
    f"merged AS ({merged_fact_body()})\n{with_ids_body()}")

CATCH_UP_REFRESH_SQL = INCREMENTAL_REFRESH_SQL

REFRESHED_BUSINESS_VIEW_SQL = (
    f"WITH batch AS ({BATCH_SQL}),\n{dims_cte()},\ngrains AS ({grains_body()}),\n"
    f"merged AS ({merged_fact_body()})\n{with_ids_body(attributes=True)}")

_ALL_ROWS = "SELECT * FROM source_cars WHERE Date_ID > 'DT00000'"

INITIAL_LOAD_SQL = (
    f"WITH batch AS ({_ALL_ROWS}),\n{empty_dims_cte()},\n{dims_cte(_ALL_ROWS, stored=False)},\n"
    f"grains AS ({grains_body()})\n"
    f"SELECT Revenue, Units_Sold, {RATIO_SQL.format(r='Revenue', u='Units_Sold')} AS RevPerUnit, "
    f"{', '.join(KEYS)} FROM grains")

TABLE_CREATE_SQL = (
    f"WITH {empty_dims_cte()}\n"
    f"{source_sql(SALES_STAR.dimension('branch'), _ALL_ROWS, 'empty_branch')}")

MEASURE_RECONCILIATION_SQL = f"""
WITH batch AS ({BATCH_SQL}),
{dims_cte()},
grains AS ({grains_body()}),
s AS (SELECT CAST(sum(Revenue) AS BIGINT) AS r, CAST(sum(Units_Sold) AS BIGINT) AS u FROM batch),
f AS (SELECT CAST(sum(Revenue) AS BIGINT) AS r, CAST(sum(Units_Sold) AS BIGINT) AS u FROM grains)
SELECT 'Revenue' AS measure, s.r AS staging_total, f.r AS fact_total, f.r - s.r AS difference
FROM s, f
UNION ALL
SELECT 'Units_Sold', s.u, f.u, f.u - s.u FROM s, f
"""
