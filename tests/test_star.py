"""Edge cases of marks, keys, dimensions and facts, with small rows built here,
and recovery of the incremental load."""

import pytest
from pyspark.sql import functions as F

from starforge.functions import prefix_before, ratio
from starforge.operators.dimensions import latest_members, merge_dimension
from starforge.operators.facts import star_join, upsert_fact
from starforge.operators.incremental import between_marks, extract_increment, next_mark
from starforge.operators.keys import assign_keys
from starforge.schemas import DIM_BRANCH, SALES_STAR, STAGING_SCHEMA

FACT = SALES_STAR.fact_schema()


def sale(branch="BR1", dealer="D1", model="M-1", revenue=100, units=1, date="DT00001",
         bname="B", dname="Dn"):
    return (branch, dealer, model, revenue, units, date, 1, 1, 2020, bname, dname, "P")


def test_upper_bound_and_nothing_new(spark):
    df = spark.createDataFrame([sale(date=d) for d in ("DT00001", "DT00002", "DT00003")] +
                               [sale(date=None)], STAGING_SCHEMA)
    batch, hi = extract_increment(df, "DT00001")
    assert hi == "DT00003"
    assert sorted(r["Date_ID"] for r in batch.collect()) == ["DT00002", "DT00003"]
    excl = between_marks(df, "DT00001", hi, include_hi=False)
    assert [r["Date_ID"] for r in excl.collect()] == ["DT00002"]
    none, hi2 = extract_increment(df.where("Date_ID <= 'DT00002' OR Date_ID IS NULL"), "DT00003")
    assert none.count() == 0 and next_mark("DT00003", hi2) == "DT00003"
    assert next_mark("DT00003", None) == "DT00003"


def test_keys_equal_a_global_row_number_under_any_partitioning(spark):
    ids = spark.range(5000).select(F.format_string("ID%05d", (F.col("id") * 7919) % 5000)
                                   .alias("k"))
    expected = {f"ID{i:05d}": 10 + i + 1 for i in range(5000)}
    for parts in (1, 3, 17):
        small = assign_keys(ids.repartition(parts), "k", "key", 10)
        assert {r["k"]: r["key"] for r in small.collect()} == expected
        ranged = assign_keys(ids.repartition(parts), "k", "key", 10,
                             rows_per_range=700)
        assert {r["k"]: r["key"] for r in ranged.collect()} == expected


def test_stable_keys_rename_and_no_target(spark):
    stored = spark.createDataFrame([("B", "b", 1), ("D", "d", 2)], DIM_BRANCH.schema())
    batch = spark.createDataFrame(
        [sale(branch="A", bname="a"), sale(branch="C", bname="c"),
         sale(branch="D", bname="Old", date="DT00001"), sale(branch="D", bname="New", date="DT00002"),
         sale(branch=None, bname="x")], STAGING_SCHEMA)
    merged, _ = merge_dimension(latest_members(batch, DIM_BRANCH), stored, DIM_BRANCH)
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("A", "a", 3), ("B", "b", 1), ("C", "c", 4), ("D", "New", 2)]
    empty = spark.createDataFrame([], DIM_BRANCH.schema())
    two = spark.createDataFrame([sale(branch="B"), sale(branch="A")], STAGING_SCHEMA)
    fresh, _ = merge_dimension(latest_members(two, DIM_BRANCH), empty, DIM_BRANCH)
    assert sorted((r["Branch_ID"], r["dim_branch_key"]) for r in fresh.collect()) == [
        ("A", 1), ("B", 2)]


def test_latest_name_ties_go_to_greatest_name_null_lowest(spark):
    rows = spark.createDataFrame([sale(bname=None), sale(bname="a"), sale(bname="b")],
                                 STAGING_SCHEMA)
    assert latest_members(rows, DIM_BRANCH).collect()[0]["BranchName"] == "b"
    only_null = spark.createDataFrame([sale(bname=None)], STAGING_SCHEMA)
    assert latest_members(only_null, DIM_BRANCH).collect()[0]["BranchName"] is None


def test_repeated_grain_restatement_and_null_keys(spark):
    dims = {
        "model": spark.createDataFrame([("M-1", "M", 1)], "Model_ID string, Model_category string, dim_model_key long"),
        "branch": spark.createDataFrame([("BR1", "B", 1)], DIM_BRANCH.schema()),
        "dealer": spark.createDataFrame([("D1", "Dn", 1)], "Dealer_ID string, DealerName string, dim_dealer_key long"),
        "date": spark.createDataFrame([("DT00001", 1)], "Date_ID string, dim_date_key long"),
    }
    rows = spark.createDataFrame([sale(revenue=100, units=1), sale(revenue=200, units=3),
                                  sale(dealer=None, revenue=5, units=0)], STAGING_SCHEMA)
    joined = star_join(rows, dims)
    assert joined.count() == 3
    empty = spark.createDataFrame([], FACT)
    fact = upsert_fact(empty, joined)
    got = sorted((r["Revenue"], r["Units_Sold"], r["RevPerUnit"], r["dim_dealer_key"])
                 for r in fact.collect())
    assert got == [(5, 0, None, None), (300, 4, 75.0, 1)]
    with pytest.raises(ValueError):
        upsert_fact(empty, joined, on_duplicate="error")
    restated = spark.createDataFrame([(320, 4, None, 1, 1, 1, 1)], FACT)
    again = upsert_fact(fact, restated)
    got = sorted((r["Revenue"], r["Units_Sold"], r["RevPerUnit"]) for r in again.collect())
    assert got == [(5, 0, None), (320, 4, 80.0)]
    # merging the NULL-key row twice keeps one row
    twice = upsert_fact(again, joined.where("dim_dealer_key IS NULL"))
    assert twice.where("dim_dealer_key IS NULL").count() == 1


def test_division_and_prefix(spark):
    df = spark.createDataFrame([(7, 2), (7, 0), (7, None)], "r long, u long")
    assert [r[0] for r in df.select(ratio("r", "u")).collect()] == [3.5, None, None]
    ids = spark.createDataFrame([("A-B-C",), ("AB",), ("-B",), ("",), (None,)], "m string")
    assert [r[0] for r in ids.select(prefix_before("m")).collect()] == ["A", "AB", "", "", None]


def _staging(spark):
    rows = []
    for d in range(1, 9):
        for b in ("BR2", "BR1", "br1"):
            rows.append(sale(branch=b, dealer=f"D{d % 3}", model=f"M-{d % 2}", revenue=10 * d,
                             units=d % 3, date=f"DT{d:05d}", bname=f"{b}-{d // 4}"))
    rows.append(rows[0])
    rows.append(sale(branch=None, dealer=None, date="DT00004"))
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_positions_follow_a_multi_column_order_under_ranges(spark):
    from starforge.operators.reports import report_order
    rows = [(y, f"N{i % 7}", (i * 37) % 11 if i % 5 else None)
            for y in (None, 2020, 2021) for i in range(40)]
    df = spark.createDataFrame(rows, "Year int, BranchName string, Total_Units long") \
        .dropDuplicates(["Year", "BranchName"])
    want = {(r["Year"], r["BranchName"]): i + 1 for i, r in enumerate(
        df.orderBy(*report_order()).collect())}
    for rows in (10_000, 4):
        out = assign_keys(df.repartition(5), report_order(), "position", 0, rows_per_range=rows)
        assert {(r["Year"], r["BranchName"]): r["position"] for r in out.collect()} == want
