"""Names, prices and changes of the star against plain Python; all rows are made up."""

import re
from collections import Counter
from itertools import combinations

import pytest
from starforge.operators.branch_days import forecast_units, names_at
from starforge.operators.price_sketches import daily_prices, price_quantiles
from starforge.operators.quality import profile
from starforge.operators.reports import sales_cube
from starforge.operators.similar_names import similar_names


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_close_pair_of_names_is_found(spark):
    names = ["", " ", "a", "b", "ab", "abc", "North", "North ", "Norht", "Nort", "Northern", "Süd",
             "Süd", "Sud", "𝔑ord", "Nord", "nord", "Main Street 1", "Main Street 21", "Maine Stret 1"]
    rows = [(n, f"B{i % 3}") for i, n in enumerate(names) for _ in range(1 + i % 2)] + [(None, "B0")]
    found = {(r.name_a, r.name_b): (r.edit_distance, r.rows_a, r.rows_b, r.shared_branches)
             for r in similar_names(spark.createDataFrame(rows, "BranchName string, Branch_ID string"))
             .collect()}
    count, ids = Counter(n for n, _ in rows), {}
    for name, key in rows:
        ids.setdefault(name, set()).add(key)
    want = {}
    for pair in combinations([n for n in names if n.strip(" ")], 2):
        a, b = sorted(pair, key=str.encode)
        if (d := edit_distance(a.strip(" "), b.strip(" "))) <= 2:
            want[a, b] = (d, count[a], count[b], len(ids[a] & ids[b]))
    assert found == want and len(want) > 10


def test_sketches_of_any_span_give_quantiles_within_a_hundredth(spark):
    values = {day: [float((i * 7919 + day * 31) % 10_007) for i in range(4000)] for day in range(1, 6)}
    silver = spark.createDataFrame([(f"DT{d:05d}", None if i % 2 else "M", v)
                                    for d, vs in values.items() for i, v in enumerate(vs)]
                                   + [(None, "M", 1.0), ("DT00002", "M", None)],
                                   "Date_ID string, Model_category string, RevPerUnit double")
    daily = daily_prices(silver).cache()
    for first, last in ((1, 5), (2, 2), (3, 5)):
        rows = price_quantiles(daily, f"DT{first:05d}", f"DT{last:05d}").collect()
        assert len(rows) == 2
        for row in rows:
            own = [v for d in range(first, last + 1) for v in values[d][row.Model_category is None::2]]
            assert row.priced_rows == len(own)
            for q, value in ((0.5, row["median"]), (0.95, row.p95)):
                assert sum(v < value for v in own) / len(own) <= q + 0.01
                assert sum(v <= value for v in own) / len(own) >= q - 0.01


def test_a_name_counts_from_its_day_on(spark):
    staged = spark.createDataFrame(
        [("B", "DT00003", " old "), ("B", "DT00005", "new"), ("B", "DT00005", "a"), ("B", "DT00006", " "),
         ("B", None, "never"), (None, "DT00001", "x"), ("b", "DT00001", "other")],
        "Branch_ID string, Date_ID string, BranchName string")
    sales = spark.createDataFrame([("B", d, "now") for d in ("DT00001", "DT00004", "DT00005", "DT00009", None)]
                                  + [("C", "DT00004", "its own"), (None, "DT00004", None)], staged.schema)
    got = [(r.Branch_ID, r.Date_ID, r.name_at_sale) for r in names_at(sales, staged).collect()]
    assert sorted(got, key=repr) == sorted([
        ("B", "DT00001", "old"), ("B", "DT00004", "old"), ("B", "DT00005", "new"), ("B", "DT00009", "new"),
        ("B", None, "now"), ("C", "DT00004", "its own"), (None, "DT00004", None)], key=repr)


def test_profile_merges_what_each_part_of_the_table_holds(spark):
    rows = [(f"B{i % 500}" if i % 7 else "", None if i % 3 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "name string, n int").repartition(9)
    found = {r.column_name: r for r in profile(df, [("name", "string"), ("n", "int")]).collect()}
    for at, (column, least, most) in enumerate((("name", "", "B99"), ("n", "0", "2997"))):
        values, row = [r[at] for r in rows if r[at] is not None], found[column]
        assert (row["rows"], row.nulls) == (3000, 3000 - len(values))
        assert (row.min_value, row.max_value) == (least, most)
        assert abs(row.approx_distinct / len(set(values)) - 1) < 0.05
    assert all(r["rows"] == 0 for r in profile(df.limit(0), [("name", "string")]).collect())


def test_forecasts_are_as_good_as_a_mean_and_use_only_what_was_known(spark, data_root):
    staged = spark.read.parquet(f"{data_root}/odd/source_cars.parquet")
    found = forecast_units(staged).collect()
    sold, seen = Counter(), set()
    for r in staged.collect():
        if r.Branch_ID is not None and r.Date_ID and re.fullmatch("DT[0-9]{5}", r.Date_ID):
            sold[r.Branch_ID, int(r.Date_ID[2:])] += r.Units_Sold or 0
            seen.add((r.Branch_ID, int(r.Date_ID[2:])))
    latest = max(day for _, day in seen)
    want = {(b, day) for made in (latest - 28, latest) for b, d in seen if made - 28 < d <= made
            for day in range(made + 1, made + 29)}
    assert sorted((r.Branch_ID, int(r.Date_ID[2:])) for r in found) == sorted(want)
    error = by_mean = 0
    for r in found:
        day = int(r.Date_ID[2:])
        assert r.actual_units == (sold[r.Branch_ID, day] if day <= latest else None)
        assert 0 <= r.expected_units < float("inf")
        if day <= latest:
            mean = sum(sold[r.Branch_ID, d] for d in range(latest - 55, latest - 27)) / 28
            error += (r.expected_units - r.actual_units) ** 2
            by_mean += (mean - r.actual_units) ** 2
    assert error <= 1.1 * by_mean
    then = {(r.Branch_ID, r.Date_ID): r.expected_units for r in found if r.actual_units is not None}
    early = forecast_units(staged.where(f"Date_ID <= 'DT{latest - 28:05d}'")).where("actual_units is null")
    assert {(r.Branch_ID, r.Date_ID): r.expected_units for r in early.collect()} == pytest.approx(then)
    assert forecast_units(staged.limit(0)).count() == 0


def test_no_sale_is_repeated_for_each_level_of_the_summary(spark):
    rows = spark.createDataFrame([(2020, "A", None, 1), (2020, "A", None, 2), (2021, None, "D", None)],
                                 "Year int, Branch_ID string, Dealer_ID string, Revenue long")
    cube = sales_cube(rows.selectExpr("*", "1L AS Units_Sold"), ("Year", "Branch_ID", "Dealer_ID"))
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
    found = Counter((r.grouped_by, r.Year, r.Branch_ID, r.Dealer_ID, r.sale_rows, r.Revenue) for r in cube.collect())
    want = Counter()
    for size in range(4):
        for level in combinations(("Year", "Branch_ID", "Dealer_ID"), size):
            for year, branch, dealer, n, revenue in ((2020, "A", None, 2, 3), (2021, None, "D", 1, None)):
                if level:
                    want[",".join(level), year if "Year" in level else None, branch if "Branch_ID" in level else None,
                         dealer if "Dealer_ID" in level else None, n, revenue] += 1
    want["", None, None, None, 3, 3] += 1
    assert found == want
