"""JDBC cursor ranges cover every cursor above the mark exactly once.

The predicates are evaluated by Spark SQL over rows built here, so no
database is needed.
"""

from functools import reduce

from pyspark.sql import functions as F

from starforge.sources.jdbc import cursor_predicates


def test_ranges_cover_the_cursor_without_gap_or_overlap(spark):
    ids = [f"DT{d:05d}" for d in range(0, 60)] + [None, "DT0000", "XYZ"]
    df = spark.createDataFrame([(i,) for i in ids], "Date_ID string")
    for bounds in ([], ["DT00010"], ["DT00005", "DT00030", "DT00030", "DT00059"],
                   ["DT00001", "DT00002", "DT00100"]):
        preds = cursor_predicates("Date_ID", "DT00003", bounds, mark="`")
        hits = reduce(lambda a, b: a + b,
                      [F.when(F.expr(p), 1).otherwise(0) for p in preds])
        counted = {r["Date_ID"]: r["n"] for r in df.select("Date_ID", hits.alias("n")).collect()}
        for value, n in counted.items():
            expected = 1 if value is not None and value > "DT00003" else 0
            assert n == expected, (bounds, value, n)


def test_quotes_in_bounds_are_escaped():
    preds = cursor_predicates("Date_ID", "a'b", [])
    assert preds == ['"Date_ID" IS NOT NULL AND "Date_ID" > \'a\'\'b\'']
