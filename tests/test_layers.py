"""Reading layers, paths and registered tables gives back every row as it was written."""

from collections import Counter

from starforge.schemas import STAGING_NAMES, STAGING_SCHEMA
from starforge.sources.tables import create_table, query_path, read_layer, read_table, write_bronze


def test_reads_return_the_rows_that_were_written(spark, scratch):
    row = ("B`1", None, "M-1", 10, 0, "DT00001", 1, 2, 2024, " padded ", "a, \"b\"", "")
    rows = [row, row, (None,) * 12, ("b1", "D", "M", -5, None, "DT00009", None, None, None, "x", "y", "z")]
    first, second = (spark.createDataFrame(some, STAGING_SCHEMA) for some in (rows[:2], rows[2:]))
    write_bronze(first, f"{scratch}/bronze", "DT00000")
    write_bronze(second.unionByName(second), f"{scratch}/bronze", "DT00005")
    path = write_bronze(second, f"{scratch}/bronze", "DT00005")  # a retry replaces its batch
    layer = read_layer(spark, f"{scratch}/bronze")
    assert layer.columns == STAGING_NAMES
    assert Counter(map(tuple, layer.collect())) == Counter(rows)
    assert Counter(map(tuple, query_path(spark, path).collect())) == Counter(rows[2:])
    spark.sql("CREATE SCHEMA IF NOT EXISTS layers")
    create_table(spark, first, "layers.sales", f"{scratch}/sales")
    assert Counter(map(tuple, read_table(spark, "layers.sales").collect())) == Counter(rows[:2])
