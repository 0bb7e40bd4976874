"""Streams over landed files that the tests write; all sales in them are made up."""

import os
from starforge.schemas import STAGING_NAMES


def land(folder, name, *sales, header=True, age_days=0):
    """Write a feed file; each sale is branch, units, date and branch name."""
    os.makedirs(folder, exist_ok=True)
    lines = [",".join(STAGING_NAMES) if header else "no,header"]
    lines += [f"{b},D1,M-1,100,{u},{d},1,1,2024,{n},Dealer,Car" for b, u, d, n in sales]
    path = f"{folder}/{name}"
    with open(path, "w") as file:
        file.write("\r\n".join(lines) + "\r\n")
    when = 1_700_000_000 - age_days * 86_400
    os.utime(path, (when, when))


def test_only_line_feeds_end_lines(spark, scratch):
    from starforge.functions import strict_integer
    from starforge.operators.feed import strip_cr
    from starforge.plans.feed_jobs import read_feed_files
    land(f"{scratch}/l", "a.csv", ("B1", 4, "DT00001", "One\rhalf"))
    assert [r["BranchName"] for r in read_feed_files(spark, f"{scratch}/l").collect()] == ["One\rhalf"]
    texts = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("x\r\r",)], "t string")
    assert [tuple(r) for r in texts.select(strict_integer("t", "int"), strip_cr("t")).collect()] == [
        (12, "12"), (None, "12"), (None, "12\n"), (None, "x\r")]
