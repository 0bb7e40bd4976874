"""Feed parsing, quarantine and audits against a plain-Python reading of the
same lines, plus landed-file reading with exact line numbers."""

import os
from collections import Counter

import pytest

import feed_reference as ref
from starforge.operators.feed import (
    apply_mapping, classify_lines, mapped_strings, quarantine, staged_rows)
from starforge.schemas import STAGING_NAMES
from starforge.session import written


def _lines(spark, data_root, folder):
    return spark.read.parquet(os.path.join(data_root, folder, "landing_lines.parquet"))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def landed(request, spark, data_root):
    df = _lines(spark, data_root, request.param)
    rows = [tuple(r) for r in df.select("source_file", "line_no", "landed_at", "line").collect()]
    return df, ref.read(rows)


def test_staged_rows_match_reference(landed):
    df, (staged, _, _) = landed
    got = Counter(tuple(r) for r in staged_rows(df, "null", keep_source=True).collect())
    assert got == Counter(staged)


def test_quarantine_matches_reference(landed):
    df, (_, aside, _) = landed
    got = Counter(tuple(r) for r in quarantine(df).collect())
    assert got == Counter(aside)


def test_default_mode_fails_on_bad_number(spark):
    # made-up feed row with a revenue that does not convert
    df = spark.createDataFrame([("f", "BR1", "D", "M-1", "1.5", "1", "DT00001", "1", "1", "2020",
                                 "b", "d", "p")],
                               "source_file string, " + ", ".join(f"{n} string" for n in ref.STAGING_NAMES))
    with pytest.raises(Exception):
        apply_mapping(df.drop("source_file"), "fail").collect()
    out = apply_mapping(df.drop("source_file"), "null", failures_as="f").collect()[0]
    assert out["Revenue"] is None and out["f"] == 1


def test_strict_integer_cases(spark):
    values = ["12", " 7 ", "+3", "-4", "1.5", "1.0", "1e6", "N/A", "NaN", "-", "7,250,000",
              "9" * 20, "", " ", "abc", None, "9223372036854775807", "9223372036854775808"]
    df = spark.createDataFrame([(v,) for v in values], "Revenue string")
    from starforge.functions import strict_integer
    got = [r[0] for r in df.select(strict_integer("Revenue", "bigint")).collect()]
    assert got == [ref.to_int(v, "bigint") for v in values]


def test_staging_the_same_feed_twice_doubles_the_rows(spark, data_root, scratch):
    from starforge.plans.feed_jobs import stage_feed
    lines = _lines(spark, data_root, "sf0.001")
    once, _ = stage_feed(lines, f"{scratch}/once", f"{scratch}/once_q", on_error="null")
    n = once.count()
    stage_feed(lines, f"{scratch}/twice", f"{scratch}/twice_q", on_error="null")
    twice, aside = stage_feed(lines, f"{scratch}/twice", f"{scratch}/twice_q", on_error="null")
    assert twice.count() == 2 * n
    assert Counter(tuple(r) for r in twice.collect()) == Counter(
        {k: 2 * v for k, v in Counter(tuple(r) for r in once.collect()).items()})


def test_lines_do_not_look_their_header_up(spark):
    lines = spark.createDataFrame([("f", 1, None, "header")],
                                  "source_file string, line_no long, landed_at timestamp, line string")
    classified = written(classify_lines(lines), "lines")
    for found in (mapped_strings(classified), quarantine(lines, classified)):
        assert "array_position" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_each_line_is_split_once(spark):
    lines = spark.createDataFrame([("f", 1, None, ",".join(STAGING_NAMES)), ("f", 2, None, 'B,"D ""x"", y"' + ",1" * 10)],
                                  "source_file string, line_no long, landed_at timestamp, line string")
    rows = mapped_strings(classify_lines(lines))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert [r.Dealer_ID for r in rows.collect()] == ['D "x", y']
