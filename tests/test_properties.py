"""Property tests: CSV splitting round-trips what a CSV writer produced, and
strict integer conversion agrees with a plain-Python reading."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

import feed_reference as ref
from starforge.functions import csv_fields, strict_integer

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\'-1é')), max_size=8)
NUMBER = st.text(alphabet=st.sampled_from(list("0123456789+- .e,")), max_size=22)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=13), min_size=1, max_size=30))
def test_csv_split_round_trips_written_lines(spark, rows):
    lines = [_line(fields) for fields in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, fields in enumerate(rows):
        want = [f if f != "" else None for f in fields]
        if fields == [""]:
            want = [None]
        assert got[i] == want, (lines[i], got[i], want)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), NUMBER), min_size=1, max_size=40))
def test_strict_integer_agrees_with_reference(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", strict_integer("v", "bigint").alias("b"),
                     strict_integer("v", "int").alias("n")).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["b"] == ref.to_int(v, "bigint")
        assert r["n"] == ref.to_int(v, "int")
