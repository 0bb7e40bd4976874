"""Parsing landed feed lines into staging rows.

Input is one row per physical line: ``source_file, line_no, landed_at, line``
(see :mod:`starforge.sources.landing`).  Everything runs as column
expressions: the line loses one final ``\\r``, is split into CSV fields by a
JVM regular expression, and is mapped to the staging names through its
file's header.  Line 1 of each file is the header; it must name exactly the
source columns of one of the known layouts, in some order.  Headers are written
first and joined by file name, so Spark knows that they are few and moves no
line to meet them.

A layout is data: a list of (source name, staging name, type), the type being
string, bigint or int.  The default layout has the twelve staging columns under
their own names.

Every line ends in exactly one class:

* ``blank`` -- empty after dropping the final ``\\r``; never listed.
* ``header`` -- line 1 of a file with a valid header.
* ``bad_header`` -- any other line of a file whose header is invalid.
* ``repeated_header`` -- a later line equal to the header.
* ``field_count`` -- a line with more or fewer fields than its header.
* ``row`` -- a staged row; it is also quarantined as ``bad_number`` when a
  non-empty number does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import csv_fields, strict_integer
from starforge.schemas import STAGING_COLUMNS
from starforge.session import written

Layout = list[tuple[str, str, str]]
STAGING_LAYOUT: Layout = [(name, name, kind) for name, kind in STAGING_COLUMNS]


def staged_columns(layouts: list[Layout] | None = None) -> dict[str, str]:
    """Staging names and types: the twelve staging columns, then others that layouts name."""
    columns: dict[str, str] = {}
    for _, name, kind in (entry for layout in layouts or [] for entry in layout):
        if kind not in ("string", "bigint", "int"):
            raise ValueError(f"{name} has type {kind}; it can be string, bigint or int")
        if columns.setdefault(name, kind) != kind:
            raise ValueError(f"layouts give {name} the types {columns[name]} and {kind}")
    return {n: columns.get(n, k) for n, k in STAGING_COLUMNS} | columns


def strip_cr(line: Column | str) -> Column:
    """The line without one final carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def file_headers(lines: DataFrame, layouts: list[Layout] | None = None) -> DataFrame:
    """One row per file: its header text and fields, and the first layout that they fit.

    ``layout`` is the layout's position in ``layouts``, NULL if none fits, and
    ``places`` has the field's place for each entry of that layout, so that lines
    need not look their header up.
    """
    first = lines.where(F.col("line_no") == 1).select(
        "source_file", strip_cr("line").alias("header_text"))
    first = first.withColumn("header_fields", csv_fields("header_text"))
    found = F.array_sort(F.coalesce("header_fields", F.array().cast("array<string>")))
    layout = F.coalesce(*[
        F.when(found == F.array_sort(F.array(*[F.lit(source) for source, _, _ in entries])), i)
        for i, entries in enumerate(layouts or [STAGING_LAYOUT])])
    places = F.coalesce(*[
        F.when(F.col("layout") == i, F.array(*[
            F.array_position("header_fields", source).cast("int") for source, _, _ in entries]))
        for i, entries in enumerate(layouts or [STAGING_LAYOUT])])
    return (first.withColumn("layout", layout).withColumn("header_ok", layout.isNotNull())
            .withColumn("places", places))


def classify_lines(lines: DataFrame, layouts: list[Layout] | None = None) -> DataFrame:
    """Attach text, fields, header and line class to every landed line."""
    headers = written(file_headers(lines, layouts), "feed-headers")
    out = (lines.withColumn("text", strip_cr("line"))
                # One row for each file: sent to the lines, however its size is estimated,
                # as a shuffle by file would gather each file's lines in one task.
                .join(F.broadcast(headers), "source_file", "left")
                .withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
                # Exploded from one element, so that a filter on the kind, which counts the
                # fields, cannot move below and split every line a second time.
                .select("*", F.explode(F.array(csv_fields("text"))).alias("fields")))
    kind = (F.when(F.col("text") == "", "blank")
             .when(~F.col("header_ok"), "bad_header")
             .when(F.col("line_no") == 1, "header")
             .when(F.col("text") == F.col("header_text"), "repeated_header")
             .when(F.size("fields") != F.size("header_fields"), "field_count")
             .otherwise("row"))
    return out.withColumn("kind", kind)


def field_by_name(name: str, fields: str = "fields", header: str = "header_fields") -> Column:
    """The field under header column ``name``; NULL when absent or out of range.

    It never fails, so Catalyst may evaluate it before or after any filter.
    """
    pos = F.nullif(F.array_position(header, name).cast("int"), F.lit(0))
    return F.try_element_at(F.col(fields), pos)


def staged_field(name: str, layouts: list[Layout] | None = None) -> Column:
    """A classified line's field for staging column ``name``; NULL if its layout has none."""
    fields = [F.when(F.col("layout") == i, F.try_element_at("fields", F.get("places", F.lit(at))))
              for i, entries in enumerate(layouts or [STAGING_LAYOUT])
              for at, (_, staging, _) in enumerate(entries) if staging == name]
    return F.coalesce(*fields) if fields else F.lit(None).cast("string")


def mapped_strings(classified: DataFrame, layouts: list[Layout] | None = None) -> DataFrame:
    """The staged lines with every staging column as a string, mapped by header name."""
    return classified.where(F.col("kind") == "row").select(
        "source_file", "line_no", "landed_at",
        *[staged_field(n, layouts).alias(n) for n in staged_columns(layouts)])


def conversion_failures(columns: dict[str, str]) -> list[Column]:
    """For each numeric column of a string row, whether its value does not convert."""
    return [F.col(n).isNotNull() & strict_integer(n, kind).isNull()
            for n, kind in columns.items() if kind != "string"]


def apply_mapping(df: DataFrame, on_error: str = "fail", keep: list[str] | None = None,
                  failures_as: str | None = None, layouts: list[Layout] | None = None
                  ) -> DataFrame:
    """Convert the string columns of staged lines to staging types, never truncating.

    ``on_error='null'`` turns a value that does not convert into NULL;
    ``'fail'`` stops the job on the first such value.  ``failures_as`` names
    an optional column with each row's count of failed conversions.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    columns = staged_columns(layouts)
    cols = []
    for n, t in columns.items():
        if t == "string":
            cols.append(F.col(n))
            continue
        value = strict_integer(n, t)
        if on_error == "fail":
            bad = F.col(n).isNotNull() & value.isNull()
            message = F.concat(F.lit(f"{n} does not convert to {t}: "), F.col(n))
            value = F.when(bad, F.raise_error(message).cast(t)).otherwise(value)
        cols.append(value.alias(n))
    failures = sum((f.cast("int") for f in conversion_failures(columns)), F.lit(0))
    extra = [failures.alias(failures_as)] if failures_as else []
    return df.select(*(keep or []), *cols, *extra)


def staged_rows(lines: DataFrame, on_error: str = "fail", keep_source: bool = False,
                layouts: list[Layout] | None = None) -> DataFrame:
    """Typed staging rows of every landed line that gives one."""
    strings = mapped_strings(classify_lines(lines, layouts), layouts)
    return apply_mapping(strings, on_error, keep=["source_file"] if keep_source else [],
                         layouts=layouts)


def _reason(columns: dict[str, str], kind: str = "kind") -> Column:
    """Why a line of string columns cannot be staged cleanly; NULL if it can."""
    bad_number = F.array_contains(
        F.array(F.lit(False), *conversion_failures(columns)), True)
    return (F.when(F.col(kind).isin("bad_header", "repeated_header", "field_count"), F.col(kind))
             .when((F.col(kind) == "row") & bad_number, "bad_number"))


def quarantine(lines: DataFrame, classified: DataFrame | None = None,
               layouts: list[Layout] | None = None) -> DataFrame:
    """Landed lines that cannot be staged cleanly, with the first reason that applies."""
    c = classified if classified is not None else classify_lines(lines, layouts)
    columns = {n: k for n, k in staged_columns(layouts).items() if k != "string"}
    mapped = c.select("source_file", "line_no", "kind", "line",
                      *[staged_field(n, layouts).alias(n) for n in columns])
    return (mapped.select("source_file", "line_no", _reason(columns).alias("reason"), "line")
            .where("reason is not null"))


def rows_and_quarantine(lines: DataFrame, on_error: str = "fail",
                        layouts: list[Layout] | None = None) -> tuple[DataFrame, DataFrame]:
    """The typed rows of landed lines with their file, and the lines of :func:`quarantine`.

    Lines are split and converted once, into one written table that both are read
    from.  It keeps the text only of lines that are set aside.
    """
    columns = staged_columns(layouts)
    # Only lines that give a row are converted, so that no other one can fail the job.
    strings = classify_lines(lines, layouts).where(~F.col("kind").isin("blank", "header")).select(
        "source_file", "line_no", F.col("kind").alias("_kind"), F.col("line").alias("_line"),
        *[F.when(F.col("kind") == "row", staged_field(n, layouts)).alias(n) for n in columns])
    strings = strings.withColumn("_reason", _reason(columns, "_kind")).withColumn(
        "_line", F.when(F.col("_reason").isNotNull(), F.col("_line")))
    both = written(apply_mapping(strings, on_error, layouts=layouts, keep=[
        "source_file", "line_no", "_kind", "_reason", "_line"]), "feed-lines")
    aside = both.where("_reason is not null").select(
        "source_file", "line_no", F.col("_reason").alias("reason"), F.col("_line").alias("line"))
    return both.where("_kind = 'row'").select("source_file", *columns), aside
