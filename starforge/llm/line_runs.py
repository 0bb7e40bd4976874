"""Delete repeated runs of lines, keeping the first copy.

The non-blank lines of all documents form sequences of line ids.  Prefix
doubling sorts their suffixes: from the ranks of all runs of d lines follow
those of 2d lines, as pairs of ranks.  Suffixes of equal rank are an interval
of the suffix array whose common prefix has at least that many lines, so a run
of lines is repeated if its start shares such an interval.

Only runs of ``min_words`` words or more count.  A line lies in such a repeated
run exactly if a shortest qualifying run from some start, or one up to some
end, covers it and is itself repeated.  Those have at most ``min_words`` lines,
so the doubling ends after log2(min_words) rounds, whatever the table's size.
A line id that is alone in its interval can start no repeated run and is left
out of the next round.
"""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import in_slices, unused, written

_DOC = ["doc", "version"]
_LINE = "array<struct<at:int,line_id:binary,runs:array<int>>>"


def shortest_runs(words: list[int], min_words: int) -> list[list[int]]:
    """For each line, the lengths of the shortest runs from it that reach ``min_words``.

    ``words`` counts each line's words.  A run is listed if it has no shorter
    qualifying beginning, or no shorter qualifying end.
    """
    runs: list[set[int]] = [set() for _ in words]
    start, held = 0, 0
    for end, n in enumerate(words):
        held += n
        while held >= min_words:  # the run from start is the first to reach it
            runs[start].add(end - start + 1)
            held -= words[start]
            start += 1
        if start:  # the line before start is the last from which the run up to end reaches it
            runs[start - 1].add(end - start + 2)
    return [sorted(r) for r in runs]


def _line_table(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    def split(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            rows = [w for line in (value.as_py() or b"").split(b"\n") if (w := line.split())]
            runs = shortest_runs([len(w) for w in rows], min_words)
            found.append([{"at": i, "line_id": blake2b(b" ".join(w), digest_size=16).digest(),
                           "runs": r} for i, (w, r) in enumerate(zip(rows, runs))])
        return pa.array(found, pa.list_(pa.struct([
            ("at", pa.int32()), ("line_id", pa.binary()), ("runs", pa.list_(pa.int32()))])))

    @F.arrow_udf(_LINE)
    def lines(texts: pa.Array) -> pa.Array:
        return in_slices(split)(texts)

    return docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"),
                       F.inline(lines(F.col(text).cast("binary"))))


def _ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rank the values of ``keys`` that occur more than once, in their sort order."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Ids of a range-partitioned, sorted table ascend with its order.
    named = written(repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return written(rows.join(named, keys).select(*_DOC, "at", "rank"), "line-suffixes")


def later_copies(lines: DataFrame) -> DataFrame:
    """The listed runs (doc, version, at, length) that equal an earlier one."""
    longest = lines.agg(F.max(F.array_max("runs"))).first()[0] or 0
    depth, ranks = 1, _ranks(lines.select(*_DOC, "at", "line_id"), ["line_id"])
    levels = []
    while depth <= longest:
        levels.append(ranks.withColumn("depth", F.lit(depth)))
        if 2 * depth <= longest:
            onward = (Window.partitionBy(*_DOC).orderBy("at").rangeBetween(depth, depth))
            pairs = ranks.withColumn("next", F.max("rank").over(onward)).where("next is not null")
            ranks = _ranks(pairs.withColumnRenamed("rank", "first"), ["first", "next"])
        depth *= 2
    if not levels:
        return lines.select(*_DOC, "at", F.lit(1).alias("length")).limit(0)
    suffixes = levels[0]
    for level in levels[1:]:
        suffixes = suffixes.union(level)

    # Two runs are equal if their first and their last 2^k lines are, 2^k <= length < 2^(k+1).
    runs = lines.select(*_DOC, "at", F.explode("runs").alias("length")).withColumn(
        "depth", F.expr("cast(shiftleft(1, cast(floor(log2(length)) as int)) as int)"))
    whole = ["length", "first", "last"]
    found = written(
        runs.join(suffixes.withColumnRenamed("rank", "first"), [*_DOC, "at", "depth"])
        .withColumn("last_at", F.expr("at + length - depth"))
        .join(suffixes.select(*_DOC, "depth", F.col("at").alias("last_at"),
                              F.col("rank").alias("last")), [*_DOC, "last_at", "depth"])
        .select(*_DOC, "at", *whole), "line-runs")
    place = F.struct(*_DOC, "at")
    # Written first, so that the join can split the many copies of a common line.
    origins = written(found.groupBy(*whole).agg(F.min(place).alias("origin"),
                                                F.count("at").alias("n")).where("n > 1"),
                      "line-origins")
    return (found.join(origins.hint("merge"), whole).where(place > F.col("origin"))
            .select(*_DOC, "at", "length"))


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without the non-blank lines that ``runs`` (at, length) cover."""
    found = []
    for value, cut in zip(texts, runs):
        text, gone = value.as_py(), set()
        for run in cut.as_py() or ():
            gone.update(range(run["at"], run["at"] + run["length"]))
        if gone:
            kept, at = [], 0
            for line in text.split("\n"):
                filled = bool(line.encode().split())
                if not (filled and at in gone):
                    kept.append(line)
                at += filled
            text = "\n".join(kept)
        found.append({"text": text, "removed": len(gone)})
    return pa.array(found, pa.struct([("text", pa.string()), ("removed", pa.int32())]))


def remove_repeated_lines(docs: DataFrame, min_words: int = 3, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Return ``docs`` with repeated lines cut from ``text``, and ``lines_removed`` appended.

    A run of lines with ``min_words`` words or more that equals an earlier run
    (smaller doc_id, or further up) is cut; the first copy of every line stays.
    The default spares only lone headings, brackets and the like of one or two words.
    Lines are equal if their words are; blank lines are neither compared nor cut.

    NULL and empty texts stay as they are, as do documents whose doc_id is NULL.
    Rows that repeat both doc_id and text are one document and get one result.
    A column of ``docs`` named lines_removed is replaced.
    """
    docs = docs.drop("lines_removed")
    lines = written(_line_table(docs, doc_id, text, min_words), "line-ids")
    cuts = written(later_copies(lines).groupBy(*_DOC)
                   .agg(F.collect_set(F.struct("at", "length")).alias("runs")), "line-cuts")

    @F.arrow_udf("struct<text:string,removed:int>")
    def without(texts: pa.Array, cut: pa.Array) -> pa.Array:
        return in_slices(_without)(texts, cut)

    doc, version, runs, result = unused(docs, "doc", "version", "runs", "result")
    cuts = cuts.withColumnsRenamed({"doc": doc, "version": version, "runs": runs})
    # The cuts grow with the documents, so no input size joins them by broadcast.
    return (docs.join(cuts.hint("merge"), (F.col(doc_id) == F.col(doc))
                      & (F.xxhash64(text) == F.col(version)), "left")
            .withColumn(result, without(text, runs))
            .withColumn(text, F.col(f"{result}.text"))
            .withColumn("lines_removed", F.col(f"{result}.removed"))
            .select(*docs.columns, "lines_removed"))
