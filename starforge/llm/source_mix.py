"""Mix document sources to target weights by systematic sampling.

Every source gets a target number of words.  Its documents then share one
expected number of copies, ``target / size of the source``; the running sum of
expected copies over the source's documents, shifted by one random offset, is
cut at the integers, and a document is taken once for each integer it crosses.
A source's documents are ordered by length, so neighbours in the running sum
are alike and the words taken come close to the target.

The running sum needs no task that sees a whole source.  Documents fall into
strata (source, length class, hash bucket); a small table of stratum counts
gives each stratum its starting position, and rows are numbered only within
their stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import unused, word_count, written

# Aimed number of rows in a hash bucket of one length class.
ROWS_PER_BUCKET = 1 << 17


def share_words(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                most_copies: int = 3) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size; one row per source).

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    the words of all sources by weight.  No target exceeds ``most_copies``
    times its source's size; what is cut off is shared among the others by
    weight, until none is above its limit.

    That end point has a closed form: a level ``c`` such that each target is
    the lesser of its limit and ``c * weight``.  With sources sorted by limit
    per weight, ``c`` is the greatest value of (words left after the limits of
    all earlier sources) / (weights from here on).
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(w) for w in weights]),
                     (F.row_number().over(in_turn) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * most_copies).alias("limit"))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1))
    onwards = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0))) / onwards
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"),
                            F.col("level") * F.col("weight")).alias("target")))


def draw_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3,
                seed: int = 7, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Return ``docs`` with size, source_size, target and copies appended.

    ``copies`` says how often the mix takes the document, 0 to ``most_copies``;
    it depends only on the rows and ``seed``, not on their partitioning.
    Columns of ``docs`` that have one of the four names are replaced.

    A NULL source is a source of its own.  NULL and empty texts have size 0; a
    source without words has target 0 and no copies.  Repeated rows are rows of
    their own.  An empty table gives an empty result.
    """
    docs = docs.drop(*(c for c in docs.columns
                       if c.lower() in ("size", "source_size", "target", "copies")))
    tie, layer, bucket = unused(docs, "tie", "layer", "bucket")
    buckets = 1 + docs.count() // ROWS_PER_BUCKET
    sized = (docs.withColumn("size", word_count(text))
             .withColumn(tie, F.xxhash64(doc_id, text))
             .withColumn(layer, F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
             .withColumn(bucket, F.pmod(F.col(tie), F.lit(buckets)).cast("int")))
    strata = written(
        sized.groupBy(F.col(source).alias("source"), F.col(layer).alias("layer"),
                      F.col(bucket).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words")), "mix-strata")
    targets = share_words(strata.groupBy("source").agg(F.sum("words").alias("source_size")),
                          weights, most_copies)
    earlier = (Window.partitionBy("source").orderBy("layer", "bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = written(
        strata.withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.struct("source", "layer", "bucket").alias("stratum"), "start", "source_size",
                "target"), "mix-starts")

    stratum = F.struct(F.col(source).alias("source"), F.col(layer).alias("layer"),
                       F.col(bucket).alias("bucket"))
    place, start, key = unused(sized, "place", "start", "stratum")
    placed = (sized.withColumn(place, F.row_number().over(
                  Window.partitionBy(source, layer, bucket).orderBy("size", tie)))
              .join(starts.withColumnsRenamed({"start": start, "stratum": key}),
                    stratum.eqNullSafe(F.col(key))))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.col(source), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    position = F.col(start) + F.col(place)
    copies = F.floor(rate * position + offset) - F.floor(rate * (position - 1) + offset)
    return (placed.withColumn("copies", copies.cast("int"))
            .select(*docs.columns, "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`draw_copies` says."""
    drawn = draw_copies(docs, **options)
    [turn] = unused(drawn, "turn")
    return (drawn.where("copies > 0")
            .withColumn(turn, F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*docs.columns))
