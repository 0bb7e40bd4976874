"""Draw documents that look like a target collection, by importance resampling.

Every word run of a text falls into one of a fixed number of hash buckets.  A
bucket's gain says how much more common it is in the target than in the corpus,
and a document's weight is the mean gain of its runs.  Weights plus seeded Gumbel
noise give scores, and the highest scores are a sample without replacement.

A weight is a bit-sliced sum.  Bit ``i`` of a document's bucket counts is one
plane of bits, and so is bit ``j`` of the positive or of the negative gains.  The
bits that two planes share, times ``2 ** (i + j)``, add up to the exact sum of
counts times gains, without a multiplication for each bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.common import written

BUCKETS = 10_000
# Texts whose planes are held at a time.
_AT_ONCE = 64
# Each byte as a letter or digit of a word, A-Z lower-cased, or else as a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32
                    for b in range(256))


def word_buckets(text: bytes | None, run: int = 1, buckets: int = BUCKETS
                 ) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``run`` words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    found = []
    for n in range(1, min(run, len(words)) + 1):
        runs = words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n))))
        found.append(np.fromiter(map(crc32, runs), np.int64, len(words) - n + 1))
    return len(words), np.concatenate(found or [np.empty(0, np.int64)]) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", run: int = 1, buckets: int = BUCKETS
                  ) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket.

    Each task adds up its own texts; the driver receives one number a bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(word_buckets(value.as_py(), run, buckets)[1],
                                     minlength=buckets)
        [some] = total.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = (texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, np.int64)
    for row in found:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    buckets, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(
        float((t + 1) * (all_corpus + buckets)) / float((s + 1) * (all_target + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


class GainPlanes:
    """The bits of signed gains, one plane for each power of two and sign."""

    def __init__(self, gains: np.ndarray):
        self.buckets, self.words = len(gains), -(-len(gains) // 64)
        planes, factors = [], []
        for sign in (1, -1):
            size = np.maximum(sign * gains, 0)
            for power in range(int(size.max(initial=0)).bit_length()):
                [at] = (size >> power & 1).nonzero()
                planes.append(self._plane(np.zeros_like(at), at, 1)[0])
                factors.append(sign << power)
        self.planes = np.array(planes, np.uint64).reshape(-1, self.words)
        self.factors = np.array(factors, np.int64)

    def _plane(self, row: np.ndarray, bucket: np.ndarray, rows: int) -> np.ndarray:
        plane = np.zeros((rows, self.words), np.uint64)
        np.bitwise_or.at(plane, (row, bucket >> 6), np.uint64(1) << (bucket & 63).astype(np.uint64))
        return plane

    def sums(self, buckets: list[np.ndarray]) -> np.ndarray:
        """The summed gains of each list of buckets, repeats counted."""
        total = np.zeros(len(buckets), np.int64)
        row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
        cell, count = np.unique(row * self.buckets + np.concatenate(buckets), return_counts=True)
        power = 0
        while len(cell):
            odd = cell[count & 1 == 1]
            held, row = np.unique(odd // self.buckets, return_inverse=True)
            plane = self._plane(row, odd % self.buckets, len(held))
            shared = np.bitwise_count(plane[:, None] & self.planes).sum(2, dtype=np.int64)
            total[held] += shared @ self.factors << power
            count >>= 1
            cell, count, power = cell[count > 0], count[count > 0], power + 1
        return total


def weights(text: str | Column, gains: np.ndarray, run: int = 1) -> Column:
    """A struct of ``words``, ``n_features`` (word runs) and ``weight`` of a text column.

    The weight is the mean gain, rounded down; 0 for NULL and texts without words.
    """
    planes = GainPlanes(gains)

    @F.arrow_udf("struct<words:long,n_features:long,weight:long>")
    def of(texts: pa.Array) -> pa.Array:
        words, features, sums = [], [], []
        values = iter(texts)
        while some := [word_buckets(v.as_py(), run, planes.buckets)
                       for v in islice(values, _AT_ONCE)]:
            words += [n for n, _ in some]
            features += [len(b) for _, b in some]
            sums.append(planes.sums([b for _, b in some]))
        n = np.array(features, np.int64)
        weight = np.concatenate([np.empty(0, np.int64), *sums]) // np.maximum(n, 1)
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(n),
                                           pa.array(weight)], ["words", "n_features", "weight"])

    return of((F.col(text) if isinstance(text, str) else text).cast("binary"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
             run: int = 1, seed: int = 2024, doc_id: str = "doc_id", text: str = "text"
             ) -> DataFrame:
    """Return doc_id, n_features, weight, score and rank for every row of ``docs``.

    Of the documents with ``min_words`` words or more, the given percentage with
    the highest scores is drawn and ranked from 1; ties go to the smaller doc_id,
    NULL first.  ``rank`` is NULL for all others.  The noise in a score depends on
    ``seed`` and doc_id alone, so reruns agree.  Repeated rows count each.
    """
    gains = bucket_gains(bucket_counts(docs, text, run), bucket_counts(target, text, run))
    name = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(2.0 ** 32))))
    scored = written(docs.select(F.col(doc_id).alias("doc_id"), weights(text, gains, run).alias("w"),
                                 noise.alias("noise"))
                     .select("doc_id", "w.*", (F.col("w.weight") + F.col("noise")).alias("score")),
                     "importance-scores")

    # Scores are whole numbers in a fixed range, so there are few distinct ones.
    able = F.col("words") >= min_words
    by_score = sorted(scored.where(able).groupBy("score").count().collect(), reverse=True)
    wanted = percent * sum(n for _, n in by_score) // 100
    before, held = [], 0
    for score, n in by_score:
        if held >= wanted:
            break
        before.append((score, held))
        held += n
    first = docs.sparkSession.createDataFrame(before, "score long, before long")
    lowest = before[-1][0] if before else None
    reached = F.coalesce(able & (F.col("score") >= F.lit(lowest)), F.lit(False))
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = (scored.where(reached).join(F.broadcast(first), "score")
              .withColumn("rank", F.col("before") + place))
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
            .union(scored.where(~reached).select(*columns, F.lit(None).cast("long"))))
