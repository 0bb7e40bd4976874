"""Exact search for the vectors with the greatest inner products.

A vector's segments have means and deviations.  By the Cauchy-Schwarz
inequality they bound an inner product from above, which is the same as a
distance from below: with few segments cheaply and loosely, with more segments
closely.  Candidates whose bound cannot reach a query's k-th best score so far
drop out, coarse to fine; the survivors get their exact scores.

Queries and candidates are dealt into groups of bounded size, and each pair of
groups is one unit of work that keeps the best k of each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.vectors import complete, matrix

SEGMENTS = (1, 4, 16)
QUERIES_PER_GROUP, CANDIDATES_PER_GROUP = 1024, 16384
_TILE = 2048


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Features whose inner product bounds that of the rows from above.

    For each segment, its mean times the root of its length, and the length of
    what remains after taking the mean away.
    """
    starts = np.unique(np.linspace(0, rows.shape[1], segments, endpoint=False).astype(int))
    lengths = np.diff([*starts, rows.shape[1]])
    sums = np.add.reduceat(rows, starts, axis=1)
    rest = rows - np.repeat(sums / lengths, lengths, axis=1)
    deviation = np.sqrt(np.add.reduceat(rest ** 2, starts, axis=1))
    return np.concatenate([sums / np.sqrt(lengths), deviation], axis=1)


def best_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query its ``k`` best scores and their ids; -inf where there are fewer.

    Rows with the query's own id are left out; of equal scores the smaller id
    comes first.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    best = np.full((len(queries), k), -np.inf)
    found = np.zeros((len(queries), k), np.int64)
    asked = [segment_statistics(queries, s) for s in SEGMENTS]
    size = np.linalg.norm(queries, axis=1).max(initial=0)
    for start in range(0, len(rows), _TILE):
        tile, tile_ids = rows[start:start + _TILE], ids[start:start + _TILE]
        rounding = 1e-9 * size * np.linalg.norm(tile, axis=1).max()
        at, of = np.arange(len(queries)), np.arange(len(tile))
        for segments, features in zip(SEGMENTS, asked):
            bound = features[at] @ segment_statistics(tile[of], segments).T
            reaches = bound + rounding >= best[at, -1:]
            at, of = at[reaches.any(1)], of[reaches.any(0)]
            if not len(at):
                break
        else:
            scores = queries[at] @ tile[of].T
            scores[query_ids[at][:, None] == tile_ids[of]] = -np.inf
            scores = np.concatenate([best[at], scores], axis=1)
            names = np.concatenate([found[at], np.broadcast_to(tile_ids[of], (len(at), len(of)))],
                                   axis=1)
            first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            best[at] = np.take_along_axis(scores, first, 1)
            found[at] = np.take_along_axis(names, first, 1)
    return best, found


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 20, vec_id: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """Return query_id, rank (from 1), vec_id and score (double) of each query's best ``k``.

    The score is the inner product; a query's own id is no candidate, ties go to
    the smaller vec_id, and a query with fewer candidates gets all of them.

    Vectors that are NULL or empty, or hold NULL or non-finite components, take
    no part.  Only vectors of equal length are compared.  Repeated candidates
    count each; query rows that share an id are one query, the one with the
    smallest vector.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(complete(vector)).select(
            F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"),
            F.size(vector).alias("length"))

    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")).withColumn(
        "length", F.size("vector"))
    known = usable(candidates)
    groups = 1 + asked.count() // QUERIES_PER_GROUP
    shares = 1 + known.count() // CANDIDATES_PER_GROUP

    def dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.lit(own_n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)).cast(
                    "array<long>"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], t) for n, t in (
                ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        names = left["id"].to_numpy()
        best, found = best_scores(names, matrix(left["vector"]), right["id"].to_numpy(),
                                  matrix(right["vector"]), k)
        some = best > -np.inf
        return pa.table({"query_id": np.repeat(names, some.sum(1)), "vec_id": found[some],
                         "score": best[some]})

    keys = ["length", "group", "share"]
    partial = (dealt(asked, "group", groups, "share", shares).groupBy(*keys)
               .cogroup(dealt(known, "share", shares, "group", groups).groupBy(*keys))
               .applyInArrow(search, "query_id long, vec_id long, score double"))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
