"""Exact k-means on whole numbers, with most centroids ruled out by a bound.

Vectors are turned by a rotation onto their principal axes and stored with their
leading coordinates and the length of the rest.  The squared distance of two
leading parts plus the squared difference of the two rests is never above the
squared distance of the vectors, so a centroid whose bound exceeds the best
distance known cannot be the nearest.  Those left are compared in integers, so
rounding decides nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import written
from starforge.llm.vectors import complete, matrix

LEADING = 16
# Components beyond this could overflow a squared distance.
_LARGEST = 1 << 27
# Rows times centroids compared at a time.
_TILE = 1 << 16


class Axes:
    """A rotation onto principal axes, from summed components and their products."""

    def __init__(self, count: int, sums: np.ndarray, products: np.ndarray, leading: int = LEADING):
        self.mean = sums / count
        spread = products / count - np.outer(self.mean, self.mean)
        self.leading = np.linalg.eigh(spread)[1][:, ::-1][:, :leading]

    def split(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of ``rows``, and the length of what they leave out."""
        centred = rows - self.mean
        lead = centred @ self.leading
        rest = np.einsum("ij,ij->i", centred, centred) - np.einsum("ij,ij->i", lead, lead)
        return lead, np.sqrt(np.maximum(rest, 0))


def nearest(rows: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: Axes) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the smaller number on a tie, and its squared distance."""
    near_lead, near_rest = axes.split(centroids)
    size = np.einsum("ij,ij->i", near_lead, near_lead) + near_rest ** 2
    cluster, distance = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    step = max(1, _TILE // len(centroids))
    for start in range(0, len(rows), step):
        at = slice(start, start + step)
        part, one, other = rows[at], lead[at], rest[at]
        own = np.einsum("ij,ij->i", one, one) + other ** 2
        # |a - b|^2 of the leading parts, plus the squared difference of the rests
        bound = own[:, None] + size - 2 * (one @ near_lead.T + np.outer(other, near_rest))
        rounding = 1 + 1e-9 * (own[:, None] + size)
        likely = ((part - centroids[bound.argmin(1)]) ** 2).sum(1)
        i, c = (bound - rounding <= likely[:, None]).nonzero()
        exact = ((part[i] - centroids[c]) ** 2).sum(1)
        least = np.minimum.reduceat(exact, np.searchsorted(i, np.arange(len(part))))
        best = exact == least[i]
        cluster[at] = c[best][np.unique(i[best], return_index=True)[1]]
        distance[at] = least
    return cluster, distance


def _cells(values: np.ndarray) -> pa.RecordBatch:
    """The non-zero cells of a table of whole or real numbers, by position."""
    flat = values.ravel()
    [at] = flat.nonzero()
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["cell", "value"])


def _summed(cells: DataFrame, shape: tuple[int, int], kind: type) -> np.ndarray:
    """The sum over all tasks of their tables; as many numbers as one table holds."""
    total = np.zeros(shape[0] * shape[1], object if kind is int else float)
    for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        total[row["cell"]] = kind(row["value"])
    return total.reshape(shape)


def _principal_axes(vectors: DataFrame, length: int) -> Axes | None:
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            rows = np.pad(matrix(batch.column("vector")), ((0, 0), (0, 1)), constant_values=1)
            total += rows.T @ rows
        yield _cells(total)

    found = _summed(vectors.select("vector").mapInArrow(moments, "cell long, value double"),
                    (length + 1, length + 1), float)
    count = found[-1, -1]
    return Axes(count, found[-1, :-1], found[:-1, :-1]) if count else None


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    return matrix(batch.column("vector")).astype(np.int64)


def cluster_vectors(rows: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256,
                    length: int = 64, seed: int = 2, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """Return vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Components count as ``floor(scale * x)``.  The first centroids are the vectors
    whose seeded vec_id has the smallest hashes; each round assigns every vector
    and moves each non-empty centroid to the floored mean of its vectors.  Fewer
    vectors than ``clusters`` give one centroid each.

    Vectors that are NULL, have another length, or hold NULL or non-finite
    components or ones beyond 2^27 steps take no part and give no row.  Repeated
    rows count each.
    """
    steps = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    usable = complete(vector) & (F.size(vector) == length)
    small = F.forall("vector", lambda x: F.abs(x) <= _LARGEST)
    whole = rows.where(usable).select(F.col(vec_id).alias("vec_id"), steps.alias("vector")).where(
        small).select("vec_id", F.col("vector").cast("array<int>").alias("vector"))
    axes = _principal_axes(whole, length)
    result = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid_sha256 string")
    if axes is None:
        return rows.sparkSession.createDataFrame([], result)

    @F.arrow_udf("struct<lead:array<double>,rest:double>")
    def split(vectors: pa.Array) -> pa.Array:
        lead, rest = axes.split(matrix(vectors))
        ends = pa.array(np.arange(len(lead) + 1) * lead.shape[1], pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(lead.ravel())), pa.array(rest)],
            ["lead", "rest"])

    stored = written(whole.withColumn("turned", split("vector"))
                     .select("vec_id", "vector", "turned.*"), "turned-vectors")
    name = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(name, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64)
    k = len(centroids)

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _whole(batch)
        return vectors, *nearest(vectors, matrix(batch.column("lead")),
                                 batch.column("rest").to_numpy(), centroids, axes)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, length + 1), np.int64)
        for batch in batches:
            vectors, cluster, _ = assigned(batch)
            np.add.at(total, cluster, np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        yield _cells(total)

    for _ in range(rounds):
        cells = stored.mapInArrow(sums, "cell long, value long").select(
            "cell", F.col("value").cast("decimal(20,0)").alias("value"))
        total = _summed(cells, (k, length + 1), int)
        moved = [[s // row[-1] for s in row[:-1]] if row[-1] else old
                 for row, old in zip(total.tolist(), centroids.tolist())]
        centroids = np.array(moved, np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    found = written(stored.withColumn("vec_id", F.col("vec_id").cast("long"))
                    .mapInArrow(place, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r[0]: int(r[1]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}
    facts = [(c, n, sum(inertia.values()), sha256(",".join(map(str, centroids[c])).encode())
              .hexdigest()) for c, n in inertia.items()]
    known = rows.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
