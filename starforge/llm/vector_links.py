"""Near-duplicate vectors by a pruned neighbour graph.

Vectors are assigned to several nearby cluster centres each, so that the shards
overlap.  Each shard builds a flat graph: a vector's nearest others, pruned so
that none is kept that a kept one already leads to.  The adjacency lists of all
shards are united; a search then walks the graph from the shard's medoid and
from the vector itself to the closest nodes, and widens over all neighbours in
range.  Every link is verified by its cosine in double precision, and a sample
of each shard is audited against an exact comparison: if too much was missed,
the search is repeated with a wider beam.

Equal vectors are one node with a number of copies.  A shard too large for one
task is cut into blocks, and each pair of blocks is a task of its own.  Tasks
report link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import written
from starforge.llm.components import components, local_roots
from starforge.llm.vectors import complete, matrix

SHARD_ROWS = 1024       # vectors for each cluster centre
MOST_CENTRES = 4096     # the centres are broadcast
SHARDS_PER_VECTOR = 4
BLOCK_ROWS = 4096       # of a shard in one block
SAMPLE_ROWS = 20_000    # vectors that the centres are fitted to
DEGREE, CANDIDATES = 16, 48
AUDITED, LEAST_RECALL = 64, 0.98
_BATCH = 256
_EDGES = 1 << 18        # edges followed, and pairs compared, at a time


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # no overflow in the squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, k: int, rounds: int = 5) -> np.ndarray:
    """Directions of ``k`` clusters of unit vectors."""
    centres = rows[:k].copy()
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def pruned_neighbours(rows: np.ndarray, slack: float = 1.2) -> list[np.ndarray]:
    """For each unit vector up to ``DEGREE`` near ones in different directions.

    Nearest first; a kept neighbour rules out those to which it is closer, by
    the factor ``slack``, than the vector itself is.
    """
    n, width = len(rows), min(len(rows) - 1, CANDIDATES)
    lists: list[np.ndarray] = []
    if width < 1:
        return [np.empty(0, np.int64)] * n
    for start in range(0, n, _BATCH):
        part = rows[start:start + _BATCH]
        each = np.arange(len(part))
        near = part @ rows.T
        near[each, each + start] = -np.inf
        at = np.argpartition(-near, width - 1, axis=1)[:, :width]
        at = np.take_along_axis(at, np.argsort(-np.take_along_axis(near, at, 1), axis=1), 1)
        far = np.maximum(2 - 2 * np.take_along_axis(near, at, 1), 0)  # squared distances
        others = rows[at]
        apart = np.maximum(2 - 2 * others @ others.transpose(0, 2, 1), 0)
        open_, kept = np.ones(at.shape, bool), np.zeros(at.shape, bool)
        for _ in range(DEGREE):
            pick = open_.argmax(1)
            some = open_[each, pick]
            kept[each[some], pick[some]] = True
            open_ &= slack ** 2 * apart[each, pick] > far
            open_[each, pick] = False
        lists += [a[k] for a, k in zip(at, kept)]
    return lists


class Graph:
    """Unit vectors with their adjacency lists, one after the other."""

    def __init__(self, rows: np.ndarray, lists: list[np.ndarray]):
        n = len(rows)
        a = np.repeat(np.arange(n), [len(x) for x in lists])
        b = np.concatenate([*lists, np.empty(0, np.int64)]).astype(np.int64)
        codes = np.unique(np.concatenate([a * n + b, b * n + a]))  # both ways, once each
        a, b = codes // n, codes % n
        self.rows, self.n, self.next = rows, n, b
        self.degree = np.bincount(a, minlength=n)
        self.start = np.cumsum(self.degree) - self.degree
        self.medoid = int((rows @ rows.mean(0)).argmax())

    def within(self, asked: np.ndarray, cosine: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``asked``, node) of ``cosine`` or more that the search meets."""
        each = np.arange(len(asked))
        seen = np.zeros((len(asked), self.n), bool)
        near = np.full((len(asked), beam + 2), -np.inf)
        node = np.zeros(near.shape, np.int64)
        done = np.ones(near.shape, bool)
        for place, entry in enumerate((np.full(len(asked), self.medoid), asked)):
            fresh = ~seen[each, entry]
            seen[each, entry] = True
            near[fresh, place] = (self.rows[asked] * self.rows[entry]).sum(1)[fresh]
            node[:, place], done[:, place] = entry, ~fresh
        hits = [(each, asked)]
        while not done.all():
            best = np.where(done, -np.inf, near).argmax(1)
            active = ~done[each, best]
            q, at = each[active], node[each, best][active]
            done[q, best[active]] = True
            q, to = self._unseen(q, at, seen)
            cos = self._cosines(asked[q], to)
            hits.append((q[cos >= cosine], to[cos >= cosine]))
            # Fresh nodes take places behind the beam; the closest of both stay.
            count = np.bincount(q, minlength=len(asked))
            place = np.arange(len(q)) - np.repeat(np.cumsum(count) - count, count)
            wide = (len(asked), count.max(initial=0))
            more, more_node = np.full(wide, -np.inf), np.zeros(wide, np.int64)
            more[q, place], more_node[q, place] = cos, to
            near, node = np.hstack([near, more]), np.hstack([node, more_node])
            done = np.hstack([done, more == -np.inf])
            top = np.argsort(-near, axis=1)[:, :beam]
            near, node, done = (np.take_along_axis(x, top, 1) for x in (near, node, done))
        # Widen: all neighbours of nodes in range, until no new one is in range.
        q, at = (np.concatenate(x) for x in zip(*hits))
        found = [(q, at)]
        while len(q):
            q, to = self._unseen(q, at, seen)
            cos = self._cosines(asked[q], to)
            q, at = q[cos >= cosine], to[cos >= cosine]
            found.append((q, at))
        q, at = (np.concatenate(x) for x in zip(*found))
        return np.divmod(np.unique(q * self.n + at), self.n)

    def _cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.empty(len(a))
        for i in range(0, len(a), _EDGES):
            part = slice(i, i + _EDGES)
            np.einsum("ij,ij->i", self.rows[a[part]], self.rows[b[part]], out=found[part])
        return found

    def _unseen(self, q: np.ndarray, at: np.ndarray, seen: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of nodes ``at`` that queries ``q`` have not seen; now they have."""
        found = [np.empty(0, np.int64)]
        ends = np.cumsum(self.degree[at])
        cuts = np.searchsorted(ends, np.arange(_EDGES, ends[-1], _EDGES)) if len(at) else []
        for part in np.split(np.arange(len(at)), cuts):
            count = self.degree[at[part]]
            edge = np.arange(count.sum()) + np.repeat(
                self.start[at[part]] - (np.cumsum(count) - count), count)
            asked, to = np.repeat(q[part], count), self.next[edge]
            fresh = ~seen[asked, to]
            codes = np.unique(asked[fresh] * self.n + to[fresh])
            seen.ravel()[codes] = True
            found.append(codes)
        return np.divmod(np.sort(np.concatenate(found)), self.n)


def _found_others(graph: Graph, asked: np.ndarray, cosine: float, beam: int) -> int:
    q, at = graph.within(asked, cosine, beam)
    return (asked[q] != at).sum()


def graph_links(graph: Graph, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (a < b) found in the graph, searched until the audit is content."""
    audited = np.unique(np.linspace(0, graph.n - 1, AUDITED).astype(int))
    near = graph.rows[audited] @ graph.rows.T >= cosine
    near[np.arange(len(audited)), audited] = False  # a vector always finds itself
    beam = 16
    while (_found_others(graph, audited, cosine, beam) < LEAST_RECALL * near.sum()
           and beam < graph.n):
        beam *= 4
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, graph.n, _BATCH):
        asked = np.arange(start, min(start + _BATCH, graph.n))
        q, at = graph.within(asked, cosine, beam)
        a, b = np.minimum(asked[q], at), np.maximum(asked[q], at)
        left.append(a[a < b])
        right.append(b[a < b])
    codes = np.unique(np.concatenate(left) * graph.n + np.concatenate(right))
    return np.divmod(codes, graph.n)


_TASK = ["shard", "first", "second"]


def _tasks(nodes: DataFrame) -> DataFrame:
    """Deal nodes to tasks: a shard, and the first and second of its blocks to compare."""
    sample = matrix(nodes.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector")
                    .toArrow()["vector"])
    k = min(1 + nodes.count() // SHARD_ROWS, MOST_CENTRES, len(sample))
    centres = nodes.sparkSession.sparkContext.broadcast(fit_centres(unit(sample), k))

    @F.arrow_udf("array<int>")
    def nearest(vectors: pa.Array) -> pa.Array:
        near = np.argsort(-(unit(matrix(vectors)) @ centres.value.T), axis=1, kind="stable")
        return pa.array(list(near[:, :SHARDS_PER_VECTOR].astype(np.int32)), pa.list_(pa.int32()))

    members = written(nodes.withColumn("shards", nearest("vector")), "vector-shards").withColumn(
        "shard", F.explode("shards"))
    blocks = written(members.groupBy("shard").agg(
        (F.count("node") / BLOCK_ROWS + 1).cast("int").alias("blocks")), "vector-blocks")
    return (members.join(blocks, "shard")
            .withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("first", F.least("block", "other"))
            .withColumn("second", F.greatest("block", "other"))
            .drop("blocks", "other"))


def _neighbours(part: pa.Table) -> pa.Table:
    """Adjacency lists of one task's nodes."""
    nodes = part["node"].to_numpy()
    lists = pruned_neighbours(unit(matrix(part["vector"])))
    return pa.table({"node": nodes, "near": pa.array([nodes[x] for x in lists],
                                                     pa.list_(pa.int64()))})


def _links(part: pa.Table, cosine: float) -> pa.Table:
    """Each node's linked copies that no other task counts, and its local root."""
    part = part.sort_by("node")
    nodes, copies = part["node"].to_numpy(), part["copies"].to_numpy()
    near, sizes = part["near"].combine_chunks(), part["near"].combine_chunks().value_lengths()
    to = near.flatten().to_numpy()
    at = np.minimum(np.searchsorted(nodes, to), len(nodes) - 1)
    own = nodes[at] == to  # neighbours that other shards found may lie outside
    ends = np.cumsum(np.bincount(np.repeat(np.arange(len(nodes)), sizes.to_numpy())[own],
                                 minlength=len(nodes)))
    graph = Graph(unit(matrix(part["vector"])), np.split(at[own], ends[:-1]))
    a, b = graph_links(graph, cosine)

    # A pair counts in the first shard that both lie in, and there in one task.
    shards = matrix(part["shards"]).astype(np.int32)
    block = part["block"].to_numpy()
    links = np.zeros(len(nodes), np.int64)
    for i in range(0, len(a), 1 << 18):
        x, y = a[i:i + (1 << 18)], b[i:i + (1 << 18)]
        shared = (shards[x][:, :, None] == shards[y][:, None, :]).any(2)
        first = np.where(shared, shards[x], np.iinfo(np.int32).max).min(1)
        across = part["first"][0].as_py() != part["second"][0].as_py()
        count = (first == part["shard"][0].as_py()) & ((block[x] != block[y]) == across)
        np.add.at(links, x[count], copies[y[count]])
        np.add.at(links, y[count], copies[x[count]])
    return pa.table({"node": nodes, "links": links, "root": nodes[local_roots(a, b, len(nodes))]})


def near_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``cosine`` or more that
    were found, ``component_id`` is the smallest vec_id reachable over such
    links, and ``kept`` marks the rows that are it.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite components,
    link with nothing.  Where lengths differ, missing components count as 0.
    Repeated rows are copies and link with each other.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    usable = rows.where(complete("vector") & F.exists("vector", lambda x: x != 0))
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    padded = F.concat("vector", F.expr(f"array_repeat(float(0), {width} - size(vector))"))
    usable = usable.withColumn("vector", padded)
    nodes = written(usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"),
                                                 F.count(F.lit(1)).alias("copies"))
                    .withColumn("node", F.xxhash64("vector")), "vector-nodes")
    tasks = _tasks(nodes.select("node", "copies", "vector"))
    lists = written(tasks.groupBy(*_TASK).applyInArrow(_neighbours, "node long, near array<long>")
                    .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near")))
                                         .alias("near")), "vector-graph")
    found = written(tasks.join(lists, "node").groupBy(*_TASK).applyInArrow(
        lambda part: _links(part, cosine), "node long, links long, root long"), "vector-links")
    roots = components(found.select("node", "root"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = (nodes.select("node", "copies", "first_id").join(counted, "node")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    results = written(rooted.join(groups, "root").select(
        "node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"),
        "vector-results")
    key = F.when(complete("vector") & F.exists("vector", lambda x: x != 0), F.xxhash64(padded))
    return (rows.withColumn("node", key).join(results, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
