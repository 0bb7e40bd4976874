"""Near-duplicate documents by SimHash fingerprints, compared in tiles.

Equal fingerprints meet in an ordinary aggregate.  Distinct ones are packed by
number of set bits into blocks; two blocks are compared only if their bit
counts differ by no more than the allowed distance, since the counts of two
fingerprints differ by at most their distance.  A pair of blocks is compared in
tiles by exclusive-or and bit count, and reports a forest that joins the same
fingerprints as its links, so a large group of near copies gives few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import unused, written
from starforge.llm.components import components, local_roots

# Distinct fingerprints to one hash chunk; a block is one chunk's share with
# equal bit count, about a tenth of it at most.
FINGERPRINTS_PER_CHUNK = 1 << 20
HASH_SEED = 42
# Shingles hashed at a time, and fingerprints on the sides of a tile.
_AT_ONCE, _ROWS, _COLUMNS = 1 << 16, 128, 4096


def simhash(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of ``text`` as a signed integer; see :func:`fingerprint`."""
    words = (text or b"").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    if len(words) < shingle:
        pieces, total = iter([b" ".join(words)]), 1
    else:
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        total = len(words) - shingle + 1
    set_bits = np.zeros(64, np.int64)
    for start in range(0, total, _AT_ONCE):
        n = min(_AT_ONCE, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(pieces, n), repeat(HASH_SEED)),
                             np.uint64, n).astype(">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(
            0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total).view(">i8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """SimHash of a text column: a bit is set if over half the shingles' hashes set it.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text of fewer words than a shingle is one shingle; a text
    without words, or NULL, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    return of((F.col(text) if isinstance(text, str) else text).cast("binary"))


def near_pairs(a: np.ndarray, b: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and ``b`` of one spanning forest of all pairs within ``distance``."""
    size, left, right, held = len(a) + len(b), [], [], 0
    for i in range(0, len(a), _ROWS):
        for j in range(0, len(b), _COLUMNS):
            near = np.bitwise_count(a[i:i + _ROWS, None] ^ b[None, j:j + _COLUMNS]) <= distance
            if near.any():
                x, y = near.nonzero()
                left.append(x + i)
                right.append(y + j + len(a))
                held += len(x)
                if held > 1 << 21:  # shrink what is held to a forest
                    root = local_roots(np.concatenate(left), np.concatenate(right), size)
                    own = (root != np.arange(size)).nonzero()[0]
                    left, right, held = [own], [root[own]], len(own)
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    root = local_roots(np.concatenate(left), np.concatenate(right), size)
    node = (root != np.arange(size)).nonzero()[0]
    return node, root[node]


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all ``prints`` (one distinct long column) within ``distance``."""
    [name] = prints.columns
    chunks = 1 + prints.count() // FINGERPRINTS_PER_CHUNK
    blocks = written(
        prints.groupBy(F.bit_count(name).alias("bits"),
                       F.pmod(F.xxhash64(name), F.lit(chunks)).alias("chunk"))
        .agg(F.collect_list(name).alias("prints")), "simhash-blocks")
    first = blocks.select("bits", "chunk", F.col("prints").alias("a"),
                          F.explode(F.sequence(F.col("bits"), F.col("bits") + distance))
                          .alias("other_bits"))
    second = blocks.select(F.col("bits").alias("other_bits"), F.col("chunk").alias("other_chunk"),
                           F.col("prints").alias("b"))
    # Each pair of blocks is dealt on its own, so that common bit counts spread over all tasks.
    pairs = (first.join(second, "other_bits")
             .where("bits < other_bits or chunk <= other_chunk")
             .repartition("bits", "chunk", "other_bits", "other_chunk").select("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch.column("a"), batch.column("b")):
                a, b = (x.values.to_numpy(zero_copy_only=False).view(np.uint64)
                        for x in (one, two))
                both = np.concatenate([a, b]).view(np.int64)
                node, root = near_pairs(a, b, distance)
                apart = both[node] != both[root]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[node][apart]), pa.array(both[root][apart])], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return doc_id, fingerprint (long) and component_id for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id reachable over links.  Texts without
    words share fingerprint 0 and so link with each other.  Repeated rows give
    repeated results; a NULL doc_id counts only where no other id is reachable.
    """
    prints = written(docs.select(F.col(doc_id).alias("doc_id"),
                                 fingerprint(text, shingle).alias("fingerprint")), "simhash-prints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                       "simhash-distinct")
    roots = components(link_fingerprints(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
                           ).withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = written(rooted.join(groups, "root").select("fingerprint", "component_id"),
                  "simhash-groups")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3,
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each component, the smallest doc_id stays.

    Rows that share a doc_id share their fate: they stay if any of them is the
    one that stays.
    """
    found = near_duplicates(docs, shingle, distance, doc_id, text)
    [gone] = unused(docs, "gone")
    kept = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    lost = found.groupBy("doc_id").agg(kept.alias("kept")).where("not kept")
    # The lost ids grow with the documents, so no input size joins them by broadcast.
    return docs.join(lost.select(F.col("doc_id").alias(gone)).hint("merge"),
                     F.col(doc_id) == F.col(gone), "left_anti")
