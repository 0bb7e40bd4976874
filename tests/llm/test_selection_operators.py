"""Resampling, exact copies and clusters against brute force; all rows are made up."""

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import centroids, exact_copies, importance


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_words(text):
    return "".join(c if c.isascii() and c.isalnum() or c > "\x7f" else " " for c in lower(text)
                   ).encode().replace(b"\x1c", b" ").split()


def odd_texts(rng, n):
    words = ["Red", "blue", "sky", "é", "ÄPFEL", "x9", "the", "the", "a-b", "Σ"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 19, 20, 60]))) for _ in range(n)]
    return texts + [None, "", " .,", "the " * 60_000, texts[0], texts[0].upper(), "ÄPFEL", "äpfel"]


@pytest.mark.parametrize("run", [1, 2])
def test_resampling_equals_brute_force(spark, run):
    rng = random.Random(run)
    docs, target = list(enumerate(odd_texts(rng, 300))), ["the red sky", None, "x9 é x9"]

    def counts(text):
        words = plain_words(text)
        return len(words), Counter(crc32(b" ".join(words[i:i + n])) % importance.BUCKETS
                                   for n in range(1, run + 1) for i in range(len(words) - n + 1))

    held = {i: counts(t) for i, t in docs}
    s, t = (sum((c for _, c in found), Counter()) for found in (held.values(), map(counts, target)))
    all_s, all_t, n = s.total(), t.total(), importance.BUCKETS
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + n) / ((s[b] + 1) * (all_t + n))))
            for b in range(n)]
    want = {}
    for i, (words, found) in held.items():
        weight = sum(gain[b] * k for b, k in found.items()) // max(found.total(), 1)
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        want[i] = [found.total(), weight, weight + noise, None]
    able = sorted((i for i in want if held[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(able[:len(able) * 10 // 100], 1):
        want[i][3] = place

    rows = spark.createDataFrame([(i, x, 1) for i, x in docs], "doc_id long, text string, score int")
    aim = spark.createDataFrame([(x,) for x in target], "text string")
    found = importance.resample(rows.repartition(3), aim, run=run).collect()
    assert {r[0]: list(r[1:]) for r in found} == want and len(found) == len(docs)
    assert importance.resample(rows.limit(0), aim.limit(0)).count() == 0
    nameless = importance.resample(rows.select(F.lit(None).cast("long").alias("doc_id"), "text"), aim)
    assert nameless.where("rank is not null").count() == len(able) // 10


def short_digest(text):
    return F.substring(F.sha2(text, 256), 1, 1)


@pytest.mark.parametrize("digest", [exact_copies.sha256, short_digest])
def test_copies_equal_brute_force_over_several_batches_and_starts(spark, scratch, digest):
    """With a digest of four bits most texts clash, and only their bytes tell them apart."""
    docs = list(enumerate(odd_texts(random.Random(4), 60)))
    schema, folder = "doc_id long, text string, digest int", f"{scratch}/docs"
    groups = defaultdict(list)
    for i, text in docs:
        groups[lower(text)].append(i)
    for part in (docs[::2], docs[1::2]):  # the second half arrives after the stream has stopped
        spark.createDataFrame([(i, t, 0) for i, t in part], schema).repartition(2).write.mode(
            "append").parquet(folder)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        exact_copies.watch_copies(stream, scratch, digest=digest).awaitTermination()
    found = exact_copies.document_copies(spark.read.parquet(folder), exact_copies.text_groups(
        spark, scratch), digest=digest).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert len(found) == len(docs)
    held = exact_copies.text_groups(spark, scratch).select("kept.*").first()
    text = spark.read.parquet(folder).where((F.col("_metadata.file_path") == held.file)
                                            & (F.col("_metadata.row_index") == held.row))
    assert [r.doc_id for r in text.collect()] == [held.doc_id]


def test_copies_of_an_empty_table(spark, scratch):
    schema = "doc_id long, text string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/docs")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/docs")
    exact_copies.watch_copies(stream, scratch).awaitTermination()
    none = exact_copies.document_copies(spark.read.parquet(f"{scratch}/docs"),
                                        exact_copies.text_groups(spark, scratch))
    assert none.count() == 0


def test_clusters_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(6, 8))
    vectors = [(middles[i % 6] + draw.normal(size=8) / 5).tolist() for i in range(400)]
    vectors += [vectors[0]] * 50 + [[0.0] * 8, [50_000.0] + [0.0] * 7]
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)],
                                 "vec_id long, embedding array<double>, cluster int")
    got = centroids.cluster_vectors(rows.repartition(3), 9, 3, length=8).collect()

    whole = np.array([[math.floor(256 * x) for x in v] for v in vectors])
    order = sorted(range(len(vectors)), key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    middle = whole[order[:9]]
    for step in range(4):
        apart = ((whole[:, None] - middle) ** 2).sum(2)
        nearest = apart.argmin(1)
        if step < 3:
            middle = np.array([whole[nearest == c].sum(0) // (nearest == c).sum()
                               if (nearest == c).any() else middle[c] for c in range(9)])
    least = apart.min(1)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle.tolist()]
    assert sorted(tuple(r) for r in got) == [
        (i, nearest[i], least[i], least[nearest == nearest[i]].sum(), least.sum(), digests[nearest[i]])
        for i in range(len(vectors))]
    assert centroids.cluster_vectors(rows.limit(0)).count() == 0
    few = centroids.cluster_vectors(rows.where("vec_id < 2"), 9, 1, length=8).collect()
    assert [r.distance for r in few] == [0, 0]
