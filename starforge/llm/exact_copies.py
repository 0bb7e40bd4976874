"""Exact duplicate documents, found as they stream in.

A streaming aggregate keeps, for every distinct text ever seen, its digest, how
often it came, the greatest doc_id and where that document lies.  This state is
on disk (RocksDB, checkpointed to the shared folder) and never expires, so a copy
is found however late it comes, and a restarted stream goes on where it stopped.
Copies combine before the shuffle, so a very common text costs no more than others.

Equal digests are a hit, not yet a proof: :func:`document_copies` compares the
whole bytes of all texts that share a digest, and splits those that differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.llm.common import written

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No disk is set aside ahead of need: that takes 4 MB for every partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_KEPT = "struct<doc_id:long,file:string,row:long>"
_GROUPS = f"digest string, kept {_KEPT}, size long, batch long"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def plain(text: str) -> Column:
    """``text`` with A-Z in lower case; NULL is the empty text."""
    @F.arrow_udf("string")
    def lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts)

    return F.coalesce(lower(text), F.lit(""))


@contextmanager
def _set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def watch_copies(docs: DataFrame, root: str, doc_id: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256, available_now: bool = True
                 ) -> StreamingQuery:
    """Keep the groups of equal texts below ``root`` current while ``docs`` stream in.

    ``docs`` is a stream of Parquet files.  Each micro-batch writes the groups that
    it changed; one that is replayed after a stop replaces what it had written.
    """
    kept = F.struct(F.col(doc_id).cast("long").alias("doc_id"),
                    F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))
    groups = (docs.select(digest(plain(text)).alias("digest"), kept.alias("kept"))
              .groupBy("digest").agg(F.max("kept").alias("kept"), F.count("kept").alias("size")))

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/groups/batch={batch}")

    writer = (groups.writeStream.outputMode("update").foreachBatch(keep)
              .option("checkpointLocation", f"{root}/checkpoint"))
    with _set(docs.sparkSession, _STATE_SETTINGS):  # a query takes its settings when it starts
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def text_groups(spark: SparkSession, root: str) -> DataFrame:
    """digest, kept (doc_id, file, row) and size of every distinct text seen so far."""
    changes = spark.read.schema(_GROUPS).parquet(f"{root}/groups")
    latest = changes.groupBy("digest").agg(F.max(F.struct("size", "kept")).alias("latest"))
    return latest.select("digest", "latest.kept", "latest.size")


def document_copies(docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and digest for every row of ``docs``.

    ``groups`` are those of :func:`text_groups` over the same documents.  Texts are
    equal if their bytes are after A-Z is lower-cased; NULL and empty texts are
    equal.  Of equal texts the greatest doc_id stays, NULL being the least; rows
    that share it stay together.
    """
    groups = written(groups.select("digest", F.col("kept.doc_id").alias("keep_id"),
                                   F.col("size").alias("group_size")), "text-groups")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), plain(text).alias("text")
                       ).withColumn("digest", digest(F.col("text")))
    size = F.count(F.lit(1)).alias("group_size")

    # Whole texts meet where their digest came more than once.  Groups and hits grow
    # with the documents, so no input size joins them by broadcast.
    hits = groups.where("group_size > 1").select("digest")
    texts = rows.join(hits.hint("merge"), "digest", "left_semi").groupBy("text").agg(size)
    clashes = written(texts.select(digest(F.col("text")).alias("digest")).groupBy("digest")
                      .agg(size).where("group_size > 1").select("digest"), "digest-clashes")

    found = rows.select("doc_id", "digest").join(groups.hint("merge"), "digest")
    if not clashes.isEmpty():
        apart = rows.join(clashes, "digest", "left_semi")
        own = apart.groupBy("text").agg(F.max("doc_id").alias("keep_id"), size)
        found = (found.join(clashes, "digest", "left_anti")
                 .unionByName(apart.join(own, "text").drop("text")))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
