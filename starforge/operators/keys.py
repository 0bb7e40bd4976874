"""Dense surrogate keys that do not depend on partitioning.

New members get ``base + rank`` in ascending business-key order.  A global
``row_number`` would run in one task, so rows are range-partitioned
by the key, numbered inside each partition, and shifted by the row count of
all lower partitions.  Range bounds are sampled, so the partitioned rows are
checkpointed once before they are counted; that fixes the layout and makes
the result equal to a global ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

# Target rows per range partition.
ROWS_PER_RANGE = 1_000_000


def assign_keys(df: DataFrame, order_by: str | list[Column], key: str, base: int,
                rows_per_range: int = ROWS_PER_RANGE, count: int | None = None) -> DataFrame:
    """Add ``key = base + rank`` (1-based) in the order ``order_by``.

    ``order_by`` is a column name (ascending, binary for strings) or a list of
    sort expressions; the order must be total, i.e. no two rows tie.
    ``count`` is the row count of ``df`` when the caller already knows it.
    """
    order = [F.col(order_by)] if isinstance(order_by, str) else list(order_by)
    n = df.count() if count is None else count
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = 1 + n // rows_per_range
    ranged = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    stats = sorted(ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"),
                                              F.min("_seq").alias("first")).collect(),
                   key=lambda r: r["_pid"])
    offsets, running = [], 0
    for r in stats:
        offsets.append((r["_pid"], running, r["first"]))
        running += r["n"]
    # One row per range partition: its size is bounded by ``parts``.
    table = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    keyed = ranged.join(F.broadcast(table), "_pid")
    value = F.lit(base) + F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1
    return keyed.withColumn(key, value.cast("bigint")).drop("_pid", "_seq", "_offset", "_first")
