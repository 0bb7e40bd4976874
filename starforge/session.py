"""Session helpers: where a job may write, and how it cuts lineage.

Jobs never invent machine-local scratch folders.  They write below the
shared folder the cluster names in ``spark.checkpoint.dir``; only when that
setting is missing do they take the folder set on the context, and in a bare
local session one under the SQL warehouse directory, which they then register.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_starforge_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a fallback if unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _FALLBACK_SUBDIR
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/starforge-runs/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the run's shared folder and read it back.

    The copy survives lost executors, is computed once, and lets Spark plan
    later joins from its true size.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
