"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps; its result
is written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import language, line_runs, simhash, source_mix
from starforge.llm.common import unused, written
from starforge.llm.queries import tokenizer

# Documents whose likeliest language has a lower probability are rejected.
LEAST_LANGUAGE_SCORE = 0.5

# Texts handed to Python at once.  Texts are long, and Spark's usual ten thousand take
# hundreds of megabytes on both sides of the exchange.
TEXTS_AT_ONCE = 1000


def with_small_batches(stage):
    """``stage`` with few texts at once for the rest of the session."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return run_stage


@with_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no recognisable language."""
    found = language.predict(spark, language.train(docs), "text")
    [name] = unused(docs, "found")
    return (docs.withColumn(name, found)
            .where((F.col(f"{name}.language") != language.UNDETERMINED)
                   & (F.col(f"{name}.score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns))


@with_small_batches
def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated passages; drop documents of which nothing is left."""
    left = line_runs.remove_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return left.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


@with_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of words."""
    return source_mix.mix(docs)


@with_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = docs.select("doc_id", "lang", "source", tokenizer(spark).round_trip("text").alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", "coded.decoded")


STAGES = [
    ("language", identify_language),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
