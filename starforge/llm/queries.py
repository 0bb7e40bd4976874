"""The text operators with production settings, over a folder of tables.

Each query takes ``(spark, sf_dir)``, where ``sf_dir`` holds the tables as
``<name>.parquet``, and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (bpe, centroids, exact_copies, importance, language, line_runs,
                           personal_data, secret_scan, simhash, source_mix, top_matches, url_filter,
                           vector_links)
from starforge.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer(spark: SparkSession) -> bpe.Tokenizer:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document, by its source's target."""
    drawn = source_mix.draw_copies(_table(spark, sf_dir, "documents"))
    return drawn.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = _table(spark, sf_dir, "documents").select(
        "doc_id", tokenizer(spark).round_trip("text").alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text after later copies of repeated line runs are cut."""
    return line_runs.remove_repeated_lines(_table(spark, sf_dir, "documents")).select(
        "doc_id", "lines_removed", "text")


def best_vector_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 greatest inner products of every twentieth vector, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    usable = top_matches.complete("embedding")
    vectors = _table(spark, sf_dir, "embeddings").where(usable).select(
        "vec_id", steps.alias("embedding"))
    found = top_matches.top_matches(vectors.where("vec_id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of them is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(fold == 2, F.lit(False)).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    found = language.predict(spark, model, "text")
    return (docs.select("doc_id", "held_out", found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.score").alias("score")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _span_digest(found: DataFrame, base: Column, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind and a digest of the spans ``base``, and all ``spans`` as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document, with the weak parts that stand near their complement."""
    found = _table(spark, sf_dir, "documents").select(
        "doc_id", secret_scan.secret_spans("text").alias("spans"))
    strong = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return _span_digest(found, strong, ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document, by form and by the trained tagger."""
    docs = _table(spark, sf_dir, "documents")
    tagger = personal_data.train_tagger(docs)
    found = docs.select("doc_id", personal_data.personal_spans(docs, "text", tagger)
                        .alias("spans"))
    return _span_digest(found, F.filter("spans", lambda s: s["formed"]), personal_data.KINDS)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return vector_links.near_vectors(_table(spark, sf_dir, "embeddings"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are 3 bits apart or less."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tenth of the longer documents whose words are most like those of the benchmark."""
    return importance.resample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def exact_document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the one that stays of all with its text."""
    docs, root = _table(spark, sf_dir, "documents"), run_folder(spark, "exact-copies")
    # A stream takes a plain path for a folder only; a pattern may name a single file too.
    stream = (spark.readStream.schema(docs.schema).option("maxBytesPerTrigger", 1 << 40)
              .parquet(f"{sf_dir}/{{documents}}.parquet"))
    exact_copies.watch_copies(stream, root).awaitTermination()
    return exact_copies.document_copies(docs, exact_copies.text_groups(spark, root)
                                        ).withColumnRenamed("digest", "text_sha256")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector's cluster after five rounds of k-means with 40 centroids."""
    return centroids.cluster_vectors(_table(spark, sf_dir, "embeddings"))
