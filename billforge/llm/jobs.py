"""The operators applied to whole tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import (decontamination, logistic, packing, private_data, quality, repeats, sharding, similar_sets, token_counts,
                           tokenize, toxicity, whitening)
from billforge.llm import top_k as search


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    encoded = tokenize.encode_documents(documents, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard by its key, its place there, and where it goes
    when one more shard is added."""
    documents = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    placed = (documents.withColumn("law", F.lit("key"))
              .withColumn("shard", sharding.shard_of(F.col("doc_id"), [1.0] * shards))
              .withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), [1.0] * (shards + 1))))
    numbered = sharding.number_in_shards(placed, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k embeddings of highest inner product for every hundredth one."""
    vectors = search.whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 1024)
    found = search.top_k(vectors, vectors.where(F.col("id") % 100 == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Exact token count of every document, and whether it exceeds the limit."""
    documents = table(spark, folder, "documents")
    steps = token_counts.prefix_steps(documents, tokenizer_file("byte_bpe_50k.json"), F.col("text"))
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                               token_counts.token_count(steps).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.  A fifth of the documents, by their key, is
    held out from learning, to measure the scores on."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    sample = logistic.labelled_sample(documents, table(spark, folder, "labels").where(~held_out), "doc_id", "toxic", "text")
    score = toxicity.learn(sample).score(F.col("text"))
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def judged(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    sample = logistic.labelled_sample(table(spark, folder, "documents"), table(spark, folder, "labels"), "doc_id", "quality", "text")
    return quality.judge(documents, quality.learn(sample), ["source", "lang"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its text and its source, and whether to keep it."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return judged(spark, documents, folder).select("doc_id", "source", "lang", "text_quality", "site_quality", "quality", "keep")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document: counts and places."""
    found = private_data.find(table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "secret")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near copies: at least 90 % of the words'
    3-grams in common, directly or through others."""
    linked = similar_sets.linked_documents(table(spark, folder, "documents"))
    return linked.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without passages of 20 words or more that stand
    earlier in the corpus."""
    left = repeats.without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str, capacity: int = 1024) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    pieces = packing.pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=capacity)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=capacity)


def whitened_embeddings(spark: SparkSession, folder: str, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """The first 32 whitened components of every embedding in whole numbers."""
    vectors = search.whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", scale)
    shifted = vectors.select("id", F.transform("v", lambda x: x + shift).alias("v"))
    return whitening.whitened_components(shifted).withColumnRenamed("id", "vec_id")
