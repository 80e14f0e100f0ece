"""From raw documents to training data, in five stages.

Each stage takes (spark, documents, folder of tables) and returns documents; the
last returns their token ids.  ``run`` writes each stage's result to the shared
checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.llm import decontamination, jobs, private_data, similar_sets, tokenize
from billforge.llm.components import kept


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    whole = docs.select("text", "source", "lang", F.struct("*").alias("_document"))
    return jobs.judged(spark, whole, sf_dir).where("keep").select("_document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word sequences.

    Rows are told apart by doc_id and text together, so a text that repeats costs
    no other text under its doc_id.  Rows equal in both leave one."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("_row"), "text", F.struct("*").alias("_document"))
    linked = similar_sets.linked_documents(keyed, key="_row", width=5, percent=80)
    rows = kept(linked.groupBy("_row").agg(F.count("*").alias("n"), F.min("component").alias("component")))
    once = keyed.join(rows.where("component != _row or n > 1").select("_row"), "_row", "left_anti")
    repeated = keyed.join(rows.where("component = _row and n > 1").select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(repeated).select("_document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets masked and counted anew."""
    found = private_data.find(docs.select("text", F.struct("*").alias("_document")))
    masked = found.select(private_data.masked(F.col("text"), F.col("spans")).alias("_masked"), "_document")
    changed = {"text": F.col("_masked"), "n_chars": F.length("_masked").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*(changed.get(c, F.col("_document")[c]).alias(c) for c in docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    bpe = tokenize.ByteBpe(docs, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.withColumn("token_ids", bpe.encode(F.col("text")))
    return encoded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("private data", without_private_data),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir))
    return docs
