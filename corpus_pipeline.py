"""Turns a corpus of documents into token digests: clean, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last keep the columns of ``documents``.  Extra columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import bpe, decontamination, jaccard_join, secrets, toxicity
from doorstep.session import checkpointed, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model trained on the labels of ``source_dir``."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(docs, model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id.

    Rows without an id can't be told apart and stay.  Of rows that repeat an id, the one
    with the first text in binary order stays, and one without a text only if none has any.
    """
    found = checkpointed(jaccard_join.near_duplicates(docs).where("doc_id is not null"))
    kept = docs.join(found.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("text").isNull(), "text"))
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(first.alias("row")).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets replaced in the text and ``n_chars`` counted anew."""
    return secrets.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    return bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select("doc_id", "bpe.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written below the session's shared folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
