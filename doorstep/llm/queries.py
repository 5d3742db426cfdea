"""The operators applied to a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import (
    bpe,
    byte_bpe,
    decontamination,
    html_text,
    jaccard_join,
    lattice_lm,
    lexical_ranking,
    quality_rules,
    secrets,
    shard_tree,
    token_files,
    toxicity,
)
from doorstep.session import work_dir

#: Number of shards that documents are dealt to.
SHARDS = 8
#: Token that ends each document in token files.
END_ID = 1


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int) -> Column:
    """One document in ``parts``, chosen by the checksum of its id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_read(spark, source_dir, "pages"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontamination.benchmark_leaks(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return quality_rules.judge_quality(_read(spark, source_dir, "documents"))


def document_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a tenth is held out from learning."""
    return lattice_lm.score_documents(_read(spark, source_dir, "documents"), held_out(10), _tokenizer("piece_bpe_32k.model"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to token files, and read back where each one lies in the token stream."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(_read(spark, source_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.token_index(spark, path)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document; the id and the number of shards decide."""
    placed = shard_tree.place_documents(_read(spark, source_dir, "documents"), shard_tree.even_tree(SHARDS), work_dir(spark, "shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.scan_secrets(_read(spark, source_dir, "documents")).select("doc_id", "secrets.*")


def document_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip(_read(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json")).select("doc_id", "bpe.*")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth are held out from learning."""
    docs, held = _read(spark, source_dir, "documents"), held_out(5)
    model = toxicity.train_toxicity(docs, _read(spark, source_dir, "labels").where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of near duplicates of every document."""
    return jaccard_join.near_duplicates(_read(spark, source_dir, "documents"))


def document_byte_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    docs = _read(spark, source_dir, "documents")
    return byte_bpe.byte_round_trip(docs, _tokenizer("byte_bpe_multi_50k.tiktoken")).select("doc_id", "bytes_bpe.*")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_ranking.rank_documents(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))
