"""Landing folder discovery: which export files still need loading."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARQUET_SUFFIX = ".parquet"


def list_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List every file under ``landing_dir`` without reading its contents.

    Returns path (relative to the folder, '/' for subfolders), size_bytes and
    modified_at, the same shape as a stored landing listing.  Only file
    metadata is selected, so the binary contents are never read.  Names
    Spark treats as hidden ('.' or '_' first) are not listed; none of them
    is a loadable export.
    """
    parsed = urlparse(landing_dir)
    folder = parsed.path if parsed.scheme else os.path.abspath(landing_dir)
    prefix = folder.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", "length", "modificationTime")
    )
    start = F.locate(prefix, F.col("path")) + F.lit(len(prefix))
    return files.withColumn("start", start).select(
        F.expr("substring(path, start)").alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def is_loadable_name(path) -> F.Column:
    """Top-level names ending exactly in '.parquet' (case-sensitive)."""
    path = F.col(path) if isinstance(path, str) else path
    return ~path.contains("/") & path.endswith(PARQUET_SUFFIX)


def discover_new_files(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Loadable landing files whose exact name the ledger does not hold.

    Checksums, in-progress files, markers, notes, upper-case suffixes and
    subfolders never qualify.  A file with no rows still does.
    """
    candidates = landing.where(is_loadable_name("path")).select(
        F.col("path").alias("file_name"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
    )
    known = ledger.select("file_name").where(F.col("file_name").isNotNull())
    return candidates.join(known, "file_name", "left_anti")
