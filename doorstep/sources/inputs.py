"""The inputs of a load run, read from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import typed_decimal, typed_id
from doorstep.schemas import MONEY

INPUT_TABLES = (
    "order_feed",
    "landing_files",
    "file_ledger",
    "payment_type_dim",
    "item_category_dim",
    "item_catalog",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class LoadInputs:
    """Everything a load run reads.

    feed:            the raw order export rows, with their ``source_file``.
    landing:         listing of the landing folder (path, size_bytes, modified_at).
    ledger:          files already processed (file_name, processed_at).
    payment_types:   payment type ids the warehouse already holds.
    categories:      item category ids the warehouse already holds.
    catalog:         items the warehouse already holds.
    """

    feed: DataFrame
    landing: DataFrame
    ledger: DataFrame
    payment_types: DataFrame
    categories: DataFrame
    catalog: DataFrame


def typed_payment_types(df: DataFrame) -> DataFrame:
    return df.select(
        typed_id("payment_type_id").alias("payment_type_id"), F.col("payment_type").cast("string")
    )


def typed_categories(df: DataFrame) -> DataFrame:
    return df.select(
        typed_id("item_category_id").alias("item_category_id"),
        F.col("item_category").cast("string"),
    )


def typed_catalog(df: DataFrame) -> DataFrame:
    return df.select(
        typed_id("item_id").alias("item_id"),
        F.col("item_title").cast("string"),
        typed_decimal("item_price", MONEY).alias("item_price"),
        typed_id("item_category_id").alias("item_category_id"),
    )


def read_inputs(spark: SparkSession, root: str) -> LoadInputs:
    """Read the six input tables of a load run from ``root``."""
    return LoadInputs(
        feed=read_table(spark, root, "order_feed"),
        landing=read_table(spark, root, "landing_files"),
        ledger=read_table(spark, root, "file_ledger"),
        payment_types=typed_payment_types(read_table(spark, root, "payment_type_dim")),
        categories=typed_categories(read_table(spark, root, "item_category_dim")),
        catalog=typed_catalog(read_table(spark, root, "item_catalog")),
    )
