"""Earlier versions of buyers, couriers, stores and items, which the warehouse overwrites.

A key's row after a file is the winner of the last file that holds the key, so the
history follows from one winner per key and file, whatever the number of loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.dims import lookup_join
from doorstep.operators.normalize import ITEM_VERSION, catalog_versions, driver_versions, item_versions, store_versions, user_versions
from doorstep.operators.versioning import VERSION_FILE, latest_per_key
from doorstep.schemas import MONEY

#: What each row of the history may hold; columns of other tables are NULL.
VALUES = {"phone": "string", "store_address": "string", "item_title": "string", "item_price": MONEY, "item_category_id": "int"}


def _winners(table: str, versions: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The row that each file leaves for each key it holds."""
    keyed = versions.withColumn("file", F.col(VERSION_FILE))
    return latest_per_key(keyed, [key, "file"], values).withColumn("table_name", F.lit(table)).withColumnRenamed(key, "id")


def _row(**filled: Column | str) -> list[Column]:
    value = {name: F.col(c) if isinstance(c, str) else c for name, c in filled.items()}
    return ["table_name", F.col("id").cast("int").alias("id"), "file", *(value.get(c, F.lit(None)).cast(t).alias(c) for c, t in VALUES.items())]


def dimension_history(loaded: DataFrame, catalog: DataFrame, categories: DataFrame) -> DataFrame:
    """Every version of each buyer, courier, store and item, with the files that brought and replaced it.

    ``loaded`` are the typed feed rows of all loaded files; ``categories`` gives their
    category labels ids.  A version lasts as long as no column changes, and a value that
    returns is a new version.  Rows of ``catalog`` are there before any file, so their
    ``from_file`` is NULL, as is ``to_file`` of the current version.
    """
    seen = item_versions(loaded).unionByName(catalog_versions(catalog))
    items = _winners("items", seen, "item_id", ITEM_VERSION).withColumnRenamed("item_category_id", "carried_id")
    items = lookup_join(items, categories, "item_category", "item_category_id")
    category = F.coalesce("item_category_id", "carried_id")
    parts = [
        _winners("users", user_versions(loaded), "user_id", ["user_phone"]).select(*_row(phone="user_phone")),
        _winners("driver", driver_versions(loaded), "driver_id", ["driver_phone"]).select(*_row(phone="driver_phone")),
        _winners("store", store_versions(loaded), "store_id", ["store_address"]).select(*_row(store_address="store_address")),
        items.select(*_row(item_title="item_title", item_price="item_price", item_category_id=category)),
    ]
    by_file = Window.partitionBy("table_name", "id").orderBy("file")
    row = F.struct(*VALUES)
    # A key's first row has no row before it, which differs from a row that holds only NULLs.
    changed = reduce(DataFrame.unionByName, parts).withColumn("before", F.lag(row).over(by_file)).where(~F.col("before").eqNullSafe(row))
    return changed.select(
        "table_name",
        "id",
        F.row_number().over(by_file).alias("version"),
        F.col("file").alias("from_file"),
        F.lead("file").over(by_file).alias("to_file"),
        *VALUES,
    )
