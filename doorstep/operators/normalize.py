"""Split typed feed rows into the nine keyed warehouse tables and upsert them.

Every table is kept in a *versioned* form: its public columns plus the name
of the file its winning version came from (``version_file``) and, where a
public column is a generated id, the label it stands for.  Upserting is then
the version-rule aggregate over the stored winners and the new rows, so a
replayed file, a file split across batches or a batch of many files all give
the same tables as loading file after file in name order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions import address_part, delivery_city, to_midnight
from doorstep.operators.dims import lookup_join
from doorstep.operators.versioning import (
    VERSION_FILE,
    assign_surrogate_keys,
    first_seen_labels,
    latest_per_key,
)
from doorstep.schemas import ORDERS, WAREHOUSE_TABLES, TableSpec

# Version columns per table, in comparison order.  Orders compare their
# times after cutting them to midnight and their payment type by label; the
# full cancellation time rides last, only to break exact ties.
ORDER_VERSION = [
    "created_at",
    "paid_at",
    "canceled_at",
    "order_discount",
    "order_cancellation_reason",
    "delivery_city",
    "address_text",
    "delivery_cost",
    "user_id",
    "store_id",
    "payment_type",
    "canceled_at_full",
]
ITEM_VERSION = ["item_title", "item_price", "item_category", "item_category_id"]
LINE_VERSION = ["item_quantity", "item_canceled_quantity", "item_replaced_id", "item_discount"]
LEG_VERSION = ["delivery_started_at", "delivered_at"]


def _file(rows: DataFrame) -> F.Column:
    return F.col("source_file").alias(VERSION_FILE)


def user_versions(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", "user_phone", _file(rows))


def driver_versions(rows: DataFrame) -> DataFrame:
    return rows.select("driver_id", "driver_phone", _file(rows))


def store_versions(rows: DataFrame) -> DataFrame:
    return rows.select("store_id", "store_address", _file(rows))


def order_versions(rows: DataFrame) -> DataFrame:
    return rows.select(
        "order_id",
        to_midnight("created_at").alias("created_at"),
        to_midnight("paid_at").alias("paid_at"),
        to_midnight("canceled_at").alias("canceled_at"),
        "order_discount",
        "order_cancellation_reason",
        delivery_city("address_text").alias("delivery_city"),
        "address_text",
        "delivery_cost",
        "user_id",
        "store_id",
        "payment_type",
        F.col("canceled_at").alias("canceled_at_full"),
        _file(rows),
    )


def item_versions(rows: DataFrame) -> DataFrame:
    return rows.select(
        "item_id",
        "item_title",
        "item_price",
        "item_category",
        F.lit(None).cast("int").alias("item_category_id"),
        _file(rows),
    )


def line_versions(rows: DataFrame) -> DataFrame:
    return rows.select("order_id", "item_id", *LINE_VERSION, _file(rows))


def leg_versions(rows: DataFrame) -> DataFrame:
    return rows.select("order_id", "driver_id", *LEG_VERSION, _file(rows))


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """Catalog rows as item versions with no file: any loaded version beats them."""
    return catalog.select(
        "item_id",
        "item_title",
        "item_price",
        F.lit(None).cast("string").alias("item_category"),
        F.col("item_category_id").cast("int"),
        F.lit(None).cast("string").alias(VERSION_FILE),
    )


@dataclass
class Warehouse:
    """The nine warehouse tables, each in versioned form."""

    versioned: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """The public table: its declared columns only."""
        spec = _SPECS[name]
        return self.versioned[name].select(*spec.columns)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


_SPECS: dict[str, TableSpec] = {t.name: t for t in WAREHOUSE_TABLES}


def _merge(current: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if current is None else current.select(*new.columns).unionByName(new)


def upsert_labels(current: Warehouse, batch: DataFrame) -> dict[str, DataFrame]:
    """The payment types and item categories with those first seen in ``batch``."""
    return {
        name: assign_surrogate_keys(first_seen_labels(batch, name), current.versioned[name], name, f"{name}_id")
        for name in ("payment_type", "item_category")
    }


def upsert_warehouse(
    current: Warehouse,
    batch: DataFrame,
    catalog: DataFrame | None = None,
    labels: dict[str, DataFrame] | None = None,
) -> Warehouse:
    """Upsert typed feed rows (``batch``, with ``source_file``) into ``current``.

    ``current`` must hold at least ``payment_type`` and ``item_category``;
    other tables may be missing (empty).  Items of ``catalog`` that the
    warehouse lacks join its items.  Labels first seen in the batch get new
    ids after the current maximum; nothing is ever deleted.  ``labels`` are the
    tables of `upsert_labels` where they are already written.
    """
    cur = current.versioned
    out: dict[str, DataFrame] = {}

    out["users"] = latest_per_key(_merge(cur.get("users"), user_versions(batch)), ["user_id"], ["user_phone"])
    out["driver"] = latest_per_key(
        _merge(cur.get("driver"), driver_versions(batch)), ["driver_id"], ["driver_phone"]
    )
    stores = latest_per_key(
        _merge(_strip(cur.get("store"), ["store_id", "store_address", VERSION_FILE]), store_versions(batch)),
        ["store_id"],
        ["store_address"],
    )
    out["store"] = stores.select(
        "store_id",
        "store_address",
        address_part("store_address", 1).alias("store_name"),
        address_part("store_address", 2).alias("store_city"),
        VERSION_FILE,
    )

    out.update(labels or upsert_labels(current, batch))

    order_cols = ["order_id", *ORDER_VERSION, VERSION_FILE]
    orders = latest_per_key(
        _merge(_strip(cur.get("orders"), order_cols), order_versions(batch)), ["order_id"], ORDER_VERSION
    )
    orders = lookup_join(orders, out["payment_type"], "payment_type", "payment_type_id")
    out["orders"] = orders.select(*ORDERS.columns, "payment_type", "canceled_at_full", VERSION_FILE)

    item_cols = ["item_id", *ITEM_VERSION, VERSION_FILE]
    stored = _strip(cur.get("items"), item_cols)
    if catalog is not None:
        seed = catalog_versions(catalog)
        stored = seed if stored is None else _merge(stored, seed.join(stored, "item_id", "left_anti"))
    items = latest_per_key(_merge(stored, item_versions(batch)), ["item_id"], ITEM_VERSION)
    items = lookup_join(
        items.withColumnRenamed("item_category_id", "carried_category_id"),
        out["item_category"],
        "item_category",
        "item_category_id",
    )
    out["items"] = items.select(
        "item_id",
        "item_title",
        "item_price",
        F.coalesce("item_category_id", "carried_category_id").alias("item_category_id"),
        "item_category",
        VERSION_FILE,
    )

    out["order_to_item"] = latest_per_key(
        _merge(cur.get("order_to_item"), line_versions(batch)), ["order_id", "item_id"], LINE_VERSION
    )
    out["delivery"] = latest_per_key(
        _merge(cur.get("delivery"), leg_versions(batch)), ["order_id", "driver_id"], LEG_VERSION
    )
    return Warehouse(out)


def _strip(df: DataFrame | None, cols: list[str]) -> DataFrame | None:
    return None if df is None else df.select(*cols)


def initial_warehouse(payment_types: DataFrame, categories: DataFrame) -> Warehouse:
    """The warehouse before any file: the given payment types and categories only."""
    return Warehouse({"payment_type": payment_types, "item_category": categories})


def build_warehouse(
    loaded: DataFrame, payment_types: DataFrame, categories: DataFrame, catalog: DataFrame
) -> Warehouse:
    """The nine tables after loading ``loaded`` rows into the starting warehouse."""
    return upsert_warehouse(initial_warehouse(payment_types, categories), loaded, catalog)
