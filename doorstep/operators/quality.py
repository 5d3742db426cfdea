"""Warehouse constraints as data-quality operators.

Parquet enforces nothing, so each constraint the warehouse relies on is an
operator that returns the offending rows or counts.  A load refuses a file
for which ``validate_feed`` returns any row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions import address_part, delivery_city, parse_event_time
from doorstep.functions.columns import INT32_MAX, INT32_MIN
from doorstep.schemas import ID_COLUMNS, NUMERIC_COLUMNS, REQUIRED_FEED_COLUMNS, TableSpec

def _missing(name: str) -> Column:
    c = F.col(name)
    if name in NUMERIC_COLUMNS:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _out_of_range(name: str) -> Column:
    c = F.col(name)
    return (c > F.lit(INT32_MAX)) | (c < F.lit(INT32_MIN))


def known_items(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """(item_id, known_from): the first file name from which an item id exists.

    Catalog items exist before any file, which the empty name '' expresses.
    """
    from_feed = feed.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.min("source_file").alias("known_from")
    )
    from_catalog = catalog.select(F.col("item_id").cast("bigint"), F.lit("").alias("known_from"))
    return (
        from_feed.unionByName(from_catalog).groupBy("item_id").agg(F.min("known_from").alias("known_from"))
    )


def validate_feed(feed: DataFrame, catalog: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Every raw feed row that breaks a warehouse constraint, with the rule.

    Rules: ``not_null:<column>`` for a required column that is NULL (NaN
    counts as NULL); ``store_city_missing`` when the store address has no
    ', '; ``replacement_unknown`` when the replacement id is 0 or names no
    item of the catalog, of the row's own file or of an earlier file that a
    load would take; ``id_out_of_range`` when an id does not fit 32 bits.  One
    row per distinct (source_file, order_id, item_id, driver_id, rule).

    ``listed`` names the files that a load would take (``file_name``); without
    it these are all files of ``feed``.
    """
    rules = {f"not_null:{c}": _missing(c) for c in REQUIRED_FEED_COLUMNS}
    rules["store_city_missing"] = ~F.col("store_address").contains(", ")
    rules["id_out_of_range"] = F.greatest(*[_out_of_range(c) for c in ID_COLUMNS])
    per_row = [F.when(broken, F.lit(rule)) for rule, broken in rules.items()]
    ids = [F.col(c).cast("bigint").alias(c) for c in ("order_id", "item_id", "driver_id")]
    # Few rows break a rule, so lists of rules are only made for those.
    row_rules = feed.where(reduce(Column.__or__, rules.values())).select(
        "source_file", *ids, F.explode(F.array_compact(F.array(*per_row))).alias("rule")
    )

    replaced = feed.where(F.col("item_replaced_id").isNotNull()).select(
        "source_file", *ids, F.col("item_replaced_id").cast("bigint").alias("item_replaced_id")
    )
    taken = feed
    if listed is not None:
        taken = feed.join(listed.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    known = known_items(taken, catalog).withColumnRenamed("item_id", "item_replaced_id")
    unknown = replaced.join(known, "item_replaced_id", "left").where(
        (F.col("item_replaced_id") == 0) | F.col("known_from").isNull() | (F.col("known_from") > F.col("source_file"))
    )
    if listed is not None:
        # A file that no load takes still knows its own items.
        own = feed.select("source_file", F.col("item_id").alias("item_replaced_id")).where("item_replaced_id != 0")
        unknown = unknown.join(own, ["source_file", "item_replaced_id"], "left_anti")
    unknown = unknown.select("source_file", "order_id", "item_id", "driver_id", F.lit("replacement_unknown").alias("rule"))
    return row_rules.unionByName(unknown).distinct()


def count_nulls_by_column(rows: DataFrame, checks: Iterable[tuple[str, str, Column]]) -> DataFrame:
    """One row per (table_name, column_name) with the number of rows whose value is NULL.

    All counts come from one aggregation pass, then are unpivoted.
    """
    checks = list(checks)
    agg = rows.agg(
        *[F.count_if(expr.isNull()).alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_rows"))
                for i, (t, c, _) in enumerate(checks)
            ]
        )
    )
    return agg.select(stacked.alias("s")).select("s.*")


def required_column_checks() -> list[tuple[str, str, Column]]:
    """The NOT NULL columns of the nine tables as expressions over typed feed rows."""
    c = F.col
    store_name = address_part("store_address", 1)
    store_city = address_part("store_address", 2)
    return [
        ("users", "user_id", c("user_id")),
        ("users", "user_phone", c("user_phone")),
        ("driver", "driver_id", c("driver_id")),
        ("driver", "driver_phone", c("driver_phone")),
        ("store", "store_id", c("store_id")),
        ("store", "store_address", c("store_address")),
        ("store", "store_name", store_name),
        ("store", "store_city", store_city),
        ("payment_type", "payment_type", c("payment_type")),
        ("item_category", "item_category", c("item_category")),
        ("orders", "order_id", c("order_id")),
        ("orders", "created_at", c("created_at")),
        ("orders", "order_discount", c("order_discount")),
        ("orders", "delivery_city", delivery_city("address_text")),
        ("orders", "address_text", c("address_text")),
        ("orders", "delivery_cost", c("delivery_cost")),
        ("orders", "user_id", c("user_id")),
        ("orders", "store_id", c("store_id")),
        ("orders", "payment_type", c("payment_type")),
        ("items", "item_id", c("item_id")),
        ("items", "item_title", c("item_title")),
        ("items", "item_price", c("item_price")),
        ("items", "item_category", c("item_category")),
        ("order_to_item", "order_id", c("order_id")),
        ("order_to_item", "item_id", c("item_id")),
        ("order_to_item", "item_quantity", c("item_quantity")),
        ("order_to_item", "item_canceled_quantity", c("item_canceled_quantity")),
        ("order_to_item", "item_discount", c("item_discount")),
        ("delivery", "order_id", c("order_id")),
        ("delivery", "driver_id", c("driver_id")),
    ]


def check_not_null(typed_feed: DataFrame) -> DataFrame:
    """NULL counts of every required warehouse column over all typed feed rows."""
    return count_nulls_by_column(typed_feed, required_column_checks())


def check_primary_key(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """Per table: rows and keys held by more than one row (must be 0).

    Each table is aggregated on its own key; the per-table one-row results
    are unioned, so no table is ever brought together with another.
    """
    parts = []
    for name, df in tables.items():
        per_key = df.groupBy(*keys[name]).count()
        parts.append(
            per_key.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
                F.count_if(F.col("count") > 1).cast("bigint").alias("duplicate_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key_specs(tables: dict[str, DataFrame], specs: Iterable[TableSpec]) -> DataFrame:
    return check_primary_key(tables, {s.name: s.key for s in specs})


#: References that every feed row meets itself, because it carries the parent's key too.
MET_BY_THE_ROW = (
    "orders.user_id",
    "orders.store_id",
    "orders.payment_type_id",
    "items.item_category_id",
    "order_to_item.order_id",
    "delivery.driver_id",
    "delivery.order_id",
)


def check_foreign_key(typed_feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feed rows whose reference has no parent, for the nine warehouse references.

    Parents are the given tables plus every feed row, so only the two item
    references can fail: item 0 is no parent, and a replacement can name an item
    that neither the catalog nor any row carries.  A NULL child passes.
    """
    feed_items = typed_feed.groupBy(F.col("item_id").cast("long").alias("item_id")).count()
    items = feed_items.select("item_id").unionByName(catalog.select(F.col("item_id").cast("long").alias("item_id")))
    replaced = typed_feed.groupBy(F.col("item_replaced_id").cast("long").alias("item_id")).count()
    lost = replaced.where("item_id is not null").join(items.where("item_id != 0").distinct(), "item_id", "left_anti")

    def orphans(reference: str, rows: DataFrame) -> DataFrame:
        total = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
        return rows.agg(total.alias("orphan_rows")).select(F.lit(reference).alias("reference"), "orphan_rows")

    met = typed_feed.sparkSession.createDataFrame([(r, 0) for r in MET_BY_THE_ROW], "reference string, orphan_rows bigint")
    return (
        met.unionByName(orphans("order_to_item.item_id", feed_items.where("item_id = 0")))
        .unionByName(orphans("order_to_item.item_replaced_id", lost))
    )


def nan_amounts(feed: DataFrame) -> DataFrame:
    """NaN and NULL counts of each numeric feed column, in one pass."""
    agg = feed.agg(
        *[F.count_if(F.isnan(c)).alias(f"nan_{c}") for c in NUMERIC_COLUMNS],
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in NUMERIC_COLUMNS],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"nan_{c}").cast("bigint").alias("nan_rows"),
                    F.col(f"null_{c}").cast("bigint").alias("null_rows"),
                )
                for c in NUMERIC_COLUMNS
            ]
        )
    )
    return agg.select(stacked.alias("s")).select("s.*")


def unparsed_delivery_times(feed: DataFrame) -> DataFrame:
    """Courier time texts that are neither empty nor a readable timestamp."""
    pairs = feed.select(
        "source_file",
        F.explode(
            F.array(
                F.struct(F.lit("delivery_started_at").alias("column_name"), F.col("delivery_started_at").alias("raw_value")),
                F.struct(F.lit("delivered_at").alias("column_name"), F.col("delivered_at").alias("raw_value")),
            )
        ).alias("p"),
    ).select("source_file", "p.column_name", "p.raw_value")
    bad = pairs.where(
        F.col("raw_value").isNotNull()
        & (F.col("raw_value") != "")
        & parse_event_time("raw_value").isNull()
    )
    return bad.groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    )


def duplicate_feed_rows(feed: DataFrame) -> DataFrame:
    """Per landing file: rows, rows distinct over all columns, and repeats.

    Grouping on every column treats NULLs as equal and NaN as equal to NaN.
    Rows are spread by all columns but the floating ones, so a large file does
    not land in one task.  That comes before they are grouped: few rows repeat,
    so a task that grouped its part of the scan would hold nearly all of it.
    """
    exact = [name for name, dtype in feed.dtypes if dtype not in ("float", "double")]
    distinct_rows = feed.repartition(*exact).groupBy(*feed.columns).count()
    return distinct_rows.groupBy("source_file").agg(
        F.sum("count").cast("bigint").alias("feed_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.sum("count") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def cancelled_exceeds_ordered(typed_feed: DataFrame) -> DataFrame:
    """Distinct order lines whose cancelled quantity exceeds the ordered quantity."""
    q, cq = F.col("item_quantity"), F.col("item_canceled_quantity")
    return (
        typed_feed.where(q.isNotNull() & cq.isNotNull() & (cq > q))
        .select("source_file", "order_id", "item_id", "item_quantity", "item_canceled_quantity")
        .distinct()
        .withColumn("excess", (cq - q).cast("decimal(10,3)"))
    )
