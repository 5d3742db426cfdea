"""Daily item-sales mart: quantities, orders and discounted revenue per item and day.

Lines are enriched with their order day, delivery city (NULL as ''), store,
item and category, and valued at the item's own price; the replacement's
price is never used here, unlike the store mart.  All orders count, paid or
not, cancelled or not.  A line whose item was named as a replacement by
another line of the same order has a gross quantity of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions import (
    calendar_parts,
    exact_money,
    net_quantity,
    percent_factor,
    replacement_id,
    round_half_up,
    to_day,
    week_in_month,
    zero_if_null,
)
from doorstep.schemas import ITEMS_MART, ITEMS_MART_KEY, MART_MONEY, MONEY, NET_QUANTITY, QUANTITY


def replacement_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (order, replacement item), and whether the order has a line for that item.

    The existence test is an equi-join on (order_id, item_id), which is unique
    in the lines, so a large order is never gathered into one task.
    """
    pairs = (
        lines.select("order_id", replacement_id("item_replaced_id").alias("item_replaced_id"))
        .where(F.col("item_replaced_id").isNotNull())
        .distinct()
    )
    own = lines.select("order_id", F.col("item_id").alias("item_replaced_id"), F.lit(True).alias("has_line"))
    return pairs.join(own, ["order_id", "item_replaced_id"], "left").select(
        "order_id",
        "item_replaced_id",
        F.coalesce(F.col("has_line"), F.lit(False)).alias("replacement_has_line"),
    )


def item_line_enrichment(
    lines: DataFrame,
    orders: DataFrame,
    store: DataFrame,
    items: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Every line of a known order with day, city, store, item, category and value steps."""
    named = (
        lines.select("order_id", F.col("item_id").alias("own_item_id"), replacement_id("item_replaced_id").alias("item_id"))
        .where(F.col("item_id").isNotNull() & (F.col("item_id") != F.col("own_item_id")))
        .select("order_id", "item_id")
        .distinct()
        .withColumn("named_as_replacement", F.lit(True))
    )
    header = orders.select(
        "order_id",
        to_day("created_at").alias("created_date"),
        F.coalesce(F.col("delivery_city"), F.lit("")).alias("city"),
        "store_id",
        "order_discount",
    )
    item_cols = items.select(
        F.col("item_id").alias("known_item_id"), "item_title", "item_price", "item_category_id"
    )
    # Items come first, so that a plan for lines of unknown items drops all others before the large joins.
    enriched = (
        lines.join(item_cols, F.col("item_id") == F.col("known_item_id"), "left")
        .join(header, "order_id")
        .join(named, ["order_id", "item_id"], "left")
        .join(store.select("store_id", "store_name", "store_address"), "store_id", "left")
        .join(categories.select("item_category_id", "item_category"), "item_category_id", "left")
    )
    q = zero_if_null("item_quantity", QUANTITY)
    net = net_quantity("item_quantity", "item_canceled_quantity")
    before = net * zero_if_null("item_price", MONEY)
    after_item = before * percent_factor("item_discount")
    after_order = after_item * percent_factor("order_discount")
    cq = zero_if_null("item_canceled_quantity", QUANTITY)
    return enriched.select(
        "order_id",
        "created_date",
        "city",
        "store_id",
        "store_name",
        "store_address",
        "item_category",
        F.col("known_item_id").alias("item_id"),
        "item_title",
        F.when(F.col("named_as_replacement"), F.lit(0)).otherwise(q).cast(NET_QUANTITY).alias("gross_quantity"),
        cq.cast(NET_QUANTITY).alias("canceled_quantity"),
        net.alias("net_quantity"),
        (cq > 0).alias("has_cancellation"),
        exact_money(before).alias("before"),
        exact_money(after_item).alias("after_item"),
        exact_money(after_order).alias("after_order"),
    )


ITEM_DAY = ("created_date", "city", "store_id", "item_id")


#: Measures that count an order once, however many of its lines fall into a group.
ORDER_COUNTS = {"orders_with_item", "orders_with_item_cancellation"}
#: Quantities of a line, under the names that the measures sum.
SUMMED = {"gross_quantity": "gross", "canceled_quantity": "canceled", "net_quantity": "net"}


def _per_order(enriched: DataFrame, keys) -> DataFrame:
    """Reduce lines to one row per (group, order) so that order counts need no distinct."""
    return enriched.groupBy(*keys, "order_id").agg(
        F.sum("gross_quantity").alias("gross"),
        F.sum("canceled_quantity").alias("canceled"),
        F.sum("net_quantity").alias("net"),
        F.sum("before").alias("before"),
        F.sum("after_item").alias("after_item"),
        F.sum("after_order").alias("after_order"),
        F.max("has_cancellation").alias("has_cancellation"),
    )


def _measures():
    return {
        "items_qty_gross": round_half_up(F.sum("gross"), 2, MART_MONEY),
        "items_qty_canceled": round_half_up(F.sum("canceled"), 2, MART_MONEY),
        "items_qty_net": round_half_up(F.sum("net"), 2, MART_MONEY),
        "orders_with_item": F.count(F.lit(1)).cast("int"),
        "orders_with_item_cancellation": F.count_if("has_cancellation").cast("int"),
        "revenue_before_discounts": round_half_up(F.sum("before"), 2, MART_MONEY),
        "revenue_after_item_discount": round_half_up(F.sum("after_item"), 2, MART_MONEY),
        "revenue_after_order_discount": round_half_up(F.sum("after_order"), 2, MART_MONEY),
    }


def item_day_measures(enriched: DataFrame, keys=ITEM_DAY, names=None) -> DataFrame:
    """The measures ``names`` (all by default) of every group of ``keys``.

    Only order counts need one row per order in a group, and such rows are nearly
    as many as the lines.  An order has one line for a known item, so by
    `ITEM_DAY` only lines of unknown items, which share a group, are reduced so.
    """
    m = _measures()
    names = names or list(m)

    def measured(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[m[n].alias(n) for n in names])

    lines = enriched.withColumnsRenamed(SUMMED)
    if not ORDER_COUNTS.intersection(names):
        return measured(lines)
    if tuple(keys) != ITEM_DAY:
        return measured(_per_order(enriched, keys))
    unknown = _per_order(enriched.where(F.col("item_id").isNull()), keys)
    return measured(lines.where(F.col("item_id").isNotNull())).unionByName(measured(unknown))


def item_day_quantities(enriched: DataFrame) -> DataFrame:
    return item_day_measures(enriched, names=["items_qty_gross", "items_qty_canceled", "items_qty_net"])


def item_day_order_counts(enriched: DataFrame) -> DataFrame:
    return item_day_measures(enriched, names=["orders_with_item", "orders_with_item_cancellation"])


def item_day_revenue_waterfall(enriched: DataFrame) -> DataFrame:
    return item_day_measures(
        enriched,
        names=["revenue_before_discounts", "revenue_after_item_discount", "revenue_after_order_discount"],
    )


def items_mart(
    enriched: DataFrame,
    store: DataFrame | None = None,
    items: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """One row per (day, delivery city, store, item) group with the eight measures.

    Store name and address depend only on the store id, and item title and
    category only on the item id (all NULL for an unknown item), so grouping
    by the four ids forms exactly the groups of the eight descriptive keys.
    With the store, item and category tables given, lines are aggregated on
    the narrow id keys and the long text columns are attached afterwards, to
    the much smaller aggregate.
    """
    if store is None or items is None or categories is None:
        agg = item_day_measures(enriched, keys=ITEMS_MART_KEY)
    else:
        # One table at a time: Spark takes a join of two for large, and would shuffle the groups to meet it.
        agg = (
            item_day_measures(enriched, keys=ITEM_DAY)
            .join(store.select("store_id", "store_name", "store_address"), "store_id", "left")
            .join(items.select("item_id", "item_title", "item_category_id"), "item_id", "left")
            .join(categories.select("item_category_id", "item_category"), "item_category_id", "left")
        )
    cols = {
        **{c: F.col(c) for c in agg.columns},
        **calendar_parts("created_date"),
        "week_in_month": week_in_month("created_date"),
    }
    return agg.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in ITEMS_MART.fields])


def week_in_month_calendar(orders: DataFrame) -> DataFrame:
    days = orders.select(to_day("created_at").alias("created_date")).where(F.col("created_date").isNotNull()).distinct()
    parts = calendar_parts("created_date")
    return days.select(
        "created_date",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        week_in_month("created_date").alias("week_in_month"),
        parts["day"].alias("day"),
    )
