"""Items that are bought in the same order more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions import replacement_id

#: Items of an order that one task pairs with all of the order's items.
ITEMS_AT_ONCE = 200


def bought_items(lines: DataFrame) -> DataFrame:
    """``order_id`` and ``item_id`` of lines that were neither cancelled in full nor replaced."""
    kept = (F.col("item_quantity") > F.col("item_canceled_quantity")) & replacement_id("item_replaced_id").isNull()
    return lines.where(kept & F.col("item_id").isNotNull()).select("order_id", "item_id")


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of items bought in one order, with orders of both and of each, and the lift.

    An order of n items has about n²/2 pairs.  Its items are dealt into parts of
    `ITEMS_AT_ONCE`, and each part meets all items on its own, so a very large
    order is spread over many tasks.
    """
    bought = bought_items(lines)
    sizes = bought.groupBy("order_id").agg((F.count(F.lit(1)) / ITEMS_AT_ONCE).cast("int").alias("last_part"))
    dealt = bought.join(sizes, "order_id")
    left = dealt.select("order_id", F.pmod(F.xxhash64("item_id"), F.col("last_part") + 1).cast("int").alias("part"), F.col("item_id").alias("item_a"))
    right = dealt.select("order_id", F.explode(F.sequence(F.lit(0), "last_part")).alias("part"), F.col("item_id").alias("item_b"))
    pairs = left.join(right, ["order_id", "part"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = sizes.agg(F.count(F.lit(1))).scalar()
    return (
        pairs.join(orders.toDF("item_a", "orders_a"), "item_a")
        .join(orders.toDF("item_b", "orders_b"), "item_b")
        .select("item_a", "item_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * all_orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
    )
