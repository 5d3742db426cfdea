"""Daily store-performance mart: money, order status, buyers and couriers per store-day.

The plan keeps every reduction at its own grain before joining: lines are
valued and summed to one row per order, courier legs are summarised to one
row per order, and only then are the two joined and grouped by store-day.
Joining lines and legs first would multiply money by the number of legs.

Definitions kept on purpose:

* ``city`` is the store's city; the order's date is its creation date.
* A replaced line is priced at the replacement item's price.
* Revenue counts paid orders even when they were cancelled later.
* ``cancels_after_delivery`` compares the cancellation date (cut to
  midnight) with the last delivery time unless ``exact_cancel_time``.
* ``orders_per_buyer`` is an integer division unless ``exact_ratios``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions import (
    SERVICE_SIDE_REASONS,
    calendar_parts,
    exact_money,
    net_quantity,
    percent_factor,
    replacement_id,
    round_half_up,
    safe_money_ratio,
    to_day,
    zero_if_null,
)
from doorstep.schemas import EXACT, MART_MONEY, MART_RATIO, MONEY, ORDERS_MART


def order_line_amounts(lines: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Value each line after cancellations, replacement pricing and both discounts.

    Only lines whose order and own item exist are valued.  The unit price is
    the replacement item's when the line names one (NULL if that item is
    unknown), else the line's own item's.
    """
    own = items.select(F.col("item_id"), F.col("item_price").alias("own_price"))
    repl = items.select(F.col("item_id").alias("replacement"), F.col("item_price").alias("replacement_price"))
    header = orders.select("order_id", "paid_at", "order_discount")
    valued = (
        lines.join(header, "order_id")
        .join(own, "item_id")
        .withColumn("replacement", replacement_id("item_replaced_id"))
        .join(repl, "replacement", "left")
    )
    unit_price = F.when(F.col("replacement").isNotNull(), F.col("replacement_price")).otherwise(
        F.col("own_price")
    )
    net = net_quantity("item_quantity", "item_canceled_quantity")
    amount = net * unit_price * percent_factor("item_discount") * percent_factor("order_discount")
    return valued.select(
        "order_id",
        "item_id",
        net.alias("net_quantity"),
        unit_price.cast(MONEY).alias("unit_price"),
        exact_money(amount).alias("line_amount"),
        exact_money(F.when(F.col("paid_at").isNotNull(), amount).otherwise(F.lit(0))).alias("paid_amount"),
    )


def order_money(line_amounts: DataFrame) -> DataFrame:
    """Turnover (all lines) and revenue (paid orders) per order, exact."""
    return line_amounts.groupBy("order_id").agg(
        F.sum("line_amount").cast(EXACT).alias("turnover"),
        F.sum("paid_amount").cast(EXACT).alias("revenue"),
    )


def order_money_from_lines(lines: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Turnover and revenue per order, summing lines before they meet the order header.

    The order discount is the same for every line of an order, so
    ``sum(line * (1 - D/100)) = (1 - D/100) * sum(line)`` exactly in decimal
    arithmetic.  Lines (the largest table) are valued against item prices and
    reduced to one row per order first; only that order-grain result is
    joined with the orders.  Equal to ``order_money(order_line_amounts(...))``.
    """
    own = items.select(F.col("item_id"), F.col("item_price").alias("own_price"))
    repl = items.select(F.col("item_id").alias("replacement"), F.col("item_price").alias("replacement_price"))
    valued = (
        lines.join(own, "item_id")
        .withColumn("replacement", replacement_id("item_replaced_id"))
        .join(repl, "replacement", "left")
    )
    unit_price = F.when(F.col("replacement").isNotNull(), F.col("replacement_price")).otherwise(F.col("own_price"))
    before_order_discount = (
        net_quantity("item_quantity", "item_canceled_quantity") * unit_price * percent_factor("item_discount")
    )
    per_order = valued.groupBy("order_id").agg(F.sum(before_order_discount).cast("decimal(30,9)").alias("pre"))
    header = orders.select("order_id", "paid_at", "order_discount")
    turnover = F.col("pre") * percent_factor("order_discount")
    return per_order.join(header, "order_id").select(
        "order_id",
        exact_money(turnover).alias("turnover"),
        exact_money(F.when(F.col("paid_at").isNotNull(), turnover).otherwise(F.lit(0))).alias("revenue"),
    )


def delivery_summary(delivery: DataFrame) -> DataFrame:
    """Latest finish time and distinct couriers per order, unfinished legs included.

    Legs are unique per (order, courier), so counting legs counts couriers
    without a distinct aggregate.
    """
    return delivery.groupBy("order_id").agg(
        F.max("delivered_at").alias("last_delivered_at"),
        F.count(F.lit(1)).cast("int").alias("drivers_cnt"),
    )


def active_couriers(orders: DataFrame, delivery: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct couriers with a finished leg per order-creation day, store and store city.

    Built from all orders, including orders without lines.
    """
    finished = delivery.where(F.col("delivered_at").isNotNull()).select("order_id", "driver_id")
    legs = finished.join(
        orders.select("order_id", to_day("created_at").alias("dt"), "store_id"), "order_id"
    ).join(store.select("store_id", F.col("store_city").alias("city")), "store_id")
    return legs.groupBy("dt", "store_id", "city").agg(
        F.count_distinct("driver_id").cast("int").alias("active_couriers")
    )


def orders_base(
    money: DataFrame,
    orders: DataFrame,
    summary: DataFrame,
    store: DataFrame,
    exact_cancel_time: bool = False,
) -> DataFrame:
    """One row per order with lines: money, profit, status flags, courier change and store.

    With ``exact_cancel_time`` the full cancellation time (``canceled_at_full``
    in ``orders``) is compared with the last delivery instead of its midnight.
    """
    cancel_col = "canceled_at_full" if exact_cancel_time else "canceled_at"
    header = orders.select(
        "order_id",
        "created_at",
        "paid_at",
        "canceled_at",
        F.col(cancel_col).alias("cancel_compare"),
        "order_cancellation_reason",
        "delivery_cost",
        "user_id",
        "store_id",
    )
    base = (
        money.join(header, "order_id")
        .join(summary, "order_id", "left")
        .join(store.select("store_id", "store_name", F.col("store_city").alias("city")), "store_id", "left")
    )
    cost = zero_if_null("delivery_cost", MONEY)
    canceled = F.col("canceled_at").isNotNull()
    delivered = F.col("last_delivered_at").isNotNull()
    return base.select(
        "order_id",
        to_day("created_at").alias("dt"),
        "store_id",
        "store_name",
        "city",
        "user_id",
        "turnover",
        "revenue",
        cost.alias("delivery_cost"),
        exact_money(F.col("revenue").cast("decimal(30,13)") - cost).alias("profit"),
        F.col("paid_at").isNotNull().alias("is_paid"),
        delivered.alias("is_delivered"),
        canceled.alias("is_canceled"),
        F.coalesce(
            F.col("cancel_compare").isNotNull() & delivered & (F.col("cancel_compare") > F.col("last_delivered_at")),
            F.lit(False),
        ).alias("canceled_after_delivery"),
        (canceled & F.coalesce(F.col("order_cancellation_reason").isin(*SERVICE_SIDE_REASONS), F.lit(False))).alias(
            "service_side_cancel"
        ),
        (F.coalesce(F.col("drivers_cnt"), F.lit(0)) > 1).alias("driver_change"),
    )


STORE_DAY = ("dt", "city", "store_id")


def store_day_financials(base: DataFrame) -> DataFrame:
    return base.groupBy(*STORE_DAY, "store_name").agg(*_financials())


def _financials():
    return [
        round_half_up(F.sum("turnover"), 2, MART_MONEY).alias("turnover"),
        round_half_up(F.sum("revenue"), 2, MART_MONEY).alias("revenue"),
        round_half_up(F.sum("profit"), 2, MART_MONEY).alias("profit"),
        round_half_up(F.sum("delivery_cost"), 2, MART_MONEY).alias("delivery_cost"),
    ]


def _status_counts():
    return [
        F.count(F.lit(1)).cast("int").alias("orders_created"),
        F.count_if("is_delivered").cast("int").alias("orders_delivered"),
        F.count_if("is_canceled").cast("int").alias("orders_canceled"),
        F.count_if("canceled_after_delivery").cast("int").alias("cancels_after_delivery"),
        F.count_if("service_side_cancel").cast("int").alias("cancels_service_side"),
    ]


def store_day_order_status(base: DataFrame) -> DataFrame:
    return base.groupBy(*STORE_DAY).agg(*_status_counts())


def _buyer_measures(orders_n, buyers, revenue_sum, paid_n, exact_ratios: bool):
    if exact_ratios:
        per_buyer = F.round(orders_n.cast("decimal(20,0)") / buyers.cast("decimal(20,0)"), 2)
    else:
        per_buyer = F.floor(orders_n / buyers)
    return [
        safe_money_ratio(revenue_sum, paid_n, MART_MONEY).alias("avg_check"),
        F.when(buyers == 0, F.lit(0).cast(MART_RATIO)).otherwise(per_buyer.cast(MART_RATIO)).alias("orders_per_buyer"),
        safe_money_ratio(revenue_sum, buyers, MART_MONEY).alias("revenue_per_buyer"),
    ]


def store_day_buyers(base: DataFrame, exact_ratios: bool = False) -> DataFrame:
    agg = base.groupBy(*STORE_DAY).agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue_sum"),
        F.count_if("is_paid").alias("paid_orders"),
    )
    return agg.select(
        *STORE_DAY,
        F.col("buyers").cast("int").alias("buyers"),
        *_buyer_measures(F.col("orders"), F.col("buyers"), F.col("revenue_sum"), F.col("paid_orders"), exact_ratios),
    )


def store_day_courier_measures(base: DataFrame, couriers: DataFrame) -> DataFrame:
    changes = base.groupBy(*STORE_DAY).agg(
        F.count_if("driver_change").cast("int").alias("orders_with_driver_change")
    )
    return _attach_couriers(changes, couriers).select(
        *STORE_DAY, "orders_with_driver_change", "active_couriers"
    )


def _attach_couriers(store_days: DataFrame, couriers: DataFrame) -> DataFrame:
    """Left-join courier counts on (dt, store_id, city); a NULL city never matches."""
    return store_days.join(couriers, ["dt", "store_id", "city"], "left").withColumn(
        "active_couriers", F.coalesce(F.col("active_couriers"), F.lit(0)).cast("int")
    )


def orders_mart(
    base: DataFrame,
    couriers: DataFrame,
    build_time=None,
    exact_ratios: bool = False,
) -> DataFrame:
    """The store-day mart in one aggregation over ``base``, then the courier counts.

    All per-order flags are plain conditional counts; ``buyers`` is the only
    distinct aggregate, so no row-multiplying expand is planned.  The courier
    counts are joined after grouping, at store-day grain.
    """
    agg = base.groupBy(*STORE_DAY, "store_name").agg(
        *_financials(),
        *_status_counts(),
        F.count_distinct("user_id").alias("buyers_n"),
        F.sum("revenue").alias("revenue_sum"),
        F.count_if("is_paid").alias("paid_orders"),
        F.count_if("driver_change").cast("int").alias("orders_with_driver_change"),
    )
    agg = agg.select(
        "*",
        *_buyer_measures(
            F.col("orders_created"), F.col("buyers_n"), F.col("revenue_sum"), F.col("paid_orders"), exact_ratios
        ),
    )
    mart = _attach_couriers(agg, couriers)
    build_time = F.localtimestamp() if build_time is None else build_time
    parts = calendar_parts("dt")
    cols = {
        **{c: F.col(c) for c in mart.columns},
        **parts,
        "buyers": F.col("buyers_n").cast("int"),
        "created_at": build_time.cast("timestamp_ntz"),
    }
    return mart.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in ORDERS_MART.fields])
