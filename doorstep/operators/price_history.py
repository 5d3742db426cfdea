"""Item prices over time, and what earlier or later prices do to revenue.

The marts value all history at the latest price.  The reports here value a line at
the price it was ordered at, or a day as it looked at its own midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions import exact_money, first_of_month, net_quantity, percent_factor, replacement_id, round_half_up, to_day, zero_if_null
from doorstep.operators.analytics import arrival_time
from doorstep.operators.normalize import ITEM_VERSION, LINE_VERSION, ORDER_VERSION, catalog_versions, item_versions, line_versions, order_versions
from doorstep.operators.versioning import VERSION_FILE, latest_per_key
from doorstep.schemas import MART_MONEY, MONEY


def repricing_effect(loaded: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue of every item and month at the latest price and at the prices in force when ordered.

    ``loaded`` are the typed feed rows that the warehouse was loaded from.  A row
    carries the line and its price of that time, so the rule that picks a line's
    version picks the price with it.
    """
    versions = loaded.select("order_id", "item_id", *LINE_VERSION, "item_price", F.col("source_file").alias(VERSION_FILE))
    lines = latest_per_key(versions, ["order_id", "item_id"], [*LINE_VERSION, "item_price"])
    header = orders.select("order_id", "created_at", "order_discount")
    latest = items.select("item_id", F.col("item_price").alias("latest_price"))
    units = net_quantity("item_quantity", "item_canceled_quantity") * percent_factor("item_discount") * percent_factor("order_discount")
    valued = lines.join(header, "order_id").join(latest, "item_id").select(
        first_of_month(to_day("created_at")).alias("month"),
        "item_id",
        *(exact_money(units * zero_if_null(price, MONEY)).alias(price) for price in ("latest_price", "item_price")),
    )
    sums = valued.groupBy("month", "item_id").agg(F.sum("latest_price").alias("latest"), F.sum("item_price").alias("ordered"))
    return sums.select(
        "month",
        "item_id",
        round_half_up("latest", 2, MART_MONEY).alias("revenue_latest"),
        round_half_up("ordered", 2, MART_MONEY).alias("revenue_at_order"),
        round_half_up(_difference("latest", "ordered"), 2, MART_MONEY).alias("effect"),
    )


def _difference(a: str, b: str) -> Column:
    """Exact: a difference of two 38-digit amounts would lose decimals."""
    return F.col(a).cast("decimal(37,13)") - F.col(b).cast("decimal(37,13)")


def _known_on(file: str) -> Column:
    """The first day whose midnight a file arrives by; midnight itself is in time."""
    return F.to_date(arrival_time(file) - F.expr("interval 1 microsecond"))


def prices_by_day(loaded: DataFrame, catalog: DataFrame) -> DataFrame:
    """``item_id`` and the ``price`` that a warehouse loaded every midnight holds, ``since`` a day and ``before`` another."""
    start, end = (F.lit(d).cast("date") for d in ("0001-01-01", "9999-12-31"))
    seen = item_versions(loaded).withColumn("day", _known_on(VERSION_FILE)).where("day is not null")
    seen = seen.unionByName(catalog_versions(catalog).withColumn("day", start))
    winners = latest_per_key(seen, ["item_id", "day"], ITEM_VERSION)
    item = Window.partitionBy("item_id").orderBy("day")
    best = F.max(F.struct(VERSION_FILE, *ITEM_VERSION)).over(item.rowsBetween(Window.unboundedPreceding, 0))["item_price"]
    priced = winners.select("item_id", "day", best.alias("price")).withColumn("earlier", F.lag(F.struct("price")).over(item))
    changes = priced.where(F.col("earlier").isNull() | ~F.col("earlier").eqNullSafe(F.struct("price")))
    return changes.select("item_id", "price", F.col("day").alias("since"), F.coalesce(F.lead("day").over(item), end).alias("before"))


def first_store_days(loaded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders and revenue of every store-day, as a load at the midnight that ends the day would have shown them.

    Every order is looked at on the days that any of its rows names as its creation
    day, which is mostly one.  Only versions that had arrived by then compete.
    """
    headers, lines = order_versions(loaded), line_versions(loaded)
    days = headers.select("order_id", to_day("created_at").alias("dt")).distinct()

    def known(versions: DataFrame) -> DataFrame:
        return versions.join(days, "order_id").where(_known_on(VERSION_FILE) <= F.col("dt"))

    headers = latest_per_key(known(headers), ["order_id", "dt"], ORDER_VERSION).where(to_day("created_at") == F.col("dt"))
    lines = latest_per_key(known(lines), ["order_id", "dt", "item_id"], LINE_VERSION).withColumn("replacement", replacement_id("item_replaced_id"))
    prices = prices_by_day(loaded, catalog)

    def priced(rows: DataFrame, item: str, price: str, how: str) -> DataFrame:
        p = prices.select(F.col("item_id").alias("priced_item"), F.col("price").alias(price), "since", "before")
        in_force = (F.col(item) == F.col("priced_item")) & (F.col("dt") >= F.col("since")) & (F.col("dt") < F.col("before"))
        return rows.join(p, in_force, how).drop("priced_item", "since", "before")

    valued = priced(priced(lines, "item_id", "own_price", "inner"), "replacement", "other_price", "left")
    price = F.when(F.col("replacement").isNotNull(), F.col("other_price")).otherwise(F.col("own_price"))
    amount = net_quantity("item_quantity", "item_canceled_quantity") * price * percent_factor("item_discount")
    totals = valued.groupBy("order_id", "dt").agg(F.sum(amount).cast("decimal(30,9)").alias("total"))
    paid = F.when(F.col("paid_at").isNotNull(), F.col("total") * percent_factor("order_discount")).otherwise(F.lit(0))
    return totals.join(headers, ["order_id", "dt"]).select("dt", "store_id", exact_money(paid).alias("revenue"))


def revenue_restatement(loaded: DataFrame, catalog: DataFrame, orders: DataFrame, money: DataFrame) -> DataFrame:
    """First and final orders and revenue of every store-day, and whether they differ.

    ``money`` has the final revenue of each order in ``orders``.
    """
    final = money.join(orders.select("order_id", to_day("created_at").alias("dt"), "store_id"), "order_id")

    def summed(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("dt", "store_id").agg(
            F.count(F.lit(1)).cast("int").alias(f"{name}_orders"), round_half_up(F.sum("revenue"), 2, MART_MONEY).alias(f"{name}_revenue")
        )

    both = summed(first_store_days(loaded, catalog), "first").join(summed(final, "final"), ["dt", "store_id"], "full")
    both = both.select("dt", "store_id", *(F.coalesce(c, F.lit(0)).cast(t).alias(c) for p in ("orders", "revenue") for t in (("int",) if p == "orders" else (MART_MONEY,)) for c in (f"first_{p}", f"final_{p}")))
    differs = (F.col("first_orders") != F.col("final_orders")) | (F.col("first_revenue") != F.col("final_revenue"))
    return both.withColumn("revenue_change", (F.col("final_revenue") - F.col("first_revenue")).cast(MART_MONEY)).withColumn("is_restated", differs)
