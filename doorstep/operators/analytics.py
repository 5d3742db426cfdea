"""Operational reports over the warehouse and the raw feed.

All are grouped aggregates or windows over already-aggregated rows.  Where a
report needs distinct counts next to other measures, the rows are first
reduced to the distinct grain so the final aggregate uses plain counts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions import SERVICE_SIDE_REASONS, first_of_month, round_half_up, safe_money_ratio, to_day
from doorstep.schemas import MART_MONEY, MONEY

# ---- couriers ------------------------------------------------------------------


def courier_leg_durations(delivery: DataFrame) -> DataFrame:
    """Whole seconds from start to delivery of every finished leg, rounded down (negative kept).

    Times are wall-clock (TIMESTAMP_NTZ), so the difference is taken on the
    wall clock, independent of the session time zone and its clock changes.
    """
    done = delivery.where(F.col("delivery_started_at").isNotNull() & F.col("delivered_at").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("delivery_started_at"), F.col("delivered_at"))
    return done.select(
        "order_id",
        "driver_id",
        to_day("delivery_started_at").alias("start_date"),
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
    )


def courier_day_workload(delivery: DataFrame, orders: DataFrame) -> DataFrame:
    """Legs, finished legs, orders and stores per courier and work day.

    A leg's day is its start date, else its order's creation date.  Legs are
    unique per (order, courier), so a courier's legs on a day are its orders
    on that day and need no distinct count.
    """
    legs = delivery.join(orders.select("order_id", "created_at", "store_id"), "order_id")
    legs = legs.withColumn(
        "work_date", F.coalesce(to_day("delivery_started_at"), to_day("created_at"))
    )
    return legs.groupBy("driver_id", "work_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_if(F.col("delivered_at").isNotNull()).alias("finished_legs"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("store_id").alias("stores"),
    )


def leg_duration_quantiles(durations: DataFrame, orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of leg duration per store and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    1/accuracy), merged across partitions, so a busy store never needs its
    durations sorted in one task.
    """
    legs = durations.join(orders.select("order_id", "store_id"), "order_id")
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return (
        legs.groupBy("store_id", F.year("start_date").alias("year"), F.month("start_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("legs"), q.alias("q"))
        .select(
            "store_id",
            "year",
            "month",
            "legs",
            F.col("q")[0].cast("double").alias("p50_seconds"),
            F.col("q")[1].cast("double").alias("p90_seconds"),
        )
    )


# ---- buyers --------------------------------------------------------------------


def buyers_per_store_month_approx(orders: DataFrame, bits: int = 14) -> DataFrame:
    """Exact orders and estimated distinct buyers per store and month.

    A sketch of 2^``bits`` registers starts as a list of distinct values, so
    small stores are counted exactly; large ones are off by about 1 %.
    """
    return orders.groupBy(
        "store_id", F.year("created_at").alias("year"), F.month("created_at").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("double").alias("buyers_estimate"),
    )


def repeat_buyers(orders: DataFrame) -> DataFrame:
    """Buyers, buyers with two or more orders, and their share per store and month."""
    per_buyer = orders.groupBy(
        "store_id", F.year("created_at").alias("year"), F.month("created_at").alias("month"), "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_buyer.groupBy("store_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
    )


def buyer_cohorts(orders: DataFrame) -> DataFrame:
    """Buyers and orders by month of first order (cohort) and month of activity.

    Orders are first reduced to one row per buyer and month, so the window over
    a buyer holds no more rows than there are months.
    """
    per_buyer = (
        orders.where("user_id is not null")
        .groupBy("user_id", first_of_month(to_day("created_at")).alias("activity_month"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("user_id")))
    )
    counts = per_buyer.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("n").cast("bigint").alias("orders")
    )
    return counts.select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "buyers",
        "orders",
    )


# ---- stores ------------------------------------------------------------------


def store_month_rollup(base: DataFrame) -> DataFrame:
    """Monthly store money, orders, distinct monthly buyers and average check."""
    return (
        base.groupBy(F.year("dt").alias("year"), F.month("dt").alias("month"), "city", "store_id")
        .agg(
            round_half_up(F.sum("turnover"), 2, MART_MONEY).alias("turnover"),
            round_half_up(F.sum("revenue"), 2, MART_MONEY).alias("revenue"),
            round_half_up(F.sum("profit"), 2, MART_MONEY).alias("profit"),
            F.count(F.lit(1)).alias("orders_created"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("revenue").alias("revenue_sum"),
            F.count_if("is_paid").alias("paid_orders"),
        )
        .select(
            "year",
            "month",
            "city",
            "store_id",
            "turnover",
            "revenue",
            "profit",
            "orders_created",
            "buyers",
            safe_money_ratio("revenue_sum", "paid_orders", MART_MONEY).alias("avg_check"),
        )
    )


def city_day_store_rank(financials: DataFrame) -> DataFrame:
    """Rank stores by turnover within (day, store city), with their share of the city total.

    The window runs over store-day rows, one per store, so a partition holds
    at most the stores of one city.
    """
    city_day = Window.partitionBy("dt", "city")
    total = F.sum("turnover").over(city_day)
    return financials.select(
        "dt",
        "city",
        "store_id",
        "turnover",
        F.rank().over(city_day.orderBy(F.col("turnover").desc())).cast("int").alias("rank_in_city"),
        F.when(total == 0, F.lit(0.0))
        .otherwise(F.col("turnover").cast("double") / total.cast("double"))
        .alias("share_of_city"),
    )


def payment_type_mix(base_with_payment: DataFrame) -> DataFrame:
    """Orders, paid orders and revenue per day, store and payment type label."""
    return base_with_payment.groupBy("dt", "store_id", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_paid").alias("paid_orders"),
        round_half_up(F.sum("revenue"), 2, MART_MONEY).alias("revenue"),
    )


def cancellation_reasons_breakdown(orders: DataFrame) -> DataFrame:
    """Cancelled orders per creation day, store and exact reason text."""
    reason = F.col("order_cancellation_reason")
    return (
        orders.where(F.col("canceled_at").isNotNull())
        .groupBy(to_day("created_at").alias("dt"), "store_id", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .withColumn(
            "service_side", F.coalesce(F.col("reason").isin(*SERVICE_SIDE_REASONS), F.lit(False))
        )
    )


def delivery_city_variants(orders: DataFrame) -> DataFrame:
    """Delivery city spellings and how many spellings share their trimmed lower-case form."""
    normalized = F.lower(F.regexp_replace("delivery_city", r"(?U)^\s+|\s+$", ""))
    spellings = orders.groupBy("delivery_city").agg(F.count(F.lit(1)).alias("orders")).withColumn(
        "normalized_city", normalized
    )
    per_city = spellings.groupBy("normalized_city").agg(F.count(F.lit(1)).cast("int").alias("spellings"))
    return spellings.join(per_city, "normalized_city").select(
        "delivery_city", "normalized_city", "orders", "spellings"
    )


# ---- items ---------------------------------------------------------------------


def top_items_per_store_day(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling items by net quantity per store and order day.

    Filtering ``row_number() <= k`` lets Spark insert a partial group limit
    before the window's shuffle, so each partition sends at most k rows per
    store-day.
    """
    per_item = (
        enriched.where(F.col("item_id").isNotNull())
        .groupBy("created_date", "store_id", "item_id")
        .agg(F.sum("net_quantity").alias("net"))
    )
    order = Window.partitionBy("created_date", "store_id").orderBy(F.col("net").desc(), F.col("item_id").asc())
    return (
        per_item.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            "created_date",
            "store_id",
            F.col("rank").cast("int").alias("rank"),
            "item_id",
            round_half_up("net", 2, MART_MONEY).alias("items_qty_net"),
        )
    )


def category_day_sales(enriched: DataFrame) -> DataFrame:
    """Net quantity, revenue after all discounts and orders per category and day."""
    per_order = enriched.groupBy("created_date", "item_category", "order_id").agg(
        F.sum("net_quantity").alias("net"), F.sum("after_order").alias("revenue")
    )
    return per_order.groupBy("created_date", "item_category").agg(
        round_half_up(F.sum("net"), 2, MART_MONEY).alias("items_qty_net"),
        round_half_up(F.sum("revenue"), 2, MART_MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def item_price_changes(loaded: DataFrame, items: DataFrame) -> DataFrame:
    """Every price an item carried in the loaded rows, its first and last file, and whether it is current."""
    seen = (
        loaded.where(F.col("item_price").isNotNull())
        .groupBy("item_id", "item_price")
        .agg(
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    current = items.select("item_id", F.col("item_price").alias("current_price"))
    return seen.join(current, "item_id", "left").select(
        "item_id",
        F.col("item_price").cast(MONEY),
        "first_file",
        "last_file",
        "rows",
        F.coalesce(F.col("item_price") == F.col("current_price"), F.lit(False)).alias("is_current"),
    )


def mart_reconciliation(base: DataFrame, enriched: DataFrame) -> DataFrame:
    """Store mart turnover against item mart revenue after all discounts, per day and store."""
    orders_side = base.groupBy("dt", "store_id").agg(F.sum("turnover").alias("t"))
    items_side = enriched.groupBy(F.col("created_date").alias("dt"), "store_id").agg(
        F.sum("after_order").alias("r")
    )
    zero = F.lit(0).cast("decimal(38,13)")
    joined = orders_side.join(items_side, ["dt", "store_id"], "full")
    t, r = F.coalesce("t", zero), F.coalesce("r", zero)
    return joined.select(
        "dt",
        "store_id",
        round_half_up(t, 2, MART_MONEY).alias("orders_turnover"),
        round_half_up(r, 2, MART_MONEY).alias("items_revenue"),
        round_half_up(t.cast("decimal(37,13)") - r.cast("decimal(37,13)"), 2, MART_MONEY).alias("gap"),
    )


# ---- feed ----------------------------------------------------------------------

ARRIVAL_PATTERN = r"^orders_(\d{8})_(\d{2})_"


def arrival_time(file: str) -> Column:
    """The window end a landing file is named for (``orders_YYYYMMDD_HH_...``); NULL for other names."""
    day = F.regexp_extract(file, ARRIVAL_PATTERN, 1)
    hour = F.regexp_extract(file, ARRIVAL_PATTERN, 2)
    text = F.concat_ws(
        "", F.substring(day, 1, 4), F.lit("-"), F.substring(day, 5, 2), F.lit("-"), F.substring(day, 7, 2),
        F.lit(" "), hour, F.lit(":00:00"),
    )
    return F.when(F.col(file).rlike(ARRIVAL_PATTERN), text.try_cast("timestamp_ntz"))


def late_arriving_rows(feed: DataFrame) -> DataFrame:
    """Per order day: rows, rows arriving over 24 h after creation, and the largest delay in hours.

    A row arrives at the window end its file is named for; rows of other names
    are left out.
    """
    rows = feed.select(
        "created_at", arrival_time("source_file").alias("arrival")
    ).where(F.col("created_at").isNotNull() & F.col("arrival").isNotNull())
    lateness = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("arrival"))
    return rows.groupBy(to_day("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(lateness > F.lit(24 * 3600 * 1_000_000)).alias("late_rows"),
        F.floor(F.max(lateness) / F.lit(3600 * 1_000_000)).cast("int").alias("max_lateness_hours"),
    )


ORDER_HEADER = (
    "created_at",
    "paid_at",
    "canceled_at",
    "order_discount",
    "order_cancellation_reason",
    "delivery_cost",
    "address_text",
    "user_id",
    "store_id",
    "payment_type",
)


def resent_orders(feed: DataFrame) -> DataFrame:
    """Orders found in two or more files, with their distinct header versions.

    Files and header versions are counted by two separate aggregates joined on
    the order, so neither needs a multi-distinct expand of the feed.
    """
    files = feed.groupBy("order_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
    ).where(F.col("files") >= 2)
    versions = (
        feed.select("order_id", *ORDER_HEADER)
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("header_versions"))
    )
    return files.join(versions, "order_id").select(
        "order_id", "files", "first_file", "last_file", "header_versions"
    )


# Non-key feed columns whose distinct tuples are one table's versions.
TABLE_VERSIONS = (
    ("users", ("user_id",), ("user_phone",)),
    ("driver", ("driver_id",), ("driver_phone",)),
    ("store", ("store_id",), ("store_address",)),
    ("orders", ("order_id",), ORDER_HEADER),
    ("items", ("item_id",), ("item_title", "item_price", "item_category")),
    ("order_to_item", ("order_id", "item_id"), ("item_quantity", "item_canceled_quantity", "item_replaced_id", "item_discount")),
    ("delivery", ("order_id", "driver_id"), ("delivery_started_at", "delivered_at")),
)


def conflicting_versions(loaded: DataFrame) -> DataFrame:
    """Per table: keys, keys with two or more versions, and keys with two versions in one file.

    A version is a distinct tuple of the table's non-key columns; exact
    repeats are one version.  Versions are told apart by two 64-bit hashes: a
    key has several where the least and the greatest of either differ, so one
    aggregate per file and one over the files will do.  Numbers are grouped
    without sorting the feed, which tuples with text would need.
    """
    parts = []
    for name, key, values in TABLE_VERSIONS:
        # Hashes pass over missing values, so which ones are missing is hashed too.
        version = [*[F.col(v).isNull() for v in values], *values]
        hashes = {"a": F.xxhash64(*version), "b": F.xxhash64(F.lit(1), *version)}
        per_file = loaded.where(" and ".join(f"{k} is not null" for k in key)).groupBy(*key, "source_file").agg(
            *[f(h).alias(f"{end}_{n}") for n, h in hashes.items() for end, f in (("low", F.min), ("high", F.max))]
        )
        per_key = per_file.groupBy(*key).agg(
            reduce(or_, [F.min(f"low_{n}") != F.max(f"high_{n}") for n in hashes]).alias("conflicting"),
            F.max(reduce(or_, [F.col(f"low_{n}") != F.col(f"high_{n}") for n in hashes])).alias("in_one_file"),
        )
        parts.append(
            per_key.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("keys"),
                F.count_if("conflicting").alias("conflicting_keys"),
                F.count_if("in_one_file").alias("conflicting_in_one_file"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
