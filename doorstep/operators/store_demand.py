"""When orders reach each store, by hour of the day and forecast by day, and how soon they are delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions import to_day

#: Days of history that a forecast rests on, and days that it covers.
HISTORY_DAYS, FORECAST_DAYS = 28, 7
#: Share of orders that a promised delivery time should keep, and days at the end that test it.
KEPT_SHARE, TEST_DAYS = 0.9, 7
#: Orders by which a store's own time, or an hour's own factor, counts as much as the general one.
STEADY_STORE, STEADY_HOUR = 5, 200


def creation_times(loaded: DataFrame) -> DataFrame:
    """``order_id`` and its full ``created_at``, the greatest in the last file that holds the order."""
    last = F.max(F.struct("source_file", "created_at"))["created_at"]
    return loaded.groupBy("order_id").agg(last.alias("created_at"))


def store_hour_load(created: DataFrame, orders: DataFrame, store_hours: DataFrame) -> DataFrame:
    """Orders of every store for each hour of the day in which it has an order or is open."""
    times = orders.select("order_id", "store_id").join(created, "order_id")
    counted = times.groupBy("store_id", F.hour("created_at").alias("hour"), to_day("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    by_hour = counted.groupBy("store_id", "hour").agg(F.sum("n").alias("orders"), F.max("n").alias("busiest"))
    days = counted.agg(F.datediff(F.max("day"), F.min("day")) + 1).scalar()
    stores = counted.select("store_id").distinct().join(store_hours.select("store_id", "opens_hour", "closes_hour"), "store_id", "left")
    grid = stores.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    is_open = (F.col("hour") >= F.col("opens_hour")) & (F.col("hour") < F.col("closes_hour"))
    full = grid.join(by_hour, ["store_id", "hour"], "left").withColumn("is_open", is_open).where("orders is not null or is_open")
    count = F.coalesce("orders", F.lit(0))
    return full.select(
        F.col("store_id").cast("int"), "hour", "is_open", count.alias("orders"), F.coalesce("busiest", F.lit(0)).alias("busiest_day_orders"), (count / days).alias("orders_per_day")
    )


def store_demand_forecast(orders: DataFrame) -> DataFrame:
    """Orders a day of every store, forecast for the last known week and the one after it.

    A forecast is the store's daily average over `HISTORY_DAYS` days times the
    weekday's share in the orders of all stores, which is steadier than that of one
    store.  It uses only days before the week that it covers.
    """
    daily = orders.groupBy("store_id", to_day("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n")).where("day is not null")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    last = last or dt.date(1970, 1, 1)
    weeks = [_week(daily, first or last, last - dt.timedelta(days=back)) for back in (FORECAST_DAYS, 0)]
    known = daily.select("store_id", F.col("day").alias("dt"), "n")
    rows = weeks[0].unionByName(weeks[1]).join(known, ["store_id", "dt"], "left").withColumn("is_backtest", F.col("dt") <= F.lit(last))
    actual = F.when(F.col("is_backtest"), F.coalesce("n", F.lit(0)))
    return rows.select(F.col("store_id").cast("int"), "dt", "is_backtest", actual.alias("orders"), "forecast_orders")


def _week(daily: DataFrame, first: dt.date, until: dt.date) -> DataFrame:
    """The forecast of every store for the `FORECAST_DAYS` days after ``until``."""
    begin = max(first, until - dt.timedelta(days=HISTORY_DAYS - 1))
    days = max((until - begin).days + 1, 1)
    past = daily.where(F.col("day").between(F.lit(begin), F.lit(until)))
    level = past.groupBy("store_id").agg((F.sum("n") / days).alias("level"))
    # How often each weekday occurs in the history, counting days without orders.
    length = {(begin + dt.timedelta(days=i)).weekday(): 0 for i in range(days)}
    for i in range(days):
        length[(begin + dt.timedelta(days=i)).weekday()] += 1
    times = F.create_map(*[F.lit(x) for pair in length.items() for x in pair])
    total = past.agg(F.sum("n") / days).scalar()
    weekdays = past.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("n")).select("weekday", (F.col("n") / times[F.col("weekday")] / total).alias("share"))
    ahead = F.explode(F.sequence(F.lit(until + dt.timedelta(days=1)), F.lit(until + dt.timedelta(days=FORECAST_DAYS)))).alias("dt")
    grid = daily.select("store_id").distinct().select("store_id", ahead).withColumn("weekday", F.weekday("dt"))
    missing = F.lit(0.0 if days >= 7 else 1.0)
    forecast = F.coalesce("level", F.lit(0.0)) * F.coalesce("share", missing)
    return grid.join(level, "store_id", "left").join(weekdays, "weekday", "left").select("store_id", "dt", forecast.alias("forecast_orders"))


def delivery_time_promise(created: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Seconds that `KEPT_SHARE` of a store's orders don't exceed, by hour of creation, tested on the last days.

    ``deliveries`` has ``last_delivered_at`` of each order.  A promise is the store's
    own time times a factor for the hour, which all stores share.  Both lean to the
    general value where they rest on few orders.  The last `TEST_DAYS` days are only
    tested against, never learned from.
    """
    times = orders.select("order_id", "store_id").join(created, "order_id").join(deliveries.select("order_id", "last_delivered_at"), "order_id")
    micros = F.expr("timestampdiff(MICROSECOND, created_at, last_delivered_at)")
    waits = times.where("last_delivered_at > created_at").select(
        F.col("store_id").cast("int"), F.hour("created_at").alias("hour"), to_day("created_at").alias("day"), (micros / 1e6).alias("wait")
    )
    last = waits.agg(F.max("day")).scalar()
    marked = waits.withColumn("is_test", F.col("day") > F.date_sub(last, TEST_DAYS))
    earlier = marked.where("not is_test")

    def reached(column: str):
        return F.percentile_approx(column, F.lit(KEPT_SHARE), F.lit(10_000))

    overall = earlier.agg(reached("wait")).scalar()
    own = F.count(F.lit(1)) / (F.count(F.lit(1)) + STEADY_STORE)
    stores = earlier.groupBy("store_id").agg((own * reached("wait") + (1 - own) * overall).alias("usual"))
    relative = earlier.join(stores, "store_id").select("hour", (F.col("wait") / F.col("usual")).alias("ratio"))
    own = F.count(F.lit(1)) / (F.count(F.lit(1)) + STEADY_HOUR)
    hours = relative.groupBy("hour").agg((own * reached("ratio") + (1 - own)).alias("factor"))

    grid = marked.select("store_id").distinct().select("store_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    promise = F.ceil(F.coalesce("usual", overall) * F.coalesce("factor", F.lit(1.0))).cast("long")
    promised = grid.join(stores, "store_id", "left").join(hours, "hour", "left").select("store_id", "hour", promise.alias("promised_seconds"))
    tested = marked.where("is_test").join(promised, ["store_id", "hour"]).groupBy("store_id", "hour").agg(
        F.count(F.lit(1)).alias("tested_orders"), F.count_if(F.col("wait") <= F.col("promised_seconds")).alias("kept_orders")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tested_orders", "kept_orders")]
    return promised.join(tested, ["store_id", "hour"], "left").select("store_id", "hour", "promised_seconds", *counts)
