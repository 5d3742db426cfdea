"""How buyers come, stay and leave at each store, and in which order the steps of an order happen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions import to_day

#: Days for which an order keeps its buyer active, its own day included.
ACTIVE_DAYS = 28
#: The steps of an order, as steps at the same instant are listed.
STEPS = ("created", "paid", "started", "delivered", "canceled")


def active_buyer_balance(orders: DataFrame) -> DataFrame:
    """Active, new, returned and lapsed buyers of every store for each calendar day.

    Orders become arrivals and departures, which are summed by day before any
    running total: no buyer is repeated for the days of being active, and the
    totals run over days, however many orders a store has.  Orders without a
    buyer only extend the calendar.
    """
    days = orders.select("store_id", "user_id", to_day("created_at").alias("day")).where("day is not null")
    visits = days.where("user_id is not null").distinct()
    of_buyer = Window.partitionBy("store_id", "user_id").orderBy("day")
    spaced = visits.select("store_id", "day", F.lag("day").over(of_buyer).alias("before"), F.lead("day").over(of_buyer).alias("after"))
    lapse = F.date_add("day", ACTIVE_DAYS)
    arrived = F.when(F.col("before").isNull(), "new").when(F.datediff("day", "before") > ACTIVE_DAYS, "returned")
    left = F.when(F.col("after").isNull() | (F.col("after") > lapse), "lapsed")
    moves = F.array(F.struct(F.col("day").alias("dt"), arrived.alias("move")), F.struct(lapse.alias("dt"), left.alias("move")))
    counts = {move: F.count_if(F.col("move") == move) for move in ("new", "returned", "lapsed")}
    moved = (
        spaced.select("store_id", F.inline(moves)).where("move is not null").groupBy("store_id", "dt").agg(*[n.alias(move) for move, n in counts.items()])
    )
    last = days.agg(F.max("day")).scalar()
    calendar = days.groupBy("store_id").agg(F.min("day").alias("first")).select("store_id", F.explode(F.sequence("first", last)).alias("dt"))
    # Compared NULL-safe, so that orders without a store keep their days too.
    same = calendar["store_id"].eqNullSafe(moved["store_id"]) & (calendar["dt"] == moved["dt"])
    daily = calendar.join(moved, same, "left").select(calendar["store_id"], calendar["dt"], *[F.coalesce(m, F.lit(0)).alias(m) for m in counts])
    so_far = Window.partitionBy("store_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    active = F.sum(F.col("new") + F.col("returned") - F.col("lapsed")).over(so_far)
    return daily.select(
        F.col("store_id").cast("int"), "dt", active.alias("active_buyers"), *[F.col(move).alias(f"{move}_buyers") for move in counts]
    )


def order_paths(orders: DataFrame, loaded: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The sequences of steps that orders took at each store, with their number and median duration.

    ``loaded`` holds the feed rows with full times, since ``orders`` keeps days only.
    Durations are counted before the median is taken, so a path that most orders
    take costs one entry per distinct duration.
    """
    times = [F.max(F.struct("source_file", f"{step}_at"))[f"{step}_at"].alias(step) for step in ("created", "paid", "canceled")]
    headers = loaded.groupBy("order_id").agg(*times)
    legs = deliveries.groupBy("order_id").agg(F.min("delivery_started_at").alias("started"), F.max("delivered_at").alias("delivered"))
    timed = orders.select("order_id", "store_id").join(headers, "order_id").join(legs, "order_id", "left")
    steps = F.array(*[F.struct(F.col(step).alias("at"), F.lit(i).alias("place"), F.lit(step).alias("step")) for i, step in enumerate(STEPS)])
    taken = timed.select("store_id", F.sort_array(F.filter(steps, lambda s: s["at"].isNotNull())).alias("steps"))
    passed = F.timestamp_diff("MICROSECOND", F.get("steps", F.lit(0))["at"], F.get("steps", F.size("steps") - 1)["at"]) / 1e6
    counted = taken.groupBy("store_id", F.array_join("steps.step", ">").alias("path"), F.coalesce(passed, F.lit(0.0)).alias("seconds")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return counted.groupBy(F.col("store_id").cast("int").alias("store_id"), "path").agg(
        F.sum("n").alias("orders"), F.percentile("seconds", F.lit(0.5), F.col("n")).alias("median_seconds")
    )
