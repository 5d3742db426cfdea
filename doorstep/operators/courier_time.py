"""Time that couriers spend on shift, delivering and waiting.

Shifts and legs overlap, so their lengths can't be summed.  Each becomes two
marks on a time line, one where it opens and one where it closes.  Running sums
over a courier's marks tell what is open between two of them, and the time until
the next mark is counted once, whatever overlaps.  Time lines are cut by hour or by
day first, so none grows with a courier's history.

All times are wall-clock microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR, DAY = 3600 * SECOND, 86_400 * SECOND


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def _spans(rows: DataFrame, starts: str, ends: str) -> DataFrame:
    """``driver_id``, ``starts`` and ``ends`` of the rows that have a courier and a length."""
    return rows.where(F.col("driver_id").isNotNull() & (F.col(ends) > F.col(starts))).select(
        F.col("driver_id").cast("int").alias("driver_id"), _micros(starts).alias("starts"), _micros(ends).alias("ends")
    )


def _slot(at: Column, unit: int) -> Column:
    """The number of the unit of time that holds ``at``, counted from 1970, below 0 before."""
    return ((at - F.pmod(at, F.lit(unit))) / unit).cast("long")


def _cut(spans: DataFrame, unit: int) -> DataFrame:
    """The part of each span in every ``slot`` of ``unit`` microseconds that it touches for more than an instant."""
    cut = spans.withColumn("slot", F.explode(F.sequence(_slot(F.col("starts"), unit), _slot(F.col("ends") - 1, unit))))
    first, last = F.col("slot") * unit, (F.col("slot") + 1) * unit
    return cut.select("driver_id", "slot", F.greatest("starts", first).alias("starts"), F.least("ends", last).alias("ends"))


def _marks(shifts: DataFrame, legs: DataFrame) -> DataFrame:
    """Two rows for each span: the time ``at``, and by how much the open ``shifts`` and ``legs`` change there."""

    def marks(spans: DataFrame, shift: int, leg: int) -> DataFrame:
        step = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign * shift).alias("shift"), F.lit(sign * leg).alias("leg"))
        return spans.select("driver_id", "slot", F.inline(F.array(step("starts", 1), step("ends", -1))))

    return marks(shifts, 1, 0).unionByName(marks(legs, 0, 1))


def fleet_hour_coverage(delivery: DataFrame, courier_shifts: DataFrame) -> DataFrame:
    """Couriers on shift and delivering in every clock hour, and their time on shift, delivering and doing both."""
    shifts, legs = _spans(courier_shifts, "starts_at", "ends_at"), _spans(delivery, "delivery_started_at", "delivered_at")
    line = Window.partitionBy("slot", "driver_id").orderBy("at")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    open_ = _marks(_cut(shifts, HOUR), _cut(legs, HOUR)).select(
        "slot",
        "driver_id",
        (F.lead("at").over(line) - F.col("at")).alias("time"),
        (F.sum("shift").over(so_far) > 0).alias("on_shift"),
        (F.sum("leg").over(so_far) > 0).alias("delivering"),
    )
    time = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("time"))), F.lit(0))
    couriers = open_.groupBy("slot", "driver_id").agg(
        time(F.col("on_shift")).alias("shift"), time(F.col("delivering")).alias("leg"), time(F.col("on_shift") & F.col("delivering")).alias("both")
    )
    hours = couriers.groupBy("slot").agg(
        F.count_if(F.col("shift") > 0).alias("couriers_on_shift"),
        F.count_if(F.col("leg") > 0).alias("couriers_delivering"),
        *(F.sum(c).alias(c) for c in ("shift", "leg", "both")),
    )
    return hours.select(
        F.expr("timestampadd(HOUR, slot, timestamp_ntz'1970-01-01 00:00:00')").alias("hour_start"),
        "couriers_on_shift",
        "couriers_delivering",
        F.expr(f"shift div {SECOND}").alias("shift_seconds"),
        F.expr(f"leg div {SECOND}").alias("delivering_seconds"),
        F.expr(f"both div {SECOND}").alias("covered_seconds"),
        (F.col("both") / F.nullif("shift", F.lit(0))).alias("utilisation"),
    )


def courier_shift_gaps(delivery: DataFrame, courier_shifts: DataFrame) -> DataFrame:
    """Gaps between a courier's legs of one day: number, total, longest, and the part of them on shift.

    A leg belongs to the day of its start.  A gap always ends at such a start, so
    shifts are cut by day while legs stay whole.
    """
    legs = _spans(delivery, "delivery_started_at", "delivered_at").withColumn("slot", _slot(F.col("starts"), DAY))
    shifts = _cut(_spans(courier_shifts, "starts_at", "ends_at"), DAY)
    day = Window.partitionBy("driver_id", "slot")
    # Where one leg ends as another starts, the start comes first, so nothing lies between them.
    line = day.orderBy("at", F.desc("leg"), "shift")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    opens, closes = F.when(F.col("leg") == 1, F.col("at")), F.when(F.col("leg") == -1, F.col("at"))
    marked = _marks(shifts, legs).select(
        "*",
        F.sum("leg").over(so_far).alias("running"),
        (F.sum("shift").over(so_far) > 0).alias("on_shift"),
        F.max(closes).over(so_far).alias("closed"),
        F.max(opens).over(day).alias("last_start"),
        F.lead("at").over(line).alias("next"),
    )
    gap = F.when((F.col("leg") == 1) & (F.col("running") == 1) & (F.col("at") > F.col("closed")), F.col("at") - F.col("closed"))
    waiting = F.col("on_shift") & (F.col("running") == 0) & F.col("closed").isNotNull() & (F.col("at") < F.col("last_start"))
    days = marked.groupBy("driver_id", "slot").agg(
        F.count_if(F.col("leg") == 1).alias("legs"),
        F.count(gap).alias("gaps"),
        F.coalesce(F.sum(gap), F.lit(0)).alias("total"),
        F.coalesce(F.max(gap), F.lit(0)).alias("longest"),
        F.coalesce(F.sum(F.when(waiting, F.col("next") - F.col("at"))), F.lit(0)).alias("idle"),
    )
    return days.where("legs > 0").select(
        "driver_id",
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("slot").cast("int")).alias("work_date"),
        "legs",
        "gaps",
        F.expr(f"total div {SECOND}").alias("gap_seconds"),
        F.expr(f"longest div {SECOND}").alias("longest_gap_seconds"),
        F.expr(f"idle div {SECOND}").alias("idle_seconds"),
    )
