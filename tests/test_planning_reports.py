"""Reports for planning against plain Python over the same tables, and against real loads of fewer files."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from doorstep.operators.analytics import arrival_time
from doorstep.operators.buyer_identity import buyer_identities
from doorstep.operators.courier_time import courier_shift_gaps, fleet_hour_coverage
from doorstep.operators.normalize import build_warehouse
from doorstep.operators.store_demand import store_demand_forecast
from doorstep.plans import reports as R
from doorstep.plans.views import WarehouseViews
from tests.feedrows import t

HOUR = dt.timedelta(hours=1)


def _union(spans):
    """Overlapping or touching spans as one."""
    out = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _shared(left, right):
    return sum(max((min(b, d) - max(a, c)).total_seconds(), 0) for a, b in left for c, d in right)


def _by_driver(rows, starts, ends):
    out = collections.defaultdict(list)
    for r in rows:
        if r["driver_id"] is not None and r[starts] is not None and r[ends] is not None and r[ends] > r[starts]:
            out[r["driver_id"]].append((r[starts], r[ends]))
    return out


def _expected_hours(legs, shifts):
    hours = collections.defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0])
    for driver in legs.keys() | shifts.keys():
        on, out = _union(shifts[driver]), _union(legs[driver])
        starts = {a.replace(minute=0, second=0, microsecond=0) + i * HOUR for a, b in on + out for i in range(int((b - a) / HOUR) + 2)}
        for start in starts:
            window = [(start, start + HOUR)]
            shift, leg = _shared(on, window), _shared(out, window)
            if shift or leg:
                both = sum(_shared([(max(a, start), min(b, start + HOUR))], out) for a, b in on if a < start + HOUR and b > start)
                for i, x in enumerate((shift > 0, leg > 0, shift, leg, both)):
                    hours[start][i] += x
    return {h: (v[0], v[1], *(math.floor(round(x, 6)) for x in v[2:])) for h, v in hours.items()}


def _expected_gaps(legs, shifts):
    out = {}
    for driver, spans in legs.items():
        days = collections.defaultdict(list)
        for a, b in spans:
            days[a.date()].append((a, b))
        for day, own in days.items():
            busy = _union(own)
            gaps = [(a[1], b[0]) for a, b in zip(busy, busy[1:])]
            sizes = [(b - a).total_seconds() for a, b in gaps]
            idle = _shared(gaps, _union(shifts[driver]))
            out[driver, day] = (len(own), len(gaps), *(math.floor(round(x, 6)) for x in (sum(sizes), max(sizes, default=0), idle)))
    return out


def _check_courier_time(delivery, shifts):
    legs = _by_driver(delivery.collect(), "delivery_started_at", "delivered_at")
    planned = _by_driver(shifts.collect(), "starts_at", "ends_at")
    got = {r[0]: tuple(r)[1:6] for r in fleet_hour_coverage(delivery, shifts).collect()}
    assert got == _expected_hours(legs, planned)
    assert {(r[0], r[1]): tuple(r)[2:] for r in courier_shift_gaps(delivery, shifts).collect()} == _expected_gaps(legs, planned)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_courier_time_of_the_given_tables(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    _check_courier_time(R.deliveries_table(spark, source), spark.read.parquet(f"{source}/courier_shifts.parquet"))


def test_courier_time_where_spans_touch_overlap_and_pass_midnight(spark):
    legs = [
        (1, 1, t(7, 9), t(7, 10)), (2, 1, t(7, 10), t(7, 10, 20)), (3, 1, t(7, 9, 30), t(7, 9, 40)), (4, 1, t(7, 12), t(7, 13)),
        (5, 1, t(7, 23), t(8, 2)), (6, 1, t(8, 1), t(8, 3)), (7, 2, t(7, 9), t(7, 9)), (8, 2, t(7, 9), None), (9, None, t(7, 9), t(7, 10)),
        (10, 3, dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), dt.datetime(1970, 1, 1, 0, 0, 0, 1)),
    ]
    shifts = [(1, 1, t(7, 8), t(7, 11)), (2, 1, t(7, 10), t(7, 12, 30)), (3, 1, t(7, 22), t(8, 6)), (4, 4, t(7, 8), t(7, 9)), (5, None, t(7, 8), t(7, 9)), (6, 1, t(7, 9), t(7, 8))]
    _check_courier_time(
        spark.createDataFrame(legs, "order_id int, driver_id int, delivery_started_at timestamp_ntz, delivered_at timestamp_ntz"),
        spark.createDataFrame(shifts, "shift_id long, driver_id long, starts_at timestamp_ntz, ends_at timestamp_ntz"),
    )


def test_accounts_that_share_a_phone_are_one_person(spark):
    # Made-up phones.  5-4-3 form a chain, 1 and 2 write one number differently, 6 and 7 have no digits.
    phones = [(1, "89001234567"), (2, "+7 (900) 123 4567"), (5, "111"), (4, "1-1-1"), (4, "222"), (3, "222"), (3, "222"), (6, "none"), (7, "none"), (8, "8900"), (9, "7900")]
    accounts = spark.createDataFrame(phones, "user_id int, user_phone string")
    orders = spark.createDataFrame([(1, 2), (2, 2), (3, 5), (4, 3), (5, 8)], "order_id int, user_id int")
    got = {r[0]: tuple(r)[1:] for r in buyer_identities(accounts, accounts.select("user_id").distinct(), orders).collect()}
    chain = (3, 3, 2, 2)
    assert got == {1: (1, 2, 1, 2), 2: (1, 2, 1, 2), 3: chain, 4: chain, 5: chain, 6: (6, 1, 0, 0), 7: (7, 1, 0, 0), 8: (8, 1, 1, 1), 9: (9, 1, 1, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_is_no_worse_than_repeating_last_week(spark, data_dir, scale):
    orders = R.orders_table(spark, f"{data_dir}/{scale}")
    rows = store_demand_forecast(orders).collect()
    counts = collections.Counter((o["store_id"], o["created_at"].date()) for o in orders.collect())
    last = max(day for _, day in counts)
    stores = {store for store, _ in counts}
    assert {(r["store_id"], r["dt"]) for r in rows} == {(s, last + dt.timedelta(days=i)) for s in stores for i in range(-6, 8)} and len(rows) == 14 * len(stores)
    known = [r for r in rows if r["is_backtest"]]
    assert all(r["orders"] == counts[r["store_id"], r["dt"]] for r in known) and all(r["forecast_orders"] >= 0 for r in rows)
    ours = sum((r["forecast_orders"] - r["orders"]) ** 2 for r in known)
    naive = sum((counts[r["store_id"], r["dt"] - dt.timedelta(days=7)] - r["orders"]) ** 2 for r in known)
    assert ours <= naive
    # The forecast of the last week must not change with the orders of that week.
    begin = dt.datetime.combine(last - dt.timedelta(days=6), dt.time())
    late = F.col("created_at") >= F.lit(begin.isoformat(sep=" ")).cast("timestamp_ntz")
    more = orders.unionByName(orders.where(late)).unionByName(orders.where(late))
    again = {(r["store_id"], r["dt"]): r["forecast_orders"] for r in store_demand_forecast(more).where("is_backtest").collect()}
    assert again == {(r["store_id"], r["dt"]): r["forecast_orders"] for r in known}


@pytest.mark.parametrize("report", ["store_demand_forecast", "revenue_restatement", "items_bought_together", "buyer_identities"])
def test_a_load_of_nothing_gives_empty_reports(spark, data_dir, report):
    source = f"{data_dir}/odd"
    assert R.orders_table(spark, source).count() == 0 == getattr(R, report)(spark, source).count()


def test_first_figures_equal_a_load_of_the_files_that_had_arrived(spark, data_dir):
    lw = R.LoadedWarehouse(spark, f"{data_dir}/sf0.001")
    rows = {(r["dt"], r["store_id"]): r for r in R.revenue_restatement(spark, lw.source_dir).collect()}
    final = {(r["dt"], r["store_id"]): (r["orders_created"], r["revenue"]) for r in lw.orders_mart().collect()}
    assert {k: (r["final_orders"], r["final_revenue"]) for k, r in rows.items() if r["final_orders"]} == final
    days = sorted({day for day, _ in final})
    for day in (days[0], days[len(days) // 3], days[len(days) // 2], days[-1]):
        midnight = F.lit(f"{day + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
        arrived = lw.loaded_rows.where(arrival_time("source_file") <= midnight)
        then = build_warehouse(arrived, lw.inputs.payment_types, lw.inputs.categories, lw.inputs.catalog)
        mart = WarehouseViews(then).orders_mart().where(F.col("dt") == F.lit(day)).collect()
        expected = {(r["dt"], r["store_id"]): (r["orders_created"], r["revenue"]) for r in mart}
        assert {k: (r["first_orders"], r["first_revenue"]) for k, r in rows.items() if k[0] == day and r["first_orders"]} == expected
    assert all(r["is_restated"] == ((r["first_orders"], r["first_revenue"]) != (r["final_orders"], r["final_revenue"])) for r in rows.values())
