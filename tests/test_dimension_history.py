"""The stored history against a plain replay of the files, and delivery promises against held-back orders."""

import math

import pytest
from pyspark.sql import functions as F

from doorstep.operators.dimension_history import dimension_history
from doorstep.operators.store_demand import delivery_time_promise
from doorstep.plans import jobs
from doorstep.plans import reports as R
from doorstep.sources.feed import type_feed
from tests.feedrows import GOLDEN_LEGS, GOLDEN_LINES, GOLDEN_ORDERS, ITEMS, build_inputs, feed_rows, t

#: Table, id column and the columns that a history row shows of it.
TABLES = {
    "users": ("user_id", ["user_phone"], slice(0, 1)),
    "driver": ("driver_id", ["driver_phone"], slice(0, 1)),
    "store": ("store_id", ["store_address"], slice(1, 2)),
    "items": ("item_id", ["item_title", "item_price", "item_category_id"], slice(2, 5)),
}


def _low_nulls(row):
    return [(x is not None, x.encode() if isinstance(x, str) else x) if x is not None else (False,) for x in row]


def _replayed(loaded, catalog, categories):
    """{(table, id, version): (from_file, to_file, values)} of a load that goes file by file."""
    ids = {r["item_category"]: r["item_category_id"] for r in categories.collect()}
    out = {}
    for table, (key, columns, place) in TABLES.items():
        raw = [*columns[:-1], "item_category"] if table == "items" else columns
        files = {}
        for r in loaded.select("source_file", key, *raw).distinct().collect():
            files.setdefault(r[0], {}).setdefault(r[1], []).append(tuple(r)[2:])
        history = {r["item_id"]: [(None, tuple(r[c] for c in columns))] for r in catalog.collect()} if table == "items" else {}
        for file in sorted(files):
            for id_, rows in files[file].items():
                row = max(rows, key=_low_nulls)
                row = (*row[:-1], ids.get(row[-1])) if table == "items" else row
                versions = history.setdefault(id_, [])
                if not versions or versions[-1][1] != row:
                    versions.append((file, row))
        for id_, versions in history.items():
            ends = [file for file, _ in versions[1:]] + [None]
            for i, ((start, row), end) in enumerate(zip(versions, ends), 1):
                values = [None] * 5
                values[place] = row
                out[table, id_, i] = (start, end, *values)
    return out


def _keyed(history):
    rows = history.collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_a_replay_and_ends_in_the_warehouse(spark, data_dir, scale):
    lw = R.LoadedWarehouse(spark, f"{data_dir}/{scale}")
    history = jobs.dimension_history(spark, f"{data_dir}/{scale}")
    got = _keyed(history)
    assert got == _replayed(lw.loaded_rows, lw.inputs.catalog, lw.table("item_category"))
    for table, (key, columns, place) in TABLES.items():
        current = {id_: row[2:][place] for (name, id_, _), row in got.items() if name == table and row[1] is None}
        assert current == {r[0]: tuple(r)[1:] for r in lw.table(table).select(key, *columns).collect()}


def test_a_value_that_returns_is_a_new_version(spark):
    rows = []
    for file, price in (("a", 100.0), ("b", 120.0), ("c", 120.0), ("d", 100.0)):
        rows += feed_rows(GOLDEN_ORDERS, GOLDEN_LINES, GOLDEN_LEGS, file, items={**ITEMS, 10: ("Milk", "dairy", price)})
    inputs = build_inputs(spark, rows * 2, categories=[(1, "dairy"), (2, "bakery")], catalog=[(10, "Milk", 100.0, 1), (99, "Tea", 5.0, 2)])
    got = dimension_history(type_feed(inputs.feed), inputs.catalog, inputs.categories)
    milk = got.where("table_name = 'items' and id = 10").orderBy("version").select("version", "from_file", "to_file", F.col("item_price").cast("int"))
    assert [tuple(r) for r in milk.collect()] == [(1, None, "b", 100), (2, "b", "d", 120), (3, "d", None, 100)]
    assert [tuple(r)[2:5] for r in got.where("id = 99").collect()] == [(1, None, None)]


def _cost(wait, promise):
    return 0.9 * max(wait - promise, 0) + 0.1 * max(promise - wait, 0)


def test_promises_cost_no_more_than_each_stores_own_quantile(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    lw = R.LoadedWarehouse(spark, source)
    created = lw.loaded_rows.groupBy("order_id").agg(F.max(F.struct("source_file", "created_at"))["created_at"].alias("at"))
    rows = lw.table("orders").join(created, "order_id").join(lw.delivery_summary, "order_id").where("last_delivered_at > at")
    waits = [(r[0], r[1], (r[2] - r[1]).total_seconds()) for r in rows.select("store_id", "at", "last_delivered_at").collect()]
    last = max(at.date() for _, at, _ in waits)
    earlier, test = {}, []
    for store, at, wait in waits:
        if (last - at.date()).days < 7:
            test.append((store, at.hour, wait))
        else:
            earlier.setdefault(store, []).append(wait)
    own = {store: sorted(w)[math.ceil(0.9 * len(w)) - 1] for store, w in earlier.items()}
    got = {(r[0], r[1]): tuple(r)[2:] for r in R.delivery_time_promise(spark, source).collect()}
    assert got.keys() == {(store, hour) for store in {w[0] for w in waits} for hour in range(24)}
    for (store, hour), (promise, tested, kept) in got.items():
        here = [w for s, h, w in test if (s, h) == (store, hour)]
        assert (tested, kept) == (len(here), sum(w <= promise for w in here))
    known = [w for w in test if w[0] in own]
    ours, plain = (sum(_cost(w, p(s, h)) for s, h, w in known) for p in (lambda s, h: got[s, h][0], lambda s, h: own[s]))
    assert ours <= 1.02 * plain


def test_promises_of_stores_without_earlier_orders(spark):
    # Store 2 opened in the last week; store 3 has no delivered order.
    times = [(i, 1, t(1 + i, 10), t(1 + i, 10, 30)) for i in range(10)] + [(20, 2, t(20, 9), t(20, 9, 45)), (21, 3, t(20, 9), None), (22, 3, t(20, 9), t(20, 8))]
    frame = spark.createDataFrame(times, "order_id int, store_id int, created_at timestamp_ntz, last_delivered_at timestamp_ntz")

    def promised(rows):
        got = delivery_time_promise(rows.select("order_id", "created_at"), rows.select("order_id", "store_id"), rows.select("order_id", "last_delivered_at"))
        return {(r[0], r[1]): tuple(r)[2:] for r in got.collect()}

    got = promised(frame)
    assert len(got) == 48 and got[1, 10] == (1800, 0, 0) and got[2, 9] == (1800, 1, 0)
    assert promised(frame.where("store_id = 2"))[2, 9] == (None, 1, 0)
    assert promised(frame.limit(0)) == {}
