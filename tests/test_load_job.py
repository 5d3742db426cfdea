"""Load scenarios: replay, re-sent orders, repricing, new labels, conflicting versions, bad rows, restart."""

import datetime as dt
from decimal import Decimal as D
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from doorstep.operators.dims import counted_dimension, lookup_join
from doorstep.plans.load_job import committed_warehouse, public_table, run_load
from doorstep.plans.reports import WarehouseViews
from doorstep.sources.warehouse_store import WarehouseStore
from tests.feedrows import GOLDEN_LEGS, GOLDEN_LINES, GOLDEN_ORDERS, ITEMS, build_inputs, feed_rows, golden_rows, t


def _store(spark, scratch):
    # blocks of two order ids, so the golden orders span several storage blocks
    return WarehouseStore(spark, f"{scratch}/warehouse", order_block=2)


def _store1(store, measure):
    mart = WarehouseViews(committed_warehouse(store)).orders_mart()
    return {r["store_id"]: r[measure] for r in mart.collect()}[1]


def _status(result):
    return {f: s for f, s, _ in result.statuses}


def test_second_run_loads_nothing_and_ignores_non_parquet_names(spark, scratch):
    store = _store(spark, scratch)
    rows = golden_rows("a.parquet")
    first = run_load(spark, build_inputs(spark, rows), store)
    assert _status(first) == {"a.parquet": "loaded"}
    again = build_inputs(spark, rows, files=["a.parquet", "notes.txt", "A.PARQUET", "x/b.parquet"])
    second = run_load(spark, again, store)
    assert second.statuses == [] and second.commit is None
    ledger = public_table(store, "processed_files").collect()
    assert [r["file_name"] for r in ledger] == ["a.parquet"]


def test_resent_order_replaces_its_header(spark, scratch):
    store = _store(spark, scratch)
    run_load(spark, build_inputs(spark, golden_rows("a.parquet")), store)
    paid4 = dict(GOLDEN_ORDERS)
    user, store_id, created, _, canceled, reason, disc, cost, addr, pay = paid4[4]
    paid4 = {4: (user, store_id, created, t(7, 20, 30), canceled, reason, disc, cost, addr, pay)}
    b = feed_rows(paid4, GOLDEN_LINES, GOLDEN_LEGS, "b.parquet")
    blocks_before = store.blocks_of("orders")
    run_load(spark, build_inputs(spark, golden_rows("a.parquet") + b), store)
    blocks_after = store.blocks_of("orders")
    # order 4 lives in block 2; every other block keeps the folder it had
    assert {k for k in blocks_after if blocks_after[k] != blocks_before.get(k)} == {"2"}
    assert public_table(store, "orders").count() == 5
    assert _store1(store, "revenue") == D("515.00")


def test_new_price_reprices_history(spark, scratch):
    store = _store(spark, scratch)
    run_load(spark, build_inputs(spark, golden_rows("a.parquet")), store)
    items = dict(ITEMS)
    items[12] = ("Bread", "bakery", 60.0)
    order6 = {6: (9, 2, t(9, 10), None, None, None, 0.0, 0.0, "Kazan, Street 9", "card")}
    b = feed_rows(order6, [(6, 12, 1.0, 0.0, 0.0, None)], [(6, 5, None, None)], "b.parquet", items=items)
    run_load(spark, build_inputs(spark, golden_rows("a.parquet") + b), store)
    assert _store1(store, "turnover") == D("774.00")


def test_existing_category_ids_stay_and_new_ones_follow(spark, scratch):
    store = _store(spark, scratch)
    run_load(spark, build_inputs(spark, golden_rows("a.parquet")), store)
    items = dict(ITEMS)
    items[13] = ("Apple", "fruit", 10.0)
    order6 = {6: (9, 2, t(9, 10), None, None, None, 0.0, 0.0, "Kazan, Street 9", "card")}
    b = feed_rows(order6, [(6, 13, 1.0, 0.0, 0.0, None)], [(6, 5, None, None)], "b.parquet", items=items)
    run_load(spark, build_inputs(spark, golden_rows("a.parquet") + b), store)
    cats = {r["item_category"]: r["item_category_id"] for r in public_table(store, "item_category").collect()}
    assert cats == {"bakery": 1, "dairy": 2, "fruit": 3}


def test_conflicting_versions_in_one_file_take_the_greatest_not_the_sum(spark, scratch):
    store = _store(spark, scratch)
    lines = [(1, 10, 2.0, 0.0, 0.0, None), (1, 10, 5.0, 0.0, 0.0, None)]
    rows = feed_rows({1: GOLDEN_ORDERS[1]}, lines, [(1, 2, None, None)], "a.parquet")
    run_load(spark, build_inputs(spark, rows + rows), store)
    got = public_table(store, "order_to_item").collect()
    assert [(r["order_id"], r["item_id"], r["item_quantity"]) for r in got] == [(1, 10, D("5.000"))]


@pytest.mark.parametrize(
    "breakage",
    ["null_driver", "nan_price", "no_city", "unknown_replacement", "zero_replacement"],
)
def test_bad_rows_fail_the_file_and_change_nothing(spark, scratch, breakage):
    store = _store(spark, scratch)
    run_load(spark, build_inputs(spark, golden_rows("a.parquet")), store)
    before = store.manifest(refresh=True).commit
    blocks_before = store.blocks_of("orders")
    b = [list(r) for r in feed_rows({6: (9, 2, t(9, 10), None, None, None, 0.0, 0.0, "Kazan, Street 9", "card")},
                                    [(6, 12, 1.0, 0.0, 0.0, None)], [(6, 5, None, None)], "b.parquet")]
    # made-up broken values for the test
    if breakage == "null_driver":
        b[0][2] = None
    elif breakage == "nan_price":
        b[0][18] = float("nan")
    elif breakage == "no_city":
        b[0][5] = "Gamma without city"
    elif breakage == "unknown_replacement":
        b[0][21] = 99
    else:
        b[0][21] = 0
    c = feed_rows({7: (9, 1, t(9, 11), None, None, None, 0.0, 0.0, "Moscow, Street 9", "card")},
                  [(7, 12, 1.0, 0.0, 0.0, None)], [(7, 5, None, None)], "c.parquet")
    result = run_load(spark, build_inputs(spark, golden_rows("a.parquet") + [tuple(r) for r in b] + c), store)
    assert _status(result) == {"b.parquet": "failed", "c.parquet": "skipped"}
    assert public_table(store, "orders").count() == 5
    assert [r["file_name"] for r in public_table(store, "processed_files").collect()] == ["a.parquet"]
    assert store.manifest(refresh=True).blocks["orders"] == blocks_before
    assert store.manifest().commit == before + 1  # only the run log was published


def test_all_or_nothing_blocks_every_file(spark, scratch):
    store = _store(spark, scratch)
    a = golden_rows("a.parquet")
    b = [list(r) for r in feed_rows({6: (9, 2, t(9, 10), None, None, None, 0.0, 0.0, "Kazan, Street 9", "card")},
                                    [(6, 12, 1.0, 0.0, 0.0, None)], [(6, 5, None, None)], "b.parquet")]
    b[0][2] = None  # made-up missing courier
    result = run_load(spark, build_inputs(spark, a + [tuple(r) for r in b]), store, all_or_nothing=True)
    assert _status(result) == {"a.parquet": "blocked", "b.parquet": "blocked"}
    assert not store.has("orders")


def test_stop_before_publishing_then_rerun_reaches_the_same_state(spark, scratch):
    rows = golden_rows("a.parquet") + feed_rows(
        {6: (9, 2, t(9, 10), None, None, None, 0.0, 0.0, "Kazan, Street 9", "wallet")},
        [(6, 12, 1.0, 0.0, 0.0, None)], [(6, 5, None, None)], "b.parquet",
    )
    clean = _store(spark, f"{scratch}/clean")
    run_load(spark, build_inputs(spark, rows), clean, load_time=dt.datetime(2025, 3, 1))

    stopped = _store(spark, f"{scratch}/stopped")

    class Stop(Exception):
        pass

    def stop_after_orders(name):
        if name == "orders":
            raise Stop()

    with pytest.raises(Stop):
        run_load(spark, build_inputs(spark, rows), stopped, on_table_written=stop_after_orders)
    assert not stopped.has("orders")
    run_load(spark, build_inputs(spark, rows), stopped, load_time=dt.datetime(2025, 3, 1))
    for name in ("users", "driver", "store", "payment_type", "item_category", "orders", "items",
                 "order_to_item", "delivery", "processed_files"):
        a = sorted(map(tuple, public_table(clean, name).collect()), key=str)
        b = sorted(map(tuple, public_table(stopped, name).collect()), key=str)
        assert a == b, name


def test_one_batch_equals_file_after_file(spark, scratch):
    b = feed_rows({4: (5, 1, t(7, 20), t(8, 1), None, None, 0.0, 5.0, "Moscow, Street 4", "wallet")},
                  [(4, 12, 2.0, 0.0, 0.0, None)], [(4, 4, "2025-01-07 20:20:00", "2025-01-07 21:00:00")], "b.parquet")
    rows = golden_rows("a.parquet") + b
    together = _store(spark, f"{scratch}/together")
    run_load(spark, build_inputs(spark, rows), together)
    apart = _store(spark, f"{scratch}/apart")
    run_load(spark, build_inputs(spark, rows, files=["a.parquet"]), apart)
    run_load(spark, build_inputs(spark, rows), apart)
    for name in ("users", "orders", "items", "order_to_item", "delivery", "payment_type", "item_category"):
        a = sorted(map(tuple, public_table(together, name).collect()), key=str)
        b = sorted(map(tuple, public_table(apart, name).collect()), key=str)
        assert a == b, name


def test_a_load_rewrites_only_touched_blocks_of_buyers_and_couriers(spark, scratch):
    store = _store(spark, scratch)
    a = golden_rows("a.parquet")
    run_load(spark, build_inputs(spark, a), store)
    before = {name: store.blocks_of(name) for name in ("users", "driver")}
    b = feed_rows({6: (9, 2, t(9, 10), None, None, None, 0.0, 0.0, "Kazan, Street 9", "card")},
                  [(6, 12, 1.0, 0.0, 0.0, None)], [(6, 4, None, None)], "b.parquet")
    run_load(spark, build_inputs(spark, a + b), store)
    changed = {name: {k for k, v in store.blocks_of(name).items() if before[name].get(k) != v} for name in before}
    assert changed == {"users": {"4"}, "driver": {"2"}}
    assert sorted(r["user_id"] for r in public_table(store, "users").collect()) == [1, 2, 3, 4, 9]


def test_orders_are_not_shuffled_by_payment_label(spark):
    labels = counted_dimension(spark.createDataFrame([(1, "card"), (2, "cash")], "payment_type_id int, payment_type string"))
    orders = spark.range(10).select("id", F.when(F.col("id") < 9, "card").otherwise("cash").alias("payment_type"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(orders, labels, "payment_type", "payment_type_id")
        assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
        assert {r["payment_type_id"] for r in joined.collect()} == {1, 2}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tables_are_written_at_the_same_time(spark, scratch):
    both = Barrier(2, timeout=60)

    class Store(WarehouseStore):
        def write_blocks(self, name, *args):
            if name in ("users", "driver"):
                both.wait()
            return super().write_blocks(name, *args)

    store = Store(spark, f"{scratch}/wh")
    assert run_load(spark, build_inputs(spark, golden_rows("a.parquet")), store).loaded_files == ["a.parquet"]
    assert public_table(store, "users").count() and public_table(store, "driver").count()
