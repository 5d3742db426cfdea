"""Which items a replacement may name, however files are read; marts catch up after a stop."""

import datetime as dt
import os

import pytest

from doorstep.operators.items_mart import item_day_order_counts, item_line_enrichment
from doorstep.operators.quality import validate_feed
from doorstep.plans.load_job import committed_warehouse, run_load
from doorstep.plans.setup import ensure_warehouse
from doorstep.sources.landing import discover_new_files
from doorstep.sources.warehouse_store import WarehouseStore
from tests.feedrows import ITEMS, build_inputs, feed_rows, t

ORDER = {6: (9, 2, t(9, 10), t(9, 10, 5), None, None, 0.0, 9.0, "Kazan, Street 9", "card")}


def _recorded_and_new(spark):
    """Item 13 comes only in a file that an earlier system recorded; the next file names it as a replacement."""
    items = {**ITEMS, 13: ("Apple", "fruit", 10.0)}
    a = feed_rows(ORDER, [(6, 13, 1.0, 0.0, 0.0, None)], [(6, 5, None, None)], "a.parquet", items=items)
    b = feed_rows(ORDER, [(6, 12, 2.0, 0.0, 0.0, 13)], [(6, 5, None, None)], "b.parquet")
    return a, b, [("a.parquet", dt.datetime(2025, 1, 1))]


def test_items_of_recorded_files_are_unknown_to_later_files(spark, scratch):
    a, b, ledger = _recorded_and_new(spark)
    own = feed_rows(ORDER, [(6, 10, 1.0, 0.0, 0.0, 12), (6, 12, 1.0, 0.0, 0.0, None)], [(6, 5, None, None)], "a.parquet")
    inputs = build_inputs(spark, a + own + b, ledger=ledger)
    listed = discover_new_files(inputs.landing, inputs.ledger)
    found = validate_feed(inputs.feed, inputs.catalog, listed).collect()
    assert [(r["source_file"], r["item_id"], r["rule"]) for r in found] == [("b.parquet", 12, "replacement_unknown")]
    assert run_load(spark, inputs, WarehouseStore(spark, f"{scratch}/wh")).statuses == [("b.parquet", "failed", 1)]


def test_items_of_loaded_files_are_known_to_later_loads(spark, scratch):
    a, b, _ = _recorded_and_new(spark)
    store = WarehouseStore(spark, f"{scratch}/wh")
    run_load(spark, build_inputs(spark, a), store)
    assert run_load(spark, build_inputs(spark, b), store).loaded_files == ["b.parquet"]


def test_a_line_that_names_its_own_item_keeps_its_quantity(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    lines = [(6, 12, 2.0, 0.0, 0.0, 12), (6, 10, 3.0, 0.0, 0.0, 11), (6, 11, 4.0, 0.0, 0.0, None)]
    run_load(spark, build_inputs(spark, feed_rows(ORDER, lines, [(6, 5, None, None)], "a.parquet")), store)
    w = committed_warehouse(store)
    tables = [w.table(n) for n in ("order_to_item", "orders", "store", "items", "item_category")]
    gross = {r["item_id"]: float(r["gross_quantity"]) for r in item_line_enrichment(*tables).collect()}
    assert gross == {12: 2.0, 10: 3.0, 11: 0.0}


def test_all_tables_start_empty(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh")
    assert len(ensure_warehouse(store)) == 12
    assert ensure_warehouse(store) == []


def test_orders_are_counted_once_for_unknown_items_and_without_a_row_per_order_for_known_ones(spark):
    lines = spark.sql("""
        select o order_id, date'2025-01-07' created_date, '' city, 1 store_id, i item_id, c has_cancellation, 1.0 gross_quantity,
            1.0 canceled_quantity, 1.0 net_quantity, 1.0 before, 1.0 after_item, 1.0 after_order
        from values (1, 10, false), (1, null, true), (1, null, true), (2, null, false), (2, 10, true) t(o, i, c)""")
    counts = item_day_order_counts(lines)
    found = {r["item_id"]: (r["orders_with_item"], r["orders_with_item_cancellation"]) for r in counts.collect()}
    assert found == {10: (2, 1), None: (2, 1)}
    # One aggregation of known items' lines, two of the others.
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 3
