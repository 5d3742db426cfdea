"""The five-order case with both marts worked out by hand."""

from decimal import Decimal as D

import pytest

from doorstep.plans.load_plan import plan_incremental_load, warehouse_after_load
from doorstep.plans.reports import WarehouseViews
from tests.feedrows import build_inputs, golden_rows


@pytest.fixture(scope="module")
def views(spark):
    inputs = build_inputs(spark, golden_rows())
    plan = plan_incremental_load(inputs)
    return WarehouseViews(warehouse_after_load(inputs, plan))


def _by_store(mart):
    return {r["store_id"]: r.asDict() for r in mart.collect()}


def test_orders_mart_measures(views):
    mart = _by_store(views.orders_mart())
    assert set(mart) == {1, 2}
    s1, s2 = mart[1], mart[2]
    assert (str(s1["dt"]), s1["city"], s1["store_name"]) == ("2025-01-07", "Moscow", "Alpha")
    assert (str(s2["dt"]), s2["city"]) == ("2025-01-08", "Kazan")
    expected1 = dict(
        turnover=D("715.00"), revenue=D("465.00"), profit=D("400.00"), delivery_cost=D("65.00"),
        orders_created=4, orders_delivered=3, orders_canceled=2, cancels_after_delivery=1,
        cancels_service_side=1, buyers=3, avg_check=D("232.50"), orders_per_buyer=D("1.00"),
        revenue_per_buyer=D("155.00"), orders_with_driver_change=1, active_couriers=2,
    )
    expected2 = dict(
        turnover=D("0.00"), revenue=D("0.00"), profit=D("-15.00"), delivery_cost=D("15.00"),
        orders_created=1, orders_delivered=0, orders_canceled=1, cancels_after_delivery=0,
        cancels_service_side=1, buyers=1, avg_check=D("0.00"), orders_per_buyer=D("1.00"),
        revenue_per_buyer=D("0.00"), orders_with_driver_change=0, active_couriers=0,
    )
    assert {k: s1[k] for k in expected1} == expected1
    assert {k: s2[k] for k in expected2} == expected2
    assert (s1["year"], s1["month"], s1["day"]) == (2025, 1, 7)
    assert s1["created_at"] is not None


def test_orders_mart_exact_options(views):
    s1 = _by_store(views.orders_mart(exact=True))[1]
    assert s1["cancels_after_delivery"] == 2
    assert s1["orders_per_buyer"] == D("1.33")


def test_items_mart_rows(views):
    rows = {
        (str(r["created_date"]), r["city"], r["store_id"], r["item_id"]): r.asDict()
        for r in views.items_mart().collect()
    }
    cols = (
        "week_in_month", "items_qty_gross", "items_qty_canceled", "items_qty_net", "orders_with_item",
        "orders_with_item_cancellation", "revenue_before_discounts", "revenue_after_item_discount",
        "revenue_after_order_discount",
    )
    expected = {
        ("2025-01-07", "Khimki", 1, 10): (1, "1.00", "0.00", "1.00", 1, 0, "100.00", "100.00", "100.00"),
        ("2025-01-07", "Khimki", 1, 11): (1, "0.00", "0.00", "1.00", 1, 0, "120.00", "120.00", "120.00"),
        ("2025-01-07", "Moscow", 1, 10): (1, "3.00", "1.00", "2.00", 1, 1, "200.00", "200.00", "180.00"),
        ("2025-01-07", "Moscow", 1, 12): (1, "7.00", "0.00", "7.00", 3, 0, "350.00", "300.00", "295.00"),
        ("2025-01-08", "Kazan", 2, 10): (2, "1.00", "2.00", "0.00", 1, 1, "0.00", "0.00", "0.00"),
    }
    assert set(rows) == set(expected)
    for key, values in expected.items():
        got = tuple(str(rows[key][c]) if not isinstance(rows[key][c], int) else rows[key][c] for c in cols)
        assert got == values, key
    assert rows[("2025-01-07", "Moscow", 1, 10)]["item_category"] == "dairy"


def test_marts_do_not_reconcile_where_replacements_exist(views):
    items = sum(r["revenue_after_order_discount"] for r in views.items_mart().collect() if r["store_id"] == 1)
    assert items == D("695.00")


def test_surrogate_keys_numbered_in_label_order(views):
    cats = {r["item_category"]: r["item_category_id"] for r in views.table("item_category").collect()}
    assert cats == {"bakery": 1, "dairy": 2}
    pays = {r["payment_type"]: r["payment_type_id"] for r in views.table("payment_type").collect()}
    assert pays == {"card": 1, "cash": 2}


def test_orders_table_cuts_times_and_keeps_full_delivery_times(views):
    o2 = views.table("orders").where("order_id = 2").collect()[0]
    assert str(o2["canceled_at"]) == "2025-01-07 00:00:00"
    assert o2["delivery_city"] == "Khimki"
    legs = {(r["order_id"], r["driver_id"]): r for r in views.table("delivery").collect()}
    assert str(legs[(3, 3)]["delivery_started_at"]) == "2025-01-07 18:20:00"
    assert legs[(4, 4)]["delivered_at"] is None
    assert legs[(5, 1)]["delivery_started_at"] is None
