"""Physical plan checks: no Python UDFs, no Cartesian products, no row-multiplying Expand in the store mart."""

import re

import pytest

from doorstep.operators.analytics import conflicting_versions
from doorstep.operators.quality import duplicate_feed_rows
from doorstep.plans import reports as R
from doorstep.plans.load_plan import rows_of_named_files
from doorstep.sources.feed import type_feed
from tests.feedrows import GOLDEN_LEGS, GOLDEN_LINES, GOLDEN_ORDERS, build_inputs, feed_rows, t


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "report",
    [R.orders_mart_view, R.items_mart_view, R.orders_base, R.store_month_rollup, R.top_items_per_store_day,
     R.validate_feed_report, R.duplicate_feed_rows, R.resent_orders],
)
def test_no_python_or_cartesian_operators(spark, source, report):
    plan = _plan(report(spark, source))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_store_mart_has_no_expand(spark, source):
    assert "Expand" not in _plan(R.orders_mart_view(spark, source))


def test_feed_scan_prunes_columns_and_pushes_filters(spark, source):
    plan = R.planned_file_statuses(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan
    users = R.users_table(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:int,user_phone:string" in users


def test_feed_is_not_shuffled_to_pick_the_rows_of_listed_files(spark):
    feed = spark.range(100).selectExpr("id", "concat('f', id % 5, '.parquet') source_file")
    picked = rows_of_named_files(feed, ["f1.parquet", "f3.parquet"])
    assert "Exchange hashpartitioning" not in _plan(picked)
    assert {r["id"] % 5 for r in picked.collect()} == {1, 3} and picked.count() == 40
    assert rows_of_named_files(feed, []).count() == 0


def test_repeats_are_counted_after_rows_are_spread(spark):
    # Both zeros and both missing amounts are equal, and meet in one task.
    rows = [("a", 0.0, None), ("a", -0.0, None), ("a", float("nan"), 1), ("a", float("nan"), 1), ("b", 0.0, None)]
    counted = duplicate_feed_rows(spark.createDataFrame(rows, "source_file string, amount double, item_id long"))
    scanned = _plan(counted).split("Exchange hashpartitioning(source_file")[-1]
    assert "HashAggregate" not in scanned
    assert sorted(map(tuple, counted.collect())) == [("a", 4, 2, 2), ("b", 1, 1, 0)]


def test_item_revenue_is_summed_without_a_row_per_order(spark, source):
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", _plan(R.item_day_revenue_waterfall(spark, source)))
    by_day = [k for k in keys if "created_date" in k]
    assert by_day and not any("order_id" in k for k in by_day)


def test_versions_are_compared_without_sorting_the_feed(spark):
    # The order's one time is its payment in one file and its cancellation in the next.
    paid = {1: (*GOLDEN_ORDERS[1][:3], t(7, 11), None, *GOLDEN_ORDERS[1][5:])}
    canceled = {1: (*GOLDEN_ORDERS[1][:3], None, t(7, 11), *GOLDEN_ORDERS[1][5:])}
    rows = [r for o, f in ((paid, "a.parquet"), (canceled, "b.parquet")) for r in feed_rows(o, GOLDEN_LINES, GOLDEN_LEGS, f)]
    counted = conflicting_versions(type_feed(build_inputs(spark, rows).feed))
    assert "SortAggregate" not in _plan(counted)
    found = {r["table_name"]: tuple(r)[1:] for r in counted.collect()}
    assert found == {
        "users": (1, 0, 0), "driver": (2, 0, 0), "store": (1, 0, 0), "orders": (1, 1, 0),
        "items": (2, 0, 0), "order_to_item": (2, 0, 0), "delivery": (2, 0, 0),
    }
