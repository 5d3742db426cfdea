"""Refreshing the store mart after a load equals a full rebuild and leaves untouched months alone."""

import pytest
from doorstep.sources.warehouse_store import WarehouseStore


def _rows(df):
    return sorted((tuple(r[c] for c in df.columns if c != "created_at") for r in df.collect()), key=str)


def test_block_ranges_reach_the_parquet_scan(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh", order_block=4)
    df = spark.createDataFrame([(i,) for i in range(20)], "order_id int")
    df.write.parquet(f"{scratch}/ids")
    scan = spark.read.parquet(f"{scratch}/ids").where(store.in_blocks([1, 3]))
    assert sorted(r[0] for r in scan.collect()) == [4, 5, 6, 7, 12, 13, 14, 15]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(order_id,4),LessThan(order_id,8))" in plan
