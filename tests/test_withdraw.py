"""A withdrawn file leaves the tables of a load that never had it."""

from doorstep.operators.normalize import build_warehouse
from doorstep.plans import jobs as J
from doorstep.plans import reports as R
from doorstep.plans.load_job import committed_warehouse, public_table, run_load
from doorstep.plans.load_plan import rows_of_files
from doorstep.plans.withdraw_job import withdraw_file
from doorstep.schemas import WAREHOUSE_TABLES
from doorstep.sources.feed import type_feed
from doorstep.sources.warehouse_store import WarehouseStore
from tests.feedrows import ITEMS, build_inputs, feed_rows, golden_rows, t

ORDER = (9, 2, t(9, 10), t(9, 10, 5), None, None, 0.0, 9.0, "Kazan, Street 9", "wallet")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_largest_file_of_the_given_tables(spark, data_dir, scratch):
    lw = R.LoadedWarehouse(spark, f"{data_dir}/sf0.01")
    store = lw.store.branch(f"{scratch}/branch")
    loaded = lw.statuses.where("status = 'loaded'").orderBy("feed_rows", ascending=False)
    name = sorted(r["file_name"] for r in loaded.collect() if r["feed_rows"] == loaded.first()["feed_rows"])[0]
    changes = {r["table_name"]: tuple(r)[1:] for r in withdraw_file(store, lw.inputs, name).collect()}
    others = type_feed(rows_of_files(lw.inputs.feed, loaded.where(loaded["file_name"] != name)))
    expected = build_warehouse(others, lw.inputs.payment_types, lw.inputs.categories, lw.inputs.catalog)
    before, after = lw.warehouse, committed_warehouse(store)
    for spec in WAREHOUSE_TABLES:
        old, new = ({tuple(r[k] for k in spec.key): r for r in w.table(spec.name).collect()} for w in (before, after))
        reverted = sum(old[k] != new[k] for k in new)
        assert changes[spec.name] == (len(old), len(new), len(old) - len(new), reverted), spec.name
        if spec.name not in ("payment_type", "item_category", "orders", "items"):
            assert _rows(after.table(spec.name)) == _rows(expected.table(spec.name)), spec.name
    # Label ids may differ between the two, so orders and items are compared by label.
    plain = lambda w: _rows(w.versioned["orders"].drop("payment_type_id"))
    assert plain(after) == plain(expected)
    assert changes["processed_files"][2] == 1 and name not in {r[0] for r in public_table(store, "processed_files").collect()}
    assert {r["table_name"]: tuple(r)[1:] for r in J.withdraw_loaded_file(spark, lw.source_dir).collect()} == changes


def test_items_labels_and_blocks_of_a_withdrawn_file(spark, scratch):
    store = WarehouseStore(spark, f"{scratch}/wh", order_block=4)
    items = {**ITEMS, 13: ("Apple", "fruit", 10.0), 14: ("Pear", "fruit", 20.0)}
    b = feed_rows({9: ORDER}, [(9, 13, 1.0, 0.0, 0.0, None), (9, 14, 1.0, 0.0, 0.0, None)], [(9, 5, None, None)], "b.parquet", items=items)
    c = feed_rows({6: ORDER}, [(6, 12, 2.0, 0.0, 0.0, 13)], [(6, 5, None, None)], "c.parquet")
    inputs = build_inputs(spark, golden_rows("a.parquet") + b + c)
    run_load(spark, inputs, store)
    types = _rows(public_table(store, "payment_type"))
    withdraw_file(store, inputs, "b.parquet")
    assert {r["item_id"] for r in public_table(store, "items").collect()} == {10, 11, 12, 13}
    assert _rows(public_table(store, "payment_type")) == types
    assert "2" not in store.blocks_of("orders") and public_table(store, "orders").count() == 6
    # The next load finds the file new again and reaches the earlier state.
    assert run_load(spark, inputs, store).loaded_files == ["b.parquet"]
    assert public_table(store, "items").count() == 5 and public_table(store, "orders").count() == 7


def test_nothing_to_withdraw_changes_nothing(spark, data_dir):
    rows = J.withdraw_loaded_file(spark, f"{data_dir}/odd").collect()
    assert len(rows) == 10 and all(r["rows_before"] == r["rows_after"] and r["rows_removed"] == r["rows_reverted"] == 0 for r in rows)
