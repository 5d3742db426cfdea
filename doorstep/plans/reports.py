"""Query entry points: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the six input tables of a load run (order_feed,
landing_files, file_ledger, payment_type_dim, item_category_dim,
item_catalog) as ``<name>.parquet``.  Feed-level reports read the feed
directly.  Reports over the warehouse read the tables one load run of
``source_dir`` committed (the load runs once per application), so each
report's plan starts from narrow, column-pruned Parquet scans of keyed
tables rather than from the raw feed.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators import analytics as an
from doorstep.operators import items_mart as im
from doorstep.operators import orders_mart as om
from doorstep.operators import quality
from doorstep.operators.baskets import items_bought_together as _items_bought_together
from doorstep.operators.buyer_identity import buyer_identities as _buyer_identities
from doorstep.operators.components import substitution_groups as _substitution_groups
from doorstep.operators import courier_time, order_flow, price_history, store_demand
from doorstep.operators.normalize import Warehouse
from doorstep.plans.load_job import RUN_REPORT, RUN_STATS, committed_warehouse, run_load, run_report, stats_report
from doorstep.plans.load_plan import LOADED, plan_incremental_load, rows_of_files
from doorstep.plans.setup import ensure_warehouse
from doorstep.plans.views import WarehouseViews
from doorstep.session import work_dir
from doorstep.sources.feed import type_feed
from doorstep.sources.inputs import LoadInputs, read_inputs, read_table
from doorstep.sources.landing import discover_new_files
from doorstep.sources.warehouse_store import WarehouseStore


class LoadedWarehouse(WarehouseViews):
    """The committed warehouse a load run of ``source_dir`` produced, and its derived views.

    The load runs once per Spark application and source folder, into a
    fresh folder under the shared checkpoint folder; every report then reads
    the committed tables, as reports over a loaded warehouse would.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.inputs: LoadInputs = read_inputs(spark, source_dir)
        self.store = loaded_store(spark, source_dir, self.inputs)

    @cached_property
    def warehouse(self) -> Warehouse:
        return committed_warehouse(self.store)

    @cached_property
    def statuses(self) -> DataFrame:
        return self.store.read(RUN_REPORT)

    @cached_property
    def loaded_rows(self) -> DataFrame:
        """Typed feed rows of the files the run loaded."""
        loaded = self.statuses.where(F.col("status") == LOADED).select("file_name")
        return type_feed(rows_of_files(self.inputs.feed, loaded))


_LOADED_STORES: dict[tuple[str, str], str] = {}


def loaded_store(spark: SparkSession, source_dir: str, inputs: LoadInputs | None = None) -> WarehouseStore:
    """The warehouse store holding one load run of ``source_dir`` in this application.

    Committed folders are never rewritten, so the store is safely shared by
    every report of the application.  A run that loads nothing still gets
    the empty tables and the starting dimensions.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(source_dir))
    if key in _LOADED_STORES:
        return WarehouseStore(spark, _LOADED_STORES[key])
    inputs = inputs or read_inputs(spark, source_dir)
    store = WarehouseStore(spark, work_dir(spark, "warehouse"))
    result = run_load(spark, inputs, store)
    if not store.has("orders"):
        ensure_warehouse(store, inputs)
    if store.read(RUN_REPORT) is None:
        commit = store.next_commit()
        store.commit(
            commit,
            {
                RUN_REPORT: store.write_table(RUN_REPORT, run_report(spark, result), commit),
                RUN_STATS: store.write_table(RUN_STATS, stats_report(spark, result), commit),
            },
        )
    _LOADED_STORES[key] = store.root
    return store


# ---- load ------------------------------------------------------------------


def read_typed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_feed(read_inputs(spark, source_dir).feed)


def discover_new_files_report(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = read_inputs(spark, source_dir)
    return discover_new_files(inputs.landing, inputs.ledger)


def validate_feed_report(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = read_inputs(spark, source_dir)
    return quality.validate_feed(inputs.feed, inputs.catalog, discover_new_files(inputs.landing, inputs.ledger))


def planned_file_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file statuses of a load run planned as one DataFrame (no writes)."""
    return plan_incremental_load(read_inputs(spark, source_dir)).statuses


def _table_report(name: str):
    def report(spark: SparkSession, source_dir: str) -> DataFrame:
        return LoadedWarehouse(spark, source_dir).table(name)

    report.__name__ = f"{name}_table"
    report.__doc__ = f"The warehouse table ``{name}`` after a load run."
    return report


users_table = _table_report("users")
drivers_table = _table_report("driver")
stores_table = _table_report("store")
payment_types_table = _table_report("payment_type")
item_categories_table = _table_report("item_category")
orders_table = _table_report("orders")
items_table = _table_report("items")
order_lines_table = _table_report("order_to_item")
deliveries_table = _table_report("delivery")


# ---- orders mart -------------------------------------------------------------


def order_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return LoadedWarehouse(spark, source_dir).line_amounts


def order_money(spark: SparkSession, source_dir: str) -> DataFrame:
    return LoadedWarehouse(spark, source_dir).order_money


def delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return LoadedWarehouse(spark, source_dir).delivery_summary


def active_couriers(spark: SparkSession, source_dir: str) -> DataFrame:
    return LoadedWarehouse(spark, source_dir).active_couriers


def orders_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return LoadedWarehouse(spark, source_dir).orders_base()


def store_day_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    return om.store_day_financials(LoadedWarehouse(spark, source_dir).orders_base())


def store_day_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return om.store_day_order_status(LoadedWarehouse(spark, source_dir).orders_base())


def store_day_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return om.store_day_buyers(LoadedWarehouse(spark, source_dir).orders_base())


def store_day_courier_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    lw = LoadedWarehouse(spark, source_dir)
    return om.store_day_courier_measures(lw.orders_base(), lw.active_couriers)


def orders_mart_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store-day mart as a DataFrame, without publishing it."""
    return LoadedWarehouse(spark, source_dir).orders_mart()


def orders_mart_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store-day mart with full-time cancellation checks and exact orders per buyer."""
    return LoadedWarehouse(spark, source_dir).orders_mart(exact=True)


# ---- items mart --------------------------------------------------------------


def item_line_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    return LoadedWarehouse(spark, source_dir).enriched_lines


def replacement_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return im.replacement_pairs(LoadedWarehouse(spark, source_dir).table("order_to_item"))


def item_day_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    return im.item_day_quantities(LoadedWarehouse(spark, source_dir).enriched_lines)


def item_day_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return im.item_day_order_counts(LoadedWarehouse(spark, source_dir).enriched_lines)


def item_day_revenue_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    return im.item_day_revenue_waterfall(LoadedWarehouse(spark, source_dir).enriched_lines)


def items_mart_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item-day mart as a DataFrame, without publishing it."""
    return LoadedWarehouse(spark, source_dir).items_mart()


def week_in_month_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return im.week_in_month_calendar(LoadedWarehouse(spark, source_dir).table("orders"))


# ---- checks ------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(read_typed_feed(spark, source_dir))


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = read_inputs(spark, source_dir)
    return quality.check_foreign_key(type_feed(inputs.feed), inputs.catalog)


def nan_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.nan_amounts(read_inputs(spark, source_dir).feed)


def unparsed_delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unparsed_delivery_times(read_inputs(spark, source_dir).feed)


def duplicate_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_feed_rows(read_inputs(spark, source_dir).feed)


def cancelled_exceeds_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.cancelled_exceeds_ordered(read_typed_feed(spark, source_dir))


# ---- operations ----------------------------------------------------------------



def courier_leg_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.courier_leg_durations(LoadedWarehouse(spark, source_dir).table("delivery"))


def courier_day_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    lw = LoadedWarehouse(spark, source_dir)
    return an.courier_day_workload(lw.table("delivery"), lw.table("orders"))


def leg_duration_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    lw = LoadedWarehouse(spark, source_dir)
    return an.leg_duration_quantiles(an.courier_leg_durations(lw.table("delivery")), lw.table("orders"))


def buyers_per_store_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.buyers_per_store_month_approx(LoadedWarehouse(spark, source_dir).table("orders"))


def store_month_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.store_month_rollup(LoadedWarehouse(spark, source_dir).orders_base())


def top_items_per_store_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_items_per_store_day(LoadedWarehouse(spark, source_dir).enriched_lines)


def cancellation_reasons_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.cancellation_reasons_breakdown(LoadedWarehouse(spark, source_dir).table("orders"))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.repeat_buyers(LoadedWarehouse(spark, source_dir).table("orders"))


def item_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    lw = LoadedWarehouse(spark, source_dir)
    return an.item_price_changes(lw.loaded_rows, lw.table("items"))


def substitution_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return _substitution_groups(LoadedWarehouse(spark, source_dir).table("order_to_item"))


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    lw = LoadedWarehouse(spark, source_dir)
    labels = lw.warehouse.versioned["orders"].select("order_id", "payment_type")
    return an.payment_type_mix(lw.orders_base().join(labels, "order_id"))


def city_day_store_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.city_day_store_rank(om.store_day_financials(LoadedWarehouse(spark, source_dir).orders_base()))


def buyer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.buyer_cohorts(LoadedWarehouse(spark, source_dir).table("orders"))


def delivery_city_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.delivery_city_variants(LoadedWarehouse(spark, source_dir).table("orders"))


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    lw = LoadedWarehouse(spark, source_dir)
    return an.mart_reconciliation(lw.orders_base(), lw.enriched_lines)


def category_day_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.category_day_sales(LoadedWarehouse(spark, source_dir).enriched_lines)


def late_arriving_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.late_arriving_rows(read_inputs(spark, source_dir).feed)


def resent_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.resent_orders(read_inputs(spark, source_dir).feed)


def conflicting_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.conflicting_versions(LoadedWarehouse(spark, source_dir).loaded_rows)


# ---- planning ------------------------------------------------------------------


def fleet_hour_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Couriers on shift and couriers delivering in every clock hour."""
    return courier_time.fleet_hour_coverage(
        LoadedWarehouse(spark, source_dir).table("delivery"), read_table(spark, source_dir, "courier_shifts")
    )


def courier_shift_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waiting time between a courier's legs of one day, in total and on shift."""
    return courier_time.courier_shift_gaps(
        LoadedWarehouse(spark, source_dir).table("delivery"), read_table(spark, source_dir, "courier_shifts")
    )


def store_hour_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of each store by hour of the day, against its opening hours."""
    lw = LoadedWarehouse(spark, source_dir)
    created = store_demand.creation_times(lw.loaded_rows)
    return store_demand.store_hour_load(created, lw.table("orders"), read_table(spark, source_dir, "store_hours"))


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of each store and day, forecast for the last known week and the coming one."""
    return store_demand.store_demand_forecast(LoadedWarehouse(spark, source_dir).table("orders"))


def delivery_time_promise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery time to promise at each store and hour, and how many orders of the last week kept it."""
    lw = LoadedWarehouse(spark, source_dir)
    return store_demand.delivery_time_promise(store_demand.creation_times(lw.loaded_rows), lw.table("orders"), lw.delivery_summary)


def active_buyer_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active, new, returned and lapsed buyers of each store by day."""
    return order_flow.active_buyer_balance(LoadedWarehouse(spark, source_dir).table("orders"))


def order_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """In which order payment, delivery and cancellation happen at each store, how often and how fast."""
    lw = LoadedWarehouse(spark, source_dir)
    return order_flow.order_paths(lw.table("orders"), lw.loaded_rows, lw.table("delivery"))


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of items bought in the same order, and how much more often than by chance."""
    return _items_bought_together(LoadedWarehouse(spark, source_dir).table("order_to_item"))


def buyer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyer accounts linked to persons by shared phone numbers."""
    lw = LoadedWarehouse(spark, source_dir)
    return _buyer_identities(lw.loaded_rows.select("user_id", "user_phone"), lw.table("users"), lw.table("orders"))


def repricing_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue by month at the latest prices and at those in force when ordered."""
    lw = LoadedWarehouse(spark, source_dir)
    return price_history.repricing_effect(lw.loaded_rows, lw.table("orders"), lw.table("items"))


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each store-day's orders and revenue moved after its first daily build."""
    lw = LoadedWarehouse(spark, source_dir)
    return price_history.revenue_restatement(lw.loaded_rows, lw.inputs.catalog, lw.table("orders"), lw.order_money)
