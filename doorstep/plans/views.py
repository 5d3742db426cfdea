"""Derived DataFrames of one warehouse state: line values, order money, mart inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from doorstep.operators import items_mart as im
from doorstep.operators import orders_mart as om
from doorstep.operators.normalize import Warehouse


class WarehouseViews:
    """Derived DataFrames of one warehouse state, each planned once."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(name)

    @cached_property
    def line_amounts(self) -> DataFrame:
        return om.order_line_amounts(self.table("order_to_item"), self.table("orders"), self.table("items"))

    @cached_property
    def order_money(self) -> DataFrame:
        return om.order_money_from_lines(self.table("order_to_item"), self.table("orders"), self.table("items"))

    @cached_property
    def delivery_summary(self) -> DataFrame:
        return om.delivery_summary(self.table("delivery"))

    @cached_property
    def active_couriers(self) -> DataFrame:
        return om.active_couriers(self.table("orders"), self.table("delivery"), self.table("store"))

    def orders_base(self, exact_cancel_time: bool = False) -> DataFrame:
        orders = self.warehouse.versioned["orders"]
        return om.orders_base(
            self.order_money, orders, self.delivery_summary, self.table("store"), exact_cancel_time
        )

    @cached_property
    def enriched_lines(self) -> DataFrame:
        return im.item_line_enrichment(
            self.table("order_to_item"),
            self.table("orders"),
            self.table("store"),
            self.table("items"),
            self.table("item_category"),
        )

    def orders_mart(self, exact: bool = False, build_time=None) -> DataFrame:
        return om.orders_mart(
            self.orders_base(exact_cancel_time=exact), self.active_couriers, build_time, exact_ratios=exact
        )

    def items_mart(self) -> DataFrame:
        return im.items_mart(
            self.enriched_lines, self.table("store"), self.table("items"), self.table("item_category")
        )
