"""DuckDB statements of what the reports return, used to test the Spark plans.

Each statement runs over the six input tables registered as views under
their own names.  They are written independently of the Spark code, with
exact integer money arithmetic, so that agreement between the two is
evidence rather than repetition.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


@cache
def sql_text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def over_warehouse(*parts: str) -> str:
    """The loaded-warehouse CTEs, further CTE blocks, then a final SELECT."""
    return "\n".join([sql_text("loaded_warehouse"), *[sql_text(p) for p in parts]])


def warehouse_select(select: str) -> str:
    return sql_text("loaded_warehouse") + "\n" + select


WAREHOUSE_TABLE_SQL = {
    "users_table": "SELECT user_id, user_phone FROM w_users",
    "drivers_table": "SELECT driver_id, driver_phone FROM w_driver",
    "stores_table": "SELECT store_id, store_address, store_name, store_city FROM w_store",
    "payment_types_table": "SELECT payment_type_id, payment_type FROM w_payment_type",
    "item_categories_table": "SELECT item_category_id, item_category FROM w_item_category",
    "orders_table": (
        "SELECT order_id, created_at, paid_at, canceled_at, order_discount, order_cancellation_reason, "
        "delivery_city, address_text, delivery_cost, user_id, store_id, payment_type_id FROM w_orders"
    ),
    "items_table": "SELECT item_id, item_title, item_price, item_category_id FROM w_items",
    "order_lines_table": (
        "SELECT order_id, item_id, item_quantity, item_canceled_quantity, item_replaced_id, item_discount "
        "FROM w_order_to_item"
    ),
    "deliveries_table": "SELECT order_id, driver_id, delivery_started_at, delivered_at FROM w_delivery",
    "incremental_load": "SELECT file_name, status, CAST(feed_rows AS BIGINT) AS feed_rows FROM file_status",
}


def named_sections(file: str) -> dict[str, tuple[list[str], str]]:
    """Statements of a .sql file keyed by their '-- name:' lines, with their '-- uses:' blocks."""
    out: dict[str, tuple[list[str], str]] = {}
    name = None
    for line in sql_text(file).splitlines():
        if line.startswith("-- name:"):
            name = line.split(":", 1)[1].strip()
            out[name] = ([], "")
        elif name is not None and line.startswith("-- uses:"):
            out[name] = ([u.strip() for u in line.split(":", 1)[1].split(",")], out[name][1])
        elif name is not None:
            out[name] = (out[name][0], out[name][1] + line + "\n")
    return out


def feed_check_queries() -> dict[str, str]:
    """The statements of feed_checks.sql, over the raw input tables."""
    return {name: body for name, (_, body) in named_sections("feed_checks").items()}


def warehouse_report_queries() -> dict[str, str]:
    """The statements of warehouse_reports.sql, each after the CTE blocks it uses."""
    return {
        name: over_warehouse(*uses) + "\n" + body for name, (uses, body) in named_sections("warehouse_reports").items()
    }


def reference_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL giving the same rows."""
    out = {name: warehouse_select(sel) for name, sel in WAREHOUSE_TABLE_SQL.items()}
    out.update(feed_check_queries())
    out.update(warehouse_report_queries())
    out["orders_mart"] = over_warehouse("store_day_measures", "orders_mart")
    out["orders_mart_exact"] = over_warehouse("store_day_measures", "orders_mart_exact")
    out["items_mart"] = over_warehouse("item_lines", "items_mart")
    return out


# Reports whose rows carry the wall-clock build time, which no statement can predict.
WALL_CLOCK = ("orders_mart", "orders_mart_exact")


def oracle_queries() -> dict[str, str]:
    """The DuckDB statements of reports without wall-clock columns."""
    return {k: v for k, v in reference_queries().items() if k not in WALL_CLOCK}
