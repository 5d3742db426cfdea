"""Table definitions: schemas, keys, required columns and references.

Each warehouse table is declared once here.  Loaders, checks and sinks read
these declarations instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TS = TimestampNTZType()
DATE = DateType()
BOOL = BooleanType()
MONEY = DecimalType(10, 2)
PERCENT = DecimalType(5, 2)
QUANTITY = DecimalType(9, 3)
NET_QUANTITY = DecimalType(10, 3)
EXACT = DecimalType(38, 13)
MART_MONEY = DecimalType(15, 2)
MART_RATIO = DecimalType(10, 2)


def schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# The export as it lands: 64-bit ids, doubles for money and quantities,
# courier times as free text, and the landing file each row came in.
RAW_FEED = schema(
    ("user_id", BIGINT),
    ("user_phone", TEXT),
    ("driver_id", BIGINT),
    ("driver_phone", TEXT),
    ("store_id", BIGINT),
    ("store_address", TEXT),
    ("payment_type", TEXT),
    ("order_id", BIGINT),
    ("created_at", TS),
    ("paid_at", TS),
    ("canceled_at", TS),
    ("order_discount", DOUBLE),
    ("order_cancellation_reason", TEXT),
    ("delivery_cost", DOUBLE),
    ("address_text", TEXT),
    ("item_id", BIGINT),
    ("item_title", TEXT),
    ("item_category", TEXT),
    ("item_price", DOUBLE),
    ("item_quantity", DOUBLE),
    ("item_canceled_quantity", DOUBLE),
    ("item_replaced_id", BIGINT),
    ("item_discount", DOUBLE),
    ("delivery_started_at", TEXT),
    ("delivered_at", TEXT),
    ("source_file", TEXT),
)

# The same rows with warehouse types.
TYPED_FEED = schema(
    ("user_id", INT),
    ("user_phone", TEXT),
    ("driver_id", INT),
    ("driver_phone", TEXT),
    ("store_id", INT),
    ("store_address", TEXT),
    ("payment_type", TEXT),
    ("order_id", INT),
    ("created_at", TS),
    ("paid_at", TS),
    ("canceled_at", TS),
    ("order_discount", PERCENT),
    ("order_cancellation_reason", TEXT),
    ("delivery_cost", MONEY),
    ("address_text", TEXT),
    ("item_id", INT),
    ("item_title", TEXT),
    ("item_category", TEXT),
    ("item_price", MONEY),
    ("item_quantity", QUANTITY),
    ("item_canceled_quantity", QUANTITY),
    ("item_replaced_id", INT),
    ("item_discount", PERCENT),
    ("delivery_started_at", TS),
    ("delivered_at", TS),
    ("source_file", TEXT),
)

ID_COLUMNS = ("user_id", "driver_id", "store_id", "order_id", "item_id", "item_replaced_id")
NUMERIC_COLUMNS = (
    "order_discount",
    "delivery_cost",
    "item_price",
    "item_quantity",
    "item_canceled_quantity",
    "item_discount",
)
# Feed columns the warehouse may hold as NULL; every other feed column is required.
OPTIONAL_FEED_COLUMNS = (
    "paid_at",
    "canceled_at",
    "order_cancellation_reason",
    "item_replaced_id",
    "delivery_started_at",
    "delivered_at",
)
REQUIRED_FEED_COLUMNS = tuple(
    f.name for f in RAW_FEED.fields if f.name not in OPTIONAL_FEED_COLUMNS and f.name != "source_file"
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, primary key, NOT NULL columns, foreign keys."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


USERS = TableSpec(
    "users", schema(("user_id", INT), ("user_phone", TEXT)), ("user_id",), ("user_id", "user_phone")
)
DRIVER = TableSpec(
    "driver",
    schema(("driver_id", INT), ("driver_phone", TEXT)),
    ("driver_id",),
    ("driver_id", "driver_phone"),
)
STORE = TableSpec(
    "store",
    schema(("store_id", INT), ("store_address", TEXT), ("store_name", TEXT), ("store_city", TEXT)),
    ("store_id",),
    ("store_id", "store_address", "store_name", "store_city"),
)
PAYMENT_TYPE = TableSpec(
    "payment_type",
    schema(("payment_type_id", INT), ("payment_type", TEXT)),
    ("payment_type_id",),
    ("payment_type_id", "payment_type"),
)
ITEM_CATEGORY = TableSpec(
    "item_category",
    schema(("item_category_id", INT), ("item_category", TEXT)),
    ("item_category_id",),
    ("item_category_id", "item_category"),
)
ORDERS = TableSpec(
    "orders",
    schema(
        ("order_id", INT),
        ("created_at", TS),
        ("paid_at", TS),
        ("canceled_at", TS),
        ("order_discount", PERCENT),
        ("order_cancellation_reason", TEXT),
        ("delivery_city", TEXT),
        ("address_text", TEXT),
        ("delivery_cost", MONEY),
        ("user_id", INT),
        ("store_id", INT),
        ("payment_type_id", INT),
    ),
    ("order_id",),
    (
        "order_id",
        "created_at",
        "order_discount",
        "delivery_city",
        "address_text",
        "delivery_cost",
        "user_id",
        "store_id",
        "payment_type_id",
    ),
    (
        ("user_id", "users", "user_id"),
        ("store_id", "store", "store_id"),
        ("payment_type_id", "payment_type", "payment_type_id"),
    ),
)
ITEMS = TableSpec(
    "items",
    schema(("item_id", INT), ("item_title", TEXT), ("item_price", MONEY), ("item_category_id", INT)),
    ("item_id",),
    ("item_id", "item_title", "item_price", "item_category_id"),
    (("item_category_id", "item_category", "item_category_id"),),
)
ORDER_TO_ITEM = TableSpec(
    "order_to_item",
    schema(
        ("order_id", INT),
        ("item_id", INT),
        ("item_quantity", QUANTITY),
        ("item_canceled_quantity", QUANTITY),
        ("item_replaced_id", INT),
        ("item_discount", PERCENT),
    ),
    ("order_id", "item_id"),
    ("order_id", "item_id", "item_quantity", "item_canceled_quantity", "item_discount"),
    (
        ("order_id", "orders", "order_id"),
        ("item_id", "items", "item_id"),
        ("item_replaced_id", "items", "item_id"),
    ),
)
DELIVERY = TableSpec(
    "delivery",
    schema(
        ("order_id", INT),
        ("driver_id", INT),
        ("delivery_started_at", TS),
        ("delivered_at", TS),
    ),
    ("order_id", "driver_id"),
    ("order_id", "driver_id"),
    (("driver_id", "driver", "driver_id"), ("order_id", "orders", "order_id")),
)
PROCESSED_FILES = TableSpec(
    "processed_files",
    schema(("file_name", TEXT), ("processed_at", TS)),
    ("file_name",),
    ("file_name",),
)

# Load order: parents before children.
WAREHOUSE_TABLES = (
    USERS,
    DRIVER,
    STORE,
    PAYMENT_TYPE,
    ITEM_CATEGORY,
    ORDERS,
    ITEMS,
    ORDER_TO_ITEM,
    DELIVERY,
)

ORDERS_MART = schema(
    ("dt", DATE),
    ("year", INT),
    ("month", INT),
    ("day", INT),
    ("city", TEXT),
    ("store_id", INT),
    ("store_name", TEXT),
    ("turnover", MART_MONEY),
    ("revenue", MART_MONEY),
    ("profit", MART_MONEY),
    ("delivery_cost", MART_MONEY),
    ("orders_created", INT),
    ("orders_delivered", INT),
    ("orders_canceled", INT),
    ("cancels_after_delivery", INT),
    ("cancels_service_side", INT),
    ("buyers", INT),
    ("avg_check", MART_MONEY),
    ("orders_per_buyer", MART_RATIO),
    ("revenue_per_buyer", MART_MONEY),
    ("orders_with_driver_change", INT),
    ("active_couriers", INT),
    ("created_at", TS),
)
ORDERS_MART_KEY = ("dt", "city", "store_id")

ITEMS_MART = schema(
    ("year", INT),
    ("month", INT),
    ("week_in_month", INT),
    ("day", INT),
    ("created_date", DATE),
    ("city", TEXT),
    ("store_id", INT),
    ("store_name", TEXT),
    ("store_address", TEXT),
    ("item_category", TEXT),
    ("item_id", INT),
    ("item_title", TEXT),
    ("items_qty_gross", MART_MONEY),
    ("items_qty_canceled", MART_MONEY),
    ("items_qty_net", MART_MONEY),
    ("orders_with_item", INT),
    ("orders_with_item_cancellation", INT),
    ("revenue_before_discounts", MART_MONEY),
    ("revenue_after_item_discount", MART_MONEY),
    ("revenue_after_order_discount", MART_MONEY),
)
ITEMS_MART_KEY = (
    "created_date",
    "city",
    "store_id",
    "store_name",
    "store_address",
    "item_category",
    "item_id",
    "item_title",
)

MARTS = {"orders_mart": ORDERS_MART, "items_mart": ITEMS_MART}
