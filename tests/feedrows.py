"""Small hand-built feeds for tests: orders, lines and courier legs joined into feed rows.

All names, phones and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from doorstep.schemas import RAW_FEED
from doorstep.sources.inputs import LoadInputs, typed_catalog, typed_categories, typed_payment_types

STORES = {1: "Alpha, Moscow, Main st 1", 2: "Beta, Kazan, Main st 2"}
ITEMS = {10: ("Milk", "dairy", 100.0), 11: ("Kefir", "dairy", 120.0), 12: ("Bread", "bakery", 50.0)}


def t(day: int, hh: int, mm: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, hh, mm)


# order: user, store, created, paid, canceled, reason, discount, cost, address, payment
GOLDEN_ORDERS = {
    1: (1, 1, t(7, 10), t(7, 10, 5), None, None, 10.0, 30.0, "Moscow, Street 1", "card"),
    2: (1, 1, t(7, 12), t(7, 12, 5), t(7, 15), "Ошибка приложения", 0.0, 20.0, "Khimki, Street 2", "cash"),
    3: (2, 1, t(7, 18), None, t(8, 9), "other", 0.0, 10.0, "Moscow, Street 3", "card"),
    4: (3, 1, t(7, 20), None, None, None, 0.0, 5.0, "Moscow, Street 4", "card"),
    5: (4, 2, t(8, 9), None, t(8, 9, 10), "Проблемы с оплатой", 0.0, 15.0, "Kazan, Street 5", "card"),
}
# (order, item, quantity, canceled, discount, replaced)
GOLDEN_LINES = [
    (1, 10, 3.0, 1.0, 0.0, None),
    (1, 12, 2.0, 0.0, 50.0, None),
    (2, 10, 1.0, 0.0, 0.0, 11),
    (2, 11, 1.0, 0.0, 0.0, None),
    (3, 12, 4.0, 0.0, 0.0, None),
    (4, 12, 1.0, 0.0, 0.0, None),
    (5, 10, 1.0, 2.0, 0.0, None),
]
# (order, driver, started, delivered) as text
GOLDEN_LEGS = [
    (1, 1, "2025-01-07 10:20:00", None),
    (1, 2, "2025-01-07 10:40:00", "2025-01-07 11:00:00"),
    (2, 2, "2025-01-07 12:20:00", "2025-01-07 13:00:00"),
    (3, 3, "2025-01-07T18:20:00", "2025-01-07 19:00:00.000000"),
    (4, 4, "2025-01-07 20:20:00", ""),
    (5, 1, None, None),
]


def feed_rows(orders, lines, legs, source_file, items=None, stores=None):
    """Join orders, lines and legs on the order into raw feed tuples (RAW_FEED order)."""
    items = items or ITEMS
    stores = stores or STORES
    out = []
    for oid, (user, store, created, paid, canceled, reason, disc, cost, addr, pay) in orders.items():
        for o, item, q, cq, d, repl in lines:
            if o != oid:
                continue
            for lo, driver, started, delivered in legs:
                if lo != oid:
                    continue
                title, cat, price = items[item]
                out.append(
                    (
                        user, f"u-{user}", driver, f"d-{driver}", store, stores[store], pay, oid,
                        created, paid, canceled, disc, reason, cost, addr,
                        item, title, cat, price, q, cq, repl, d, started, delivered, source_file,
                    )
                )
    return out


def build_inputs(
    spark: SparkSession,
    rows,
    files=None,
    ledger=(),
    payment_types=(),
    categories=(),
    catalog=(),
) -> LoadInputs:
    files = sorted(set(files if files is not None else [r[-1] for r in rows]))
    return LoadInputs(
        feed=spark.createDataFrame(rows, RAW_FEED),
        landing=spark.createDataFrame(
            [(f, 100, dt.datetime(2025, 3, 1)) for f in files], "path string, size_bytes bigint, modified_at timestamp_ntz"
        ),
        ledger=spark.createDataFrame(list(ledger), "file_name string, processed_at timestamp_ntz"),
        payment_types=typed_payment_types(
            spark.createDataFrame(list(payment_types), "payment_type_id bigint, payment_type string")
        ),
        categories=typed_categories(
            spark.createDataFrame(list(categories), "item_category_id bigint, item_category string")
        ),
        catalog=typed_catalog(
            spark.createDataFrame(
                list(catalog), "item_id bigint, item_title string, item_price double, item_category_id bigint"
            )
        ),
    )


def golden_rows(source_file="a.parquet"):
    return feed_rows(GOLDEN_ORDERS, GOLDEN_LINES, GOLDEN_LEGS, source_file)
