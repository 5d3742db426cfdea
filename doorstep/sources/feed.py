"""The order feed: reading landing files and giving rows warehouse types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import parse_event_time, typed_decimal, typed_id
from doorstep.schemas import MONEY, PERCENT, QUANTITY, RAW_FEED, TYPED_FEED

_ID = {"user_id", "driver_id", "store_id", "order_id", "item_id", "item_replaced_id"}
_DECIMAL = {
    "order_discount": PERCENT,
    "delivery_cost": MONEY,
    "item_price": MONEY,
    "item_quantity": QUANTITY,
    "item_canceled_quantity": QUANTITY,
    "item_discount": PERCENT,
}
_EVENT_TEXT = {"delivery_started_at", "delivered_at"}


def _typed_column(name: str):
    if name in _ID:
        return typed_id(name).alias(name)
    if name in _DECIMAL:
        return typed_decimal(name, _DECIMAL[name]).alias(name)
    if name in _EVENT_TEXT:
        return parse_event_time(name).alias(name)
    if name in ("created_at", "paid_at", "canceled_at"):
        return F.col(name).cast("timestamp_ntz").alias(name)
    return F.col(name).cast("string").alias(name)


def type_feed(raw: DataFrame) -> DataFrame:
    """Give raw feed rows warehouse types; repeats are kept.

    Ids become INT (NULL outside the 32-bit range), money DECIMAL(10,2),
    discounts DECIMAL(5,2), quantities DECIMAL(9,3), each rounded half away
    from zero with NaN as NULL.  Courier times are parsed from text; empty or
    unreadable text becomes NULL.  Strings are kept as they are.
    """
    return raw.select(*[_typed_column(f.name) for f in TYPED_FEED.fields])


def read_feed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Scan landing Parquet files with the declared raw schema.

    ``source_file`` is the file's name, taken from the scan's file metadata,
    so a batch of many files keeps each row's origin.
    """
    body = [f for f in RAW_FEED.fields if f.name != "source_file"]
    from pyspark.sql.types import StructType

    df = spark.read.schema(StructType(body)).parquet(*paths)
    return df.select(*[f.name for f in body], F.col("_metadata.file_name").alias("source_file"))
