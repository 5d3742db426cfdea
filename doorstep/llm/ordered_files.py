"""Parquet datasets whose files hold consecutive ranges of rows, and totals over all earlier rows.

A total over every earlier row would need all rows in one task as a plain
window.  Here each file numbers its own rows, and only one row per file and
group meets in the step that adds up what came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_ordered(df: DataFrame, path: str, order: list[str | Column], **options: str) -> None:
    """Write ``df`` so that part files, by their number, and the rows in each follow ``order``."""
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.options(**options).parquet(path)


def read_ordered(spark: SparkSession, path: str, *columns: str | Column) -> DataFrame:
    """``columns`` of a dataset made by `write_ordered`, with ``file_no`` and ``file_row`` to tell the order."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return spark.read.parquet(path).select(*columns, part.alias("file_no"), F.col("_metadata.row_index").alias("file_row"))


def with_earlier_total(rows: DataFrame, value: Column, name: str, group: list[str] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows (of the same ``group``); 0 for the first."""
    group = group or []
    rows = rows.withColumn("amount", value.cast("long"))
    files = rows.groupBy("file_no", *group).agg(F.sum("amount").alias("file_total"))
    before = Window.partitionBy(*group).orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_no", *group, F.coalesce(F.sum("file_total").over(before), F.lit(0)).alias("in_files"))
    inside = Window.partitionBy("file_no", *group).orderBy("file_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("in_file", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
        .join(files, ["file_no", *group])
        .withColumn(name, F.col("in_files") + F.col("in_file"))
        .drop("amount", "in_file", "in_files", "file_no", "file_row")
    )
