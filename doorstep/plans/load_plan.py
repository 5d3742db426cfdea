"""Which landing files a load takes, and the warehouse they produce.

A run considers the new landing files in ascending name order.  Each file is
checked in full before anything is written for it; the first failing file
stops the run, so it and every later file stay unloaded.  Because the
version rule only depends on file names, upserting all files that pass in
one batch gives exactly the tables of loading them one after another, and
this module expresses the run as one DataFrame plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.normalize import Warehouse, build_warehouse
from doorstep.operators.quality import validate_feed
from doorstep.sources.feed import type_feed
from doorstep.sources.inputs import LoadInputs
from doorstep.sources.landing import discover_new_files

LOADED, FAILED, SKIPPED, BLOCKED = "loaded", "failed", "skipped", "blocked"


@dataclass
class LoadPlan:
    """A planned run.

    candidates:  new landing files (file_name, size_bytes, modified_at).
    statuses:    file_name, status ('loaded', 'failed', 'skipped'), feed_rows.
    violations:  validate_feed rows of the candidate files.
    loaded_rows: typed feed rows of the files the run loads.
    """

    candidates: DataFrame
    statuses: DataFrame
    violations: DataFrame
    loaded_rows: DataFrame


def feed_rows_per_file(feed: DataFrame) -> DataFrame:
    return feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("feed_rows"))


def file_statuses(candidates: DataFrame, violations: DataFrame, feed: DataFrame) -> DataFrame:
    """Status of each candidate: loaded before the first failing file, failed, then skipped.

    The first failing name is a scalar subquery, so statuses need no join
    of the listing with itself and no ordering of all files in one task.
    """
    bad = violations.select(F.col("source_file").alias("file_name")).distinct()
    first_failure = (
        candidates.join(bad, "file_name", "left_semi").agg(F.min("file_name").alias("f")).scalar()
    )
    name = F.col("file_name")
    status = (
        F.when(first_failure.isNull() | (name < first_failure), F.lit(LOADED))
        .when(name == first_failure, F.lit(FAILED))
        .otherwise(F.lit(SKIPPED))
    )
    counts = feed_rows_per_file(feed).withColumnRenamed("source_file", "file_name")
    return (
        candidates.select("file_name")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            F.coalesce(F.col("feed_rows"), F.lit(0)).cast("bigint").alias("feed_rows"),
        )
    )


def rows_of_files(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Feed rows whose source_file is one of ``files.file_name``."""
    return feed.join(files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")


def rows_of_named_files(feed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Feed rows of the files in a list that the driver holds.

    Spark can't tell the size of such a list and would shuffle the feed to meet
    it, so the list is sent to every task.
    """
    files = feed.sparkSession.createDataFrame([(name,) for name in names], "file_name string")
    return rows_of_files(feed, F.broadcast(files))


def plan_incremental_load(inputs: LoadInputs) -> LoadPlan:
    candidates = discover_new_files(inputs.landing, inputs.ledger)
    candidate_rows = rows_of_files(inputs.feed, candidates)
    violations = validate_feed(candidate_rows, inputs.catalog)
    statuses = file_statuses(candidates, violations, candidate_rows)
    loaded_files = statuses.where(F.col("status") == LOADED)
    loaded_rows = type_feed(rows_of_files(candidate_rows, loaded_files))
    return LoadPlan(candidates, statuses, violations, loaded_rows)


def batch_statuses(candidates: DataFrame, violations: DataFrame, feed: DataFrame) -> DataFrame:
    """All-or-nothing: every candidate 'loaded', or every candidate 'blocked' if any fails."""
    any_failure = violations.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = feed_rows_per_file(feed).withColumnRenamed("source_file", "file_name")
    return (
        candidates.select("file_name")
        .join(counts, "file_name", "left")
        .select(
            "file_name",
            F.when(any_failure > 0, F.lit(BLOCKED)).otherwise(F.lit(LOADED)).alias("status"),
            F.coalesce(F.col("feed_rows"), F.lit(0)).cast("bigint").alias("feed_rows"),
        )
    )


def warehouse_after_load(inputs: LoadInputs, plan: LoadPlan | None = None) -> Warehouse:
    """The nine tables after the run, starting from the given dimensions and catalog."""
    plan = plan or plan_incremental_load(inputs)
    return build_warehouse(plan.loaded_rows, inputs.payment_types, inputs.categories, inputs.catalog)
