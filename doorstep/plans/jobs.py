"""Job entry points that write: each takes (spark, source_dir) and returns a DataFrame.

The load of a source folder runs once per Spark application, into a fresh
warehouse folder under the shared checkpoint folder (``spark.checkpoint.dir``);
the load report, ledger, statistics, key checks and marts are read from or
published into that warehouse.  Scenario jobs (all-or-nothing batch, restart
drill, table setup) run their own load into their own folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators import quality
from doorstep.operators.dimension_history import dimension_history as _dimension_history
from doorstep.plans import load_job, mart_job, withdraw_job
from doorstep.plans.load_job import committed_warehouse, latest_statuses, public_table, run_load
from doorstep.plans.load_plan import LOADED
from doorstep.plans.reports import LoadedWarehouse, loaded_store
from doorstep.plans.setup import ensure_warehouse
from doorstep.schemas import PROCESSED_FILES, WAREHOUSE_TABLES
from doorstep.session import work_dir
from doorstep.sources.inputs import read_inputs
from doorstep.sources.warehouse_store import WarehouseStore

#: Stored table with the versions that `dimension_history` finds.
DIMENSION_HISTORY = "dimension_history"


def _loaded_store(spark: SparkSession, source_dir: str, purpose: str, **kwargs):
    store = WarehouseStore(spark, work_dir(spark, purpose))
    inputs = read_inputs(spark, source_dir)
    ensure_warehouse(store, inputs)
    result = run_load(spark, inputs, store, **kwargs)
    return store, result


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file statuses of the load run of ``source_dir``: loaded, failed, or skipped after a failure."""
    return loaded_store(spark, source_dir).read(load_job.RUN_REPORT)


def batch_load_all_or_nothing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all new files as one validated batch, or none of them; per-file statuses."""
    store, result = _loaded_store(spark, source_dir, "batch-load", all_or_nothing=True)
    return load_job.run_report(spark, result)


def record_processed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger after the load run."""
    return public_table(loaded_store(spark, source_dir), PROCESSED_FILES.name)


def load_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files found, already processed, new and loaded, and feed rows loaded, for the load run."""
    return loaded_store(spark, source_dir).read(load_job.RUN_STATS)


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and duplicate keys of every committed table and the ledger after the load run."""
    store = loaded_store(spark, source_dir)
    specs = WAREHOUSE_TABLES + (PROCESSED_FILES,)
    tables = {s.name: public_table(store, s.name) for s in specs}
    return quality.check_primary_key_specs(tables, specs)


class StopAfter(Exception):
    """Raised by the restart drill to stop a load after some tables are written."""


def load_restart_after_stop(spark: SparkSession, source_dir: str, stop_after: int = 4) -> DataFrame:
    """Stop a load after ``stop_after`` tables are written, rerun it, and count the final tables.

    The stopped run publishes nothing, so the rerun starts from the same
    ledger and reaches the state of an uninterrupted run.
    """
    inputs = read_inputs(spark, source_dir)
    store = WarehouseStore(spark, work_dir(spark, "restart"))
    ensure_warehouse(store, inputs)
    written: list[str] = []

    def stop(name: str) -> None:
        written.append(name)
        if len(written) >= stop_after:
            raise StopAfter(name)

    try:
        run_load(spark, inputs, store, on_table_written=stop)
    except StopAfter:
        pass
    run_load(spark, inputs, store)
    return table_row_counts(spark, store)


def table_row_counts(spark: SparkSession, store: WarehouseStore) -> DataFrame:
    parts = []
    for spec in WAREHOUSE_TABLES + (PROCESSED_FILES,):
        df = public_table(store, spec.name)
        parts.append(df.agg(F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensure_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the nine tables, the ledger and both marts empty (marts and ledger only if missing); rows of each."""
    store = WarehouseStore(spark, work_dir(spark, "ensure"))
    ensure_warehouse(store)
    marts = [
        store.read_mart(name, schema).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for name, schema in mart_job.MARTS.items()
    ]
    return reduce(DataFrame.unionByName, marts, table_row_counts(spark, store))


def orders_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the store-performance mart over the loaded warehouse; the published mart."""
    store = loaded_store(spark, source_dir)
    return mart_job.build_orders_mart(store, committed_warehouse(store))


def items_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the item-sales mart over the loaded warehouse; the published mart."""
    store = loaded_store(spark, source_dir)
    return mart_job.build_items_mart(store, committed_warehouse(store))


def mart_month_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both marts partitioned by year and month; rows per stored partition."""
    store = loaded_store(spark, source_dir)
    warehouse = committed_warehouse(store)
    mart_job.build_orders_mart(store, warehouse)
    mart_job.build_items_mart(store, warehouse)
    return mart_job.mart_partition_counts(store)


def withdraw_loaded_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the largest loaded file back out of a branch of the loaded warehouse; the changes of each table."""
    store = loaded_store(spark, source_dir).branch(work_dir(spark, "withdraw"))
    if store.has(load_job.LOAD_LOG):
        loaded = latest_statuses(store).where(F.col("status") == LOADED).orderBy(F.desc("feed_rows"), "file_name").first()
        if loaded:
            return withdraw_job.withdraw_file(store, read_inputs(spark, source_dir), loaded["file_name"])
    return withdraw_job.unchanged(store)


def dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of buyers, couriers, stores and items beside the loaded warehouse; the stored history."""
    lw = LoadedWarehouse(spark, source_dir)
    history = _dimension_history(lw.loaded_rows, lw.inputs.catalog, lw.table("item_category"))
    commit = lw.store.next_commit()
    lw.store.commit(commit, {DIMENSION_HISTORY: lw.store.write_table(DIMENSION_HISTORY, history, commit)})
    return lw.store.read(DIMENSION_HISTORY)
