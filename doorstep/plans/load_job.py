"""The load job: discover, validate, upsert the nine tables, record the files.

One run:

1. lists the landing files not yet in the ledger (the ledger is the stored
   one once the warehouse has been loaded, else the given starting ledger);
2. checks every candidate file in full, in one distributed pass, before
   anything is written;
3. decides the files to load: in file mode, every file before the first
   failing one; in all-or-nothing mode, all files or none;
4. upserts payment_type and item_category, then users, driver, store, orders,
   items, order_to_item and delivery, each into a new folder;
5. writes the ledger with each loaded file stamped with the run time, after
   the tables;
6. publishes tables, ledger and the run report in one commit.

Loading the accepted files as one batch gives exactly the tables of loading
them one after another, because a key's winning version only depends on
file names (see ``doorstep.operators.versioning``).  A run that stops before
step 6 changes nothing visible; rerunning it reads the same ledger and
reaches the same state, with the same generated ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions import wall_clock
from doorstep.operators.dims import counted_dimension
from doorstep.operators.normalize import Warehouse, initial_warehouse, upsert_labels, upsert_warehouse
from doorstep.operators.quality import validate_feed
from doorstep.plans.load_plan import LOADED, batch_statuses, file_statuses, rows_of_named_files
from doorstep.plans.setup import BLOCKED_TABLES, stored_schemas
from doorstep.schemas import PROCESSED_FILES, WAREHOUSE_TABLES, TableSpec
from doorstep.session import side_by_side
from doorstep.sources.feed import type_feed
from doorstep.sources.inputs import LoadInputs
from doorstep.sources.landing import discover_new_files, is_loadable_name
from doorstep.sources.warehouse_store import WarehouseStore

LEDGER = PROCESSED_FILES.name
RUN_REPORT = "load_run"
RUN_STATS = "load_stats"
LOAD_LOG = "load_log"


@dataclass
class LoadResult:
    commit: int | None
    statuses: list[tuple[str, str, int]]
    stats: dict[str, int]

    @property
    def loaded_files(self) -> list[str]:
        return [f for f, s, _ in self.statuses if s == LOADED]


def stored_warehouse(store: WarehouseStore, inputs: LoadInputs, blocks: dict[str, list[int]]) -> Warehouse:
    """The committed warehouse, or the starting dimensions; tables in blocks only in those listed for their key."""
    if not store.has("payment_type"):
        return initial_warehouse(inputs.payment_types, inputs.categories)
    schemas = stored_schemas()
    versioned = {}
    for t in WAREHOUSE_TABLES:
        if not store.has(t.name):
            continue
        if t.name in BLOCKED_TABLES:
            versioned[t.name] = store.read_blocks(t.name, blocks[BLOCKED_TABLES[t.name]], schemas[t.name])
        else:
            versioned[t.name] = store.read(t.name, schemas[t.name])
    return Warehouse(versioned)


def stored_ledger(store: WarehouseStore, inputs: LoadInputs) -> DataFrame:
    ledger = store.read(LEDGER)
    if ledger is None:
        return inputs.ledger.select("file_name", F.col("processed_at").cast("timestamp_ntz"))
    return ledger


def run_load(
    spark: SparkSession,
    inputs: LoadInputs,
    store: WarehouseStore,
    *,
    all_or_nothing: bool = False,
    load_time: dt.datetime | None = None,
    on_table_written: Callable[[str], None] | None = None,
) -> LoadResult:
    """Run one load into ``store``; see the module docstring for the steps.

    ``on_table_written`` is called with each table name once its new version
    is written (and before anything is published), for progress reporting.
    Tables are written at the same time, so the calls can come from several threads.
    """
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    ledger = stored_ledger(store, inputs)
    # The run's report lists every candidate anyway; as a list, the names are found once and not for every table.
    new_files = [r["file_name"] for r in discover_new_files(inputs.landing, ledger).select("file_name").collect()]
    candidates = spark.createDataFrame([(f,) for f in new_files], "file_name string")
    commit = store.next_commit()
    candidate_rows = rows_of_named_files(inputs.feed, new_files)
    violations = validate_feed(candidate_rows, known_catalog(store, inputs))
    decide = batch_statuses if all_or_nothing else file_statuses
    statuses = [
        (r["file_name"], r["status"], int(r["feed_rows"]))
        for r in decide(candidates, violations, candidate_rows).orderBy("file_name").collect()
    ]
    stats = _stats(inputs, ledger, statuses)
    loaded = [f for f, s, _ in statuses if s == LOADED]
    if not statuses:
        return LoadResult(None, statuses, stats)
    log = _append_log(spark, store, statuses, commit)
    if not loaded:
        paths = {
            LOAD_LOG: store.write_table(LOAD_LOG, log, commit),
            RUN_REPORT: store.write_table(RUN_REPORT, run_report_rows(spark, statuses), commit),
            RUN_STATS: store.write_table(RUN_STATS, stats_rows(spark, stats), commit),
        }
        store.commit(commit, paths, info={"kind": "load", "files": 0})
        return LoadResult(commit, statuses, stats)

    loaded_df = spark.createDataFrame([(f,) for f in loaded], "file_name string")
    # Not cached: each table's upsert scans only its own columns of the Parquet
    # feed, which at scale costs less than holding every column of the batch.
    batch = type_feed(rows_of_named_files(inputs.feed, loaded))
    stored = any(store.blocks_of(name) for name in BLOCKED_TABLES)
    keys = dict.fromkeys(BLOCKED_TABLES.values(), [])
    touched = store.touched_blocks(batch, *keys) if stored else keys
    current = stored_warehouse(store, inputs, touched)
    paths, blocks, labels = {}, {}, {}
    # Labels come first, so that the other tables look ids up in stored tables of known size.
    for name, table in upsert_labels(current, batch).items():
        paths[name] = store.write_table(name, table, commit)
        labels[name] = counted_dimension(spark.read.schema(table.schema).parquet(paths[name]))
        if on_table_written:
            on_table_written(name)
    updated = upsert_warehouse(current, batch, inputs.catalog, labels)

    def write(spec: TableSpec) -> None:
        table = updated.versioned[spec.name]
        if spec.name in BLOCKED_TABLES:
            blocks[spec.name] = store.write_blocks(spec.name, table, commit, BLOCKED_TABLES[spec.name], spec.key)
        else:
            # sorted by key inside each file: tight Parquet min/max statistics for key lookups
            paths[spec.name] = store.write_table(spec.name, table.sortWithinPartitions(*spec.key), commit)
        if on_table_written:
            on_table_written(spec.name)

    side_by_side(spark, [partial(write, spec) for spec in WAREHOUSE_TABLES if spec.name not in labels])
    stamp = wall_clock(load_time)
    added = loaded_df.join(ledger.select("file_name"), "file_name", "left_anti").select(
        "file_name", stamp.alias("processed_at")
    )
    paths[LEDGER] = store.write_table(LEDGER, ledger.unionByName(added), commit)
    if on_table_written:
        on_table_written(LEDGER)
    paths[RUN_REPORT] = store.write_table(RUN_REPORT, run_report_rows(spark, statuses), commit)
    paths[LOAD_LOG] = store.write_table(LOAD_LOG, log, commit)
    paths[RUN_STATS] = store.write_table(RUN_STATS, stats_rows(spark, stats), commit)
    store.commit(
        commit,
        paths,
        info={"kind": "load", "files": len(loaded), "at": load_time.isoformat()},
        blocks=blocks,
        marks={"load": commit},
    )
    return LoadResult(commit, statuses, stats)


def known_catalog(store: WarehouseStore, inputs: LoadInputs) -> DataFrame:
    """Items that exist before the run: the given catalog and every item already loaded."""
    items = store.read("items")
    if items is None:
        return inputs.catalog.select("item_id")
    return inputs.catalog.select("item_id").unionByName(items.select("item_id"))


def _append_log(spark: SparkSession, store: WarehouseStore, statuses, commit: int) -> DataFrame:
    """Every run's per-file statuses so far, this run's stamped with its commit."""
    new = spark.createDataFrame(
        [(f, s, n, commit) for f, s, n in statuses], "file_name string, status string, feed_rows bigint, commit bigint"
    )
    previous = store.read(LOAD_LOG)
    return new if previous is None else previous.unionByName(new)


def append_statuses(spark: SparkSession, store: WarehouseStore, statuses) -> int:
    """Publish per-file statuses decided outside a load run (e.g. files a stopped stream never read)."""
    commit = store.next_commit()
    log = _append_log(spark, store, statuses, commit)
    store.commit(commit, {LOAD_LOG: store.write_table(LOAD_LOG, log, commit)}, info={"kind": "log"})
    return commit


def latest_statuses(store: WarehouseStore) -> DataFrame:
    """Each file's status in the latest run that considered it."""
    log = store.read(LOAD_LOG)
    latest = log.groupBy("file_name").agg(F.max(F.struct("commit", "status", "feed_rows")).alias("s"))
    return latest.select("file_name", F.col("s.status").alias("status"), F.col("s.feed_rows").alias("feed_rows"))


_STATS_SCHEMA = (
    "files_found bigint, files_processed_before bigint, files_new bigint, files_loaded bigint, feed_rows_loaded bigint"
)


def _stats(inputs: LoadInputs, ledger: DataFrame, statuses: list[tuple[str, str, int]]) -> dict[str, int]:
    """Run counters; the listing and the ledger are counted by one aggregate."""
    found = inputs.landing.select(
        is_loadable_name("path").cast("long").alias("found"), F.lit(0).cast("long").alias("ledger")
    )
    recorded = ledger.select(F.lit(0).cast("long").alias("found"), F.lit(1).cast("long").alias("ledger"))
    counts = found.unionByName(recorded).agg(
        F.coalesce(F.sum("found"), F.lit(0)).alias("found"), F.coalesce(F.sum("ledger"), F.lit(0)).alias("ledger")
    ).collect()[0]
    return {
        "files_found": int(counts["found"]),
        "files_processed_before": int(counts["ledger"]),
        "files_new": len(statuses),
        "files_loaded": sum(1 for _, s, _ in statuses if s == LOADED),
        "feed_rows_loaded": sum(n for _, s, n in statuses if s == LOADED),
    }


def run_report_rows(spark: SparkSession, statuses) -> DataFrame:
    return spark.createDataFrame(statuses, "file_name string, status string, feed_rows bigint")


def run_report(spark: SparkSession, result: LoadResult) -> DataFrame:
    """The per-file statuses of a run as a DataFrame."""
    return run_report_rows(spark, result.statuses)


def stats_rows(spark: SparkSession, stats: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([tuple(stats.values())], _STATS_SCHEMA)


def stats_report(spark: SparkSession, result: LoadResult) -> DataFrame:
    return stats_rows(spark, result.stats)


def public_table(store: WarehouseStore, name: str) -> DataFrame:
    """A committed warehouse table with its declared columns only."""
    spec = {t.name: t for t in WAREHOUSE_TABLES + (PROCESSED_FILES,)}[name]
    return store.read(name, stored_schemas()[name]).select(*spec.columns)


def committed_warehouse(store: WarehouseStore) -> Warehouse:
    schemas = stored_schemas()
    return Warehouse({t.name: store.read(t.name, schemas[t.name]) for t in WAREHOUSE_TABLES})
