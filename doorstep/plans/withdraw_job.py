"""Taking a loaded file back out of the warehouse.

Only rows whose current version came from the file change.  Each falls back to the
version that wins among the other loaded files, or disappears.  Every other row
stays in place, and so do the storage blocks without such rows.  Tables and ledger
are published in one commit, so readers see the file's rows everywhere or nowhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions import replacement_id
from doorstep.operators.normalize import Warehouse, upsert_warehouse
from doorstep.operators.versioning import VERSION_FILE
from doorstep.plans.load_job import LEDGER, LOAD_LOG, committed_warehouse, latest_statuses, public_table
from doorstep.plans.load_plan import LOADED, rows_of_files
from doorstep.plans.setup import BLOCKED_TABLES
from doorstep.schemas import ITEMS, ORDER_TO_ITEM, PAYMENT_TYPE, ITEM_CATEGORY, WAREHOUSE_TABLES, TableSpec
from doorstep.session import checkpointed
from doorstep.sources.feed import type_feed
from doorstep.sources.inputs import LoadInputs
from doorstep.sources.warehouse_store import WarehouseStore

WITHDRAWN = "withdrawn"
#: Tables whose rows outlive the files that brought them, so that ids stay stable.
LABELS = (PAYMENT_TYPE, ITEM_CATEGORY)


def withdraw_file(store: WarehouseStore, inputs: LoadInputs, file_name: str) -> DataFrame:
    """Leave the warehouse as if ``file_name`` had never been loaded; what changed in each table.

    ``inputs.feed`` must still hold the other loaded files.  Labels keep their rows
    and ids.  An item that would disappear stays if a remaining line names it as
    its replacement; any later file may then replace it.  The next load finds the
    file new again.
    """
    before = committed_warehouse(store)
    statuses = latest_statuses(store).where(F.col("status") == LOADED)
    others = type_feed(rows_of_files(inputs.feed, statuses.where(F.col("file_name") != file_name)))
    rebuilt = upsert_warehouse(Warehouse({t.name: before.versioned[t.name] for t in LABELS}), others, inputs.catalog)

    commit = store.next_commit()
    paths, blocks, changes = {}, {}, []
    remaining_lines = None
    # Lines come before items, because a line that stays can keep an item.
    for spec in sorted(WAREHOUSE_TABLES, key=lambda t: t is ITEMS):
        stored = before.versioned[spec.name]
        if spec in LABELS:
            changes.append(_changes(spec, stored, stored.limit(0), stored.limit(0)))
            continue
        lost = stored.where(F.col(VERSION_FILE) == file_name)
        fresh = rebuilt.versioned[spec.name].join(lost.select(*spec.key), list(spec.key), "left_semi").select(*stored.columns)
        if spec is ITEMS:
            named = remaining_lines.select(replacement_id("item_replaced_id").alias("item_id")).distinct()
            orphans = lost.join(fresh, "item_id", "left_anti").join(named, "item_id", "left_semi")
            fresh = fresh.unionByName(orphans.withColumn(VERSION_FILE, F.lit(None).cast("string")))
        fresh = checkpointed(fresh)
        kept = ~F.col(VERSION_FILE).eqNullSafe(file_name)
        if spec is ORDER_TO_ITEM:
            remaining_lines = stored.where(kept).unionByName(fresh)
        if spec.name in BLOCKED_TABLES:
            key = BLOCKED_TABLES[spec.name]
            touched = store.touched_blocks(lost, key)[key]
            rest = store.read_blocks(spec.name, touched, stored.schema).where(kept)
            written = store.write_blocks(spec.name, rest.unionByName(fresh), commit, key, spec.key)
            blocks[spec.name] = {str(b): written.get(str(b)) for b in touched}
        else:
            paths[spec.name] = store.write_table(spec.name, stored.where(kept).unionByName(fresh).sortWithinPartitions(*spec.key), commit)
        changes.append(_changes(spec, stored, lost, fresh))

    ledger = public_table(store, LEDGER)
    left = F.col("file_name") != file_name
    paths[LEDGER] = store.write_table(LEDGER, ledger.where(left), commit)
    withdrawn = statuses.where(~left).select("file_name", F.lit(WITHDRAWN).alias("status"), "feed_rows", F.lit(commit).cast("long").alias("commit"))
    paths[LOAD_LOG] = store.write_table(LOAD_LOG, store.read(LOAD_LOG).unionByName(withdrawn), commit)
    store.commit(commit, paths, info={"kind": "withdraw", "file": file_name}, blocks=blocks, marks={"load": commit})
    changes.append(_counted(LEDGER, ledger.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~left).alias("removed"), F.lit(0).alias("reverted"))))
    return reduce(DataFrame.unionByName, changes)


def unchanged(store: WarehouseStore) -> DataFrame:
    """The same report where no file is withdrawn."""
    names = [t.name for t in WAREHOUSE_TABLES] + [LEDGER]
    nothing = [F.count(F.lit(1)).alias("rows"), F.lit(0).alias("removed"), F.lit(0).alias("reverted")]
    return reduce(DataFrame.unionByName, [_counted(n, public_table(store, n).agg(*nothing)) for n in names])


def _changes(spec: TableSpec, stored: DataFrame, lost: DataFrame, fresh: DataFrame) -> DataFrame:
    """How many rows of a table disappeared, and how many have other values now."""
    values = [c for c in spec.columns if c not in spec.key]
    old = lost.select(*spec.key, F.struct(*values).alias("old"))
    new = fresh.select(*spec.key, F.struct(*values).alias("new"), F.lit(True).alias("is_left"))
    compared = old.join(new, list(spec.key), "left").agg(
        F.count_if(F.col("is_left").isNull()).alias("removed"), F.count_if(F.col("is_left") & ~F.col("old").eqNullSafe(F.col("new"))).alias("reverted")
    )
    return _counted(spec.name, stored.agg(F.count(F.lit(1)).alias("rows")).join(compared))


def _counted(name: str, counts: DataFrame) -> DataFrame:
    return counts.select(
        F.lit(name).alias("table_name"),
        F.col("rows").alias("rows_before"),
        (F.col("rows") - F.col("removed")).alias("rows_after"),
        F.col("removed").cast("long").alias("rows_removed"),
        F.col("reverted").cast("long").alias("rows_reverted"),
    )
