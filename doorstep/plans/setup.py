"""Creating the warehouse's tables empty with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from doorstep.operators.normalize import catalog_versions
from doorstep.operators.versioning import VERSION_FILE
from doorstep.schemas import PROCESSED_FILES, TS, WAREHOUSE_TABLES, TableSpec
from doorstep.sources.inputs import LoadInputs
from doorstep.sources.warehouse_store import WarehouseStore

# Tables stored in blocks of consecutive ids, with the column that holds the id.
BLOCKED_TABLES = {
    "users": "user_id",
    "driver": "driver_id",
    "orders": "order_id",
    "order_to_item": "order_id",
    "delivery": "order_id",
}

# Columns stored next to the public ones so later upserts can apply the version rule.
HIDDEN_COLUMNS = {
    "orders": [StructField("payment_type", StringType()), StructField("canceled_at_full", TS)],
    "items": [StructField("item_category", StringType())],
}


def stored_schema(spec: TableSpec) -> StructType:
    """A table's schema as stored: declared columns, label columns, then the version file."""
    fields = list(spec.schema.fields) + HIDDEN_COLUMNS.get(spec.name, [])
    if spec.name not in ("payment_type", "item_category"):
        fields.append(StructField(VERSION_FILE, StringType()))
    return StructType(fields)


def _seed(spec: TableSpec, inputs: LoadInputs, empty):
    """Starting rows: given payment types, categories, catalog items and ledger."""
    if spec.name == "payment_type":
        return inputs.payment_types.select(*spec.columns)
    if spec.name == "item_category":
        return inputs.categories.select(*spec.columns)
    if spec.name == "items":
        return catalog_versions(inputs.catalog).select(*[F.col(f.name).cast(f.dataType) for f in empty.schema.fields])
    if spec.name == PROCESSED_FILES.name:
        return inputs.ledger.select("file_name", F.col("processed_at").cast("timestamp_ntz"))
    return empty


def stored_schemas() -> dict[str, StructType]:
    return {t.name: stored_schema(t) for t in WAREHOUSE_TABLES} | {PROCESSED_FILES.name: PROCESSED_FILES.schema}


def ensure_warehouse(store: WarehouseStore, inputs: LoadInputs | None = None) -> list[str]:
    """Create every missing table empty; returns the names created.

    With ``inputs``, payment types, categories, items and the ledger start
    from the given tables; every other table starts empty.  Nothing that
    exists is touched, so the ledger and the marts are only created when
    missing.
    """
    spark = store.spark
    manifest = store.manifest()
    missing = [t for t in WAREHOUSE_TABLES + (PROCESSED_FILES,) if t.name not in manifest.tables and t.name not in manifest.blocks]
    marts = [m for m in ("orders_mart", "items_mart") if m not in manifest.partitions]
    created = []
    if missing or marts:
        commit = store.next_commit()
        paths = {}
        blocks = {}
        for spec in missing:
            if spec.name in BLOCKED_TABLES:
                blocks[spec.name] = {}
                created.append(spec.name)
                continue
            df = spark.createDataFrame([], stored_schema(spec) if spec is not PROCESSED_FILES else spec.schema)
            if inputs is not None:
                df = _seed(spec, inputs, df)
            paths[spec.name] = store.write_table(spec.name, df, commit)
            created.append(spec.name)
        store.commit(commit, paths, partitions={m: {} for m in marts}, info={"kind": "ensure"}, blocks=blocks)
        created.extend(marts)
    return created



