"""Command line: ``python -m doorstep <job> ...`` (or the same through spark-submit).

Jobs:
  load     --input DIR --warehouse DIR [--all-or-nothing]
  marts    --warehouse DIR
  refresh  --input DIR --warehouse DIR        load, then refresh changed store-days
  stream   --input DIR --landing DIR --warehouse DIR --checkpoint DIR [--files-per-trigger N]

``--input`` holds the starting tables (order_feed, landing_files,
file_ledger, payment_type_dim, item_category_dim, item_catalog).  With
``--landing`` (load, refresh) the landing folder itself is listed and read
instead of the stored listing and feed table.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from doorstep.plans.load_job import committed_warehouse, run_load, stored_ledger
from doorstep.plans.mart_job import build_items_mart, build_orders_mart, load_then_refresh
from doorstep.plans.setup import ensure_warehouse
from doorstep.sources.feed import read_feed_files
from doorstep.sources.inputs import LoadInputs, read_inputs
from doorstep.sources.landing import discover_new_files, list_landing_folder
from doorstep.sources.warehouse_store import WarehouseStore
from doorstep.streaming.stream_load import run_stream_load


def _inputs(spark: SparkSession, args, store: WarehouseStore) -> LoadInputs:
    """The input tables, with the landing folder's new files as the feed."""
    inputs = read_inputs(spark, args.input)
    if not getattr(args, "landing", None):
        return inputs
    listing = list_landing_folder(spark, args.landing)
    names = [r["file_name"] for r in discover_new_files(listing, stored_ledger(store, inputs)).collect()]
    paths = [f"{args.landing.rstrip('/')}/{n}" for n in names]
    feed = read_feed_files(spark, paths) if paths else inputs.feed.limit(0)
    return LoadInputs(feed, listing, inputs.ledger, inputs.payment_types, inputs.categories, inputs.catalog)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="doorstep")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("load", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--landing")
        if name == "load":
            p.add_argument("--all-or-nothing", action="store_true")
    p = sub.add_parser("marts")
    p.add_argument("--warehouse", required=True)
    p = sub.add_parser("stream")
    for opt in ("--input", "--landing", "--warehouse", "--checkpoint"):
        p.add_argument(opt, required=True)
    p.add_argument("--files-per-trigger", type=int)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"doorstep-{args.job}").getOrCreate()
    store = WarehouseStore(spark, args.warehouse)
    if args.job == "load":
        inputs = _inputs(spark, args, store)
        ensure_warehouse(store, inputs)
        result = run_load(spark, inputs, store, all_or_nothing=args.all_or_nothing)
        print(json.dumps({"commit": result.commit, "stats": result.stats, "statuses": result.statuses}))
    elif args.job == "marts":
        warehouse = committed_warehouse(store)
        orders = build_orders_mart(store, warehouse).count()
        items = build_items_mart(store, warehouse).count()
        print(json.dumps({"orders_mart_rows": orders, "items_mart_rows": items}))
    elif args.job == "refresh":
        rows = load_then_refresh(spark, _inputs(spark, args, store), store).count()
        print(json.dumps({"orders_mart_rows": rows}))
    else:
        state = run_stream_load(
            spark,
            args.landing,
            store,
            read_inputs(spark, args.input),
            args.checkpoint,
            max_files_per_trigger=args.files_per_trigger,
            refresh_marts=True,
        )
        print(json.dumps({"batches": state.batches, "loaded": state.loaded, "failed_file": state.failed_file}))


if __name__ == "__main__":
    main()
