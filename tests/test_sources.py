"""Landing-folder listing and feed file reading on a real folder."""

import os

from doorstep.schemas import RAW_FEED
from doorstep.sources.feed import read_feed_files
from doorstep.sources.landing import discover_new_files, list_landing_folder
from tests.feedrows import golden_rows


def test_listing_and_discovery_on_a_folder(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/archive")
    body = [f.name for f in RAW_FEED.fields if f.name != "source_file"]
    spark.createDataFrame(golden_rows(), RAW_FEED).select(*body).coalesce(1).write.parquet(f"{scratch}/staged")
    part = [p for p in os.listdir(f"{scratch}/staged") if p.endswith(".parquet")][0]
    os.rename(f"{scratch}/staged/{part}", f"{landing}/orders_20250107_12_p00.parquet")
    # made-up companions a loader must ignore
    for name in ("notes.txt", "ORDERS_20250107_18_p00.PARQUET", "archive/orders_20250101_00_p00.parquet",
                 "orders_20250108_00_p00.parquet.inprogress", "done.parquet"):
        with open(f"{landing}/{name}", "wb") as fh:
            fh.write(b"x")
    listing = list_landing_folder(spark, landing)
    paths = {r["path"]: r["size_bytes"] for r in listing.collect()}
    assert set(paths) == {
        "orders_20250107_12_p00.parquet", "notes.txt", "ORDERS_20250107_18_p00.PARQUET",
        "archive/orders_20250101_00_p00.parquet", "orders_20250108_00_p00.parquet.inprogress", "done.parquet",
    }
    ledger = spark.createDataFrame([("done.parquet", None)], "file_name string, processed_at timestamp_ntz")
    new = [r["file_name"] for r in discover_new_files(listing, ledger).collect()]
    assert new == ["orders_20250107_12_p00.parquet"]

    feed = read_feed_files(spark, [f"{landing}/orders_20250107_12_p00.parquet"])
    rows = feed.collect()
    assert len(rows) == 9
    assert {r["source_file"] for r in rows} == {"orders_20250107_12_p00.parquet"}
