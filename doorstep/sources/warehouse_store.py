"""A warehouse folder of versioned Parquet tables made visible by commit manifests.

Layout under ``root``::

    tables/<table>/<commit>-<attempt>/part-*.parquet  one folder per written version
    tables/<large>/<commit>-<attempt>/id_block=K/     large tables, in blocks of consecutive ids
    marts/<mart>/<commit>-<attempt>/year=Y/month=M/part-*.parquet
    _commits/<commit>/part-*.json                     manifest: every visible path

A job writes each new table version into a fresh folder, then writes one
manifest naming every table's current folder (unchanged tables keep their
earlier folder).  Readers only follow the latest complete manifest, so a job
that stops half-way leaves no partly written table visible, and a table is
never overwritten while being read.  The tables that grow (buyers, couriers,
orders, lines, courier legs) are kept in blocks of consecutive ids, so a load
reads and rewrites only the blocks its files touch; an id never changes, so
a key never moves between blocks.  Manifests are small JSON tables written
with Spark, so the same code runs on a shared cluster filesystem.  One writer
at a time is assumed: a store object reads the latest manifest once and then
tracks its own commits.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_WIDTH = 10


DEFAULT_ORDER_BLOCK = 1 << 20
#: Files that a block is written in at most.
BLOCK_SLICES = 8


@dataclass
class Manifest:
    commit: int = 0
    tables: dict[str, str] = field(default_factory=dict)
    # mart name -> {"YYYY-MM": folder}
    partitions: dict[str, dict[str, str]] = field(default_factory=dict)
    info: dict = field(default_factory=dict)
    # block-partitioned table name -> {block number: folder}
    blocks: dict[str, dict[str, str]] = field(default_factory=dict)
    order_block: int = DEFAULT_ORDER_BLOCK
    # "load" -> the last commit that loaded files; mart name -> the load that the mart reflects
    marks: dict[str, int] = field(default_factory=dict)


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str, order_block: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._order_block = order_block
        self._manifest: Manifest | None = None
        self._attempt = uuid.uuid4().hex[:8]
        self._turn = threading.Lock()

    # ---- manifests ---------------------------------------------------------

    @property
    def commits_dir(self) -> str:
        return f"{self.root}/_commits"

    def manifest(self, refresh: bool = False) -> Manifest:
        if self._manifest is None or refresh:
            self._manifest = self._read_latest()
        return self._manifest

    def _read_latest(self) -> Manifest:
        try:
            # Only names are listed; commit folders sort by number.
            files = (
                self.spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.json")
                .load(self.commits_dir)
            )
            newest = files.agg(F.max("path")).first()[0]
            latest = self.spark.read.schema("commit long, body string").json(newest).collect() if newest else []
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return Manifest(order_block=self._order_block or DEFAULT_ORDER_BLOCK)
            raise
        if not latest:
            return Manifest(order_block=self._order_block or DEFAULT_ORDER_BLOCK)
        body = json.loads(latest[0]["body"])
        return Manifest(
            latest[0]["commit"],
            body["tables"],
            body.get("partitions", {}),
            body.get("info", {}),
            body.get("blocks", {}),
            body.get("order_block", DEFAULT_ORDER_BLOCK),
            body.get("marks", {}),
        )

    def next_commit(self) -> int:
        """The number the next commit will take; folders written for it are unique to this attempt."""
        self._attempt = uuid.uuid4().hex[:8]
        return self.manifest().commit + 1

    def _version(self, commit: int) -> str:
        return f"{commit:0{COMMIT_WIDTH}d}-{self._attempt}"

    def commit(
        self,
        commit: int,
        tables: dict[str, str] | None = None,
        partitions: dict[str, dict[str, str]] | None = None,
        info: dict | None = None,
        blocks: dict[str, dict[str, str | None]] | None = None,
        marks: dict[str, int] | None = None,
    ) -> Manifest:
        """Publish new table folders on top of the current manifest, in one step.

        ``partitions`` maps a mart to its complete new month -> folder map;
        ``blocks`` maps a block-partitioned table to its rewritten blocks only,
        with None for a block that lost all its rows.
        """
        current = self.manifest()
        if commit <= current.commit:
            raise RuntimeError(f"commit {commit} is not after the current commit {current.commit}")
        merged_parts = {k: dict(v) for k, v in current.partitions.items()}
        merged_parts.update({mart: dict(parts) for mart, parts in (partitions or {}).items()})
        merged_blocks = {k: dict(v) for k, v in current.blocks.items()}
        for name, written in (blocks or {}).items():
            merged_blocks[name] = {b: f for b, f in {**merged_blocks.get(name, {}), **written}.items() if f}
        new = Manifest(
            commit,
            {**current.tables, **(tables or {})},
            merged_parts,
            info or {},
            merged_blocks,
            current.order_block,
            {**current.marks, **(marks or {})},
        )
        body = json.dumps(
            {
                "tables": new.tables,
                "partitions": new.partitions,
                "info": new.info,
                "blocks": new.blocks,
                "order_block": new.order_block,
                "marks": new.marks,
            }
        )
        self.spark.createDataFrame([(commit, body)], "commit long, body string").coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{self.commits_dir}/{commit:0{COMMIT_WIDTH}d}")
        self._manifest = new
        return new

    def commit_in_turn(self, **changes) -> Manifest:
        """`commit` under the next free number, for changes that were written at the same time as others."""
        with self._turn:
            return self.commit(self.manifest().commit + 1, **changes)

    def branch(self, root: str) -> WarehouseStore:
        """A store under ``root`` that starts with this one's tables, without copying them.

        Written folders never change, so both stores can go on independently.
        """
        now = self.manifest()
        other = WarehouseStore(self.spark, root, now.order_block)
        other.commit(max(now.commit, 1), now.tables, now.partitions, {"kind": "branch"}, now.blocks, now.marks)
        return other

    # ---- tables ------------------------------------------------------------

    def table_path(self, name: str, commit: int) -> str:
        return f"{self.root}/tables/{name}/{self._version(commit)}"

    def write_table(self, name: str, df: DataFrame, commit: int) -> str:
        """Write a new version of ``name`` for ``commit``; not visible until committed."""
        path = self.table_path(name, commit)
        df.write.mode("errorifexists").parquet(path)
        return path

    def has(self, name: str) -> bool:
        m = self.manifest()
        return name in m.tables or name in m.blocks

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        m = self.manifest()
        if name in m.blocks:
            return self.read_blocks(name, None, schema)
        path = m.tables.get(name)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    # ---- tables stored in blocks of ids --------------------------------------

    @property
    def order_block(self) -> int:
        return self.manifest().order_block

    def block_of(self, key: str) -> F.Column:
        """The storage block of an id: ids [k*B, (k+1)*B) share block k."""
        return F.floor(F.col(key) / F.lit(self.order_block)).cast("bigint")

    def touched_blocks(self, rows: DataFrame, *keys: str) -> dict[str, list[int]]:
        """For every key column, the blocks that hold its ids in ``rows`` (short lists of numbers)."""
        return rows.agg(*[F.collect_set(self.block_of(k)).alias(k) for k in keys]).first().asDict()

    def in_blocks(self, blocks: list[int], order_id: str = "order_id") -> F.Column:
        """``order_id`` lies in one of ``blocks``, as id ranges a Parquet scan can push down.

        Table files are sorted by key, so the ranges skip whole row groups.
        """
        col = F.col(order_id)
        if not blocks:
            return F.lit(False)
        width = self.order_block
        ranges = [(col >= F.lit(b * width)) & (col < F.lit((b + 1) * width)) for b in sorted(set(blocks))]
        out = ranges[0]
        for r in ranges[1:]:
            out = out | r
        return out

    def blocks_of(self, name: str) -> dict[str, str]:
        return dict(self.manifest().blocks.get(name, {}))

    def read_blocks(self, name: str, blocks: list[int] | None, schema: StructType | None) -> DataFrame | None:
        """The rows of ``name`` in the given blocks (all blocks when None), in one scan."""
        if name not in self.manifest().blocks:
            return None
        stored = self.blocks_of(name)
        paths = [stored[b] for b in sorted(stored)] if blocks is None else [
            stored[str(b)] for b in blocks if str(b) in stored
        ]
        if not paths:
            if schema is None:
                raise ValueError(f"an empty read of {name} needs its schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def write_blocks(self, name: str, df: DataFrame, commit: int, key: str, order: Sequence[str]) -> dict[str, str]:
        """Write ``df`` split into blocks of ``key``, sorted by ``order``; returns {block: folder} of the blocks written.

        A slice of a block goes to one task, so a block has at most `BLOCK_SLICES`
        files however many tasks there are.
        """
        path = self.table_path(name, commit)
        part = F.floor(F.col(key) * F.lit(BLOCK_SLICES) / F.lit(self.order_block))
        placed = df.withColumn("id_block", self.block_of(key)).repartition("id_block", part)
        placed.sortWithinPartitions("id_block", *order).write.mode("errorifexists").partitionBy("id_block").parquet(path)
        listed = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(path)
            .select(F.regexp_extract("path", r"/id_block=(-?\d+)/", 1).alias("b"))
            .distinct()
            .collect()
        )
        return {r["b"]: f"{path}/id_block={r['b']}" for r in listed if r["b"] != ""}

    # ---- marts partitioned by month -----------------------------------------

    def mart_path(self, name: str, commit: int) -> str:
        return f"{self.root}/marts/{name}/{self._version(commit)}"

    def write_mart_months(self, name: str, df: DataFrame, commit: int) -> dict[str, str]:
        """Write ``df`` partitioned by year and month; returns {'YYYY-MM': folder} of written months.

        The months written are read back from the written folders' listing
        (a few names), not from the data.
        """
        path = self.mart_path(name, commit)
        df.write.mode("errorifexists").partitionBy("year", "month").parquet(path)
        months = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(path)
            .select(F.regexp_extract("path", r"year=(\d+)/month=(\d+)/", 0).alias("part"))
            .distinct()
            .collect()
        )
        out = {}
        for row in months:
            part = row["part"]
            if not part:
                continue
            y, m = part.split("/")[0].split("=")[1], part.split("/")[1].split("=")[1]
            out[f"{int(y):04d}-{int(m):02d}"] = f"{path}/{part.rstrip('/')}"
        return out

    def mart_months(self, name: str) -> dict[str, str]:
        return dict(self.manifest().partitions.get(name, {}))

    def read_mart(self, name: str, schema: StructType) -> DataFrame | None:
        """The current mart: one scan over every visible month folder."""
        if name not in self.manifest().partitions:
            return None
        paths = list(self.mart_months(name).values())
        body = StructType([f for f in schema.fields if f.name not in ("year", "month")])
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(body).parquet(*paths)
        file_path = F.col("_metadata.file_path")
        year = F.regexp_extract(file_path, r"/year=(\d+)/", 1).cast("int")
        month = F.regexp_extract(file_path, r"/month=(\d+)/", 1).cast("int")
        cols = {f.name: F.col(f.name) for f in body.fields}
        cols.update({"year": year, "month": month})
        return df.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
