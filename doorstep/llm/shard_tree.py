"""Placement of documents in a weighted tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight``, where ``u`` in (0, 1] is a
hash of the document's id, the child and nothing else; the smallest draw wins.
A child gets documents in proportion to its weight, and a change of weights
moves documents only into or out of the subtrees whose weights changed.  New
capacity joins as a region of its own, so it takes documents and no others move.

Documents without an id count as one key and share a shard; copies of a row get
slots of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.ordered_files import read_ordered, with_earlier_total, write_ordered

#: Shard number -> weight, within racks, within regions.
Tree = list[list[dict[int, float]]]


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Equal shards 0..n-1 in racks and regions of the given sizes."""
    numbers = [list(range(i, min(i + per_rack, shards))) for i in range(0, shards, per_rack)]
    rows = [dict.fromkeys(n, 1.0) for n in numbers]
    return [rows[i : i + racks] for i in range(0, len(rows), racks)]


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    last = max(shard for region in tree for rack in region for shard in rack)
    return [*tree, [{last + 1: weight}]]


def _draw(key: Column, child: str, weight: float) -> Column:
    """Exponential draw with the weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 11) + 1) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def _descend(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value of the child with the smallest draw."""
    if len(children) == 1:
        return children[0][2]
    draws = [_draw(key, name, weight) for name, weight, _ in children]
    lowest = F.least(*draws)
    pairs = list(zip(draws, (value for _, _, value in children)))
    return reduce(lambda rest, p: F.when(p[0] == lowest, p[1]).otherwise(rest), reversed(pairs[:-1]), pairs[-1][1])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` belongs to."""
    regions = []
    for r, region in enumerate(tree):
        racks = []
        for k, rack in enumerate(region):
            shards = [(f"shard {shard}", weight, F.lit(shard)) for shard, weight in rack.items()]
            racks.append((f"rack {r}.{k}", sum(rack.values()), _descend(key, shards)))
        regions.append((f"region {r}", sum(w for _, w, _ in racks), _descend(key, racks)))
    return _descend(key, regions)


def place_documents(docs: DataFrame, tree: Tree, path: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its shard and its slot there.

    ``size`` is the text's length in UTF-8 bytes plus one (1 for null),
    ``text_crc32`` its checksum (0 for null), ``slot`` numbers a shard's rows
    from 0 by document id, and ``grown_shard`` is the shard after one more
    joins.  The placement is written to ``path``, sorted by shard and id.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
    )
    write_ordered(placed, path, ["shard", "doc_id"])
    rows = read_ordered(docs.sparkSession, path, *placed.columns)
    return with_earlier_total(rows, F.lit(1), "slot", ["shard"])
