"""Connected components, and the groups of items that replace each other.

Components come from alternating two steps on the edges until nothing changes:
every node first hands its larger neighbours to the smallest node it knows, then
its smaller ones.  Long chains fold together quickly, in whatever order their
nodes are numbered, and in the end every edge leads to its component's smallest
node.  A step is one aggregate and one join over the edges, and each round is
checkpointed, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions import replacement_id
from doorstep.session import checkpointed


def substitution_edges(lines: DataFrame) -> DataFrame:
    """Distinct undirected item pairs (a < b) linked by a replacement; self-links dropped."""
    pairs = lines.select(F.col("item_id").alias("x"), replacement_id("item_replaced_id").alias("y")).where(
        F.col("y").isNotNull() & F.col("x").isNotNull() & (F.col("x") != F.col("y"))
    )
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = both.where("b > a").join(smallest, "a")
    return larger.select(F.col("low").alias("a"), "b").distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these neighbours."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("low"))
    others = edges.join(smallest, "b").where("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return others.unionByName(smallest.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges ``a < b``; label is its component's smallest node."""

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = checkpointed(edges.select("a", "b").distinct())
    before, now = None, state(edges)
    while now != before:
        edges = checkpointed(_link_smaller(_link_larger(edges)))
        before, now = now, state(edges)
    nodes = edges.select(F.col("b").alias("node"), F.col("a").alias("label"))
    return nodes.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct())


def substitution_groups(lines: DataFrame) -> DataFrame:
    """Per item on at least one link: its group (smallest item id), group size and direct links."""
    edges = substitution_edges(lines)
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    links = (
        edges.join(labels.withColumnRenamed("node", "a"), "a")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    return (
        labels.join(sizes, "label")
        .join(links, "label", "left")
        .select(
            F.col("node").cast("int").alias("item_id"),
            F.col("label").cast("int").alias("group_id"),
            F.col("group_size").cast("bigint"),
            F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        )
    )
