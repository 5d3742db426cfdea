"""Near duplicates by the Jaccard similarity of word n-grams, found with a grouped prefix join.

Two sets can only reach the threshold if their prefixes meet: the rarest grams
of each, in one order for the whole corpus, as many as may be missing from the
other plus one.  Documents with the same prefix and size form one group, and
only one of them enters the join.

1. Grams are counted in a table of fixed size, which gives the order.
2. Each document gets its set's size and fingerprint, its group and its prefix.
   The prefixes are listed gram by gram, three numbers for each group.
3. Within a gram, each group is compared with one of them, not with all others:
   the one with the fewest rarer grams, which is closest to what copies share.
   Links that hold are joined into components.
4. Groups that share a gram but are still in different components are compared
   pair by pair, unless sizes or positions rule a link out; of grams that list the
   same groups the rarest one will do.  With that every pair
   that could link has either been compared or is connected already.
5. Candidate groups are expanded into their distinct sets.  Two sets share at most
   what their histograms share, which settles most pairs; the others are compared
   in full, from one text of each.

A null text and one without words have an empty set and no links.  A text with
fewer words than a gram is one gram.  Rows without ``doc_id`` take part and pass
links on, but name no component unless they have nothing else to name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.key_filter import KeyFilter
from doorstep.llm.word_hashes import chunks, mix, texts_of, windows, word_hashes
from doorstep.operators.components import connected_components
from doorstep.session import checkpointed, written

#: Counters of the table that orders grams; a task returns at most this many.
COUNTERS = 1 << 20
#: Counters that travel in one row.
SLICE = 1 << 14
#: Parts of a set's histogram, of one byte each.
PARTS = 256
#: Groups that a task remembers to have listed.
LISTED_GROUPS = 1_000_000


def _grams(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, with repeats, and the index of each one's text."""
    grams, owners, _ = windows(*word_hashes(texts), size)
    return grams, owners


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - (COUNTERS.bit_length() - 1))).astype(np.int64)


def gram_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many grams of the whole corpus fall to each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, part in chunks(texts_of(batch.column(0))):
                np.add.at(total, _counter(_grams(part, size)[0]), 1)
        yield packed(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for number, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[number * SLICE : (number + 1) * SLICE] += np.frombuffer(counts, dtype=np.int64)
        yield packed(total)

    def packed(total: np.ndarray) -> pa.RecordBatch:
        parts = [(i, p.tobytes()) for i, p in enumerate(total.reshape(-1, SLICE)) if p.any()]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())], names=["number", "counts"])

    schema = "number int, counts binary"
    partial = docs.select("text").mapInArrow(count, schema)
    rows = partial.repartition(COUNTERS // SLICE, "number").mapInArrow(add, schema).collect()
    total = np.zeros(COUNTERS, dtype=np.int64)
    for row in rows:
        total[row.number * SLICE : (row.number + 1) * SLICE] = np.frombuffer(row.counts, dtype=np.int64)
    return total


def _distinct(grams: np.ndarray, owners: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct grams, rare ones first."""
    order = np.lexsort((grams, levels[_counter(grams)], owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(grams.size, dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], owners[new]


def _fold(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts).view(np.int64) if starts.size else np.zeros(0, dtype=np.int64)


def signatures(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per row of `_keyed`: ``doc_id``, ``row_key``, set size, two fingerprints and a histogram of the set, its group and its prefix.

    A task gives the prefix of a group once; later rows of the group have an empty one.
    """
    levels = docs.sparkSession.sparkContext.broadcast((2 * np.log2(np.maximum(counts, 1))).astype(np.int8))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed: set[int] = set()
        for batch in batches:
            for first, part in chunks(texts_of(batch.column(2))):
                grams, owners = _distinct(*_grams(part, size), levels.value)
                sizes = np.bincount(owners, minlength=len(part))
                starts = np.cumsum(sizes) - sizes
                full = np.flatnonzero(sizes)
                prints = np.zeros((3, len(part)), dtype=np.int64)
                prints[0, full] = _fold(mix(grams + np.uint64(1)), starts[full])
                prints[1, full] = _fold(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), starts[full])
                lengths = np.where(sizes > 0, sizes - (sizes * percent + 99) // 100 + 1, 0)
                inside = np.arange(grams.size) - starts[owners] < lengths[owners]
                begins = np.cumsum(lengths) - lengths
                prints[2, full] = _fold(mix(grams[inside] + sizes[owners[inside]].astype(np.uint64)), begins[full])
                if len(listed) > LISTED_GROUPS:
                    listed.clear()
                fresh = np.zeros(len(part), dtype=bool)
                for i in full:
                    group = int(prints[2, i])
                    fresh[i] = group not in listed
                    listed.add(group)
                inside &= fresh[owners]
                limits = np.concatenate(([0], np.cumsum(lengths * fresh)))
                prefixes = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(grams[inside].view(np.int64)))
                histogram = np.bincount(owners * PARTS + (grams & np.uint64(PARTS - 1)).astype(np.int64), minlength=len(part) * PARTS)
                histogram = histogram.reshape(-1, PARTS)
                small = histogram.max(axis=1) < 256
                parts = pa.array([h.tobytes() if fits else None for h, fits in zip(histogram.astype(np.uint8), small)], pa.binary())
                kept = [batch.column(c).slice(first, len(part)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(sizes, pa.int64()), *map(pa.array, prints), parts, prefixes], names=names)

    names = ["doc_id", "row_key", "n_shingles", "print_a", "print_b", "group_id", "histogram", "prefix"]
    return _keyed(docs).mapInArrow(sign, ", ".join(f"{n} long" for n in names[:-2]) + ", histogram binary, prefix array<long>")


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the row's id and text to find it again, and ``text``."""
    key = F.col("doc_id").cast("long")
    return docs.select(key.alias("doc_id"), F.xxhash64(key, F.coalesce("text", F.lit(""))).alias("row_key"), "text")


def _could_link(percent: int) -> Column:
    """Whether enough grams are left from a shared gram on, in both orders, for a link.

    Every pair that links passes at the first gram that it shares.
    """
    left = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    return (100 + percent) * left >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs of distinct sets (``a``, ``b``) that reach the threshold."""

    @F.pandas_udf("boolean")
    def could_be_similar(left: pd.DataFrame, right: pd.DataFrame) -> pd.Series:
        out = []
        for a, m, b, n in zip(left["histogram"], left["n_shingles"], right["histogram"], right["n_shingles"]):
            shared = min(m, n) if a is None or b is None else int(np.minimum(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)).sum())
            out.append((100 + percent) * shared >= percent * (m + n))
        return pd.Series(out, dtype=bool)

    contents = sets.select("set_id", F.struct("histogram", "n_shingles").alias("contents"))
    pairs = pairs.join(contents.toDF("a", "contents_a"), "a").join(contents.toDF("b", "contents_b"), "b")
    pairs = checkpointed(pairs.where(could_be_similar("contents_a", "contents_b")).select("a", "b"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = checkpointed(sets.join(wanted, "set_id").select("set_id", "source.doc_id", "source.row_key"))
    known = docs.sparkSession.sparkContext.broadcast(KeyFilter(wanted, "row_key"))

    @F.pandas_udf("boolean")
    def may_be_wanted(keys: pd.Series) -> pd.Series:
        return pd.Series(known.value.may_hold(keys.to_numpy(np.int64).view(np.uint64)))

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            x, y = (np.unique(_grams([text.encode()], size)[0]) for text in (a, b))
            shared = np.intersect1d(x, y, assume_unique=True).size
            out.append(100 * shared >= percent * (x.size + y.size - shared))
        return pd.Series(out, dtype=bool)

    same = (F.col("w.row_key") == F.col("d.row_key")) & F.col("w.doc_id").eqNullSafe(F.col("d.doc_id"))
    found = _keyed(docs).where(may_be_wanted("row_key")).alias("d").join(wanted.alias("w"), same)
    texts = written(found.select("set_id", "text"), "texts")
    both = pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.where(similar("text_a", "text_b")).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets of ``size``-word grams share at least
    ``percent`` of their union; ``component_id`` is the smallest id reachable.
    """
    signed = written(signatures(docs, gram_counts(docs, size), size, percent), "signatures")
    prints = ["n_shingles", "print_a", "print_b"]
    # One row per distinct set; its id is a document's id, or a hash where no row has one.
    sets = (
        signed.where("n_shingles > 0")
        .groupBy(*prints)
        .agg(F.min("doc_id").alias("any_id"), F.min(F.struct("doc_id", "row_key")).alias("source"), F.min("group_id").alias("group_id"), F.min("histogram").alias("histogram"))
        .withColumn("set_id", F.coalesce("any_id", -F.abs(F.shiftright("print_a", 1)) - 1))
    )
    sets = written(sets, "sets")
    leads = sets.groupBy("group_id").agg(F.min("set_id").alias("lead"), (F.count(F.lit(1)) > 1).alias("mixed"))

    # Size and place share a column, which makes the corpus's largest shuffle a fifth smaller.
    postings = signed.select("group_id", "n_shingles", F.posexplode("prefix").alias("place", "gram"))
    postings = postings.select("gram", "group_id", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("n_shingles")).alias("spot"))
    in_gram = Window.partitionBy("gram").orderBy("spot", "group_id")
    first = [F.first(c).over(in_gram).alias(f"first_{c}") for c in ("group_id", "spot")]
    listed = postings.select("*", *first, F.lead("group_id").over(in_gram).alias("next"))
    spot = lambda name, prefix: F.struct(
        F.col(f"{prefix}group_id").alias("group_id"),
        F.col(f"{prefix}spot").bitwiseAND(0xFFFFFFFF).alias("n_shingles"),
        F.shiftright(f"{prefix}spot", 32).alias("place"),
    ).alias(name)
    met = (F.col("group_id") != F.col("first_group_id")) | (F.col("next") != F.col("group_id"))
    shared = written(listed.where(met).select("gram", spot("x", ""), spot("y", "first_")), "postings")

    stars = shared.where((F.col("x.group_id") != F.col("y.group_id")) & _could_link(percent))
    stars = stars.select(F.col("x.group_id").alias("x"), F.col("y.group_id").alias("y")).distinct()
    stars = stars.join(leads.select(F.col("group_id").alias("x"), F.col("lead").alias("a")), "x")
    stars = stars.join(leads.select(F.col("group_id").alias("y"), F.col("lead").alias("b")), "y")
    # The sets of one group meet through the group itself, which stands for the grams that they share.
    mixed = sets.join(leads.where("mixed"), "group_id").select("group_id", "n_shingles", "set_id", "lead")
    inside = mixed.where("set_id != lead").select(F.col("lead").alias("a"), F.col("set_id").alias("b"))
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).unionByName(inside)
    stars = checkpointed(stars.distinct())
    links = checkpointed(_links(stars, sets, docs, size, percent))

    # Grams whose groups are in one component by now have nothing left to compare.
    members = _labelled(sets, links).select("set_id", "group_id", "label")
    groups = mixed.select(F.col("group_id").alias("gram"), "group_id", "n_shingles", F.lit(0).cast("long").alias("place")).distinct()
    open_ = shared.select("gram", "x.*").unionByName(groups).join(members, "group_id")
    print_of = F.sum(F.xxhash64("set_id").cast("decimal(38,0)"))
    split = open_.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high"), print_of.alias("listed"), F.sum("place").alias("places"))
    split = split.where("low < high").groupBy("low", "high", "listed").agg(F.min_by("gram", "places").alias("gram"))
    open_ = checkpointed(open_.join(split.select("gram"), "gram", "left_semi"))
    rest = open_.alias("x").join(open_.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.label") < F.col("y.label")))
    rest = rest.where(_could_link(percent)).select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
    rest = checkpointed(rest.distinct().join(stars, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        links = checkpointed(links.unionByName(_links(rest, sets, docs, size, percent)))

    named = _labelled(sets, links)
    names = named.groupBy("label").agg(F.min("any_id").alias("component_id"))
    named = named.join(names, "label").select(*prints, "component_id")
    out = signed.select("doc_id", *prints).join(named, prints, "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    """All sets with the ``label`` of their component; a set without links is its own."""
    labels = connected_components(links).withColumnRenamed("node", "set_id")
    return sets.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
