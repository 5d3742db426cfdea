"""Benchmark questions inside documents, also when numbers, names or units were replaced.

Words are reduced to a template first: numbers, also with a unit written to them,
units after a number, and capitalised words become typed placeholders.  A capitalised word that opens a
sentence may be a name or not, so windows with one are taken both ways.  Windows
of the template are joined by hash.  Windows with the item's own values always
count.  Others count if each of their item values stands for one value of the
document wherever it runs along the item; they mark a re-parameterised question.  Short quotes stay
below the coverage that makes a leak.

Items with fewer words than a window, or with mostly placeholders, are found as a
whole, with the values they have.

Null and empty texts match nothing.  Rows without an id are left out; rows that
repeat an id count as one document, and repeated items as one item.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.key_filter import KeyFilter
from doorstep.llm.word_hashes import Words, chunks, run_hashes, texts_of, windows, word_hashes
from doorstep.session import checkpointed

#: Words in a window, and how many of them have to be plain words.
WINDOW, PLAIN_WORDS = 8, 4
#: Share of an item's windows that a document has to hold.
COVERAGE = 0.5

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr ms w kw kwh v a hz mph kmh "
    "meter meters metre metres mile miles inch inches foot feet yard yards gram grams kilogram kilograms ounce ounces "
    "pound pounds liter liters litre litres second seconds minute minutes hour hours day days week weeks month months "
    "year years dollar dollars euro euros cent cents percent degree degrees"
)

NAME, NUMBER, UNIT = np.arange(1, 4, dtype=np.uint64)


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


DIGITS, NUMERIC, UPPER = _bytes("0123456789"), _bytes("0123456789.,:/+-"), _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
EDGES, STOPS, CLOSING = _bytes("\"'`.,;:!?()[]{}<>|*#&$%-"), _bytes(".!?:"), _bytes("\"')]")


def templates(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hashes of all words, slot values (0 for plain words), which plain words may be names, and the number of words of each text.

    Punctuation around a word doesn't count.  Only ASCII capitals mark names.
    """
    words = Words(texts)
    data, begins, ends = words.data, words.begins, words.ends
    if not begins.size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), words.counts
    inner = np.flatnonzero(~EDGES[data])
    first = inner[np.minimum(np.searchsorted(inner, begins), inner.size - 1)]
    last = inner[np.searchsorted(inner, ends) - 1] + 1
    bare = (first >= begins) & (first < ends)
    first, last = np.where(bare, first, begins), np.where(bare, last, ends)
    hashes = words.hashes(first, last)

    def inside(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[data], dtype=np.int32)))
        return total[last] - total[first]

    stops = STOPS[data[ends - 1]] | (CLOSING[data[ends - 1]] & STOPS[data[np.maximum(ends - 2, 0)]])
    opens = np.concatenate(([True], stops[:-1]))
    starts = np.cumsum(words.counts) - words.counts
    opens[starts[words.counts > 0]] = True
    number = (inside(NUMERIC) == last - first) & (inside(DIGITS) > 0)
    units = word_hashes([UNITS.encode()])[0]
    # "35km": a number that ends in a unit.
    joined = np.flatnonzero(DIGITS[data[first]] & ~number)
    split = first[joined] + inside(NUMERIC)[joined]
    measure = NUMERIC[data[split - 1]] & np.isin(words.hashes(split, last[joined]), units)
    unit = np.concatenate(([False], number[:-1])) & ~opens
    unit[unit] = np.isin(hashes[unit], units)
    number[joined[measure]] = True
    capitalised = UPPER[data[first]] & (inside(UPPER) == 1) & (last - first > 1) & ~number & ~unit
    name = capitalised & ~opens
    slot = number | unit | name
    return np.select([number, unit, name], [NUMBER, UNIT, NAME], hashes), np.where(slot, hashes, np.uint64(0)), capitalised & opens, words.counts


#: ``size`` is the number of words; ``slots`` is null for a whole text with its own values.
SCHEMA = pa.schema({"id": pa.int64(), "window": pa.int64(), "place": pa.int64(), "size": pa.int64(), "slots": pa.list_(pa.int64())})


def template_windows(rows: DataFrame, known: KeyFilter | None = None, sizes: Sequence[int] = ()) -> DataFrame:
    """Every window of the template of each text (columns ``id``, ``text``), and the whole text where it has none.

    With ``known``, only windows that it may hold, and instead of whole texts the
    first of each equal runs of ``sizes`` words.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(texts_of(batch.column(1))):
                words, slots, openers, counts = templates(part)
                ids, texts_end = batch.column(0).slice(first, len(part)), np.cumsum(counts)

                def found(owners: np.ndarray, hashes: np.ndarray, places: np.ndarray, size: np.ndarray, lists: pa.Array) -> pa.RecordBatch:
                    columns = [ids.take(pa.array(owners)), *(pa.array(c.astype(np.int64, copy=False)) for c in (hashes.view(np.int64), places, size)), lists]
                    return pa.RecordBatch.from_arrays(columns, schema=SCHEMA)

                own = np.where(slots > 0, slots, words)
                opened = np.concatenate(([0], np.cumsum(openers)))
                usable = np.zeros(len(part), dtype=bool)
                for as_names in (False, True):
                    if as_names:
                        words, slots = np.where(openers, NAME, words), np.where(openers, own, slots)
                    hashes, owners, places = windows(words, counts, WINDOW)
                    starts = (texts_end - counts)[owners] + places
                    filled = np.concatenate(([0], np.cumsum(slots > 0)))
                    ends = np.minimum(starts + WINDOW, words.size)
                    keep = (counts[owners] >= WINDOW) & (filled[ends] - filled[starts] <= WINDOW - PLAIN_WORDS)
                    if as_names:
                        keep &= opened[ends] > opened[starts]
                    usable[owners[keep]] = True
                    if known is not None:
                        keep &= known.may_hold(hashes)
                    values = slots[starts[keep][:, None] + np.arange(WINDOW)].view(np.int64) if keep.any() else np.zeros((0, WINDOW), np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * WINDOW, pa.int32()), pa.array(values.ravel()))
                    yield found(owners[keep], hashes[keep], places[keep], np.full(len(values), WINDOW), lists)

                if known is None:
                    whole = np.flatnonzero(~usable & (counts > 0))
                    hashes = run_hashes(own, (texts_end - counts)[whole], texts_end[whole])
                    yield found(whole, hashes, np.zeros(whole.size), counts[whole], pa.nulls(whole.size, SCHEMA.field("slots").type))
                owners = np.repeat(np.arange(len(part)), counts)
                for size in sizes:
                    starts = np.flatnonzero(np.arange(own.size) + size <= texts_end[owners])
                    hashes = run_hashes(own, starts, starts + size)
                    held = known.may_hold(hashes)
                    starts, hashes = starts[held], hashes[held]
                    # Sorted by text, hash and place, the first of equals leads.
                    order = np.lexsort((starts, hashes, owners[starts]))
                    starts, hashes = starts[order], hashes[order]
                    leads = np.ones(starts.size, dtype=bool)
                    leads[1:] = (hashes[1:] != hashes[:-1]) | (owners[starts[1:]] != owners[starts[:-1]])
                    starts, hashes = starts[leads], hashes[leads]
                    places = starts - (texts_end - counts)[owners[starts]]
                    yield found(owners[starts], hashes, places, np.full(starts.size, size), pa.nulls(starts.size, SCHEMA.field("slots").type))

    return rows.where(F.col("id").isNotNull()).mapInArrow(find, "id long, window long, place long, size long, slots array<long>")


def _changed(values: Column) -> Column:
    """Whether a document's value differs from the item's."""
    return F.exists(values, lambda p: p["item"] != p["doc"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    ``coverage`` is the share of the item's windows found, ``first_word`` where
    they begin in the document, and ``reparameterised`` tells whether a value differs.
    """
    items = checkpointed(template_windows(benchmark.select(F.col("item_id").cast("long").alias("id"), "text")).distinct())
    sizes = sorted(r["size"] for r in items.where("slots is null").select("size").distinct().collect())
    found = template_windows(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), KeyFilter(items, "window"), sizes)
    met = found.alias("d").join(items.alias("i"), (F.col("d.window") == F.col("i.window")) & (F.col("d.size") == F.col("i.size")))
    none = F.array().cast("array<long>")
    slots = [F.coalesce(F.col(f"{side}.slots"), none) for side in "id"]
    pairs = F.filter(F.arrays_zip(slots[0].alias("item"), slots[1].alias("doc")), lambda p: p["item"] != 0)
    runs = (
        met.select(F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), F.col("d.place").alias("at"), F.col("i.place").alias("place"), pairs.alias("values"))
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("place")).alias("shift"))
        .agg(F.collect_set(F.struct("place", "values")).alias("windows"))
        .withColumn("stands_for", F.array_sort(F.transform(F.array_distinct(F.flatten("windows.values")), lambda p: p["item"])))
        .withColumn("unsteady", F.filter("stands_for", lambda v, i: (i > 0) & (v == F.get("stands_for", i - 1))))
        .withColumn("windows", F.filter("windows", lambda w: ~_changed(w["values"]) | ~F.arrays_overlap(F.transform(w["values"], lambda p: p["item"]), "unsteady")))
        .where(F.size("windows") > 0)
        .select("doc_id", "item_id", "shift", F.col("windows.place").alias("places"), F.exists("windows", lambda w: _changed(w["values"])).alias("changed"))
    )
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.countDistinct("place").alias("item_windows"))
    held = (
        runs.groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("windows"),
            F.min(F.array_min("places") + F.col("shift")).alias("first_word"),
            F.max("changed").alias("reparameterised"),
        )
        .join(sizes, "item_id")
        .withColumn("coverage", F.col("windows") / F.col("item_windows"))
    )
    return held.where(F.col("coverage") >= COVERAGE).select("doc_id", "item_id", "coverage", "windows", "first_word", "reparameterised")
