"""Hard negatives: for an anchor and each of its nearest rows of the same label, close rows of other labels.

A vector is cut into two halves, and each half has a codebook of centroids.  The
nearest centroid of either half gives a row its cell.  No row of a cell can score
more than the sum of two half scores, each bounded by its centroid and the radius
around it.  Cells are visited by these sums, the greatest first, from a heap over
the two sorted codebooks.  The search stops when no cell left could change a
result, so the results are exact whatever the codebooks are.

Rows are dealt into blocks by a hash of their id.  A task holds the cells of one
block and passes all anchors by them, a few thousand at a time.  Anchors go
through twice: for their positives, and for the negatives that these allow.

Rows without id, label or vector take no part, nor do those with a null or
non-finite component.  Of rows that repeat an id the one with the smallest label,
then the smallest vector counts.  A vector shorter than others has zeros at its
end.  Scores are exact up to 2^53.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.session import checkpointed

#: Centroids of each half, rows that they are fitted on, and rounds of fitting.
CENTROIDS, SAMPLE_ROWS, FIT_ROUNDS = 16, 4096, 8
#: Least rows and most components of a block, and the number of blocks up to which rows alone decide.
BLOCK_ROWS, BLOCK_COMPONENTS, SMALL_BLOCKS = 8192, 1 << 24, 64
#: Anchors that search together, and rows that they are compared with at first and at most.
TOGETHER, FIRST_ROWS, MOST_ROWS = 256, 64, 4096


def valid_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that take part; components are ``floor(scale * x)``."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector")
    )


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row for each list, with zeros at the end of short ones; in single precision where that holds all values."""
    sizes = np.diff(np.asarray(lists.offsets))
    values = np.asarray(lists.flatten())
    small = values.size == 0 or np.abs(values).max() < 1 << 24
    out = np.zeros((len(lists), width), np.float32 if small else np.float64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def fit_codebooks(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Centroids of both halves, fitted on `SAMPLE_ROWS` rows chosen by a hash of the id."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow().column(0)
    points = _matrix(sample.combine_chunks(), width).astype(float)
    return [_centroids(half) for half in np.array_split(points, 2, axis=1)]


def _centroids(points: np.ndarray) -> np.ndarray:
    centers = points[:CENTROIDS]
    for _ in range(FIT_ROUNDS):
        nearest = _nearest(points, centers)
        centers = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centers)])
    return centers


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers**2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)


class CellIndex:
    """The rows of one block in order of their cells."""

    def __init__(self, books: list[np.ndarray], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        halves = np.array_split(vectors, 2, axis=1)
        codes = [_nearest(half, book) for half, book in zip(halves, books)]
        self.books, self.radii = [], []
        for side, (half, book) in enumerate(zip(halves, books)):
            used, codes[side] = np.unique(codes[side], return_inverse=True)
            away = np.linalg.norm(half - book[used][codes[side]], axis=1)
            self.books.append(book[used])
            self.radii.append(np.array([away[codes[side] == i].max() for i in range(len(used))]))
        cells = codes[0] * len(self.books[1]) + codes[1]
        order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.norm = np.linalg.norm(vectors, axis=1).max()

    def cells(self, anchors: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """The rows of every cell, with a score that none of them exceeds for any of ``anchors``, the greatest first."""
        order, bounds = [], []
        for half, book, radii in zip(np.array_split(anchors, 2, axis=1), self.books, self.radii):
            bound = (half @ book.T + np.linalg.norm(half.astype(float), axis=1)[:, None] * radii).max(axis=0)
            order.append(np.argsort(-bound))
            bounds.append(bound[order[-1]])
        heap, seen = [(-bounds[0][0] - bounds[1][0], 0, 0)], {(0, 0)}
        while heap:
            below, i, j = heapq.heappop(heap)
            cell = order[0][i] * len(self.books[1]) + order[1][j]
            # Rounding in the bound must not hide a score that equals it.
            yield -below + 1 + 1e-9 * abs(below), np.arange(self.starts[cell], self.starts[cell + 1])
            for step in ((i + 1, j), (i, j + 1)):
                if step[0] < len(bounds[0]) and step[1] < len(bounds[1]) and step not in seen:
                    seen.add(step)
                    heapq.heappush(heap, (-bounds[0][step[0]] - bounds[1][step[1]], *step))


@dataclass
class Best:
    """The ``wanted`` highest scores from ``low`` to ``high`` for each anchor, equal ones by id.

    ``needed`` is the score below which nothing can enter any more.
    """

    low: np.ndarray
    high: np.ndarray
    wanted: int
    found: tuple[np.ndarray, ...] = field(default_factory=lambda: (np.zeros(0, int), np.zeros(0), np.zeros(0, int)))

    def __post_init__(self) -> None:
        self.needed = np.where(self.low <= self.high, self.low, np.inf)

    def add(self, scores: np.ndarray, ids: np.ndarray, fitting: np.ndarray) -> None:
        """Take in a column of ``scores`` for each of ``ids``, where ``fitting`` allows it."""
        owner, row = np.nonzero(fitting & (scores >= self.needed[:, None]) & (scores <= self.high[:, None]))
        if not owner.size:
            return
        owner, score, found = (np.concatenate(pair) for pair in zip(self.found, (owner, scores[owner, row], ids[row])))
        order = np.lexsort((found, -score, owner))
        owner, score, found = owner[order], score[order], found[order]
        rank = np.arange(owner.size) - np.searchsorted(owner, owner)
        full = rank == self.wanted - 1
        self.needed[owner[full]] = score[full]
        self.found = tuple(a[rank < self.wanted] for a in (owner, score, found))


def search(index: CellIndex, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, best: list[Best], same: bool) -> None:
    """Fill ``best`` with rows of the anchors' own label, or of other labels; an anchor never finds itself."""
    exact = np.float32 if index.norm * np.linalg.norm(anchors, axis=1).max() < 1 << 24 else np.float64
    left, rows, size = anchors.astype(exact, copy=False), [], FIRST_ROWS

    def compare() -> None:
        nonlocal size
        part = np.concatenate(rows)
        scores = (left @ index.vectors[part].astype(exact, copy=False).T).astype(np.float64)
        fitting = (index.labels[part] == labels[:, None]) == same
        fitting &= index.ids[part] != ids[:, None]
        for one in best:
            one.add(scores, index.ids[part], fitting)
        rows.clear()
        size = min(2 * size, MOST_ROWS)

    for bound, cell in index.cells(anchors):
        if bound < min(one.needed.min() for one in best):
            break
        # Large cells are compared in parts, small ones together.
        while cell.size:
            room = size - sum(map(len, rows))
            rows.append(cell[:room])
            cell = cell[room:]
            if sum(map(len, rows)) == size:
                compare()
    if rows:
        compare()


def _meet(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, books: list[np.ndarray], wanted: int, same: bool) -> DataFrame:
    """Per block the best rows for every window (``low``, ``high``) of ``anchors``: ``anchor_id``, ``window``, ``found_id``, ``score``."""
    shared = rows.sparkSession.sparkContext.broadcast(books)
    schema = "anchor_id long, window int, found_id long, score long"

    def answers(index: CellIndex, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels = (np.asarray(batch.column(c)) for c in ("vec_id", "label"))
        vectors, low, high = (batch.column(c) for c in ("vector", "low", "high"))
        windows = max(len(w) for w in low)
        # Windows that an anchor lacks are empty: from 0 to -1.
        low, high = _matrix(low, windows), np.where(np.arange(windows) < np.diff(np.asarray(high.offsets))[:, None], _matrix(high, windows), -1)
        vectors = _matrix(vectors, width)
        near = np.lexsort([_nearest(half, book) for half, book in zip(np.array_split(vectors, 2, axis=1), shared.value)])
        for part in (near[i : i + TOGETHER] for i in range(0, len(near), TOGETHER)):
            best = [Best(low[part, w], high[part, w], wanted) for w in range(windows)]
            search(index, ids[part], labels[part], vectors[part], best, same)
            for w, one in enumerate(best):
                owner, score, found = one.found
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part][owner]), pa.array(np.full(owner.size, w, np.int32)), pa.array(found), pa.array(score.astype(np.int64))],
                    names=["anchor_id", "window", "found_id", "score"],
                )

    def pass_by(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            numbers, is_anchor = (np.asarray(batch.column(c)) for c in ("block", "is_anchor"))
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(is_anchor) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(numbers)]):
                if numbers[start] != block:
                    block, held, index = numbers[start], [], None
                part = batch.slice(start, end - start)
                if not is_anchor[start]:
                    ids, labels = (np.asarray(part.column(c)) for c in ("vec_id", "label"))
                    held.append((ids, labels, _matrix(part.column("vector"), width)))
                elif held:
                    if index is None:
                        ids, labels, vectors = (np.concatenate(a) for a in zip(*held))
                        once = np.concatenate(([True], ids[1:] != ids[:-1]))
                        index = CellIndex(shared.value, ids[once], labels[once], vectors[once])
                        held = [()]
                    yield from answers(index, part)

    none = F.lit(None).cast("array<double>")
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("is_anchor"), "*", none.alias("low"), none.alias("high"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    dealt = dealt.unionByName(anchors.select(everywhere, F.lit(1).alias("is_anchor"), "vec_id", "label", "vector", "low", "high"))
    dealt = dealt.repartitionById(blocks, "block").sortWithinPartitions("block", "is_anchor", "vec_id", "label", "vector")
    return dealt.mapInArrow(pass_by, schema)


def _first(found: DataFrame, wanted: int, *group: str) -> DataFrame:
    """The ``wanted`` best of each group over all blocks, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its ``positives`` nearest rows of its label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id``.  Scores are inner products of the scaled vectors.  A
    negative's score lies within ``percent`` of the positive's.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.
    """
    rows = valid_rows(vectors, scale)
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(totals["width"] or 0, 2)
    blocks = 1 + max(min(totals["rows"] // BLOCK_ROWS, SMALL_BLOCKS), totals["rows"] * width // BLOCK_COMPONENTS)
    books = fit_codebooks(rows, width) if totals["rows"] else []

    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    whole = [F.array(F.lit(x)).alias(name) for name, x in (("low", float("-inf")), ("high", float("inf")))]
    found = _meet(rows, anchors.select("*", *whole), blocks, width, books, positives, True)
    near = _first(found, positives, "anchor_id").select("anchor_id", F.struct(F.col("score").alias("positive_score"), F.col("found_id").alias("positive_id")).alias("positive"))
    near = checkpointed(near.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive"), asc=False).alias("positives")))

    least, most = percent
    limits = [
        F.transform("positives", lambda p: F.ceil(p["positive_score"] * least / 100).cast("double")).alias("low"),
        F.transform("positives", lambda p: F.floor(p["positive_score"] * most / 100).cast("double")).alias("high"),
    ]
    wanted = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", *limits)
    found = _first(_meet(rows, wanted, blocks, width, books, negatives, False), negatives, "anchor_id", "window")
    return found.join(near, "anchor_id").select(
        "anchor_id",
        F.get("positives", F.col("window"))["positive_id"].alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"),
        F.get("positives", F.col("window"))["positive_score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
