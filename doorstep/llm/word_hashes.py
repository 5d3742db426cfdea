"""64-bit hashes of words and word windows, computed for many texts at once with numpy.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; ``A-Z`` count as
``a-z``.  Hashes come from prefix sums of a polynomial over the bytes, so the
cost per character does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the arrays below to about 25 MB.
CHUNK_BYTES = 1 << 18
#: Texts taken out of an Arrow column at once.
TEXTS_AT_ONCE = 256

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.array([b + 1 for b in bytes(range(256)).lower()], dtype=np.uint64)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or _tables["up"].size < count:
        size = max(count, CHUNK_BYTES + 1)
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits (in a new array)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column, few of them in memory at a time."""
    for i in range(0, len(column), TEXTS_AT_ONCE):
        yield from column.slice(i, TEXTS_AT_ONCE).to_pylist()


def chunks(texts: Iterable[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of ``texts`` as UTF-8 of about ``limit`` bytes, with the index of their first text.

    A text is never cut: one longer than the limit forms a slice of its own.
    """
    part: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if part and size + len(data) > limit:
            yield first, part
            part, first, size = [], i, 0
        part.append(data)
        size += len(data)
    if part:
        yield first, part


class Words:
    """The words of many texts as spans of one byte array, and hashes of any spans in it."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        space = _SPACES[self.data]
        self.begins = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        self.ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
        #: Number of words of each text.
        self.counts = np.diff(np.searchsorted(self.begins, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
        up, self._down = _power_tables(self.data.size + 1)
        self._sums = np.zeros(self.data.size + 1, dtype=np.uint64)
        np.cumsum(_CODES[self.data] * up[: self.data.size], out=self._sums[1:])

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[begins]) * self._down[begins])


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and the number of words of each text."""
    words = Words(texts)
    return words.hashes(words.begins, words.ends), words.counts


def windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words inside one text: its hash, its text's index and its first word's index in the text.

    A text with fewer words, but at least one, forms a single run.
    """
    texts = np.repeat(np.arange(counts.size), counts)
    first = np.cumsum(counts) - counts
    place = np.arange(hashes.size) - first[texts]
    keep = (place + size <= counts[texts]) | ((place == 0) & (counts[texts] > 0))
    rolled = np.zeros(hashes.size, dtype=np.uint64)
    for k in range(size):
        shifted = np.zeros_like(rolled)
        shifted[: max(0, hashes.size - k)] = hashes[k:]
        inside = place + k < counts[texts]
        rolled = rolled * _BASE + np.where(inside, shifted, np.uint64(0))
    return mix(rolled[keep]), texts[keep], place[keep]


def run_hashes(hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each run of words; the cost does not depend on how long the runs are."""
    up, down = _power_tables(hashes.size + 1)
    sums = np.zeros(hashes.size + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: hashes.size], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins])
