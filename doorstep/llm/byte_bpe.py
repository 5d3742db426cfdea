"""Byte-level byte-pair encoding with a file of token ranks, many pieces at a time, and decoding.

A text is split by a pattern, and each piece is encoded on its own: while two
neighbouring parts form a token, the pair with the lowest rank is merged, the
leftmost first.  Pieces that a worker has not met yet are encoded together.
Those of similar length fill the rows of a matrix, padded at the end.  Every
round merges one pair in each row, then finished rows leave and the matrix
loses a column.  Ranks of pairs come from a hash table of all pairs that form
a token.

A piece of n bytes needs up to n rounds over n columns.  Pieces over
`LONGEST_ROW` bytes, such as a page of letters without a space, therefore keep
their pairs in a heap and get the same tokens.

Null and empty texts have no tokens and decode to an empty text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.word_hashes import mix

#: White space of the Unicode standard, which differs from Python's ``\\s`` in the control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Contractions, words, numbers and other signs, each with one space before it, and white space.
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

#: Longest piece that enters a matrix, in bytes, and the most cells that a matrix has.
LONGEST_ROW, CELLS = 512, 1 << 19
#: Pieces that a worker remembers, and characters of text that it splits at once.
REMEMBERED, CHARACTERS = 300_000, 1 << 20
#: Rank of a pair that forms no token.
NONE = np.int32(2**31 - 1)


class PairRanks:
    """A hash table from pairs of token ids to the id of the token that they form together."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NONE, dtype=np.int32)
        slots = self._slots(pairs)
        while len(pairs):
            free = self.keys[slots] < 0
            # Of several pairs with one free slot the last one written has it; the others try the next.
            self.keys[slots[free]] = pairs[free]
            placed = self.keys[slots] == pairs
            self.values[slots[placed]] = merged[placed]
            pairs, merged, slots = pairs[~placed], merged[~placed], slots[~placed] + 1 & len(self.keys) - 1

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (mix(pairs.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or `NONE`; an id below 0 is padding."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._slots(pairs)
        keys = self.keys[slots]
        found = np.where(keys == pairs, self.values[slots], NONE)
        # A slot taken by another pair sends the search on to the next one.
        at = np.nonzero((keys != pairs) & (keys >= 0) & (left >= 0) & (right >= 0))
        while at[0].size:
            slots[at] = slots[at] + 1 & len(self.keys) - 1
            keys = self.keys[slots[at]]
            hit = keys == pairs[at]
            found[tuple(a[hit] for a in at)] = self.values[slots[at][hit]]
            at = tuple(a[~hit & (keys >= 0)] for a in at)
        return found


class RankEncoder:
    """Encodes and decodes with the ranks of a file that has a token in Base64 and its rank on each line.

    Token ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        halves = [
            (self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        self.pairs = PairRanks(*np.array(halves, dtype=np.int64).reshape(-1, 2).T.copy())
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text."""
        start = size = 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHARACTERS or end == len(texts):
                yield from self._encode([self.split(t) for t in texts[start:end]])
                start, size = end, 0

    def _encode(self, texts: list[list[str]]) -> Iterator[bytes]:
        new = list(set().union(*texts).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set().union(*texts))
        self.known.update(zip(new, self.merge([piece.encode() for piece in new])))
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece."""
        out = [b""] * len(pieces)
        rows = []
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > LONGEST_ROW:
                out[i] = self._merge_long(piece)
            else:
                rows.append(i)
        rows.sort(key=lambda i: len(pieces[i]))
        while rows:
            # The last piece is the longest, so it gives the width.
            width = max(len(pieces[rows[-1]]), 1)
            bucket = [i for i in rows[-(CELLS // width) :] if 2 * len(pieces[i]) > width]
            del rows[len(rows) - len(bucket) :]
            self._merge_rows([pieces[i] for i in bucket], width, bucket, out)
        return out

    def _merge_rows(self, pieces: list[bytes], width: int, places: list[int], out: list[bytes]) -> None:
        """Put the token ids of ``pieces`` into ``out`` at ``places``."""
        sizes, places = np.array([len(p) for p in pieces]), np.array(places)
        parts = self.letters[np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)].reshape(-1, width)
        parts = np.where(np.arange(width) < sizes[:, None], parts, -1)
        ranks = self.pairs.of(parts[:, :-1], parts[:, 1:])
        while len(parts):
            row = np.arange(len(parts))
            # The first of equal ranks is the leftmost.
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(parts), dtype=np.int64)
            merged = ranks[row, at] if ranks.shape[1] else np.full(len(parts), NONE)
            done = merged == NONE
            if done.any():
                for place, size, ids in zip(places[done].tolist(), sizes[done].tolist(), parts[done].astype("<u4")):
                    out[place] = ids[:size].tobytes()
                left = ~done
                parts, ranks, sizes, places, at, merged = (a[left] for a in (parts, ranks, sizes, places, at, merged))
                row = np.arange(len(parts))
            # What follows the merged pair moves one column to the left; only the ranks beside it change.
            moved = np.arange(parts.shape[1] - 1) > at[:, None]
            parts = np.where(moved, parts[:, 1:], parts[:, :-1])
            parts[row, at] = merged
            sizes = sizes - 1
            ranks = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
            for beside in (at - 1, at):
                inside = (beside >= 0) & (beside < ranks.shape[1])
                r, b = row[inside], beside[inside]
                ranks[r, b] = self.pairs.of(parts[r, b], parts[r, b + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece; a heap finds the lowest rank."""
        size = len(piece)
        ends = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        rank = lambda a: self.ranks.get(piece[a : ends[ends[a]]]) if a >= 0 and ends[a] < size else None
        # The end of a part is where the next one starts; a part that was merged away has none.
        heap = [(r, a) for a in range(size) if (r := rank(a)) is not None]
        heapq.heapify(heap)
        while heap:
            merged, a = heapq.heappop(heap)
            if ends[a] is None or rank(a) != merged:
                continue
            gone = ends[a]
            ends[a], ends[gone] = ends[gone], None
            if ends[a] < size:
                before[ends[a]] = a
            for start in (before[a], a):
                if (r := rank(start)) is not None:
                    heapq.heappush(heap, (r, start))
        ids = [self.ranks[piece[a:end]] for a, end in enumerate(ends) if end is not None]
        return np.array(ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens, joined."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def rank_encoder(ranks: bytes) -> RankEncoder:
    """The worker's own encoder for a file's content; it keeps what it remembers from task to task."""
    return RankEncoder(ranks)


def byte_round_trip(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with a struct ``bytes_bpe``: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The digests (lower-case hex) cover the ids as little-endian unsigned 32-bit
    integers and the decoded bytes.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = rank_encoder(ranks.value)
        for texts in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest())
                for ids in own.encode([value or "" for value in texts])
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("bytes_bpe", digests(F.col(text)))
