"""Byte-pair encoding of whole texts, split where no token can span, and decoding.

Two neighbouring characters of the byte alphabet that never stand side by side
inside any vocabulary token can never be merged.  A word is therefore cut
between them, and its fragments are encoded on their own and joined again.
Fragments repeat far more often than words, so each worker encodes most of
them once.  The result equals the tokenizer's own encoding of the whole text.

Null and empty texts have no tokens and decode to an empty text.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

#: Words, pieces and fragments that a worker remembers of each, and again as many that it used before.
CACHE_ENTRIES = 120_000

#: Words of printable ASCII and Western European letters, whose lower case and split are known without the tokenizer.
PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^a-zà-öø-ÿß0-9]+")

#: The byte alphabet's letters for bytes without a printable character of their own: U+0100 on, in the order of the bytes.
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class Remembered(dict):
    """A dictionary that computes missing entries and forgets those that were not used for long.

    It holds at most ``limit`` recent entries; as many older ones wait aside and return when used.
    """

    def __init__(self, compute: Callable, limit: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def forget(self) -> None:
        """Drop all entries, so that an idle worker leaves its memory to others."""
        self.clear()
        self.older = {}


class BoundaryEncoder:
    """Encodes and decodes with the byte-level BPE tokenizer of a ``tokenizers`` JSON definition.

    Texts are split at ASCII white space first, which such a tokenizer drops.
    Token ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        self.end_mark = model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.joined = set()
        for token in model["vocab"]:
            body = token.removesuffix(self.end_mark) if self.end_mark else token
            self.joined.update(body[i : i + 2] for i in range(len(body) - 1))
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.last = self.tokenizer.model
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.packed = [struct.pack("<I", i) for i in range(size)]
        self.tokens = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        self.words = Remembered(self._word)
        self.pieces = Remembered(self._piece)
        self.fragments = Remembered(self._fragment)

    def forget(self) -> None:
        """Drop what was remembered of the texts so far."""
        for memory in (self.words, self.pieces, self.fragments):
            memory.forget()

    def _fragment(self, key: tuple[str, bool]) -> bytes:
        text, ends_word = key
        tokens = (self.last if ends_word else self.inner).tokenize(text)
        return b"".join([self.packed[t.id] for t in tokens])

    def _piece(self, piece: str) -> bytes:
        if self.joined.issuperset(map(add, piece, piece[1:])):
            return self._fragment((piece, True))
        out, start, joined = [], 0, self.joined
        for cut in range(1, len(piece)):
            if piece[cut - 1 : cut + 1] not in joined:
                out.append(self.fragments[piece[start:cut], False])
                start = cut
        out.append(self.fragments[piece[start:], True])
        return b"".join(out)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.special.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        if PLAIN_WORD.fullmatch(text):
            pieces = PLAIN_PIECES.findall(text.lower())
            if not text.isascii():
                pieces = [p.encode().decode("latin-1").translate(BYTE_LETTERS) for p in pieces]
        else:
            pieces = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]
        # The word itself will be remembered, so a piece that is all of it need not be.
        return self._piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str | None) -> bytes:
        """The text's token ids."""
        return self.encode_bytes((text or "").encode())

    def encode_bytes(self, text: bytes) -> bytes:
        """The token ids of a text in UTF-8."""
        return b"".join(map(self.words.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        """The decoded text in UTF-8: the vocabulary's tokens, separated by spaces."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(definition: str) -> BoundaryEncoder:
    """The worker's own encoder for a definition, read once and used by all its tasks."""
    return BoundaryEncoder(definition)


def shared_definition(spark: SparkSession, tokenizer_file: str):
    """The tokenizer's JSON definition, sent once to each executor."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def round_trip(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with a struct ``bpe``: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The digests (lower-case hex) cover the ids as little-endian unsigned 32-bit
    integers and the decoded text in UTF-8.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = encoder(definition.value)
        for texts in batches:
            rows = []
            for value in texts:
                ids = own.encode(value)
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        own.forget()

    return docs.withColumn("bpe", digests(F.col(text)))
