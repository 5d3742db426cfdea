"""Byte-level encoding, hard negatives and lexical search against other libraries and plain Python."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from doorstep.llm import hard_negatives, lexical_ranking
from doorstep.llm.byte_bpe import LONGEST_ROW, byte_round_trip
from doorstep.llm.hard_negatives import mine_hard_negatives
from doorstep.llm.lexical_ranking import rank_documents

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VECTORS = "vec_id long, embedding array<float>, label int"


def test_byte_tokens_equal_the_library(spark):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    letters = "abcdeéßñ    \n\t'sstd012.,!?漢字кириллица🙂\x1c\x85　"
    texts = [None, "", " ", "\n \n", "It's 42 o'clock", "a" * 5000, "ab" * LONGEST_ROW, "x" * LONGEST_ROW, "word " * 20_000]
    texts += ["".join(rng.choices("abcdefghij", k=3000)), *("".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0), (None, "no id", 1)], "doc_id long, text string, n_tokens int")
    rows = byte_round_trip(docs, RANKS).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        ids = library.encode_ordinary(row.text or "")
        assert row.bytes_bpe.n_tokens == len(ids)
        assert row.bytes_bpe.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.bytes_bpe.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert byte_round_trip(docs.limit(0), RANKS).count() == 0


def _negatives(rows, anchors, positives=5, negatives=10):
    """All results by comparing every anchor with every row."""
    found = set()
    scaled = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    label = {i: kind for i, _, kind in rows}
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(scaled[a], v)) for i, v in scaled.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            fits = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:negatives], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    # Small blocks and steps, so that rows of one anchor meet in many places.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 4)
    rng = random.Random(2)
    centers = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centers)], rng.randrange(3)) for i in range(700)]
    rows += [(700 + i, [0.5] * 7, i % 3) for i in range(200)]  # equal vectors tie in score
    rows += [(900, [1e4] * 7, 0), (901, [0.0] * 7, 1), (902, [-1.0] * 7, 2)]
    rows = [(i, [struct.unpack("f", struct.pack("f", x))[0] for x in v], kind) for i, v, kind in rows]
    odd = [(None, [1.0] * 7, 1), (1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")] * 7, 1), (1030, [float("inf")] * 7, 1), (1040, [1.0] * 7, None)]
    table = spark.createDataFrame(rows + odd + rows[:50], VECTORS)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _negatives(rows, [i for i, _, _ in rows if i % 10 == 0])


def test_hard_negatives_of_few_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    one = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (3, [], 2)], VECTORS)
    assert mine_hard_negatives(none, F.col("vec_id") == 0).count() == 0
    assert [tuple(r) for r in mine_hard_negatives(one, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _ranked(docs, questions, best=10):
    terms = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    uses = [(i, collections.Counter(terms(t))) for i, t in docs if i is not None]
    n = sum(bool(c) for _, c in uses)
    length = sum(c.total() for _, c in uses)
    holding = collections.Counter(w for _, c in uses for w in c)
    asked = collections.defaultdict(set)
    for i, text in questions:
        asked[i] |= set(terms(text))
    out = set()
    for question, words in asked.items():
        scores = []
        for doc, c in uses:
            slow = 10 + 90 * c.total() * n // length
            gain = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * slow))
            if score := sum(gain(w) for w in words if c[w]):
                scores.append((-score, doc))
        out |= {(question, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)}
    return {row for row in out if row[0] is not None}


def test_ranking_equals_brute_force(spark, monkeypatch):
    # Small slices and bundles, so that questions meet their documents in many places.
    monkeypatch.setattr(lexical_ranking, "SLICE_DOCUMENTS", 60)
    monkeypatch.setattr(lexical_ranking, "BUNDLE_QUESTIONS", 4)
    rng = random.Random(3)
    words = [f"{'Über' if i % 9 == 0 else 'w'}{i}" for i in range(400)]
    pick = lambda k: " ".join(words[min(int(rng.expovariate(0.02)), 399)] for _ in range(k))
    docs = [(i, pick(rng.randrange(1, 120))) for i in range(500)] + [(500, None), (501, ""), (502, "... !"), (503, "w1 " * 5000)]
    docs += [(600 + i, docs[7][1]) for i in range(30)] + [(None, pick(50))]  # copies tie in score
    questions = [(i, pick(20)) for i in range(15)] + [(20, docs[7][1]), (21, None), (22, "nothing-matches"), (3, pick(5)), (None, pick(5))]
    got = [tuple(r) for r in rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(questions, "item_id long, text string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _ranked(docs, questions)


@pytest.mark.parametrize("missing", ["docs", "questions"])
def test_ranking_of_empty_tables(spark, missing):
    docs, questions = (spark.createDataFrame([(1, "some words")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    docs, questions = (docs.limit(0), questions) if missing == "docs" else (docs, questions.limit(0))
    assert rank_documents(docs, questions).count() == 0
