"""Document probability under a subword model that sums over all ways to split each word.

The pieces of an existing vocabulary span a lattice over every word.  A piece's
weight joins its vocabulary score with how often the vocabulary's own splitting
uses it in the training texts.  The forward recursion adds up the probabilities
of all paths in log space, so a text's score doesn't hang on one segmentation.
A second score adds one more path to each word seen in training: the whole word,
weighted by its count.

Each distinct word of the corpus is counted and scored once.  Texts get the
results back by a join; the most frequent words, which would crowd a few tasks
of that join, are sent to all tasks in a table of bounded size instead.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.session import checkpointed

#: A word goes to all tasks if it makes up this share of all tokens, so there are at most 400,000, and has at most so many bytes.
FREQUENT_SHARE, FREQUENT_BYTES = 1 / 400_000, 64
#: Distinct words that a task counts before it passes them on.
COUNT_ENTRIES = 500_000
#: How much the vocabulary's own scores weigh, in occurrences over all pieces.
PRIOR_OCCURRENCES = 10_000.0
WORD_START = "▁"


class Lattice:
    """Natural log probabilities of pieces, and of words as the sum over their segmentations."""

    def __init__(self, pieces: dict[str, float], single_bytes: list[float], end: float):
        self.pieces, self.single_bytes, self.end = pieces, single_bytes, end
        self.longest = max(map(len, pieces), default=1)

    def word(self, word: str) -> float:
        """Log probability of all segmentations of a word; a character without a piece is spelled in bytes."""
        text = WORD_START + word
        pieces, longest = self.pieces, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            paths = []
            for start in range(max(0, end - longest), end):
                weight = pieces.get(text[start:end])
                if weight is not None:
                    paths.append(forward[start] + weight)
            if text[end - 1] not in pieces:
                paths.append(forward[end - 1] + sum(self.single_bytes[b] for b in text[end - 1].encode()))
            top = max(paths)
            forward.append(top + math.log(sum([math.exp(p - top) for p in paths])) if len(paths) > 1 else top)
        return forward[-1]


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """(``word``, ``count``) of all words of ``text``, A-Z in lower case; only training rows add to the count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def emptied() -> Iterator[pa.RecordBatch]:
            for learn, words in counts.items():
                values = np.fromiter(words.values(), np.int64, len(words)) * learn
                yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in words], pa.string()), pa.array(values)], names=["word", "count"])
                words.clear()

        for batch in batches:
            for text, learn in zip(*(c.to_pylist() for c in batch.columns)):
                counts[bool(learn)].update((text or "").encode().lower().split())
                if sum(map(len, counts.values())) > COUNT_ENTRIES:
                    yield from emptied()
        yield from emptied()

    partial = docs.select("text", training.alias("training")).mapInArrow(count, "word string, count long")
    return partial.groupBy("word").agg(F.sum("count").alias("count"))


def fit_lattice(words: DataFrame, texts: int, vocabulary_file: str) -> Lattice:
    """Weigh the vocabulary's pieces by the words of the training texts and by the vocabulary's own scores.

    Scores that rank pieces turn into probabilities by Zipf's law.  Without
    training texts these stand alone.
    """
    with open(vocabulary_file, "rb") as f:
        model = words.sparkSession.sparkContext.broadcast(f.read())

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        total = np.zeros(own.get_piece_size())
        for batch in batches:
            ids = own.encode(batch.column(0).to_pylist(), num_threads=1)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for word in ids for i in word), np.int64, sizes.sum())
            total += np.bincount(flat, np.repeat(batch.column(1).to_numpy(), sizes), total.size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "uses"])

    rows = words.where("count > 0").mapInArrow(use, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect()
    own = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    size = own.get_piece_size()
    ranks = np.argsort(np.argsort([-own.get_score(i) for i in range(size)], kind="stable"))
    weights = PRIOR_OCCURRENCES / (ranks + 1) / np.log(size)
    for row in rows:
        weights[row.piece] += row.uses
    weights[own.eos_id()] += texts
    logs = np.log(weights / weights.sum()).tolist()
    usable = [i for i in range(size) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
    single = {own.id_to_piece(i): logs[i] for i in range(size) if own.is_byte(i)}
    return Lattice({own.id_to_piece(i): logs[i] for i in usable}, [single[f"<0x{b:02X}>"] for b in range(256)], logs[own.eos_id()])


def score_documents(docs: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """Scores of all texts by a model that learns from those not ``held_out``.

    One row per distinct ``doc_id`` and text: ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``, and three log10
    probabilities: ``base_score`` by smoothed word counts, ``score`` by the lattice,
    and ``mixed_score`` by the lattice with whole words as further paths.  Null and empty texts consist of their end alone.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = checkpointed(count_words(rows, ~F.col("held_out")))
    texts = rows.where(~F.col("held_out")).count()
    seen = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count_if(F.col("count") > 0).alias("distinct")).first()
    train_tokens, distinct = seen.tokens + texts, seen.distinct + (texts > 0)
    shared = docs.sparkSession.sparkContext.broadcast(fit_lattice(words, texts, vocabulary_file))

    def path_sums(count: int, pieces: float) -> tuple[float, float]:
        """Log10 probability of a word by its pieces, and with its own count, where pieces get the share of new words among all."""
        whole = math.log(count) if count else -math.inf
        spelled = math.log(distinct + 1) + pieces
        top = max(whole, spelled)
        total = top + math.log(math.exp(whole - top) + math.exp(spelled - top))
        return pieces / math.log(10), (total - math.log(train_tokens + distinct + 1)) / math.log(10)

    def base(count: int) -> float:
        return math.log10((count + 0.1) / (train_tokens + 0.1 * (distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared.value
        for batch in batches:
            logs = [path_sums(n, lattice.word(w)) for w, n in zip(*(c.to_pylist() for c in batch.columns))]
            sums = [pa.array([s[k] for s in logs], pa.float64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *sums], names=["word", "count", "model", "mixed"])

    lexicon = checkpointed(words.mapInArrow(score, "word string, count long, model double, mixed double"))
    short = lexicon.where((F.octet_length("word") <= FREQUENT_BYTES) & (F.col("count") > FREQUENT_SHARE * train_tokens)).collect()
    frequent = docs.sparkSession.sparkContext.broadcast({r.word.encode(): (base(r["count"]), r.model, r.mixed, r["count"] > 0) for r in short})
    end = (base(texts), *path_sums(texts, shared.value.end), int(texts > 0))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row with the sums of its frequent words, and one for each other word."""
        table = frequent.value
        for batch in batches:
            keys, found, times, sums = [], [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                tokens = text.encode().lower().split()
                counts = Counter(tokens)
                known = [(*table[w], n) for w, n in counts.items() if w in table]
                keys.append(i)
                found.append(f" {i} {len(tokens)}")
                times.append(len(tokens) + 1)
                sums.append([end[k] + math.fsum(values[k] * values[-1] for values in known) for k in range(4)])
                rest = [(w.decode(), n) for w, n in counts.items() if w not in table]
                keys += [i] * len(rest)
                found += [w for w, _ in rest]
                times += [n for _, n in rest]
                sums += [[None] * 4] * len(rest)
            at = pa.array(keys, pa.int64())
            columns = [batch.column(0).take(at), batch.column(1).take(at), batch.column(3).take(at), pa.array(found, pa.string()), pa.array(times, pa.int64())]
            columns += [pa.array([s[k] for s in sums], pa.float64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "held_out", "word", "times", "base_sum", "model_sum", "mixed_sum", "known_sum"])

    schema = "doc_id long, text_hash long, held_out boolean, word string, times long, base_sum double, model_sum double, mixed_sum double, known_sum double"
    tokens = rows.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text", "held_out").mapInArrow(split, schema)
    count = F.coalesce("count", F.lit(0))
    smoothed = F.log10((count + 0.1) / F.lit(train_tokens + 0.1 * (distinct + 1)))
    total = F.col("base_sum").isNotNull()
    # Rows that repeat an id and text add up to a multiple of one row's sums.
    copies = F.count_if(total)
    return (
        tokens.join(lexicon, "word", "left")
        .groupBy("doc_id", "text_hash", "held_out")
        .agg(
            (F.sum(F.when(total, F.col("times"))) / copies).cast("long").alias("n_tokens"),
            (F.sum(F.when(total, F.col("known_sum")).when(count > 0, F.col("times")).otherwise(0)) / copies).cast("long").alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.sum(F.when(total, F.col("base_sum")).otherwise(smoothed * F.col("times"))) / copies).alias("base_score"),
            *((F.sum(F.when(total, F.col(f"{c}_sum")).otherwise(F.col(c) * F.col("times"))) / copies).alias(name) for c, name in (("model", "score"), ("mixed", "mixed_score"))),
        )
        .drop("text_hash")
    )
