"""Toxic texts, scored by a small convolutional network over hashed word embeddings.

A word's vector is the sum of the vectors of its hash and of the hashes of its
first bytes, so inflected and compound forms of a known word are recognised.
Filters of several widths slide over the whole text, and the largest response of
each decides.  Training uses numpy on a bounded sample of labelled rows.

Languages differ in how high harmless texts score.  The model therefore learns
to tell languages apart by the words of all texts, and moves each one's threshold
to 0.5, which all labelled rows decide.
A score depends on the text alone.

Null and empty texts have no response and get the score of a text without any
sign.  Without labels of both kinds every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.key_filter import KeyFilter
from doorstep.llm.word_hashes import Words, chunks, mix, texts_of

#: Labelled rows of each kind that training uses at most, and the longest text among them, in characters.
SAMPLE_ROWS, SAMPLE_CHARS = 3000, 20_000
#: Rows of the embedding table (a power of 2), its dimensions, filter widths and filters of each width.
BUCKETS, DIMENSIONS, WIDTHS, FILTERS = 1 << 15, 8, (1, 2, 3), 8
#: Lengths of the word beginnings that have vectors of their own, in bytes.
BEGINNINGS = (4, 5)
EPOCHS, BATCH, RATE = 6, 64, 0.02
#: Steps of the score histograms in each unit of the network's output.
STEPS = 64


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (one column for each kind of hash), and the number of words of each text."""
    words = Words(texts)
    spans = [words.ends, *(np.minimum(words.ends, words.begins + n) for n in BEGINNINGS)]
    kinds = [mix(words.hashes(words.begins, ends) + np.uint64(k)) % np.uint64(BUCKETS) for k, ends in enumerate(spans)]
    return np.stack(kinds, axis=1).astype(np.int32), words.counts


@dataclass
class Network:
    """The parameters, and the two passes through the network."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        filters = [rng.normal(0, 0.3, (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        return cls(embedding, filters, rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.output, self.bias]

    def pooled(self, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Largest response of each filter in each text, the windows they came from, and the padded words.

        Each text is followed by empty words, so that windows never reach into the next.
        """
        gap = max(WIDTHS) - 1
        starts = np.cumsum(counts + gap) - counts - gap
        at = np.arange(len(rows)) + np.repeat(np.arange(len(counts)) * gap, counts)
        words = np.full((len(rows) + len(counts) * gap + gap, rows.shape[1]), -1, dtype=np.int32)
        words[at] = rows
        vectors = np.zeros((len(words), DIMENSIONS), dtype=np.float32)
        for kind in rows.T:
            vectors[at] += self.embedding[kind]
        pools, best = [], []
        size = len(words) - gap
        for width, weights in zip(WIDTHS, self.filters):
            response = sum(vectors[k : k + size] @ weights[k * DIMENSIONS : (k + 1) * DIMENSIONS] for k in range(width))
            top = np.maximum.reduceat(response, starts)
            pools.append(np.maximum(top, 0))
            best.append((response, top))
        return np.hstack(pools), best, words

    def logits(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self.pooled(rows, counts)[0] @ self.output + self.bias[0] if len(counts) else np.zeros(0, np.float32)

    def gradients(self, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        pool, best, words = self.pooled(rows, counts)
        error = (_sigmoid(pool @ self.output + self.bias[0]) - labels).astype(np.float32) / len(labels)
        grads = [np.zeros_like(p) for p in self.parameters()]
        grads[-2], grads[-1][0] = pool.T @ error, error.sum()
        gap = max(WIDTHS) - 1
        starts = np.cumsum(counts + gap) - counts - gap
        for i, (width, weights, (response, top)) in enumerate(zip(WIDTHS, self.filters, best)):
            back = error[:, None] * self.output[i * FILTERS : (i + 1) * FILTERS] * (top > 0)
            for t, (start, count) in enumerate(zip(starts, counts)):
                place = start + response[start : start + count + gap].argmax(axis=0)
                for k in range(width):
                    part = slice(k * DIMENSIONS, (k + 1) * DIMENSIONS)
                    ids = words[place + k]
                    used = ids[:, 0] >= 0
                    vectors = self.embedding[ids].sum(axis=1) * used[:, None]
                    grads[1 + i][part] += vectors.T * back[t]
                    moved = (weights[part] * back[t]).T[used]
                    for kind in ids[used].T:
                        np.add.at(grads[0], kind, moved)
        return grads


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _train(rows: np.ndarray, counts: np.ndarray, labels: np.ndarray, chosen: np.ndarray) -> Network:
    """Adam over shuffled batches of the ``chosen`` texts; the first two arguments are the `features` of all."""
    network, rng = Network.fresh(), np.random.default_rng(1)
    limits = np.concatenate(([0], np.cumsum(counts)))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in network.parameters()]
    step = 0
    for _ in range(EPOCHS):
        order = chosen[rng.permutation(len(chosen))]
        for batch in (order[i : i + BATCH] for i in range(0, len(order), BATCH)):
            step += 1
            part = np.concatenate([rows[limits[i] : limits[i + 1]] for i in batch])
            for p, g, m in zip(network.parameters(), network.gradients(part, counts[batch], labels[batch]), moments):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g * g
                p -= (RATE * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


@dataclass
class ToxicityModel:
    """A trained network with its table of word weights by language and a threshold for each."""

    network: Network | None
    languages: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """A number from 0 to 1 for each text; 0.5 is the threshold of the text's own language."""
        if self.network is None:
            return np.zeros(len(texts))
        rows, counts = features(texts)
        return _sigmoid((self.network.logits(rows, counts) - self.thresholds[self.language(rows, counts)]).astype(np.float64))

    def language(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The likeliest language of each text by its words."""
        sums = np.zeros((len(rows) + 1, self.languages.shape[1]))
        np.cumsum(self.languages[rows[:, 0]], axis=0, out=sums[1:])
        limits = np.concatenate(([0], np.cumsum(counts)))
        return (sums[limits[1:]] - sums[limits[:-1]]).argmax(axis=1)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``) whose ids ``labels`` (``doc_id``, ``toxic``) marks.

    The network learns from up to `SAMPLE_ROWS` rows of each kind, chosen by a hash
    of the id.  Languages come from all of ``docs``.  Their thresholds come from all
    labelled rows that the network didn't learn from, if these have both kinds.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = [marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for kind in (0, 1)]
    short = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS))
    rows = short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    toxic = rows["toxic"].to_numpy()
    if np.unique(toxic).size < 2:
        return ToxicityModel(None, np.zeros((BUCKETS, 1)), np.zeros(1))
    words, counts = map(np.concatenate, zip(*(features(part) for _, part in chunks(texts_of(rows["text"])))))
    # One text in five sets thresholds instead of weights.
    learned = np.flatnonzero(np.arange(len(toxic)) % 5 != 4)
    model = ToxicityModel(_train(words, counts, toxic, learned), *_languages(docs))
    model.thresholds = _thresholds(docs, marked, model, np.unique(rows["doc_id"].to_numpy()[learned]))
    return model


def _languages(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log share of every word hash in each language of ``docs``, and a threshold of 0 for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for first, part in chunks(texts_of(batch.column(1))):
                words, counts = features(part)
                codes, names = pd.factorize(np.array(batch.column(0).slice(first, len(part)).to_pylist(), dtype=object))
                spoken = np.repeat(codes, counts)
                for i, name in enumerate(names):
                    totals[name] = totals.get(name, 0) + np.bincount(words[spoken == i, 0], minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * used.size, pa.string()), pa.array(used), pa.array(total[used])], names=["lang", "word", "uses"])

    uses = docs.select("lang", "text").mapInArrow(count, "lang string, word long, uses long").groupBy("lang", "word").agg(F.sum("uses").alias("uses")).toArrow().to_pandas()
    names = sorted(uses["lang"].unique()) or [""]
    table = np.full((BUCKETS, len(names)), 0.5)
    table[uses["word"], uses["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(int)] += uses["uses"]
    return np.log(table / table.sum(axis=0)), np.zeros(len(names))


def _thresholds(docs: DataFrame, marked: DataFrame, model: ToxicityModel, learned: np.ndarray) -> np.ndarray:
    """Each language's threshold by the scores of all rows that ``marked`` labels; ``learned`` are the ids that the network has seen.

    A language without labels of both kinds gets the threshold of all languages
    together.  Texts are scored where they are; only scores meet the labels.
    """
    key = F.xxhash64(F.col("doc_id").cast("long")).alias("key")
    shared = docs.sparkSession.sparkContext.broadcast((model, learned, KeyFilter(marked.select(key), "key")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, learned, known = shared.value
        for batch in batches:
            batch = batch.filter(pa.array(known.may_hold(np.asarray(batch.column(1)).view(np.uint64))))
            for first, part in chunks(texts_of(batch.column(2))):
                words = features(part)
                ids = np.asarray(batch.column(0).slice(first, len(part)))
                steps = np.floor(model.network.logits(*words) * STEPS).astype(np.int64)
                columns = [ids, model.language(*words), steps, ~np.isin(ids, learned)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "language", "step", "fresh"])

    judged = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), key, "text")
    scored = judged.mapInArrow(judge, "doc_id long, language long, step long, fresh boolean").join(marked, "doc_id")
    rows = scored.groupBy("language", "step", "fresh", "toxic").count().toArrow().to_pandas()

    def first_of_both_kinds(*choices: pd.DataFrame) -> pd.DataFrame:
        return next(c for c in choices if c["toxic"].nunique() == 2)

    own = [rows[rows["language"] == i] for i in range(len(model.thresholds))]
    return np.array([_threshold(first_of_both_kinds(o[o["fresh"]], o, rows[rows["fresh"]], rows)) for o in own])


def _threshold(rows: pd.DataFrame) -> float:
    """The middle of the widest gap among the cuts with the fewest errors, by the number of rows at each step."""
    kinds = rows.pivot_table(index="step", columns="toxic", values="count", aggfunc="sum", fill_value=0).sort_index()
    middles = (kinds.index.to_numpy() + 0.5) / STEPS
    if len(kinds) == 1:
        return float(middles[0])
    errors = (kinds[1].cumsum() + kinds[0].sum() - kinds[0].cumsum()).to_numpy()[:-1]
    gaps = np.where(errors == errors.min(), np.diff(middles), -1)
    return float(middles[gaps.argmax() : gaps.argmax() + 2].mean())


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The score of the whole text, as a column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.scores(part) for _, part in chunks(texts.tolist())]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(F.col(text))
