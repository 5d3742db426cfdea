"""The documents that match a question's words best, ranked over an index split by terms.

Terms are dealt to owners by how many documents hold them, the rarest first.
Questions travel in bundles.  A bundle has one row for each slice of the
documents, which carries its questions' terms and a sparse accumulator: the score
so far of every document that can still be among the best.  It passes the owners
one after another.  At each it meets the postings of the owner's terms for its
slice and adds their contributions.  All scores are integers, so their order
doesn't matter.

After each owner a document leaves the accumulator if all terms left could not
lift it to the best of its slice.  Common words come last and therefore meet few
documents, though each is in a large share of them.  Nothing that could be in the
result is lost.

Terms are runs of letters and digits, ``A-Z`` as ``a-z``; every character beyond
ASCII counts as a letter.  They are told apart by 64-bit hashes.  A document or
question without id takes no part; null and empty texts have no terms.  Rows that
repeat a document's id are ranked each on its own, and rows that repeat a
question's id are one question with the terms of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.key_filter import KeyFilter
from doorstep.llm.word_hashes import chunks, texts_of, word_hashes
from doorstep.session import checkpointed, written

#: ASCII characters other than letters and digits become spaces, and capital letters small ones.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Greatest share of all documents that hold a term of each owner but the last.
OWNERS = (0.005, 0.03)
#: Documents of a slice, and questions of a bundle, about.
SLICE_DOCUMENTS, BUNDLE_QUESTIONS = 8192, 256
#: A weight counts this often at most, however often a document repeats the term.
MOST = 1_000_000

STATE = "bundle int, slice int, question array<long>, term array<long>, weight array<long>, owner array<long>, found_question array<long>, found_row array<long>, found_id array<long>, found_score array<long>"


def _term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of all texts in order, and the number of terms of each text."""
    return word_hashes([text.translate(FOLDED) for text in texts])


def question_terms(questions: DataFrame) -> DataFrame:
    """``question`` and ``term``, once each, of ``item_id`` and ``text``."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in chunks(texts_of(batch.column(1))):
                hashes, counts = _term_hashes(part)
                ids = np.asarray(batch.column(0).slice(first, len(part)))
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, counts)), pa.array(hashes.view(np.int64))], names=["question", "term"])

    known = questions.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    return known.mapInArrow(terms, "question long, term long").distinct()


def postings(docs: DataFrame, wanted: KeyFilter) -> DataFrame:
    """Per document one row without ``term``, and one for each of its terms that ``wanted`` may hold.

    ``row`` tells rows of ``docs`` apart, ``length`` is the number of all terms of
    the text and ``uses`` that of one term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = (np.asarray(batch.column(c)) for c in (0, 1))
            for first, part in chunks(texts_of(batch.column(2))):
                hashes, lengths = _term_hashes(part)
                text = np.repeat(np.arange(len(part)), lengths)
                kept = shared.value.may_hold(hashes)
                hashes, text = hashes[kept], text[kept]
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order], text[order]
                new = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))[: hashes.size])
                every = np.arange(len(part))
                text, uses = np.concatenate((every, text[new])), np.concatenate((0 * every, np.diff(new, append=hashes.size)))
                terms = pa.concat_arrays([pa.nulls(len(part), pa.int64()), pa.array(hashes[new].view(np.int64))])
                columns = [pa.array(rows[first + text]), pa.array(ids[first + text]), pa.array(lengths[text]), terms, pa.array(uses)]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "length", "term", "uses"])

    known = docs.where("doc_id is not null").select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), "text")
    return known.mapInArrow(count, "row long, doc_id long, length long, term long, uses long")


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All integers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _visit(owner: int, best: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The stop of one bundle at an owner: contributions are added, and hopeless documents leave."""
    last = owner == len(OWNERS)

    def add(bundles: pd.DataFrame, gains: pd.DataFrame) -> pd.DataFrame:
        bundle = bundles.iloc[0]
        questions, question = np.unique(bundle["question"], return_inverse=True)
        rest = np.bincount(question, weights=bundle["weight"] * (bundle["owner"] > owner)) * MOST
        gains = gains.sort_values("term")
        both = [np.concatenate((bundle[f"found_{c}"], gains[g])) for c, g in (("row", "row"), ("id", "doc_id"))]
        rows, at, place = np.unique(both[0], return_index=True, return_inverse=True)
        ids, before, place = both[1][at], place[: len(bundle["found_row"])], place[len(bundle["found_row"]) :]
        gain, term = gains["gain"].to_numpy(float), gains["term"].to_numpy()
        found = []
        for i, number in enumerate(questions):
            terms = bundle["term"][(question == i) & (bundle["owner"] == owner)]
            met = _runs(np.searchsorted(term, terms), np.searchsorted(term, terms, "right"))
            mine = bundle["found_question"] == number
            new = np.bincount(place[met], weights=gain[met], minlength=len(rows))
            score = new + np.bincount(before[mine], weights=bundle["found_score"][mine], minlength=len(rows))
            least = np.partition(score, -best)[-best] if len(score) >= best else 0
            kept = np.flatnonzero((score > 0) & (score + rest[i] >= least))
            if last:
                kept = kept[np.lexsort((ids[kept], -score[kept]))[:best]]
            found.append((np.full(len(kept), number), rows[kept], ids[kept], score[kept].astype(np.int64)))
        out = dict(zip(["found_question", "found_row", "found_id", "found_score"], map(np.concatenate, zip(*found))))
        return pd.DataFrame([{**bundle, **out}])

    return add


def rank_documents(docs: DataFrame, questions: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents (``doc_id``, ``text``) for each question (``item_id``, ``text``): ``rank`` and ``score``.

    With N documents that have terms, a term in d of them weighs
    ``floor(1000 * ln((2N + 2) / (2d + 1)))``.  Each use adds less than the one
    before, and less in long documents.  Equal scores are ranked by ``doc_id``.
    """
    terms = checkpointed(question_terms(questions))
    index = written(postings(docs, KeyFilter(terms, "term")), "postings")
    documents, length = index.where("term is null").agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    used = index.where("term is not null")

    share = F.col("documents") / max(documents, 1)
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("documents") + 1)))
    owner = sum((share > most).cast("long") for most in OWNERS)
    bundles = 1 + terms.select("question").distinct().count() // BUNDLE_QUESTIONS
    terms = terms.join(used.groupBy("term").agg(F.count(F.lit(1)).alias("documents")), "term").select(
        F.pmod(F.xxhash64("question"), F.lit(bundles)).cast("int").alias("bundle"), "question", "term", weight.alias("weight"), owner.alias("owner")
    )
    terms = checkpointed(terms)

    slices = 1 + documents // SLICE_DOCUMENTS
    packed = terms.groupBy("bundle").agg(F.collect_list(F.struct("question", "term", "weight", "owner")).alias("terms"))
    nothing = F.array().cast("array<long>")
    state = packed.select(
        "bundle",
        F.explode(F.sequence(F.lit(0), F.lit(int(slices) - 1))).alias("slice"),
        *(F.col(f"terms.{c}").alias(c) for c in ("question", "term", "weight", "owner")),
        *(nothing.alias(f"found_{c}") for c in ("question", "row", "id", "score")),
    )
    # Repeated uses count less in a document that is longer than others.
    slowness = F.expr(f"8 * (10 + (90 * length * {documents}L) div {max(length, 1)}L)")
    gain = F.expr("weight * ((1000000000 * uses) div (1000 * uses + slowness))")
    for number in range(len(OWNERS) + 1):
        owned = terms.where(F.col("owner") == number).select("bundle", "term", "weight").distinct()
        gains = used.withColumn("slowness", slowness).join(owned, "term")
        gains = gains.select(F.col("bundle").alias("bundle"), F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice"), "row", "doc_id", "term", gain.alias("gain"))
        state = state.groupBy("bundle", "slice").cogroup(gains.groupBy("bundle", "slice")).applyInPandas(_visit(number, best), STATE)

    found = state.select(F.explode(F.arrays_zip("found_question", "found_id", "found_score")).alias("found")).select("found.*")
    order = Window.partitionBy("found_question").orderBy(F.desc("found_score"), "found_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("found_question").alias("item_id"), "rank", F.col("found_id").alias("doc_id"), F.col("found_score").alias("score"))
