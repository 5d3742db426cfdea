"""Text quality by weak supervision: rules vote, and their accuracies are learned from how they agree.

Every rule votes for good, for bad, or abstains.  Expectation maximisation
estimates how often each rule is right about good texts and about bad ones, and a
document is kept by its posterior probability of being good instead of having to
pass every rule.  One rule alone is outvoted by the others unless it has proved
reliable, so every kind of junk should show in the properties of two rules or more.
No labels are needed.

Everything is DataFrame expressions.  Only vote patterns (at most 3 to the power
of the number of rules) enter the estimation, whatever the number of documents.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.session import checkpointed

GOOD, ABSTAIN, BAD = 1, 0, -1
#: Rounds of expectation maximisation; estimates of a few rules settle well before.
ROUNDS = 20
#: Shares of good and of bad texts that a rule judges right before anything is learned: junk of one kind passes the rules for others.
RIGHT_AT_START = (0.98, 0.5)
#: Weight of these shares against all documents.
START_WEIGHT = 0.01
#: A document is kept from this posterior probability on.
KEEP_FROM = 0.5


def measured(docs: DataFrame) -> DataFrame:
    """Word and line statistics of ``doc_id`` and ``text``, one row per row.

    Words are runs without space and ``\\t\\n\\v\\f\\r``.  A null or empty text has
    no words, and 0 in every count.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = docs.select(
        "doc_id",
        text.alias("text"),
        F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\p{N}\s]+", "").alias("marks"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    split = marked.select(
        "doc_id",
        F.array_remove(F.split("text", r"[ \t-\r]+"), "").alias("words"),
        F.length(F.regexp_replace("marks", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace("marks", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.length(F.regexp_replace("marks", r"[^!]+", "")).alias("n_shouts"),
        F.length("marks").alias("n_marks"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
    )
    window = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    counted = split.select(
        *(c for c in split.columns if c != "words"),
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.when(F.size("words") >= 3, F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"),
    )
    # Only texts with a repeated window have to sort theirs; neighbours then show which ones repeat.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("place"))))
    ordered = counted.withColumn("placed", F.when(repeats, placed)).drop("windows")
    same = lambda item, i, step: F.coalesce(F.get("placed", i + step)["window"] == item["window"], F.lit(False))
    again = F.filter("placed", lambda item, i: same(item, i, 1) | ((i > 0) & same(item, F.greatest(i, F.lit(1)), -1)))
    places = ordered.withColumn("places", F.sort_array(F.transform(again, lambda item: item["place"]))).drop("placed")
    covered = F.transform("places", lambda place, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - place, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda total, words: total + words)
    others = F.col("n_marks") - F.col("n_capitals")
    return places.withColumns({"n_repeat_words": F.coalesce(total, F.lit(0)), "n_others": others}).drop("places", "n_marks")


def votes() -> dict[str, Column]:
    """The rules over the columns of `measured`.

    Each looks at one property of its own and votes both ways: for bad where the
    property is typical of junk, for good where it is usual in prose.  Between the
    two, and where a text is too short to tell, it abstains.
    """
    words, letters = F.nullif("n_words", F.lit(0)), F.nullif("word_chars", F.lit(0))

    def share(part: str, whole: Column, good_below: float, bad_from: float) -> Column:
        ratio = F.col(part) / whole
        return F.when(ratio >= bad_from, BAD).when(ratio < good_below, GOOD).otherwise(ABSTAIN)

    length = letters / words
    return {
        "symbols": share("n_symbols", words, 0.02, 0.1),
        "capitals": share("n_capitals", letters, 0.15, 0.3),
        "shouts": share("n_shouts", words, 0.05, 0.2),
        "repeated_words": share("n_repeat_words", words, 0.1, 0.4),
        "repeated_lines": F.when(F.col("n_lines") < 3, ABSTAIN).otherwise(share("n_dup_lines", F.col("n_lines"), 0.1, 0.3)),
        "word_length": F.when(length.between(3, 12), GOOD).when(~length.between(2, 15), BAD).otherwise(ABSTAIN),
        "other_characters": share("n_others", letters, 0.08, 0.12),
    }


class Learned(NamedTuple):
    """The share of good documents, and of the good and the bad ones those that each rule judges right when it votes."""

    share: float
    good: list[float]
    bad: list[float]


def _evidence(vote: Column, good: Column, bad: Column) -> Column:
    """Log odds for a good document by one vote; an abstention says nothing."""
    return F.when(vote == GOOD, F.log(good / (1 - bad))).when(vote == BAD, F.log((1 - good) / bad)).otherwise(0.0)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def quality(rules: list[str], learned: Learned) -> Column:
    """Posterior probability of being good, by the rules' votes."""
    evidence = [_evidence(F.col(r), F.lit(g), F.lit(b)) for r, g, b in zip(rules, learned.good, learned.bad)]
    return _probability(reduce(add, evidence, F.lit(math.log(learned.share / (1 - learned.share)))))


def learn_accuracies(voted: DataFrame, rules: list[str], rounds: int = ROUNDS) -> Learned:
    """How often each rule's votes are right, by expectation maximisation over all documents.

    Documents count by their share in the table, so its size changes nothing.  A rule
    that never votes, or an empty table, leaves `RIGHT_AT_START`.
    """
    patterns = voted.groupBy(F.array(*rules).alias("votes")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    gathered = patterns.agg(F.collect_list(F.struct("votes", "n")).alias("patterns"), F.sum("n").alias("total"))

    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda sum_, item: sum_ + value(item))

    def right(expected: Column, rule: Column, vote: int, weight: str, start: float) -> Column:
        """Share of right votes among the rule's votes on documents of one kind."""
        votes = lambda p: F.get(p["votes"], rule)
        hits = total(expected, lambda p: F.when(votes(p) == vote, p[weight]).otherwise(0.0))
        cast = total(expected, lambda p: F.when(votes(p) != ABSTAIN, p[weight]).otherwise(0.0))
        return (hits + START_WEIGHT * start) / (cast + START_WEIGHT)

    def one_round(state: Column, _: Column) -> Column:
        # The state is [share], the rules' accuracies on good documents, and those on bad ones.
        share, good, bad = F.get(F.get(state, F.lit(0)), F.lit(0)), F.get(state, F.lit(1)), F.get(state, F.lit(2))
        evidence = lambda votes: F.transform(votes, lambda vote, rule: _evidence(vote, F.get(good, rule), F.get(bad, rule)))
        judged = F.transform(
            "patterns",
            lambda p: F.struct(
                p["votes"].alias("votes"),
                (p["n"] / F.col("total")).alias("n"),
                _probability(F.log(share / (1 - share)) + total(evidence(p["votes"]), lambda x: x)).alias("p"),
            ),
        )
        expected = F.transform(judged, lambda p: F.struct(p["votes"].alias("votes"), (p["n"] * p["p"]).alias("good"), (p["n"] * (1 - p["p"])).alias("bad")))
        every = F.sequence(F.lit(0), F.lit(len(rules) - 1))
        # `all_` is bound to the one element of an array, so that it is computed once and not for each sum over it.
        return F.get(
            F.transform(
                F.array(expected),
                lambda all_: F.array(
                    F.array((total(all_, lambda p: p["good"]) + START_WEIGHT / 2) / (total(all_, lambda p: p["good"] + p["bad"]) + START_WEIGHT)),
                    F.transform(every, lambda rule: right(all_, rule, GOOD, "good", RIGHT_AT_START[0])),
                    F.transform(every, lambda rule: right(all_, rule, BAD, "bad", RIGHT_AT_START[1])),
                ),
            ),
            F.lit(0),
        )

    start = F.array(F.array(F.lit(0.5)), *(F.array(*[F.lit(a)] * len(rules)) for a in RIGHT_AT_START))
    (share,), good, bad = gathered.select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, one_round)).first()[0]
    return Learned(share, good, bad)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``quality`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word windows; those are never kept, so neither are
    null and empty texts.  ``quality`` is the posterior probability.
    """
    rules = votes()
    voted = checkpointed(measured(docs).withColumns(rules))
    learned = learn_accuracies(voted, list(rules))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = [F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    judged = voted.withColumn("base_failed", failed).withColumn("quality", quality(list(rules), learned))
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)).alias("kept"), "quality", *rules)
