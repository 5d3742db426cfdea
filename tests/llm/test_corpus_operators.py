"""Operators over a whole corpus against brute force, on small made-up corpora."""

import collections
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from doorstep.llm import decontamination, jaccard_join, lattice_lm, shard_tree, toxicity

SCHEMA = "doc_id long, text string"


def _shingles(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _components(texts):
    sets = {i: _shingles(t) for i, t in texts}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((label[a], label[b]))
            label = {i: low if v == high else v for i, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    passage = [rng.choice(words) for _ in range(60)]
    texts = [(0, None), (1, ""), (2, "Short text"), (3, "short  TEXT"), (4, "short text here")]
    for family in range(8):
        base = [rng.choice(words) for _ in range(80)] + passage
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.choice((0, 0, 1, 2, 3, 4))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append((len(texts), " ".join(copy)))
    rows = jaccard_join.near_duplicates(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _components(texts)
    assert len(rows) == len(texts)


def test_near_duplicates_of_odd_rows(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (9, "a b c d e f"), (None, "other words")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.component_id or -1) for r in found) == [("7", 7), ("7", 7), ("9", 7), ("None", -1), ("None", 7)]
    assert jaccard_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_unit_written_to_its_number_is_part_of_the_value(spark):
    item = "a cyclist rides 35km before lunch and 12km after it, how far does the cyclist ride in all?"
    texts = {1: item, 2: item.replace("35km", "41km").replace("12km", "9.5km"), 3: item.replace("35km", "far").replace("12km", "farther")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["coverage"], r["reparameterised"]) for r in found if r["doc_id"] < 3} == {1: (1.0, False), 2: (1.0, True)}
    assert all(r["coverage"] < 1 for r in found if r["doc_id"] == 3)


def test_benchmark_items_are_found_with_other_values(spark):
    item = "A train leaves with 120 people and Maria counts 35 km before it stops near the old harbour where 120 people wait."
    changed = item.replace("120", "77").replace("Maria", "Peter").replace("35", "9")
    mixed = changed.replace("77 people wait", "78 people wait")
    docs = [(1, f"Some words first. {item} And more."), (2, changed), (3, mixed), (4, "A train leaves with 120 people and nothing else happens here today."), (5, None), (None, item)]
    benchmark = spark.createDataFrame([(10, item), (11, "too short"), (12, None)], "item_id long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.reparameterised) for r in found} == {(1, 10, False), (2, 10, True)}
    assert decontamination.benchmark_leaks(spark.createDataFrame(docs, SCHEMA), benchmark.limit(0)).count() == 0


def test_items_without_a_window_are_found_as_a_whole(spark):
    items = {1: "What is the capital of France?", 2: "Add 12, 30, 42, 7, 8, 15, 9 and 10.", 3: "Anna Bert Carl Dora Emil Fred Gina Hans Ida"}
    docs = [(i, f"He asked: {text} Then {text} And more.") for i, text in items.items()]
    docs += [(4, "What is the capital of Spain?"), (5, items[2].replace("42", "43")), (6, "France?"), (7, items[1])]
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.coverage, r.first_word, r.reparameterised) for r in found.collect()} == {
        (1, 1, 1.0, 2, False),
        (2, 2, 1.0, 2, False),
        (3, 3, 1.0, 2, False),
        (7, 1, 1.0, 0, False),
    }


def test_names_that_open_sentences_may_change(spark):
    item = "Maria has 12 apples. Maria gives 5 to Tom. How many does Maria keep?"
    docs = [(1, item.replace("Maria", "Anna")), (2, item), (3, "how many does " + item[0].lower() + item[1:])]
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.reparameterised) for r in found.collect()} == {(1, True), (2, False), (3, False)}


def test_one_differing_value_costs_only_its_own_windows(spark):
    words = "some plain words about rivers and bridges that follow each other quietly through the long afternoon"
    item = f"There were 120 boats. Later {words} until 120 people came and {words} again."
    docs = [(1, item.replace("120 people", "121 people")), (2, item.replace("120", "77"))]
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(1, item)], "item_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert (rows[1].reparameterised, rows[2].reparameterised) == (False, True)
    assert rows[1].windows == rows[2].windows - 8 and rows[2].coverage == 1


def test_document_probability(spark):
    texts = [(i, " ".join(random.Random(i).choices(["the", "cat", "Sat", "on", "mats", "über"], k=30))) for i in range(40)]
    texts += [(40, None), (41, "the unseenword ☃"), (42, "the unseenword ☃")]
    held = F.col("doc_id") >= 40
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([*texts, texts[0]], SCHEMA)
    rows = {r.doc_id: r for r in lattice_lm.score_documents(docs, held, vocabulary).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in texts}
    counts = collections.Counter(w for i, _ in [*texts, texts[0]] if i < 40 for w in tokens[i])
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[i].score < 0 and rows[i].mixed_score < 0


def _all_splits(word, pieces):
    """The probability of every way to write ``word`` in pieces, added up."""
    return 1.0 if not word else sum(math.exp(pieces[word[:n]]) * _all_splits(word[n:], pieces) for n in range(1, len(word) + 1) if word[:n] in pieces)


def test_document_score_is_the_sum_over_all_segmentations(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "the cats sat"), (2, "the newest mats"), (3, "cats")], SCHEMA)
    held = F.col("doc_id") == 2
    words = lattice_lm.count_words(docs, ~held)
    lattice = lattice_lm.fit_lattice(words, 2, vocabulary)
    rows = {r.doc_id: r.score for r in lattice_lm.score_documents(docs, held, vocabulary).collect()}
    for i, text in ((1, "the cats sat"), (2, "the newest mats")):
        expected = sum(math.log(_all_splits("\u2581" + w, lattice.pieces)) for w in text.split()) + lattice.end
        assert rows[i] == pytest.approx(expected / math.log(10))


def test_lattice_sums_over_all_segmentations():
    lattice = lattice_lm.Lattice({"▁": -1.0, "▁a": -2.0, "a": -3.0, "b": -1.5, "ab": -2.5}, [-9.0] * 256, -1.0)
    paths = [-1.0 - 3.0 - 1.5, -1.0 - 2.5, -2.0 - 1.5]
    assert lattice.word("ab") == pytest.approx(math.log(sum(map(math.exp, paths))))


def test_shards(spark, scratch):
    docs = spark.createDataFrame([(i, "x" * (i % 7)) for i in range(4000)] + [(None, None), (5, "é")], SCHEMA)
    rows = shard_tree.place_documents(docs, shard_tree.even_tree(8), f"{scratch}/shards").collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(400 < len(slots[s]) < 600 for s in range(8))
    assert 300 < sum(r.grown_shard == 8 for r in rows) < 600


def test_toxicity_learns_words_and_their_beginnings(spark):
    rng = random.Random(3)
    harmless = [f"{a}{b}" for a in ("ta", "mo", "ri", "su") for b in ("len", "kat", "dor", "wim", "pes")]
    rows = []
    for i in range(600):
        words = rng.choices(harmless, k=40)
        if i % 3 == 0:
            words.insert(rng.randrange(40), "nasty" + rng.choice(harmless))  # made-up insult with changing endings
        rows.append((i, " ".join(words), "en" if i % 2 else None, int(i % 3 == 0)))
    table = spark.createDataFrame(rows + [(700, None, None, None), (701, "", "en", None)], "doc_id long, text string, lang string, toxic int")
    labels = table.where("doc_id < 400").select("doc_id", "toxic")
    model = toxicity.train_toxicity(table.drop("toxic"), labels)
    scored = table.select("doc_id", "toxic", toxicity.toxicity(table, model).alias("score")).where("doc_id >= 400").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    known = [r for r in scored if r.toxic is not None]
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in known) >= 0.95 * len(known)
    none = toxicity.train_toxicity(table.drop("toxic"), labels.limit(0))
    assert {r[0] for r in table.select(toxicity.toxicity(table, none)).collect()} == {0.0}


def test_languages_outside_the_sample_get_their_own_threshold(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 1000)
    rng, rows = random.Random(4), []
    for i in range(600):
        rare = i % 6 == 5
        words = rng.choices([f"{a}{b}" for a in (("qua", "xil", "zor") if rare else ("ta", "mo", "ri")) for b in ("len", "kat", "dor", "wim")], k=300 if rare else 40)
        if i % 4 == 0 or i % 12 == 5:
            words.insert(rng.randrange(40), "nasty")  # made-up insult
        rows.append((i, " ".join(words), "rare" if rare else "en", int("nasty" in words)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    assert len(model.thresholds) == 2 and model.thresholds[0] != model.thresholds[1]
    scored = table.where("doc_id >= 400 and lang = 'rare'").select("toxic", toxicity.toxicity(table, model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
