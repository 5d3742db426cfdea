"""The stages of the corpus pipeline, each on a small corpus of made-up texts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, note string"
QUESTION = "A baker in the old town sells loaves on market days and wants to know how many remain when the evening bell rings over the square"


def _docs(spark, texts):
    return spark.createDataFrame([(i, text, "en", "web", len(text or ""), "kept") for i, text in texts], COLUMNS)


def _prose(k, words=60):
    return " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for i in range(words))


def _left(kept):
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is None, i))


def test_one_of_each_group_of_near_duplicates_stays(spark):
    copy = _prose(0).rsplit(" ", 1)[0] + " changed"
    texts = [(5, _prose(0)), (3, copy), (9, _prose(1)), (7, None), (8, ""), (None, "no id"), (None, "no id")]
    assert _left(corpus_pipeline.drop_near_duplicates(spark, _docs(spark, texts), "")) == [3, 7, 8, 9, None, None]


def test_of_a_repeated_id_the_first_text_stays(spark):
    texts = [(1, _prose(3)), (1, _prose(2)), (1, None), (2, _prose(4)), (4, None), (4, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, texts), "")
    assert {r.doc_id: r.text for r in kept.collect()} == {1: _prose(2), 2: _prose(4), 4: None}
    assert kept.count() == 3


def test_documents_with_benchmark_items_go(spark, scratch):
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(1, f"{_prose(0)} {QUESTION}. {_prose(1)}"), (2, _prose(2)), (3, None), (4, "")]
    assert _left(corpus_pipeline.drop_benchmark_leaks(spark, _docs(spark, texts), scratch)) == [2, 3, 4]


def test_secrets_leave_the_text_and_documents_stay(spark):
    # Made-up credentials.
    texts = [(1, f"before AKIA{'B' * 16} after"), (2, "password = 'abcdefghijkl12'"), (3, _prose(0)), (4, None)]
    kept = corpus_pipeline.redact_secrets(spark, _docs(spark, texts), "")
    assert _left(kept) == [1, 2, 3, 4]
    rows = {r.doc_id: r for r in kept.collect()}
    assert "AKIA" not in rows[1].text and rows[1].text.startswith("before ") and rows[1].text.endswith(" after")
    assert "abcdefghijkl12" not in rows[2].text and rows[3].text == _prose(0)
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text is not None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_stages_run_one_after_the_other(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    encoded = corpus_pipeline.run(spark, source)
    assert encoded.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert encoded.join(docs, encoded.doc_id.eqNullSafe(docs.doc_id), "left_anti").count() == 0
    assert 0.5 * docs.select("doc_id").distinct().count() < encoded.count() < docs.count()
    assert encoded.where(F.col("n_tokens").isNull() | (F.length("ids_sha256") != 64)).count() == 0
