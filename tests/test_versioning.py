"""The version rule and id assignment against plain-Python statements of the same rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from doorstep.operators.versioning import assign_surrogate_keys, first_seen_labels, latest_per_key

FILES = st.sampled_from(["a.parquet", "b.parquet", "B.parquet", "c.parquet"])
PHONES = st.one_of(st.none(), st.sampled_from(["+7 900", "+7 901", "8 900", " +7 900", "+7 900 "]))
ROWS = st.lists(st.tuples(st.integers(1, 4), PHONES, st.integers(0, 3), FILES), min_size=1, max_size=25)


def _expected(rows):
    """Greatest file (binary), then greatest columns in order, NULL lowest."""

    def rank(r):
        _, phone, n, f = r
        return (f.encode(), phone is not None, (phone or "").encode(), n)

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return {k: (v[1], v[2], v[3]) for k, v in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_latest_per_key_matches_the_rule(spark, rows):
    df = spark.createDataFrame(rows, "user_id int, user_phone string, n int, version_file string")
    got = {r["user_id"]: (r["user_phone"], r["n"], r["version_file"]) for r in latest_per_key(df, ["user_id"], ["user_phone", "n"]).collect()}
    assert got == _expected(rows)


def test_new_labels_numbered_by_first_file_then_label(spark):
    existing = spark.createDataFrame([(1, "card"), (5, "cash")], "payment_type_id int, payment_type string")
    rows = spark.createDataFrame(
        [("wallet", "b.parquet"), ("sbp", "c.parquet"), ("card", "a.parquet"), ("apple", "c.parquet"), ("wallet", "c.parquet")],
        "payment_type string, source_file string",
    )
    ids = assign_surrogate_keys(first_seen_labels(rows, "payment_type"), existing, "payment_type", "payment_type_id")
    assert sorted(map(tuple, ids.collect())) == [(1, "card"), (5, "cash"), (6, "wallet"), (7, "apple"), (8, "sbp")]


def test_no_new_labels_keeps_the_dimension(spark):
    existing = spark.createDataFrame([(3, "x")], "item_category_id int, item_category string")
    rows = spark.createDataFrame([("x", "a.parquet")], "item_category string, source_file string")
    ids = assign_surrogate_keys(first_seen_labels(rows, "item_category"), existing, "item_category", "item_category_id")
    assert [tuple(r) for r in ids.collect()] == [(3, "x")]
