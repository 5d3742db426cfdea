"""Reports against brute-force Python computations over the collected warehouse (sf0.001)."""

import collections
import datetime as dt
import math

import pytest

from doorstep.plans import reports as R


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def tables(spark, source):
    lw = R.LoadedWarehouse(spark, source)
    return {n: [r.asDict() for r in lw.table(n).collect()] for n in ("orders", "order_to_item", "delivery", "store")}


def test_substitution_groups_match_union_find(spark, source, tables):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = set()
    for line in tables["order_to_item"]:
        a, b = line["item_id"], line["item_replaced_id"]
        if b not in (None, 0) and a != b:
            edges.add((min(a, b), max(a, b)))
            parent[find(a)] = find(b)
    groups = collections.defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    expected = {}
    for members in groups.values():
        links = sum(1 for a, b in edges if a in members)
        for m in members:
            expected[m] = (min(members), len(members), links)
    got = {r["item_id"]: (r["group_id"], r["group_size"], r["links"]) for r in R.substitution_groups(spark, source).collect()}
    assert got == expected


def test_top_items_per_store_day_ranks(spark, source):
    lines = R.item_line_enrichment(spark, source).where("item_id IS NOT NULL").collect()
    sums = collections.defaultdict(lambda: collections.defaultdict(lambda: 0))
    for r in lines:
        sums[(r["created_date"], r["store_id"])][r["item_id"]] += r["net_quantity"]
    expected = set()
    for key, per_item in sums.items():
        ranked = sorted(per_item.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for rank, (item, _) in enumerate(ranked, 1):
            expected.add((key[0], key[1], rank, item))
    got = {(r["created_date"], r["store_id"], r["rank"], r["item_id"]) for r in R.top_items_per_store_day(spark, source).collect()}
    assert got == expected


def test_leg_duration_quantiles_are_within_one_percent_rank(spark, source, tables):
    store_of = {o["order_id"]: o["store_id"] for o in tables["orders"]}
    groups = collections.defaultdict(list)
    for leg in tables["delivery"]:
        s, d = leg["delivery_started_at"], leg["delivered_at"]
        if s is not None and d is not None and leg["order_id"] in store_of:
            secs = math.floor((d - s).total_seconds())
            groups[(store_of[leg["order_id"]], s.year, s.month)].append(secs)
    got = {(r["store_id"], r["year"], r["month"]): r for r in R.leg_duration_quantiles_approx(spark, source).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["legs"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            exact_rank = math.ceil(q * n)
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, col)
            tolerance = max(1, n / 100)
            assert min(abs(r - exact_rank) for r in ranks) <= tolerance


def test_buyer_estimates_within_five_percent(spark, source, tables):
    exact = collections.defaultdict(set)
    for o in tables["orders"]:
        c = o["created_at"]
        exact[(o["store_id"], c.year, c.month)].add(o["user_id"])
    for r in R.buyers_per_store_month_approx(spark, source).collect():
        n = len(exact[(r["store_id"], r["year"], r["month"])])
        assert abs(r["buyers_estimate"] - n) <= 0.05 * n


def test_repeat_buyers_and_cohorts(spark, source, tables):
    per = collections.defaultdict(collections.Counter)
    first = {}
    for o in tables["orders"]:
        c = o["created_at"]
        per[(o["store_id"], c.year, c.month)][o["user_id"]] += 1
        m = dt.date(c.year, c.month, 1)
        first[o["user_id"]] = min(first.get(o["user_id"], m), m)
    got = {(r["store_id"], r["year"], r["month"]): (r["buyers"], r["repeat_buyers"]) for r in R.repeat_buyers(spark, source).collect()}
    assert got == {k: (len(c), sum(1 for v in c.values() if v >= 2)) for k, c in per.items()}
    cohorts = collections.defaultdict(lambda: [set(), 0])
    for o in tables["orders"]:
        c = o["created_at"]
        key = (first[o["user_id"]], dt.date(c.year, c.month, 1))
        cohorts[key][0].add(o["user_id"])
        cohorts[key][1] += 1
    got = {(r["cohort_month"], r["activity_month"]): (r["buyers"], r["orders"], r["months_since"]) for r in R.buyer_cohorts(spark, source).collect()}
    expected = {
        k: (len(v[0]), v[1], (k[1].year - k[0].year) * 12 + k[1].month - k[0].month) for k, v in cohorts.items()
    }
    assert got == expected


def test_city_day_store_rank_skips_after_ties(spark, source):
    rows = R.city_day_store_rank(spark, source).collect()
    by_city = collections.defaultdict(list)
    for r in rows:
        by_city[(r["dt"], r["city"])].append(r)
    for group in by_city.values():
        total = sum(r["turnover"] for r in group)
        for r in group:
            assert r["rank_in_city"] == 1 + sum(1 for o in group if o["turnover"] > r["turnover"])
            share = 0.0 if total == 0 else float(r["turnover"]) / float(total)
            assert abs(r["share_of_city"] - share) < 1e-9


def test_delivery_city_variants(spark, source, tables):
    counts = collections.Counter(o["delivery_city"] for o in tables["orders"])
    spellings = collections.defaultdict(set)
    for city in counts:
        spellings[city.strip().lower()].add(city)
    got = {r["delivery_city"]: (r["normalized_city"], r["orders"], r["spellings"]) for r in R.delivery_city_variants(spark, source).collect()}
    assert got == {c: (c.strip().lower(), n, len(spellings[c.strip().lower()])) for c, n in counts.items()}


def test_store_mart_profit_law_and_totals(spark, source, tables):
    mart = R.orders_mart_view(spark, source).collect()
    for r in mart:
        assert abs(r["profit"] - (r["revenue"] - r["delivery_cost"])) <= 0.01
    with_lines = {line["order_id"] for line in tables["order_to_item"]}
    orders = {o["order_id"] for o in tables["orders"]}
    assert sum(r["orders_created"] for r in mart) == len(with_lines & orders)
