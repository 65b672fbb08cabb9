"""Co-liked products, tag neighbours, shop pages and ranking measures against brute force and cases worked by hand."""

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratewise.operators import co_rated, tag_neighbours
from ratewise.operators.ranking_measures import ranking_measures
from ratewise.plans import jobs, queries
from ratewise.sources import tables

RATINGS = "user_id long, product_id long, score double, ts long"


@pytest.mark.parametrize("part_size", [3, 500])
def test_co_liked_products_with_a_very_active_user(spark, part_size):
    rng = random.Random(5)
    # Made-up ratings: user 0 likes all products, so each two have a user in common.
    rows = [(0, p, 5.0, 1) for p in range(40)] + [(u, rng.randrange(40), rng.choice([1.0, 3.0, 4.0, float("nan")]), 1) for u in range(1, 30) for _ in range(12)]
    users = defaultdict(set)
    for u, p, score, _ in rows:
        if score > 3:
            users[p].add(u)
    want = {}
    for p in users:
        found = sorted(((-len(users[p] & users[q]) ** 2 / len(users[q]), q) for q in users if q != p and users[p] & users[q]))[:20]
        want |= {(p, i + 1): (q, len(users[p] & users[q]), round(len(users[p] & users[q]) / math.sqrt(len(users[p]) * len(users[q])), 9)) for i, (_, q) in enumerate(found)}
    got = co_rated.co_rated_products(spark.createDataFrame(rows + rows[:50], RATINGS), part_size=part_size)
    assert {(r.product_id, r["rank"]): (r.similar_id, r.common_users, round(r.similarity, 9)) for r in got.collect()} == want


@pytest.mark.parametrize("likes", [(60, 45, 30), (70,) * 10])
def test_co_liked_products_of_busy_users_are_found_without_listing_their_pairs(spark, likes):
    rng = random.Random(len(likes))
    # Made-up ratings: some users like most products, others a few, so many pairs have only busy users in common.
    liked = {u: set(rng.sample(range(80), n)) for u, n in enumerate([*likes, *(rng.randrange(1, 5) for _ in range(40))])}
    users = {p: {u for u in liked if p in liked[u]} for p in range(80)}
    want = set()
    for p in users:
        found = sorted((-len(users[p] & users[q]) ** 2 / len(users[q]), q) for q in users if q != p and users[p] & users[q])[:20]
        want |= {(p, i + 1, q, len(users[p] & users[q])) for i, (_, q) in enumerate(found)}
    rows = spark.createDataFrame([(u, p, 5.0, 1) for u in liked for p in liked[u]], RATINGS)
    got = co_rated.co_rated_products(rows, busy_likes=20).drop("similarity")
    assert {tuple(r) for r in got.collect()} == want
    assert co_rated.busiest_users(co_rated.liked_pairs(rows), 20) == list(range(min(8, len(likes))))


def test_rare_tags_first_gives_the_same_lists(spark):
    rng = random.Random(2)
    # Made-up tags: one on every product, two on most, the others rare; product 99 has none but the first.
    rows = {(p, t) for p in range(80) for t in ["all", *rng.sample(["new", "blue"], rng.randrange(3)), *(f"t{rng.randrange(25)}" for _ in range(rng.randrange(3)))]} | {(99, "all")}
    tags, targets = spark.createDataFrame(sorted(rows), "product_id long, tag string"), spark.createDataFrame([(p,) for p in [*range(0, 80, 3), 99]], "product_id long")
    plain = tag_neighbours.tag_neighbours(tags, targets, n=5, frequent=1000).collect()
    assert sorted(map(tuple, tag_neighbours.tag_neighbours(tags, targets, n=5, frequent=10).collect())) == sorted(map(tuple, plain))
    assert len(plain) > 50 and 99 not in {r.product_id for r in plain}


def test_filled_lists_leave_others_as_they_are(spark, tmp_dir):
    # Made-up catalog: 1 and 2 share their rare tag; 3 has a stored list. The weights of x are ln(4 / 2), so 1 and 2 are equal but for y.
    spark.createDataFrame([(f"{i}^n^^^^c^{t}",) for i, t in ((1, "x"), (2, "x|y"), (3, "y"), (4, "z"))], "value string").write.parquet(f"{tmp_dir}/catalog.parquet")
    stored = [(3, [(3, 0.7), (1, 0.9)]), (2, []), (4, None), (77, None)]
    spark.createDataFrame(stored, "product_id long, recs array<struct<product_id:long,score:double>>").write.parquet(f"{tmp_dir}/recs")
    jobs.fill_missing_neighbours(spark, f"{tmp_dir}/catalog.parquet", f"{tmp_dir}/recs", f"{tmp_dir}/out")
    half = round(math.sqrt(0.5), 9)
    got = {r.product_id: r.recs and [tuple(x) for x in r.recs] for r in tables.read_current(spark, f"{tmp_dir}/out/product_recs").collect()}
    assert got == {3: [(3, 0.7), (1, 0.9)], 1: [(2, half)], 2: [(1, half), (3, half)], 4: None, 77: None}


def _pages(rated, ranks, lists, n):
    out = []
    for user in {u for u, _ in rated}:
        order = [(p, name) for name, rows in lists for _, p in sorted((r, p) for u, r, p in rows if u == user)] + [(p, "popular") for p in ranks]
        page = {}
        for p, name in order:
            if (user, p) not in rated:
                page.setdefault(p, name)
        out += [(user, i + 1, p, name) for i, (p, name) in enumerate(list(page.items())[:n])]
    return sorted(out)


def test_measures_of_a_case_worked_by_hand(spark):
    # Made-up lists: user 1 finds two of three products, at ranks 1 and 3; user 2 has no list.
    lists = spark.createDataFrame([("a", 1, 1, 10), ("a", 1, 2, 11), ("a", 1, 3, 12), ("a", 3, 1, 10)], "recommender string, user_id long, rank int, product_id long")
    pairs = spark.createDataFrame([(1, 10), (1, 12), (1, 13), (2, 10)], "user_id long, product_id long")
    a, b = sorted(ranking_measures(lists, pairs, ["a", "b"], n=4).collect())
    ndcg = (1 + 1 / 2) / (1 + 1 / math.log2(3) + 1 / 2) / 2
    assert tuple(a)[:5] == ("a", 2, 0.5, 0.25, pytest.approx(1 / 3)) and a.ndcg == pytest.approx(ndcg)
    assert tuple(b) == ("b", 2, 0, 0, 0, 0)
    assert [tuple(r)[1:3] for r in ranking_measures(lists, pairs.limit(0), ["a"]).collect()] == [(0, None)]
