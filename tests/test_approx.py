"""Approximate statistics stay within their stated bounds of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from ratewise.operators import approx


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "product_ratings.parquet"))


def test_distinct_raters_within_five_percent(ratings):
    exact = {r.product_id: r.n for r in ratings.groupBy("product_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.product_id: r.raters for r in approx.approx_distinct_raters(ratings).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_score_quantiles_rank_error(ratings):
    scores = {}
    for r in ratings.select("product_id", "score").collect():
        scores.setdefault(r.product_id, []).append(r.score)
    for r in approx.approx_score_quantiles(ratings).collect():
        values = sorted(scores[r.product_id])
        n = len(values)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be a value of the product"
            assert min(abs(k - q * n) for k in ranks) <= tol + 1


def test_top_products_bounds(ratings):
    n = ratings.count()
    exact = {r.product_id: r["count"] for r in ratings.groupBy("product_id").count().collect()}
    got = {r.product_id: r.rating_count for r in approx.approx_top_products(ratings).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.005 * n for p in got)


def test_top_products_with_tiny_summaries(spark):
    # Made-up skewed stream: product 1 dominates, many singletons; 100 counters force pruning.
    rows = [(1,)] * 400 + [(2,)] * 150 + [(i,) for i in range(100, 550)]
    df = spark.createDataFrame(rows, "product_id long").repartition(5)
    got = {r.product_id: r.rating_count for r in approx.approx_top_products(df, support=0.1, tracked=100).collect()}
    n = len(rows)
    assert 1 in got and 2 in got
    assert abs(got[1] - 400) <= n / 21 and abs(got[2] - 150) <= n / 21
    assert all(p in (1, 2) for p in got)
