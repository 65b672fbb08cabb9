"""Factor-model fitting, listing and evaluation laws."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import  factors
from ratewise.plans import jobs
from ratewise.sources import tables


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "product_ratings.parquet"))


@pytest.fixture(scope="module")
def model(ratings):
    return factors.train_als(ratings, seed=11)


def test_factors_cover_ids_and_are_finite(ratings, model):
    table = factors.factor_table(model)
    users = ratings.select("user_id").distinct().count()
    products = ratings.select("product_id").distinct().count()
    rows = table.collect()
    assert sum(r.kind == "user" for r in rows) == users
    assert sum(r.kind == "product" for r in rows) == products
    assert all(len(r.features) == 50 and all(math.isfinite(x) for x in r.features) for r in rows)


def test_same_seed_same_factors(ratings, model):
    again = factors.train_als(ratings, seed=11)
    a = {r.product_id: r.features for r in factors.product_factors(model).collect()}
    b = {r.product_id: r.features for r in factors.product_factors(again).collect()}
    assert a == b


def test_predictions_match_model(ratings, model):
    pairs = ratings.select("user_id", "product_id").distinct()
    ours = factors.predict_pairs(pairs, factors.user_factors(model), factors.product_factors(model))
    theirs = model.transform(factors.als_input(pairs.withColumn("score", F.lit(0.0))))
    joined = ours.join(theirs.select(F.col("user").cast("long").alias("user_id"),
                                     F.col("item").cast("long").alias("product_id"), F.col("prediction").alias("p")),
                       ["user_id", "product_id"]).collect()
    assert joined
    assert all(abs(r.prediction - r.p) <= 1e-5 * max(1.0, abs(r.prediction)) for r in joined)


def test_ids_over_32_bits_fail(spark):
    big = spark.createDataFrame([(2 ** 31, 1, 4.0, 0), (1, 1, 3.0, 0)], "user_id long, product_id long, score double, ts long")
    with pytest.raises(Exception):
        factors.train_als(big, rank=2, max_iter=1)


def test_offline_lists_laws(spark, data_root, tmp_dir, ratings):
    jobs.offline_recommendations(spark, os.path.join(data_root, "sf0.001", "product_ratings.parquet"), tmp_dir, seed=3)
    user_lists = tables.read_current(spark, f"{tmp_dir}/user_recs").collect()
    product_lists = tables.read_current(spark, f"{tmp_dir}/product_recs").collect()
    assert user_lists and product_lists
    for r in user_lists:
        scores = [(-x.score, x.product_id) for x in r.recs]
        assert 1 <= len(scores) <= 20 and scores == sorted(scores) and all(x.score > 0 for x in r.recs)
    for r in product_lists:
        assert all(x.score > 0.6 and x.product_id != r.product_id for x in r.recs)
