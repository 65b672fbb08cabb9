"""Refreshed user lists; all ratings and vectors are made up for the test."""

import numpy as np
import pandas as pd
import pytest

from ratewise.operators.fold_in import _fit_users, fold_in_users
from ratewise.plans import jobs
from ratewise.sources import tables

VECTORS = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 1.0], 4: [-1.0, -1.0], 5: [2.0, 0.5]}
RATED = [(7, 1, 4.0), (7, 1, 5.0), (7, 2, 1.0), (7, 99, 5.0), (8, 3, 2.0), (8, 4, 3.0)]


def _least_squares(user):
    rows = [(VECTORS[p], s) for u, p, s in RATED if u == user and p in VECTORS]
    v, s = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    penalty = np.sqrt(0.01 * len(rows)) * np.eye(2)
    return np.linalg.lstsq(np.vstack([v, penalty]), np.concatenate([s, np.zeros(2)]), rcond=None)[0]


def _vectors(spark):
    return spark.createDataFrame([*VECTORS.items(), (6, None)], "product_id long, features array<double>")


def test_vectors_solve_least_squares_in_any_number_of_parts(spark):
    ratings = spark.createDataFrame(RATED + [(9, 99, 3.0), (9, 1, None)], "user_id long, product_id long, score double")
    for size in (2, 1000):
        found = {r.user_id: r.features for r in fold_in_users(ratings, _vectors(spark), products_per_part=size).collect()}
        assert found.keys() == {7, 8}
        for user, features in found.items():
            assert np.allclose(features, _least_squares(user))


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_users_solved_together_may_lie_in_several_batches(size):
    rows = pd.DataFrame([(u, p, 1, s, np.array(VECTORS[p])) for u, p, s in RATED if p in VECTORS], columns=["user_id", "product_id", "n", "total", "vec"])
    found = pd.concat(_fit_users(0.01)(rows.iloc[i:i + size] for i in range(0, len(rows), size)))
    assert list(found["user_id"]) == [7, 8]
    assert all(np.allclose(x, _least_squares(u)) for u, x in zip(found["user_id"], found["features"]))


def test_only_lists_of_users_with_events_are_replaced(spark, tmp_dir):
    schema = "user_id long, product_id long, score double, ts long"
    store = spark.createDataFrame([(*r, 1) for r in RATED[:2] + RATED[4:]], schema)
    events = spark.createDataFrame([(*r, 2) for r in RATED[2:4]] + [(9, 99, 5.0, 2)], schema)
    target = f"{tmp_dir}/user_recs"
    old = [(7, [(1, 0.1)]), (8, [(2, 0.2)])]
    tables.write_table(spark.createDataFrame(old, "user_id long, recs array<struct<product_id:long,score:double>>"), target)
    jobs.refresh_user_recs(spark, events, store, _vectors(spark), target)
    lists = {r.user_id: [(x.product_id, round(x.score, 9)) for x in r.recs] for r in tables.read_current(spark, target).collect()}
    x = _least_squares(7)
    scores = {p: round(float(x @ VECTORS[p]), 9) for p in (1, 3, 4)}  # the rated products of the store that have a vector
    best = sorted(((p, s) for p, s in scores.items() if s > 0), key=lambda e: (-e[1], e[0]))
    assert lists == {7: best, 8: [(2, 0.2)], 9: []}
