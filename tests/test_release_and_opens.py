"""Releasing the better model, and how often users open the products on their lists."""

import numpy as np
import pytest
from ratewise.plans import jobs
from ratewise.sources import rating_log
from ratewise.sources.tables import current_version_path

LIST = "user_id long, product_id long, score double, ts long, recs array<struct<product_id:long,score:double>>"


def test_page_views_count_once_at_their_first_arrival(spark):
    # Made-up log records: one delivered twice, one without a user, one with an id too long for a number.
    log = spark.sql("""SELECT * FROM VALUES
        (1L, TIMESTAMP '2021-01-01 00:00:09.5', 'a view /product/7 user=3'), (2L, TIMESTAMP '2021-01-01 00:00:05.5', 'a view /product/7 user=3'),
        (3L, TIMESTAMP '2021-01-01 00:00:06', 'view /product/7 user='), (4L, TIMESTAMP '2021-01-01 00:00:06', NULL),
        (5L, TIMESTAMP '2021-01-01 00:00:06', 'view /product/99999999999999999999 user=3') AS t(seq, arrived_at, value)""")
    assert [tuple(r) for r in rating_log.page_views(log).collect()] == [(3, 7, 1609459205)]


@pytest.fixture(scope="module")
def ratings(spark, tmp_path_factory):
    """Made-up ratings: even users like even products, odd users odd ones."""
    path = str(tmp_path_factory.mktemp("release") / "ratings")
    rows = [(u, p, 5.0 if (u + p) % 2 == 0 else 1.0, 1000 + u) for u in range(12) for p in range(8) if (u * 3 + p) % 5]
    spark.createDataFrame(rows, "user_id long, product_id long, score double, ts long").write.parquet(path)
    return path


def _vectors(spark, key, n, of):
    return spark.createDataFrame([(i, of(i)) for i in range(n)], f"{key} long, features array<double>")


def test_without_common_ratings_the_model_in_use_stays(spark, ratings, tmp_dir):
    vectors = _vectors(spark, "user_id", 12, lambda i: [1.0]), _vectors(spark, "product_id", 8, lambda i: [1.0])
    events = spark.createDataFrame([], "user_id long, product_id long, score double, ts long")
    version = jobs.release_model(spark, ratings, events, *vectors, f"{tmp_dir}/model")
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{version}/comparison").collect())
    assert rows == [("current", 0, None, True), ("new", 0, None, False)]
