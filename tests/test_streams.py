"""Streams give the batch answer whatever the batching, arrival order and restarts."""

import os

import pytest
from oracle import compare
from pyspark.sql import functions as F

from ratewise.operators import lists
from ratewise.plans import queries
from ratewise.sources import rating_log
from ratewise.streaming import  rising_products


@pytest.fixture(scope="module")
def log_files(spark, small_dir, tmp_path_factory):
    """The log cut into four files: two early ones, then two out of order (latest seq first)."""
    root = str(tmp_path_factory.mktemp("log"))
    log = spark.read.parquet(os.path.join(small_dir, "rating_log.parquet"))
    cuts = log.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    bounds = [float("-inf"), *cuts, float("inf")]
    parts = [log.where((F.col("seq") > lo) & (F.col("seq") <= hi)) for lo, hi in zip(bounds, bounds[1:])]
    for name, part in zip(["a", "b", "d", "c"], parts):
        part.coalesce(1).write.parquet(f"{root}/stage/{name}")
    return root


def _feed(spark, root, names, target):
    """Copy staged parts into the stream's source folder, in the given order."""
    for name in names:
        spark.read.parquet(f"{root}/stage/{name}").coalesce(1).write.mode("overwrite").parquet(f"{target}/{name}")


@pytest.fixture
def partitions(spark):
    """Set the number of shuffle partitions for the rest of a test."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", n)
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _lists(rows):
    return sorted((r.user_id, [(x.product_id, round(x.score, 9)) for x in r.recs]) for r in rows)


def test_rising_products_after_a_restart_and_redelivery(spark, small_dir, log_files, tmp_dir):
    src, ratings = f"{tmp_dir}/src", f"{small_dir}/product_ratings.parquet"
    for names in (["d", "b"], ["a", "c"]):  # later records first, then the others after a restart
        _feed(spark, log_files, names, src)
        rising_products.rising_products_stream(spark, src + "/*", ratings, f"{tmp_dir}/rising", max_files_per_trigger=1).awaitTermination()
    again = spark.read.parquet(f"{log_files}/stage/b").withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 1 HOUR"))
    again.write.parquet(f"{src}/again")
    rising_products.rising_products_stream(spark, src + "/*", ratings, f"{tmp_dir}/rising").awaitTermination()
    assert compare(rising_products.read_rising_products(spark, f"{tmp_dir}/rising"), small_dir, "rising_products_stream") is None
