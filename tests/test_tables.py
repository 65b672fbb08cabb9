"""Stored tables: schema binding, atomic replace and idempotent merges."""

import os

import pytest
from pyspark.sql import functions as F

from ratewise.plans import jobs
from ratewise.sources import tables


def test_read_table_rejects_type_change_and_missing_column(spark, tmp_dir):
    spark.createDataFrame([(1, 2, 3.0, 4)], "user_id int, product_id long, score double, ts long") \
        .write.parquet(f"{tmp_dir}/int_user")
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, f"{tmp_dir}/int_user", tables.RATING_SCHEMA)
    spark.createDataFrame([(1, 2, 3.0)], "user_id long, product_id long, score double") \
        .write.parquet(f"{tmp_dir}/no_ts")
    with pytest.raises(tables.SchemaMismatch):
        tables.read_table(spark, f"{tmp_dir}/no_ts", tables.RATING_SCHEMA)


def test_write_table_replaces_and_survives_a_failed_write(spark, tmp_dir):
    target = f"{tmp_dir}/recs"
    first = spark.createDataFrame([(1, [(2, 0.7)]), (3, None), (4, [])],
                                  "product_id long, recs array<struct<product_id:long,score:double>>")
    tables.write_table(first, target)
    tables.write_table(first, target)
    assert sorted(tables.read_current(spark, target).collect()) == sorted(first.collect())
    # A version folder whose write never committed is ignored by readers.
    spark.createDataFrame([(9, None)], "product_id long, recs array<struct<product_id:long,score:double>>") \
        .write.parquet(f"{target}/v-99999999999999999999-broken")
    os.remove(f"{target}/v-99999999999999999999-broken/_SUCCESS")
    assert sorted(tables.read_current(spark, target).collect()) == sorted(first.collect())


def test_load_ratings_rerun_adds_nothing(spark, small_dir, tmp_dir):
    lines = os.path.join(small_dir, "rating_lines.parquet")
    jobs.load_ratings(spark, lines, tmp_dir, drop_id="drop1")
    once = spark.read.parquet(f"{tmp_dir}/ratings").count()
    jobs.load_ratings(spark, lines, tmp_dir, drop_id="drop1")
    assert spark.read.parquet(f"{tmp_dir}/ratings").count() == once
    assert spark.read.parquet(f"{tmp_dir}/quarantine").where(F.col("reason").isNull()).count() == 0


def test_append_new_ratings_is_idempotent(spark, small_dir, tmp_dir):
    args = [os.path.join(small_dir, f) for f in ("product_ratings.parquet", "rating_lines.parquet",
                                                 "rating_log.parquet")]
    jobs.append_new_ratings(spark, *args, tmp_dir)
    first = sorted(tuple(r) for r in jobs.read_rating_store(spark, tmp_dir).collect())
    jobs.append_new_ratings(spark, *args, tmp_dir)
    assert sorted(tuple(r) for r in jobs.read_rating_store(spark, tmp_dir).collect()) == first


def test_publish_dataset_clusters_keys(spark, small_dir, tmp_dir):
    jobs.publish_dataset(spark, os.path.join(small_dir, "catalog_lines.parquet"),
                         os.path.join(small_dir, "rating_lines.parquet"), tmp_dir)
    ratings = tables.read_current(spark, f"{tmp_dir}/ratings")
    per_file = (ratings.withColumn("f", F.input_file_name()).groupBy("f")
                .agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi")).orderBy("lo").collect())
    assert all(a.hi <= b.lo for a, b in zip(per_file, per_file[1:]))
    summary = {r.table: r.rows for r in jobs.published_summary(spark, tmp_dir).collect()}
    assert summary["products"] > 0 and summary["ratings"] > 0


def test_load_products_writes_products_and_quarantine(spark, small_dir, tmp_dir):
    from ratewise.sources import catalog
    path = os.path.join(small_dir, "catalog_lines.parquet")
    jobs.load_products(spark, path, tmp_dir)
    lines = spark.read.parquet(path)
    products = tables.read_current(spark, f"{tmp_dir}/products", schema=tables.PRODUCT_SCHEMA)
    rejected = tables.read_current(spark, f"{tmp_dir}/catalog_quarantine")
    assert products.count() == catalog.parse_catalog(lines).count()
    assert products.count() + rejected.count() == lines.count()


def test_rating_statistics_tables(spark, small_dir, tmp_dir):
    from ratewise.operators import stats
    path = os.path.join(small_dir, "product_ratings.parquet")
    jobs.rating_statistics(spark, path, tmp_dir)
    counts = {r.product_id: r.value for r in tables.read_current(spark, f"{tmp_dir}/rating_counts").collect()}
    want = {r.product_id: r.rating_count for r in stats.rating_counts(spark.read.parquet(path)).collect()}
    assert counts == want
    monthly = tables.read_current(spark, f"{tmp_dir}/monthly_rating_counts")
    assert monthly.agg(F.sum("value")).first()[0] == spark.read.parquet(path).count()


def test_sql_over_rating_views(spark, small_dir):
    from ratewise.operators.views import MONTHLY_SATISFACTION_SQL, register_rating_views
    ratings = spark.createDataFrame([(1, 7, 5.0, 1577836800), (1, 8, 4.0, 1577836801), (2, 7, 1.5, 1577836802),
                                     (2, 7, 3.0, 1580515200)], "user_id long, product_id long, score double, ts long")
    register_rating_views(spark, ratings)
    assert spark.sql("SELECT count(*) FROM ratings").first()[0] == 4
    got = sorted(tuple(r) for r in spark.sql(MONTHLY_SATISFACTION_SQL).collect())
    assert got == [(202001, 3, 2, 2 / 3), (202002, 1, 1, 0.0)]


def test_drops_with_one_file_name_both_arrive(spark, tmp_dir):
    # Rating lines made up for the test.
    for folder, lines in (("d1", "1,10,4.0,1609459200\n2,10,3.0,1609459201"), ("d2", "3,11,5.0,1609459202")):
        os.makedirs(os.path.join(tmp_dir, folder))
        with open(os.path.join(tmp_dir, folder, "ratings.csv"), "w") as f:
            f.write(lines)
    empty = spark.createDataFrame([], "user_id long, product_id long, score double, ts long")
    empty.write.parquet(f"{tmp_dir}/none")
    spark.createDataFrame([], "seq long, arrived_at timestamp, value string").write.parquet(f"{tmp_dir}/log")
    os.makedirs(f"{tmp_dir}/merged/base/unfinished")  # what a killed first merge leaves
    for folder in ("d1", "d2", "d1", "d2"):
        drop = f"{tmp_dir}/{folder}/ratings.csv"
        jobs.load_ratings(spark, drop, f"{tmp_dir}/store")
        jobs.append_new_ratings(spark, f"{tmp_dir}/none", drop, f"{tmp_dir}/log", f"{tmp_dir}/merged")
    for found in (spark.read.parquet(f"{tmp_dir}/store/ratings"), jobs.read_rating_store(spark, f"{tmp_dir}/merged")):
        assert sorted(r["user_id"] for r in found.collect()) == [1, 2, 3]
