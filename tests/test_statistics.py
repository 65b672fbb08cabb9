"""Rankings and counts over a few made-up ratings; the first two straddle midnight UTC on 1 February 2024."""

import pytest

from ratewise.operators import stats

ROWS = [(1, 10, 5.0, 1706745599), (2, 10, 3.0, 1706745600), (1, 10, 4.0, 1706745601), (2, 20, 2.0, 1706745600)]


@pytest.fixture
def ratings(spark):
    return spark.createDataFrame(ROWS, "user_id long, product_id long, score double, ts long")


def test_rating_counts_least_rated_first(ratings):
    assert [tuple(r) for r in stats.rating_counts(ratings).collect()] == [(20, 1), (10, 3)]


def test_monthly_counts(ratings):
    assert [tuple(r) for r in stats.monthly_rating_counts(ratings).collect()] == [
        (10, 2, 202402), (20, 1, 202402), (10, 1, 202401)]
    shanghai = stats.monthly_rating_counts(ratings, tz="Asia/Shanghai").collect()
    assert {r.year_month for r in shanghai} == {202402}


def test_average_scores(ratings):
    assert [tuple(r) for r in stats.average_scores(ratings).collect()] == [(10, 4.0), (20, 2.0)]


def test_year_month_edges(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 0), (1, 1, 1.0, 253402300799), (1, 1, 1.0, 253402300800),
                                (1, 1, 1.0, 1608766637162)], "user_id long, product_id long, score double, ts long")
    assert [r.year_month for r in stats.with_year_month(df).orderBy("ts").collect()] == [197001, 999912, None, None]


def test_rating_statistics_long_form(ratings):
    got = {(r.statistic, r.product_id, r.year_month): r.value for r in stats.rating_statistics(ratings).collect()}
    assert got == {("count", 10, None): 3.0, ("count", 20, None): 1.0,
                   ("monthly_count", 10, 202401): 1.0, ("monthly_count", 10, 202402): 2.0,
                   ("monthly_count", 20, 202402): 1.0,
                   ("average", 10, None): 4.0, ("average", 20, None): 2.0}


def test_user_activity_and_latest_pair(ratings):
    act = {r.user_id: tuple(r)[1:] for r in stats.user_activity(ratings).collect()}
    assert act == {1: (2, 1, 4.5, 1706745599, 1706745601), 2: (2, 2, 2.5, 1706745600, 1706745600)}
    latest = {(r.user_id, r.product_id): (r.score, r.ts, r.rating_count)
              for r in stats.latest_score_per_pair(ratings).collect()}
    assert latest[(1, 10)] == (4.0, 1706745601, 2)


def test_statistics_read_the_store_once(spark, small_dir):
    plan = stats.rating_statistics(spark.read.parquet(f"{small_dir}/product_ratings.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1
