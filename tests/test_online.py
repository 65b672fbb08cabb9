"""The online score on a hand-worked case; all ratings and similarities are made up for the test."""

import pytest

from ratewise.operators import online

EDGES = [(1, 2, 0.9), (1, 3, 0.8), (1, 4, 0.7), (2, 5, 0.65), (2, 6, 0.7), (3, 4, 0.75), (3, 5, 0.39), (3, 6, 0.4)]
USER7 = [(7, 4, 2.0, 100), (7, 6, 3.0, 200), (7, 5, 4.0, 300), (7, 1, 5.0, 400)]
SCHEMA = "user_id long, product_id long, score double, ts long"


@pytest.fixture
def edges(spark):
    both = EDGES + [(b, a, s) for a, b, s in EDGES]
    return spark.createDataFrame(both, "product_id long, similar_id long, similarity double")


def _empty_store(spark):
    return spark.createDataFrame([], SCHEMA)


def _latest_list(spark, events, store, edges):
    rows = online.latest_recommendations(events, store, edges).collect()
    return {r.user_id: [(x.product_id, round(x.score, 6)) for x in r.recs] for r in rows}


@pytest.mark.parametrize("bucket_seconds", [None, 150])
def test_hand_worked_scores(spark, edges, bucket_seconds):
    events = spark.createDataFrame(USER7, SCHEMA)
    lists = online.event_recommendations(events, _empty_store(spark), edges, bucket_seconds=bucket_seconds)
    trigger = lists.where("ts = 400").first()
    assert [(x.product_id, round(x.score, 6)) for x in trigger.recs] == [(2, 3.367697), (3, 1.932303)]
    assert _latest_list(spark, events, _empty_store(spark), edges) == {7: [(2, 3.367697), (3, 1.932303)]}


def test_event_without_neighbours_empties_the_list(spark, edges):
    events = spark.createDataFrame(USER7 + [(7, 99, 4.0, 500)], SCHEMA)
    assert _latest_list(spark, events, _empty_store(spark), edges) == {7: []}
    assert online.flat_lists(online.latest_recommendations(events, _empty_store(spark), edges)).count() == 0


def test_old_rating_leaves_history_but_still_excludes(spark, edges):
    # 18 filler ratings on unrelated products push the oldest entry (product 2) out of the 21 newest.
    filler = [(7, 1000 + i, 1.0, 10 + i) for i in range(18)]
    events = spark.createDataFrame([(7, 2, 5.0, 1)] + filler + USER7, SCHEMA)
    hist = online.latest_histories(_empty_store(spark), events).first().history
    assert len(hist) == 21 and 2 not in [h.product_id for h in hist]
    recs = _latest_list(spark, events, _empty_store(spark), edges)[7]
    assert 2 not in [p for p, _ in recs]


def test_stored_ratings_count_whatever_their_time(spark, edges):
    store = spark.createDataFrame([(7, 3, 1.0, 10 ** 12)], SCHEMA)
    events = spark.createDataFrame(USER7, SCHEMA)
    recs = _latest_list(spark, events, store, edges)[7]
    assert 3 not in [p for p, _ in recs]


def test_sliding_history_equals_plain_window(spark):
    rows = [(u, p, float(p % 5), t) for u in (1, 2) for t, p in enumerate(range(60), start=1000)]
    rows += [(3, 1, 1.0, 5)]
    events = spark.createDataFrame(rows, SCHEMA)
    store = _empty_store(spark)
    a = online.event_histories(store, events, bucket_seconds=None).orderBy("user_id", "ts").collect()
    b = online.event_histories(store, events, bucket_seconds=7).orderBy("user_id", "ts").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert max(len(r.history) for r in a) == 21
