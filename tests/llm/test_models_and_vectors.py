import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm.folds import held_out
from ratewise.llm.inner_products import top_products
from ratewise.llm.language import identify_language, learn_profiles
from ratewise.llm.mixing import mix_documents, rake
from ratewise.llm.nearest_vectors import nearest_vectors
from ratewise.llm.toxicity import score_toxicity, train_toxicity
from ratewise.llm.vectors import usable_vectors

# Word lists made up for the tests.
MILD = ["river", "window", "paper", "garden", "music", "letter", "summer", "bread", "stone", "light"]
RUDE = ["blorg", "snarfel", "grumbat"]
TONGUES = {"aa": "kotamirelu", "bb": "wszbrtchya", "cc": "öäüeinschg"}


def test_toxicity_learns_the_words_and_their_forms(spark):
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        words = list(rng.choice(MILD, 40)) + ([rng.choice(RUDE) + rng.choice(["", "s", "ish"])] if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    rows += [(1000, None, 0.5), (1001, "", 0.5), (None, "river", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    scored = score_toxicity(docs, train_toxicity(docs, spark.createDataFrame(labels + [(2000, 1), (None, 0)], "doc_id long, toxic int")))
    assert scored.columns == ["doc_id", "text", "score"] and scored.count() == len(rows)
    truth = dict(labels)
    unseen = [(truth[r["doc_id"]], r["score"] >= 0.5) for r in scored.where(held_out()).collect() if r["doc_id"] in truth]
    assert len(unseen) > 80 and sum(a == b for a, b in unseen) >= 0.97 * len(unseen)
    scores = {r["doc_id"]: r["score"] for r in scored.where("doc_id >= 1000").collect()}
    assert scores[1000] == scores[1001] < 0.5


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    weights = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, weights).first()["score"] < 0.5


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        lang = list(TONGUES)[i % 3]
        words = ["".join(rng.choice(list(TONGUES[lang]), rng.integers(2, 8))) for _ in range(60)]
        rows.append((i, " ".join(words), lang if i % 10 else None))
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !?", "bb"), (1003, "kotami", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_language(docs, learn_profiles(docs)).collect()}
    assert all(found[i]["lang_pred"] == list(TONGUES)[i % 3] for i in range(300))
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in identify_language(docs, learn_profiles(docs.limit(0))).collect()} == {"und"}


def embeddings(spark, rng, count, size=16):
    vectors = rng.normal(size=(count, size)).round(3)
    vectors[::7] = vectors[0]  # many copies of one vector
    odd = [(9001, None), (9002, [0.0] * size), (9003, [None] + [1.0] * (size - 1)), (9004, [float("nan")] * size), (9005, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    return vectors, spark.createDataFrame(rows, "id long, embedding array<double>")


def test_nearest_vectors_find_most_neighbours(spark):
    vectors, table = embeddings(spark, np.random.default_rng(3), 1500)
    usable = usable_vectors(table, "id", "embedding", allow_zero=False)
    assert usable.count() == 1500
    found = nearest_vectors(usable, usable.where("vec_id % 50 = 0"), k=10, least_rows=100, block_rows=200).collect()
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], [distance[v] for _, v, _ in own])
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(1500), distance))[:10]) & {v for _, v, _ in own})
    assert hits >= 0.9 * 300


def test_top_products_are_exact(spark):
    vectors, table = embeddings(spark, np.random.default_rng(4), 900)
    whole = usable_vectors(table, "id", "embedding", allow_zero=True).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    assert whole.count() == 901
    found = top_products(whole, whole.where("vec_id % 50 = 0"), k=5, seed_rows=64, block_rows=100).collect()
    data = np.floor(np.vstack([vectors, np.zeros(16)]) * 256).astype(np.int64)
    ids = np.array([*range(900), 9002])
    for query in range(0, 900, 50):
        scores = data @ data[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(n + 1, ids[i], scores[i]) for n, i in enumerate(best)]


def test_searches_over_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, vector array<double>")
    for search in (nearest_vectors, top_products):
        assert [(r["query_id"], r["vec_id"]) for r in search(table, table.where("vec_id = 0")).collect()] == [(0, 1)]
        assert search(table.limit(0), table.limit(0)).count() == 0


def test_raked_weights_meet_all_targets(spark):
    rng = np.random.default_rng(5)
    cells = [(s, lang, t, int(rng.integers(10, 2000))) for s in "xyz" for lang in ("en", "de", "") for t in ("a", "b")]
    targets = {"source": {"x": 0.2, "y": 0.3, "z": 0.5}, "lang": {"en": 0.5}, "topic": {"a": 0.4, "b": 0.6}}
    rows = rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), targets).toPandas()
    for name, shares in targets.items():
        sums = rows.groupby(name)["weight"].sum() / rows["tokens"].sum()
        for value, share in shares.items():
            assert abs(sums[value] - share) < 0.01


def test_sampled_tokens_meet_the_targets_when_a_cell_is_too_small(spark):
    sizes = {("a", "en"): 10_000, ("a", "de"): 10_000, ("b", "en"): 18_000, ("b", "de"): 2_000}
    rows = [(f"{source}{lang}{i}", "word", source, lang) for (source, lang), n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string, lang string")
    mixed = mix_documents(docs, {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.5, "de": 0.5}}, keep=0.55).toPandas()
    assert abs(len(mixed) - 22_000) < 400
    for name in ("source", "lang"):
        assert (abs(mixed[name].value_counts(normalize=True) - 0.5) < 0.01).all()


def test_a_target_that_cannot_be_met_is_reported(spark, caplog):
    cells = spark.createDataFrame([("x", "en", "a", 700), ("y", "en", "a", 200), ("z", "en", "a", 100)], "source string, lang string, topic string, tokens long")
    kept = {r["source"]: r["weight"] for r in rake(cells, {"source": {"x": 0.4, "y": 0.2, "z": 0.4}}, keep=0.5).collect()}
    assert kept == pytest.approx({"x": 800 / 3, "y": 400 / 3, "z": 100}, rel=0.01)
    assert "source 'z' gets 20.0% of the kept tokens; its target of 40.0% can't be met" in caplog.text


def test_mix_reduces_a_large_source_and_keeps_columns(spark):
    rows = [(i, f"text number {i}", "big" if i % 10 else "small", None if i % 4 else "en", 3) for i in range(4000)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    mixed = mix_documents(docs, keep=0.5)
    found = mixed.groupBy("source").count().toPandas().set_index("source")["count"]
    assert mixed.columns == ["doc_id", "text", "source", "lang", "topic", "tokens", "chance"]
    assert found["small"] >= 390 and 1400 < found["big"] < 1900
    assert mix_documents(docs.limit(0)).count() == 0
