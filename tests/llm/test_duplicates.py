import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratewise.llm.components import connected_components
from ratewise.llm.repeated_passages import remove_repeated_passages
from ratewise.llm.runs import links_within_runs
from ratewise.llm.similar_documents import TokenGroupMatrix, similar_documents

WORDS = np.array([f"w{i:03d}" for i in range(600)])


def prose(rng, words):
    """Invented text of so many words."""
    return " ".join(rng.choice(WORDS, words))


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 2), (2, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 260)]}, 2: 2, 300: 2}


def test_runs_are_the_same_when_large_blocks_are_cut(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i % 3 == 0), i, int(x)) for i, x in enumerate(rng.integers(0, 1 << 10, 300))]

    def close(marks):
        values = marks.to_numpy()
        return lambda at, others: np.bitwise_count(values[others] ^ values[at]) <= 1

    small = spark.createDataFrame([(i // 4, i, bytes([int(x)])) for i, x in enumerate(rng.integers(0, 8, 400))], "block long, node long, mark binary")
    bits = lambda marks: close(pa.array(np.frombuffer(b"".join(marks.to_pylist()), np.uint8)))
    groups = {frozenset(map(tuple, connected_components(links_within_runs(small, "block", "mark", bits, at_once=n)).collect())) for n in (1, 4, 9)}
    assert len(groups) == 1 and len(min(groups)) > 50
    table = spark.createDataFrame(rows, "block long, node long, mark long")
    whole, cut = (
        {tuple(r) for r in connected_components(links_within_runs(table, "block", "mark", close, most_rows=n)).collect()} for n in (1000, 40))
    assert whole == cut and len(whole) > 100


def similar_by_definition(texts, width, percent):
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    smallest = list(range(len(texts)))
    for _ in texts:
        before = list(smallest)
        for i, j in combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                smallest[i] = smallest[j] = min(smallest[i], smallest[j])
        if before == smallest:
            return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, smallest))}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_similar_documents_match_the_definition(spark, width, percent):
    rng = np.random.default_rng(width)
    texts = [None, "", " \n", "one", "One", "one two", "ÉTÉ chaud", "été chaud"]
    for _ in range(8):
        base = prose(rng, 120).split()
        for edits in (0, 0, 1, 2, 3, 4, 6):
            copy = list(base)
            for at in rng.integers(0, 120, edits):
                copy[at] = "changed"
            texts.append(" ".join(copy).upper() if edits == 2 else " ".join(copy))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs, width, percent).collect()}
    assert found == similar_by_definition(texts, width, percent)
    assert similar_documents(docs.limit(0), width, percent).count() == 0


def test_token_group_matrix_finds_all_similar_sets():
    rng = np.random.default_rng(8)
    bases = [rng.choice(10_000, 60, replace=False) for _ in range(5)]
    sets = [np.unique(np.append(rng.choice(bases[i % 5], 56, replace=False), rng.integers(0, 10_000, 3))).astype(np.uint64) for i in range(200)]
    matrix, everyone = TokenGroupMatrix(sets, 80), np.arange(200)
    for at in range(0, 200, 17):
        expected = [100 * len(np.intersect1d(sets[at], s)) >= 80 * len(np.union1d(sets[at], s)) for s in sets]
        assert matrix(at, everyone).tolist() == expected


def kept_by_definition(texts, length):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((np.frombuffer(t, np.uint8)[~gone].tobytes(), len(t), int(gone.sum()), spans))
    return out


def test_repeated_passages_match_the_definition(spark):
    rng = np.random.default_rng(3)
    shared = prose(rng, 70)
    texts = [None, "", "short", "a" * 500, "b" * 200, "b" * 199, shared, shared, "é" * 150]
    for i in range(25):
        cut = int(rng.integers(0, 150))
        texts.append(prose(rng, int(rng.integers(5, 60))) + (shared[cut:] if i % 2 else shared[:-cut or None]) + prose(rng, 20))
    texts.append(texts[-1] + texts[-1])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(6)
    found = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeated_passages(docs).collect()}
    assert found == dict(enumerate(kept_by_definition([(t or "").encode() for t in texts], 200)))
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, length=50)


def distance_by_definition(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row = row, [i]
        for j, b in enumerate(y, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]
