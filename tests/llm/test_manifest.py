"""Proofs of the dataset manifest against trees built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ratewise.llm.manifest import folded_root, proof_digest, row_digest, with_proofs


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf its siblings from the bottom up."""
    siblings, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(places):
            siblings[i] += [leaves[at ^ 1]] if at ^ 1 < len(leaves) else []
        leaves = [digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
        places = [at // 2 for at in places]
    return leaves[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 1, "b": 8, "é": 5}, {"a": 1024, "b": 1025, "c": 2051}])
def test_proofs_equal_plain_tree(spark, sizes):
    rows = [(100 * i, group, f"{group} {i}") for group, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "id long, lang string, root string").withColumn("leaf", row_digest(F.col("id"), F.col("root")))
    got = {(r.lang, r.id): r for r in with_proofs(leaves, "lang", "id", "leaf").select(
        "*", proof_digest(F.col("proof")).alias("way"), folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()}
    assert len(got) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    plain = {g: [digest(f"{len(str(100 * i))}:{100 * i}", f"{len(f'{g} {i}'.encode())}:{g} {i}") for i in range(sizes[g])] for g in groups}
    built = {g: tree(plain[g]) for g in groups}
    root, tops = tree([built[g][0] for g in groups])
    for g, top in zip(groups, tops):
        for i, siblings in enumerate(built[g][1]):
            row = got[g, 100 * i]
            assert (row.leaf, row.subroot, row.root, row.folded) == (plain[g][i], built[g][0], root, root)
            assert row.way == digest(*siblings, *top)


def test_tampering_shows_and_odd_rows_have_a_place(spark):
    rows = [(None, None, None), (1, "x", None), (1, "x", None), (2, "x", "")]  # null and repeated ids, null and empty texts
    leaves = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    proved = with_proofs(leaves, "lang", "id", "leaf")
    assert proved.where(folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4
    assert proved.where(folded_root(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0
    assert {r.leaf for r in proved.where("id is null").collect()} == {digest("--")}
    assert with_proofs(leaves.limit(0), "lang", "id", "leaf").count() == 0
