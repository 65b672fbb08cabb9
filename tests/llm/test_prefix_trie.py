"""The conversation trie against one built from all beginnings. All chat turns here are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from ratewise.llm.prefix_trie import Parentheses, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows, everyone=()):
    convs = {c: [] for c in everyone}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn is not None, turn, role or "", text or ""))
    members, ends = {}, {}
    for conv, turns in convs.items():
        way = tuple((role, text) for _, _, role, text in sorted(turns, key=lambda t: (t[0], t[1] or 0, t[2], hashlib.md5(f"{len(t[2].encode())}:{t[2]}{t[3]}".encode()).hexdigest())))
        for depth in range(len(way) + 1):
            members.setdefault(way[:depth], []).append(conv)
        ends.setdefault(way, []).append(conv)
    children = {w: [x for x in members if len(x) == len(w) + 1 and x[:len(w)] == w] for w in members}

    def below(way):
        return [way] + [x for child in children[way] for x in below(child)]

    return sorted((min(m), len(w), min(members[w[:-1]]) if w else None, len(m), len(children[w]), sum(not children[x] for x in below(w)),
                   sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(w) if x),
                   hashlib.sha256(",".join(map(str, sorted(ends.get(w, [])))).encode()).hexdigest()) for w, m in members.items())


def key(row):
    return row[:2]


@pytest.mark.parametrize("most_turns", [1, 40, 200_000])
def test_equals_plain_trie(spark, most_turns):
    rng = random.Random(most_turns)
    rows = []
    for conv in range(150):
        hot = conv % 3 == 0  # a third of the conversations are equal
        for turn in range(4 if hot else rng.randrange(1, 7)):
            rows.append((conv * 7 % 151, turn, "user" if turn % 2 == 0 else "assistant", "same" if hot else rng.choice(["a", "é", "same", ""])))
    rng.shuffle(rows)
    everyone = [999, 5]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in everyone], "conv_id long"), most_turns)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_trie(rows, everyone), key=key)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "long " * 20_000), (2, None, "", ""), (2, 0, "user", "x"), (2, 0, "user", "x"), (3, 0, "us", "erx")]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody's")], SCHEMA)
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=key) == sorted(plain_trie(rows), key=key)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_find_close_over_many_blocks():
    rng, depths = np.random.default_rng(3), [0]
    for _ in range(5000):  # long ways down and far jumps back
        depths.append(int(rng.integers(1, depths[-1] + 2)) if rng.random() < 0.05 else depths[-1] + 1)
    depths = np.array(depths)
    ends = [next((j for j in range(i + 1, len(depths)) if depths[j] <= depths[i]), len(depths)) for i in range(len(depths))]
    tree = Parentheses(depths)
    assert tree.ends.tolist() == ends
    assert tree.parents[1:].tolist() == [max(j for j in range(max(0, i - 5000), i) if depths[j] == depths[i] - 1) for i in range(1, len(depths))]
