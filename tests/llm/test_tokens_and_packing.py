import os
import weakref
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratewise.llm import worker_memory
from ratewise.llm.bpe_transducer import WordTransducer
from ratewise.llm.packing import pack, plan_windows, token_pieces
from ratewise.llm.token_counts import count_tokens, word_tokenizer

# Texts made up for the tests.
TEXTS = [
    "The quick brown fox, it's 42 years old!", "", None, "don't 'S'so we'll’re \"'s\"", "Ünïcödé ÉCOLE straße ½ x²",
    "İstanbul ΣΑΣ <|endoftext|> after", "日本語のテキスト", "\x00\x01 tab\tline\nfeed\x0b\x0c\r", "a" * 3000 + " " + "xyz" * 900,
    "under\u0085line   blank", "....'s !!! 1234567890", "counterrevolutionaries antidisestablishmentarianism " * 60, " ",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_tokenizer())


def test_transducer_gives_the_librarys_ids(library):
    transducer = WordTransducer(word_tokenizer())
    texts = [t or "" for t in TEXTS]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in transducer.encode(texts)] == expected
    assert transducer.count(texts).tolist() == [len(x) for x in expected]
    assert transducer.count([]).tolist() == []
    assert transducer.count(["", " \n"]).tolist() == [0, 0] and [len(x) for x in transducer.encode(["", "b" * 900])][0] == 0


def test_transducer_on_random_words(library):
    rng = np.random.default_rng(1)
    letters = np.array(list("etaoinshrdlcuéü'-9 "))
    texts = ["".join(rng.choice(letters, 400)) for _ in range(50)]
    found = WordTransducer(word_tokenizer()).encode(texts)
    assert [x.tolist() for x in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_new_transducer_is_built_when_its_states_run_out(library, monkeypatch):
    transducer = WordTransducer(word_tokenizer())
    monkeypatch.setattr(transducer, "memory", transducer.memory + [()] * ((1 << 18) - len(transducer.memory)))
    assert transducer.count(["unheard words"]).tolist() == [len(library.encode("unheard words").ids)]
    assert len(transducer.memory) < 10


def test_count_tokens_keeps_every_row(spark, library):
    rows = [(i % 4 if i != 3 else None, t, 7) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(tuple(r) for r in count_tokens(docs, word_tokenizer()).fillna(-1).collect())
    assert found == sorted((-1 if k is None else k, len((t or "").encode()), len(library.encode(t or "").ids)) for k, t, _ in rows)
    assert count_tokens(docs.limit(0), word_tokenizer()).count() == 0


def fewest_windows(counts, capacity):
    """A number of windows that no packing can do without.

    Pieces longer than half a window lie in windows of their own. Pieces of ``short`` or more don't fit beside those longer than ``capacity - short``.
    """
    def needed(short):
        own = {n: c for n, c in counts.items() if n > capacity / 2}
        room = sum((capacity - n) * c for n, c in own.items() if n <= capacity - short)
        others = sum(n * c for n, c in counts.items() if short <= n <= capacity / 2)
        return sum(own.values()) + max(0, -(-(others - room) // capacity))
    return max(map(needed, range(capacity // 2 + 1)))


def test_plan_fills_windows_and_uses_every_piece_once():
    rng = np.random.default_rng(2)
    counts = {int(n): int(c) for n, c in zip(rng.integers(1, 101, 60), rng.integers(1, 50, 60))}
    plan = plan_windows(counts, 100)
    used = {}
    for windows, filling in plan:
        assert sum(n * times for n, times in filling.items()) <= 100
        for n, times in filling.items():
            used[n] = used.get(n, 0) + windows * times
    assert used == counts
    assert sum(w for w, _ in plan) <= 1.01 * fewest_windows(counts, 100)


def test_plan_finds_an_exact_filling():
    assert plan_windows({60: 1, 33: 1, 27: 1, 13: 1, 50: 2}, 100)[0] == (1, {60: 1, 27: 1, 13: 1})
    assert plan_windows({}, 100) == []


def test_packed_pieces_are_whole_and_gapless(spark, library):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(100 + i, "same words again and again") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    placed = [r.asDict() for r in pack(token_pieces(docs, word_tokenizer(), window=64), window=64, rows_per_group=4).collect()]
    by_doc, by_sequence = {}, {}
    for r in placed:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for doc_id, text in rows:
        pieces = sorted(by_doc[doc_id], key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["token_ids"]) for r in pieces), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r["length"] for r in placed) // 64) + 2


def test_pack_leaves_out_impossible_lengths(spark):
    pieces = spark.createDataFrame([(1, 5, "x"), (2, None, "x"), (3, 0, "x"), (4, 99, "x")], "id int, length long, offset string")
    found = {r["id"]: r["sequence_id"] for r in pack(pieces, window=10).collect()}
    assert found == {1: 0, 2: None, 3: None, 4: None}
    assert pack(pieces.limit(0), window=10).count() == 0


def test_checksum_of_ids(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    row = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).selectExpr("crc32(token_ids) c", "token_ids").first()
    assert row["c"] == zlib.crc32(bytes(row["token_ids"]))


def test_a_worker_keeps_one_large_object_and_lets_it_go():
    class Table:
        pass

    first = worker_memory.kept("first", Table)
    assert worker_memory.kept("first", Table) is first
    left = weakref.ref(first)
    del first
    second = weakref.ref(worker_memory.kept("second", Table))
    assert left() is None and second() is not None
    worker_memory.release()
    assert second() is None
