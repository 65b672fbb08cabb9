"""Token files against the tokenizer library, as an exact round trip."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratewise.llm.token_counts import word_tokenizer
from ratewise.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(word_tokenizer())


def read(spark, folder):
    return sorted(((r.key, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in read_token_files(spark, folder, rows_per_batch=3).collect()),
                  key=lambda r: r[1])


def test_files_hold_all_ids_in_order_of_keys(spark, tmp_dir, library):
    texts = ["one two three", "", None, "Été: 1,234 don't", "漢字 and emoji 🙂", "word " * 30_000, "x" * 5000, "one two three"]
    rows = [(i * 7 % 8 - 3, t, "extra") for i, t in enumerate(texts)] + [(None, "no key", None), (2, "same key", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    write_token_files(docs, f"{tmp_dir}/set", word_tokenizer())
    got, start = read(spark, f"{tmp_dir}/set"), 0
    assert [k for k, _, _ in got] == sorted((k for k, _, _ in rows), key=lambda k: (k is not None, k))
    for _, begin, ids in got:
        assert begin == start
        start += len(ids)
    want = sorted([k or -99, library.encode(t or "", add_special_tokens=False).ids + [1]] for k, t, _ in rows)
    assert sorted([k or -99, ids] for k, _, ids in got) == want


def test_documents_of_small_tables(spark, tmp_dir, small_dir, library):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    write_token_files(docs, f"{tmp_dir}/set", word_tokenizer())
    want = [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.orderBy("doc_id").collect()]
    assert [(k, ids) for k, _, ids in read(spark, f"{tmp_dir}/set")] == want


def test_no_documents(spark, tmp_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_dir}/set", word_tokenizer())
    assert read(spark, f"{tmp_dir}/set") == []
