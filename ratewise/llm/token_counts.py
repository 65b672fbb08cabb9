"""Token counts of whole texts from a compiled finite-state tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.bpe_transducer import load_transducer
from ratewise.llm.text_buffer import slices


def word_tokenizer() -> str:
    """The lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of each row's text, without special tokens around it.

    ``tokenizer`` is the path of a word-level BPE vocabulary file, readable on every executor.
    Null texts count as empty. Repeated and null keys keep a row each; other columns are left out.
    Rows are counted where they are read: nothing is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(tokenizer)
        for batch in batches:
            texts = batch.column(1)
            tokens = [transducer.count(part) for _, part in slices(texts, 1 << 20)]
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(np.concatenate([np.zeros(0, np.int64), *tokens]))],
                [key, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key), F.col(text).cast("string"))
    return rows.mapInArrow(count, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, word_tokenizer()).withColumn("over_limit", F.col("n_tokens") > 2048)
