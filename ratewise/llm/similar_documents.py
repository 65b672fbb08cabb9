"""Groups of documents whose sets of word shingles are nearly equal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.runs import Comparer, links_within_runs
from ratewise.llm.storage import saved
from ratewise.llm.text_buffer import join_texts, mix, ranges, sequence_hashes, slices, span_hasher

#: Minima of a set under so many hash functions. Two sets agree in each with a chance equal to their similarity.
MINIMA = 32
#: So many of them are looked up; with a similarity of 0.8, all of them miss in 2 of 10**10 cases.
LOOKED_UP = 14
#: Documents that agree in fewer minima aren't compared: at a similarity of 0.8, one pair in 10**6 does.
LEAST_AGREEING = 14
#: Documents per group of the token-group matrix.
GROUP = 32


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 64-bit hashes, sorted within each text, and where each text's begin.

    Words lie between blanks, and A to Z count as a to z. A text with fewer than ``width`` words has one shingle with all of them.
    """
    data, offsets = join_texts([t.encode("utf-8", "replace") for t in texts])
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    words = span_hasher(data)(starts, ends)
    row = np.searchsorted(offsets, starts, side="right") - 1
    last = np.searchsorted(row, row, side="right")  # after the last word of the same text
    first = np.searchsorted(row, row, side="left")
    at = np.arange(len(words))
    whole = (at + width <= last) | ((at == first) & (last - first < width))
    shingles = sequence_hashes(words, at[whole], np.minimum(at[whole] + width, last[whole]))
    row = row[whole]
    order = np.lexsort((shingles, row))
    shingles = shingles[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def shingle_table(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles``, ``node`` (a hash of the whole set), ``minima`` to look up and a short ``sketch`` of all minima."""
    salts = np.random.default_rng(3).integers(1, 1 << 63, MINIMA, np.uint64) | np.uint64(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                shingles, bounds = shingle_sets(texts, width)
                sizes = np.diff(bounds)
                some, begin = sizes > 0, bounds[:-1][sizes > 0]
                minima = np.zeros((len(texts), MINIMA), np.uint64)
                for i, salt in enumerate(salts):
                    if len(begin):
                        minima[some, i] = np.minimum.reduceat((shingles ^ (shingles >> np.uint64(29))) * salt, begin)
                minima = mix(minima + np.arange(MINIMA, dtype=np.uint64))
                node = sequence_hashes(shingles, bounds[:-1], bounds[1:])
                sketch = np.ascontiguousarray(minima.astype(np.uint16))
                looked_up = np.ascontiguousarray(minima[:, :LOOKED_UP]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(sizes), pa.array(node.view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(looked_up.ravel()), LOOKED_UP).cast(pa.list_(pa.int64())),
                     pa.array([x.tobytes() for x in sketch], pa.binary())], ["key", "n_shingles", "node", "minima", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        read, f"key {kind}, n_shingles long, node long, minima array<long>, sketch binary")


def _minima_agree(marks: pa.Array) -> Comparer:
    sketches = np.frombuffer(b"".join(marks.to_pylist()), np.uint16).reshape(len(marks), MINIMA)
    return lambda at, others: (sketches[others] == sketches[at]).sum(axis=1) >= LEAST_AGREEING


class TokenGroupMatrix:
    """Finds the sets that are similar to one set without reading most of the others.

    Sets are grouped with those that begin alike, and each group stores the union of its tokens. A set can't share more tokens
    with a member than with the union, so only groups whose union shares enough are opened. Members of
    a group of near copies have most tokens in common, which makes the union hardly longer than one of them.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        order = sorted(range(len(sets)), key=lambda i: sets[i][:4].tolist())
        self.group = np.empty(len(sets), np.int64)
        self.group[order] = np.arange(len(sets)) // GROUP
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        names, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(names), bool)
        cells = np.unique(np.repeat(self.group, self.sizes) * len(names) + self.tokens)
        self.union = cells % len(names)
        self.begins = np.flatnonzero(np.diff(cells // len(names), prepend=-1))
        self.least = np.full(len(self.begins), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.group, self.sizes)

    def __call__(self, at: int, others: np.ndarray) -> np.ndarray:
        """Which of the other sets share at least ``percent`` percent of the joint tokens."""
        own = self.tokens[self.starts[at]:self.starts[at] + self.sizes[at]]
        self.marked[own] = True
        bound = np.add.reduceat(self.marked[self.union], self.begins, dtype=np.int64)
        opened = (100 + self.percent) * bound >= self.percent * (len(own) + self.least)
        out = np.zeros(len(others), bool)
        look = np.flatnonzero(opened[self.group[others]])
        if len(look):
            sizes = self.sizes[others[look]]
            hits = self.marked[self.tokens[ranges(self.starts[others[look]], sizes)]]
            shared = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
            out[look] = 100 * shared >= self.percent * (len(own) + sizes - shared)
        self.marked[own] = False
        return out


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of each row: the smallest key that links of similar texts lead to.

    Two texts link when their sets of ``width``-word shingles share at least ``percent`` percent of their union (80 or more).
    Null texts and those without words have no shingles and link with nothing. Keys are numbers; equal keys fall in one component
    only if their texts link. Other columns are left out.

    Equal sets are treated as one. Sets that agree in a minimum are candidates; candidates that agree in many form clusters, and the true
    similarity decides within each cluster, through a token-group matrix.
    """
    if percent < 80:
        raise ValueError("the candidate search needs a similarity of 80 percent or more")
    rows = saved(shingle_table(docs, width, key, text), "shingles")
    sets = rows.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("minima").alias("minima"), F.first("sketch").alias("sketch"))
    looked_up = sets.select(F.explode("minima").alias("block"), "node", "sketch")
    clusters = connected_components(links_within_runs(looked_up, "block", "sketch", _minima_agree))
    members = sets.select("node", "key").join(clusters, "node").select("key", "node", "component")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(2)):
                shingles, bounds = shingle_sets(texts, width)
                found = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(first, len(texts)) for i in (0, 1)), pa.array(found, pa.binary())], ["node", "component", "shingles"])

    def matrix(marks: pa.Array) -> Comparer:
        return TokenGroupMatrix([np.frombuffer(x.as_buffer(), np.uint64) for x in marks], percent)

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(members, "key").select("node", "component", "text")
    opened = texts.mapInArrow(read, "node long, component long, shingles binary")
    groups = connected_components(links_within_runs(opened, "component", "shingles", matrix, most_rows=4096))
    classes = sets.select("node", "key").join(groups, "node", "left").select("node", "key", F.coalesce("component", "node").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("key").alias("component_id"))
    named = classes.join(smallest, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of each other: 85 percent of their four-word shingles in common."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, percent=85)
