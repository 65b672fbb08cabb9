"""Removal of passages that occur more than once in a corpus, wherever they begin.

A passage repeats if its first ``length`` bytes, a suffix of some text cut at that depth, are equal to those of
another suffix. Suffixes are sorted no deeper than that, and by most significant digit first: a digit tells which bucket
a suffix belongs to, each bucket is sorted on its own, and equal neighbours are the repeats.

Sorting every suffix would move many times the corpus. Three things keep the passes small:

* Every window of ``length`` bytes has an anchor, the seed inside it with the smallest hash. Equal windows have equal
  anchors, so only windows whose anchor occurs elsewhere go on to the next pass.
* Neighbouring windows share an anchor. If the whole stretch that they cover occurs elsewhere, so does each of them. Windows
  are sorted one by one only where an anchor has different surroundings, which is at the edges of repeated passages.
* Texts are handled in blocks, and a block sends each key once. However often a passage occurs, its bucket gets one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.storage import saved
from ratewise.llm.text_buffer import join_texts, mix, ranges, slices, span_hasher

BLOCK_BYTES = 2 << 20
SEED_BYTES = 100
#: Keys of stretches are told apart from those of anchors.
STRETCH = np.uint64(0x5851F42D4C957F2D)


def text_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The texts in compressed blocks: ``block``, ``keys`` of its rows and ``data``, the texts with a line feed after each and their sizes."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in slices(batch.column(1), BLOCK_BYTES):
                table = pa.table({"text": pa.array([t.encode("utf-8", "replace") for t in texts], pa.large_binary())})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_table(table)
                keys = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), keys), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    ["block", "keys", "data"])
                number += 1

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(gather, f"block long, keys array<{kind}>, data binary")


def _texts(data: pa.Scalar) -> list[bytes]:
    return pa.ipc.open_stream(data.as_buffer()).read_all()["text"].to_pylist()


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor: first and last window start, key of the anchor and key of the stretch."""
    empty = np.zeros(0, np.int64)
    if len(data) <= length:
        return empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    hashes = span_hasher(data)
    places = np.arange(len(data) - SEED_BYTES + 1)
    seeds = hashes(places, places + SEED_BYTES)
    bits = np.uint64(int(len(data)).bit_length())
    least = seeds >> bits << bits | places.astype(np.uint64)  # the leftmost of equal seeds wins
    width, seen = length - SEED_BYTES + 1, 1
    while seen < width:
        step = min(seen, width - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.diff(offsets) - 1
    ends = np.repeat(offsets[:-1] + sizes - length, np.diff(offsets))[:len(anchor)]
    valid = np.arange(len(anchor)) <= ends
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[valid[first]], last[valid[first]]
    # A text that ends and one that begins may share an anchor only if a window covered both, which none does.
    seed = seeds[anchor[first]]
    whole = mix(hashes(first, last + length) * STRETCH + (anchor[first] - first).astype(np.uint64))
    return first, last, seed, whole


def _send(block: int, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A block's distinct keys, sorted and cut by bucket, and how often the block has each."""
    keys, times = np.unique(keys, return_counts=True)
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array(np.full(len(used), block)), *_cut(keys, times, cuts[used], cuts[used + 1])], ["bucket", "block", "found", "times"])


def _cut(keys: np.ndarray, times: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[pa.Array]:
    ranges = list(zip(starts.tolist(), stops.tolist()))
    return [pa.array([values[a:b].tobytes() for a, b in ranges], pa.binary()) for values in (keys, times.astype(np.uint32))]


def _repeated(sent: DataFrame) -> DataFrame:
    """For each block, those of its keys that the corpus has twice or more, and how often: ``block``, lists ``found`` and ``times``."""
    def sort(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["found"]]
        keys, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        times = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["times"]])
        order = np.argsort(keys, kind="stable")
        group = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
        total = np.empty(len(keys), np.int64)
        total[order] = np.bincount(group, times[order])[group]
        hits = np.flatnonzero(total > 1)
        cuts = np.searchsorted(owner[hits], np.arange(len(parts) + 1))
        return pa.table([table["block"], *_cut(keys[hits], total[hits], cuts[:-1], cuts[1:])], ["block", "found", "times"])

    back = sent.groupBy("bucket").applyInArrow(sort, "block long, found binary, times binary")
    return back.groupBy("block").agg(F.collect_list(F.struct("found", "times")).alias("repeated"))


def _total(keys: np.ndarray, repeated: pa.Scalar) -> np.ndarray:
    """How often the corpus has each key, by what the sort gave back; 0 for those that it has once."""
    if not repeated.is_valid or not len(repeated.values):
        return np.zeros(len(keys), np.int64)
    known, times = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in repeated.values.field(name)])
                    for name, kind in (("found", np.uint64), ("times", np.uint32)))
    if not len(known):
        return np.zeros(len(keys), np.int64)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
    return np.where(known[at] == keys, times[at].astype(np.int64), 0)


def _windows(runs: pa.Scalar) -> np.ndarray:
    """All window starts of the given runs."""
    first, last = np.frombuffer(runs.as_buffer(), np.int64).reshape(2, -1)
    return ranges(first, last - first + 1)


def _each_row(function: Callable, schema: str) -> Callable[[DataFrame], DataFrame]:
    """Apply a function to one block at a time; it yields the record batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from function(**{name: batch.column(name)[i] for name in batch.schema.names})

    return lambda rows: rows.mapInArrow(run, schema)


def remove_repeated_passages(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's text without the bytes of any passage of ``length`` bytes that also starts anywhere else.

    Gives the key, ``kept`` (the remaining bytes, binary, as a cut may split a character), ``n_bytes``, ``n_removed``
    and ``n_spans``, the number of maximal removed runs. All occurrences go, the first one too, and passages are judged on the
    text as it came. Null counts as empty. Rows with equal or null keys are texts of their own; other columns are left out.
    """
    if length <= SEED_BYTES:
        raise ValueError(f"passages of more than {SEED_BYTES} bytes are needed")
    blocks = saved(text_blocks(docs, key, text), "text_blocks")
    buckets = max(16, blocks.count() // 8)

    def send_stretches(block: pa.Scalar, data: pa.Scalar) -> Iterator[pa.RecordBatch]:
        _, _, seed, whole = stretches(*join_texts(_texts(data)), length)
        if len(seed):
            yield _send(block.as_py(), np.concatenate([seed, whole]), buckets)

    def sort_out(block: pa.Scalar, data: pa.Scalar, repeated: pa.Scalar) -> Iterator[pa.RecordBatch]:
        buffer, offsets = join_texts(_texts(data))
        first, last, seed, whole = stretches(buffer, offsets, length)
        anchors, copies = _total(seed, repeated), _total(whole, repeated)
        entire, edge = copies > 1, (anchors > 1) & (anchors != copies)  # both, if some occurrences of the anchor differ
        surroundings = buffer[ranges(first[edge], last[edge] - first[edge] + length)].tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.as_py()]), *(pa.array([np.stack([first[x], last[x]]).tobytes()], pa.binary()) for x in (entire, edge)),
             pa.array([surroundings], pa.binary())], ["block", "entire", "edge", "surroundings"])

    def send_windows(block: pa.Scalar, edge: pa.Scalar, surroundings: pa.Scalar) -> Iterator[pa.RecordBatch]:
        first, last = np.frombuffer(edge.as_buffer(), np.int64).reshape(2, -1)
        if len(first):
            sizes = last - first + length
            starts = ranges(np.cumsum(sizes) - sizes, last - first + 1)
            yield _send(block.as_py(), span_hasher(np.frombuffer(surroundings.as_buffer(), np.uint8))(starts, starts + length), buckets)

    def cut(block: pa.Scalar, keys: pa.Scalar, data: pa.Scalar, entire: pa.Scalar, edge: pa.Scalar, repeated: pa.Scalar) -> Iterator[pa.RecordBatch]:
        buffer, offsets = join_texts(_texts(data))
        cover = np.zeros(len(buffer) + 1, np.int32)
        if entire.is_valid:
            first, last = np.frombuffer(entire.as_buffer(), np.int64).reshape(2, -1)
            starts = _windows(edge)
            if len(starts):
                starts = starts[_total(span_hasher(buffer)(starts, starts + length), repeated) > 1]
            np.add.at(cover, np.concatenate([first, starts]), 1)
            np.add.at(cover, np.concatenate([last, starts]) + length, -1)
        gone = np.cumsum(cover[:-1]) > 0
        begins = gone & ~np.concatenate([[False], gone[:-1]])
        removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
        a, b = offsets[:-1], offsets[1:] - 1
        kept = [buffer[x:y][~gone[x:y]].tobytes() for x, y in zip(a.tolist(), b.tolist())]
        yield pa.RecordBatch.from_arrays(
            [keys.values, pa.array(kept, pa.binary()), pa.array(b - a), pa.array(removed[b] - removed[a]), pa.array(spans[b] - spans[a])],
            [key, "kept", "n_bytes", "n_removed", "n_spans"])

    messages = "bucket int, block long, found binary, times binary"
    texts = blocks.select("block", "data")
    found = _repeated(_each_row(send_stretches, messages)(texts))
    runs = saved(_each_row(sort_out, "block long, entire binary, edge binary, surroundings binary")(texts.join(found, "block")), "repeated_runs")
    found = _repeated(_each_row(send_windows, messages)(runs.select("block", "edge", "surroundings")))
    kind = docs.schema[key].dataType.simpleString()
    return _each_row(cut, f"`{key}` {kind}, kept binary, n_bytes long, n_removed long, n_spans long")(
        blocks.join(runs.drop("surroundings"), "block", "left").join(found, "block", "left"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in passages of 200 bytes, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
