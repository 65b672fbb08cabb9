"""Packing documents into training sequences of a fixed length by minimum bin slack."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.bpe_transducer import load_transducer
from ratewise.llm.storage import saved
from ratewise.llm.text_buffer import slices
from ratewise.llm.token_counts import word_tokenizer


def token_pieces(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids, closed by ``end_id`` and cut into pieces of at most ``window`` ids.

    One row per piece: the key, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` (with the end id) and ``token_ids``, little-endian 32-bit ids as binary.
    All pieces but a document's last are full. A null or empty text is one piece with the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = load_transducer(tokenizer)
        for batch in batches:
            for first, texts in slices(batch.column(1), 1 << 20):
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for i, found in enumerate(transducer.encode(texts), first):
                    raw = np.append(found, end_id).astype("<u4").tobytes()
                    for start in range(0, len(raw) // 4, window):
                        piece = raw[4 * start:4 * (start + window)]
                        rows.append(i)
                        starts.append(start)
                        lengths.append(len(piece) // 4)
                        totals.append(len(raw) // 4)
                        ids.append(piece)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals)),
                     pa.array(ids, pa.binary())], [key, "start", "length", "doc_tokens", "token_ids"])

    rows = docs.select(F.col(key), F.col(text).cast("string"))
    return rows.mapInArrow(cut, f"`{key}` {docs.schema[key].dataType.simpleString()}, start long, length long, "
                                "doc_tokens long, token_ids binary")


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How to fill windows from pieces of the given lengths: (number of windows, pieces per length in each).

    Each step opens a window with the longest piece left. Subset sums of the other lengths,
    kept as the bits of one integer per length, show how close to the capacity it can be filled.
    Walking the sums back gives the count of each length, and the same filling is repeated as long as
    the pieces last, so the work depends on the number of lengths and not on that of pieces.
    """
    left = dict(sorted(((n, c) for n, c in counts.items() if c > 0), reverse=True))
    everything, plan = (1 << (capacity + 1)) - 1, []
    while left:
        longest = next(iter(left))
        filling, room = {longest: 1}, capacity - longest
        sums, steps = 1, []
        for length, count in left.items():
            count = min(count - (length == longest), room // length)
            times = 1
            while count > 0 and not sums >> room & 1:  # counts in powers of two, the rest last
                times = min(times, count)
                steps.append((length, times, sums))
                sums |= sums << length * times & everything
                count, times = count - times, times * 2
        total = (sums & ((1 << (room + 1)) - 1)).bit_length() - 1
        for length, times, before in reversed(steps):
            if not before >> total & 1:
                filling[length] = filling.get(length, 0) + times
                total -= length * times
        windows = min(left[length] // times for length, times in filling.items())
        plan.append((windows, filling))
        for length, times in filling.items():
            left[length] -= windows * times
            if not left[length]:
                del left[length]
    return plan


def _slots(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """Per length: for each filling that uses it, its first slot, first window, slots per window and offset."""
    slots, used, window = {}, {}, 0
    for windows, filling in plan:
        offset = 0
        for length, times in filling.items():
            slots.setdefault(length, []).append((used.get(length, 0), window, times, offset))
            used[length] = used.get(length, 0) + windows * times
            offset += length * times
        window += windows
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def pack(pieces: DataFrame, window: int = 2048, rows_per_group: int = 10_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, so that sequences are filled without gaps.

    All other columns are kept; existing ones with these two names are replaced. A length that is null, below 1 or above ``window`` gives null
    in both columns. Which of several pieces of one length goes where depends on nothing but
    their place in the saved table.

    The driver sees one count per length, at most ``window`` of them. Pieces of one length are numbered
    in groups of about ``rows_per_group``, so a length that most pieces have isn't one task's work.
    """
    # The row is one column, so that its names can't clash with those used here.
    columns = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = saved(pieces.select(F.struct(*columns).alias("row"), "length", F.monotonically_increasing_id().alias("_row")), "pieces")
    groups = max(64, pieces.count() // rows_per_group)
    numbered = pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    fits = F.col("length").between(1, window)
    sizes = saved(numbered.where(fits).groupBy("length", "_group").agg(F.count("*").alias("_size")), "piece_counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_size").alias("n")).collect()}
    slots = _slots(plan_windows(counts, window))

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    ranked = numbered.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy("_row")) - 1) \
        .join(offsets, ["length", "_group"], "left").withColumn("_rank", F.col("_before") + F.col("_rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"sequence_id": pd.array([None] * len(lengths), "Int64"),
                            "offset": pd.array([None] * len(lengths), "Int64")})
        for length, rank in ranks.dropna().astype("int64").groupby(lengths):
            first, window_of, times, offset = slots[int(length)].T
            use = np.searchsorted(first, rank, side="right") - 1
            slot = rank.to_numpy() - first[use]
            out.loc[rank.index, "sequence_id"] = window_of[use] + slot // times[use]
            out.loc[rank.index, "offset"] = offset[use] + slot % times[use] * int(length)
        return out

    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select("row.*", "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece lies, and a checksum of its ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = token_pieces(docs, word_tokenizer())
    return pack(pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens"))
