"""Links among rows that share a block, without comparing or emitting all pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Made from the marks of a block's rows; tells which of some rows are close to one row, all given by position.
Comparer = Callable[[int, np.ndarray], np.ndarray]


def connected(nodes: np.ndarray, close: Comparer) -> list[np.ndarray]:
    """Links that connect exactly what all close pairs would connect.

    Each row reached is compared with those not yet reached, so a large group of near copies costs about one pass over it.
    """
    links, waiting = [], np.arange(len(nodes))
    while len(waiting) > 1:
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            near = close(at, waiting)
            found, waiting = waiting[near], waiting[~near]
            if len(found):
                links.append(np.stack([np.full(len(found), nodes[at]), nodes[found]]))
                reached += found.tolist()
    return links


def _connect_small(nodes: np.ndarray, bounds: np.ndarray, marks: pa.Array, comparer: Callable[[pa.Array], Comparer], most: int) -> np.ndarray:
    """Links between all close rows of runs of up to ``most`` rows, for all these runs at once.

    Each row is compared with the next one of its run, then with the one after that and so on.
    """
    ends = np.repeat(bounds[1:], np.diff(bounds))
    sizes, links = pc.binary_length(marks).to_numpy(), [np.zeros((2, 0), np.int64)]
    small = np.repeat(np.diff(bounds) <= most, np.diff(bounds))
    for size in np.unique(sizes[small]):  # marks are compared with those of the same length
        rows = np.flatnonzero(small & (sizes == size))
        close, place = comparer(marks.take(pa.array(rows))), np.zeros(len(nodes), np.int64)
        place[rows] = np.arange(len(rows))
        for step in range(1, most):
            rows = rows[rows + step < ends[rows]]
            near = rows[close(place[rows], place[rows + step])]
            links.append(np.stack([nodes[near], nodes[near + step]]))
    return np.concatenate(links, axis=1)


def with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def links_within_runs(rows: DataFrame, block: str, mark: str, comparer: Callable[[pa.Array], Comparer], most_rows: int = 20_000,
                      at_once: int = 1) -> DataFrame:
    """Pairs ``a``, ``b`` of ``node`` values that connect all close rows of each block; blocks and nodes are longs.

    ``comparer`` gets the marks of a block's rows. Rows are sorted by block within each partition and read as
    a stream, so blocks with one row cost little. A block with more than ``most_rows`` rows is cut into pieces, and every two of its
    pieces meet in a task of their own, which bounds the memory of a task whatever the size of a block.

    Blocks of up to ``at_once`` rows are compared together, which is faster where there are many. For that, the comparer must accept an array in place
    of its first row, and all marks of a block must have the same length.
    """
    large = rows.groupBy(block).count().where(F.col("count") > most_rows).select(block, F.ceil(F.col("count") / most_rows).cast("int").alias("_parts"))
    plain = rows.withColumn("_piece", F.lit(0))
    if not large.isEmpty():
        split = rows.join(large, block).withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_parts")).cast("int")) \
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        piece = F.greatest("_own", "_other") * F.col("_parts") + F.least("_own", "_other") + 1
        plain = plain.join(large, block, "left_anti").unionByName(split.select(*rows.columns, piece.alias("_piece")))
    ordered = plain.select(block, "_piece", "node", mark).repartition(block, "_piece").sortWithinPartitions(block, "_piece")

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in with_end(batches):
            parts = [t for t in (rest, batch and pa.Table.from_batches([batch])) if t]
            if not parts:
                continue
            table = pa.concat_tables(parts).combine_chunks()
            blocks, pieces, nodes = (table.column(i).to_numpy() for i in range(3))
            new = np.flatnonzero(np.concatenate([[True], (blocks[1:] != blocks[:-1]) | (pieces[1:] != pieces[:-1])]))
            bounds = np.append(new, len(table))
            if batch is not None:  # the last run may go on in the next batch
                rest, bounds = table.slice(new[-1]), bounds[:-1]
            several, found = np.flatnonzero(np.diff(bounds) > at_once), [np.zeros((2, 0), np.int64)]
            marks = table.column(3).combine_chunks()
            if at_once > 1 and len(bounds) > 1:
                last = bounds[-1]
                found.append(_connect_small(nodes[:last], bounds, marks.slice(0, last), comparer, at_once))
            for a, b in zip(bounds[several].tolist(), bounds[several + 1].tolist()):
                found += connected(nodes[a:b], comparer(marks.slice(a, b - a)))
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return ordered.mapInArrow(connect, "a long, b long").distinct()
