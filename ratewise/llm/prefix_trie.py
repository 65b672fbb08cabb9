"""A trie of conversations that begin with the same turns, and what a cache of shared beginnings would save.

Conversations are sorted by their sequence of turns and cut into shards. A shard's trie is a string of balanced parentheses,
one pair for each node in preorder. The closing parenthesis of a node delimits its subtree, so sums over subtrees are differences of
cumulative arrays. Only nodes on the way to a shard's first or last conversation can go on in other shards. These spines are merged and
form a trie of their own, which is summed up in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ratewise.llm.storage import saved
from ratewise.llm.text_buffer import ranges

#: Bytes that stand for a turn in the sort order.
TURN_BYTES = 16
NODE = ("shard long, place long, open boolean, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, cost long, ends string")

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class Parentheses:
    """A tree as balanced parentheses, from the depths of its nodes in preorder.

    The excess is the number of pairs open after a position. Its minimum is kept for each block of positions, for every two
    blocks, every four and so on.
    """

    block = 128

    def __init__(self, depths: np.ndarray):
        self.depths = depths
        self.opens = 2 * np.arange(len(depths)) - depths  # each node before has opened, and all but its ancestors have closed
        steps = np.full(2 * len(depths), -1, np.int8)
        steps[self.opens] = 1
        self.excess = np.cumsum(steps, dtype=np.int32)
        padded = np.pad(self.excess, (0, -len(self.excess) % self.block), constant_values=np.iinfo(np.int32).max)
        self.minima = [padded.reshape(-1, self.block).min(axis=1)] if len(depths) else []
        while self.minima and len(self.minima[-1]) > 1:
            below = np.pad(self.minima[-1], (0, len(self.minima[-1]) % 2), constant_values=np.iinfo(np.int32).max)
            self.minima.append(below.reshape(-1, 2).min(axis=1))

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next position where the excess is lower."""
        below, out = self.excess[at] - 1, np.full(len(at), -1)

        def scan(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
            """Look at one position after the other up to the end of the block; returns the rows without a find."""
            left = []
            while len(rows):
                found = self.excess[start] == below[rows]
                out[rows[found]] = start[found]
                rows, start = rows[~found], start[~found] + 1
                ended = start % self.block == 0
                left.append(rows[ended])
                rows, start = rows[~ended], start[~ended]
            return np.concatenate([np.zeros(0, np.int64), *left])

        first = at + 1
        edge = first % self.block == 0
        rows = np.concatenate([np.flatnonzero(edge), scan(np.flatnonzero(~edge), first[~edge])])
        level, blocks, found = 0, at[rows] // self.block, np.zeros(len(rows), np.int64)
        height = np.full(len(rows), -1)
        while (height < 0).any():  # up, until the neighbour on the right reaches low enough
            right = blocks + 1
            inside = (height < 0) & (blocks % 2 == 0) & (right < len(self.minima[level]))
            hit = np.flatnonzero(inside)
            hit = hit[self.minima[level][right[hit]] <= below[rows[hit]]]
            height[hit], found[hit] = level, right[hit]
            blocks, level = blocks // 2, level + 1
        for level in range(level - 1, 0, -1):  # and down to the first block that does
            here = np.flatnonzero(height >= level)
            found[here] *= 2
            found[here] += self.minima[level - 1][found[here]] > below[rows[here]]
        scan(rows, found * self.block)
        return out

    @cached_property
    def ends(self) -> np.ndarray:
        """For each node the first one in preorder after its subtree."""
        close = self.find_close(self.opens)
        return (close + 1 + self.excess[close]) // 2  # parentheses opened up to there

    @cached_property
    def parents(self) -> np.ndarray:
        """The last node before each one that lies a level higher; -1 for the root."""
        count = len(self.depths)
        keys = np.sort(self.depths * count + np.arange(count))
        found = keys[np.searchsorted(keys, (self.depths - 1) * count + np.arange(count)) - 1] % max(count, 1)
        return np.where(self.depths == 0, -1, found)

    @cached_property
    def leaves(self) -> np.ndarray:
        """Whether each node is a pair of parentheses with nothing between them."""
        return self.excess[self.opens + 1] < self.excess[self.opens]

    def children(self, counted: np.ndarray) -> np.ndarray:
        """How many of the counted nodes are children of each node."""
        return np.bincount(self.parents[counted & (self.depths > 0)], minlength=len(self.depths))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values in each node's subtree."""
        total = np.append(0, np.cumsum(np.asarray(values), dtype=np.int64))
        return total[self.ends] - total[:-1]


def _spine_keys(turns: np.ndarray) -> list[bytes]:
    """A key for each beginning of a conversation, the empty one included."""
    state, keys = hashlib.blake2b(digest_size=TURN_BYTES), []
    for turn in [b"", *(t.tobytes() for t in turns)]:
        state.update(turn)
        keys.append(state.digest())
    return keys


def _shard(shard: int, ids: np.ndarray, turns: np.ndarray, costs: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    """All nodes of the trie of some conversations, given in order. ``turns`` and ``costs`` hold their turns one after the other."""
    count, starts = len(ids), np.cumsum(lengths) - lengths
    common = np.minimum(lengths[1:], lengths[:-1])
    differ = np.flatnonzero((turns[ranges(starts[1:], common)] != turns[ranges(starts[:-1], common)]).any(axis=1))
    rows, first = np.unique(np.repeat(np.arange(count - 1), common)[differ], return_index=True)
    common[rows] = differ[first] - (np.cumsum(common) - common)[rows]
    known = np.append(0, common + 1)  # nodes on the way, the root included, that the conversation before has opened
    opened = lengths + 1 - known
    depths, conv = ranges(known, opened), np.repeat(np.arange(count), opened)
    tree = Parentheses(depths)
    after = np.append(conv, count)[tree.ends]  # the first conversation that is no member
    n_convs = after - conv
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([conv, after], axis=1).ravel())[::2]
    cost = np.where(depths > 0, np.append(costs, 0)[np.where(depths > 0, starts[conv] + depths - 1, 0)], 0)

    spine = (conv == 0) | (tree.ends == len(depths))
    keys = np.full(len(depths), None, object)
    for way, last in ((conv == 0, 0), (tree.ends == len(depths), count - 1)):
        keys[way] = _spine_keys(turns[starts[last]:starts[last] + lengths[last]])[:way.sum()]
    parents = tree.parents
    on_spine = spine[parents] & (depths > 0)

    ends = np.full(len(depths), "", object)
    last_node = np.cumsum(opened) - 1
    bounds = np.append(np.flatnonzero(np.diff(last_node, prepend=-1)), count).tolist()
    for a, b in zip(bounds, bounds[1:]):
        ends[last_node[a]] = ",".join(map(str, ids[a:b].tolist()))
    for i in np.flatnonzero(~spine).tolist():
        ends[i] = hashlib.sha256(ends[i].encode()).hexdigest()
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(depths), shard), np.arange(len(depths)), spine)] + [
        pa.array(keys, pa.binary()), pa.array(np.where(on_spine, keys[parents], None), pa.binary()), pa.array(depths), pa.array(smallest),
        pa.array(smallest[parents], mask=on_spine | (depths == 0)), pa.array(n_convs), pa.array(tree.children(~spine)),
        pa.array(tree.sums(tree.leaves & ~spine)), pa.array(tree.sums(np.where(spine, 0, (n_convs - 1) * cost))), pa.array(cost), pa.array(ends, pa.string())],
        [column.split()[0] for column in NODE.split(", ")])


def _sum_spines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the merged spine nodes, given in preorder: what lies below them in the shards is summed up already."""
    nodes = pd.concat(list(batches))
    if len(nodes):
        tree, cost = Parentheses(nodes["depth"].to_numpy()), (nodes["n_convs"] - 1) * nodes["cost"]
        childless = tree.leaves & (nodes["n_children"] == 0).to_numpy()
        parents = pd.array(nodes["conv_id"].to_numpy()[tree.parents], "Int64")
        parents[nodes["depth"].to_numpy() == 0] = pd.NA
        yield nodes.assign(parent_conv_id=parents, n_children=nodes["n_children"] + tree.children(np.ones(len(nodes), bool)),
                           n_leaves=nodes["n_leaves"] + tree.sums(childless), saved_tokens=nodes["saved_tokens"] + tree.sums(cost))[["key", *COLUMNS]]


def _ending(parts: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``key`` whose ids several shards list. They are read one after the other, not gathered."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
                if key == current:
                    state.update(b",")
                else:
                    done += [(current, state.hexdigest())] if current else []
                    current, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])

    return parts.select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard") \
        .mapInArrow(digest, "key binary, ends_sha256 string")


def _sequences(turns: DataFrame, everyone: DataFrame | None) -> DataFrame:
    """One row per conversation: ``turns``, which sorts like the sequence of its turns, and the ``costs`` of these."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("cost"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.digest", "")).alias("turns"), F.col("t.cost").alias("costs"))


def prefix_trie(turns: DataFrame, everyone: DataFrame | None = None, most_turns: int = 200_000) -> DataFrame:
    """One row for each distinct beginning of a conversation, from the empty one (the root) to whole conversations.

    ``turns`` has ``conv_id`` (a number), ``turn``, ``role`` and ``text``; conversations of ``everyone`` (``conv_id``) count even if they have no turn.
    ``conv_id`` is the smallest member, a conversation that begins so, and identifies the node together with ``depth``. Further columns:
    ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves``, the childless nodes in the subtree; ``saved_tokens``, the bytes of text that needn't be
    processed again, in the whole subtree; and ``ends_sha256``, a checksum of the conversations that end there.

    Null roles and texts count as empty, and null turns come first. Turns with the same number are ordered by role and checksum, repeated rows are
    turns of their own, rows without ``conv_id`` are left out. Other columns are ignored. An empty table gives no node.

    A shard has about ``most_turns`` turns, so memory doesn't grow with the input. Equal conversations may lie in several shards.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard():
            nonlocal number, waiting, size
            table, number, size = pa.Table.from_batches(waiting), number + 1, 0
            waiting = []
            joined = np.frombuffer(b"".join(table["turns"].to_pylist()), "<u8").reshape(-1, TURN_BYTES // 8)
            costs = table["costs"].combine_chunks()
            return _shard(number, table["conv_id"].to_numpy(), joined, costs.flatten().to_numpy(), costs.value_lengths().to_numpy().astype(np.int64))

        number, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                waiting, size = [*waiting, part], size + len(part.column(2).flatten()) + len(part)
                if size >= most_turns:
                    yield shard()
        if waiting:
            yield shard()

    order = ["turns", "conv_id"]
    sequences = saved(_sequences(turns, everyone), "sequences").repartitionByRange(*order).sortWithinPartitions(*order)
    nodes = saved(sequences.select("conv_id", "turns", "costs").mapInArrow(build, NODE), "trie_nodes")

    merged = saved(nodes.where("open").groupBy("key").agg(
        F.min(F.struct("shard", "place")).alias("place"), *(F.first(c).alias(c) for c in ("parent_key", "depth", "cost")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))), "trie_spines")
    # Spines are a tiny part of the trie: two ways from the root for each shard.
    spines = saved(merged.repartition(1).sortWithinPartitions("place").drop("place").mapInPandas(_sum_spines, ", ".join(
        ["key binary", *(f"{c} long" for c in COLUMNS)])), "trie_sums").join(_ending(nodes.where("open and ends <> ''")), "key", "left")
    above = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inner = nodes.where("not open").join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inner.select(*COLUMNS, F.col("ends").alias("ends_sha256")) \
        .unionByName(spines.select(*COLUMNS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
