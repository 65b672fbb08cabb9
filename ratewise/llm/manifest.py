"""A Merkle tree over the rows of a dataset, and the proof that each row belongs to it.

Rows form one tree per group, and the roots of those trees form a last one. Every node is labelled with the interval of
leaf ranks that it covers. Levels come in buckets of ten: a subtree of up to 1024 nodes is one row, which also holds the
nodes above them. Joins on the interval attach the ancestors from one bucket to the next, and a node's
sibling is what its own interval leaves of its parent's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import saved

#: Levels that one row holds.
LEVELS = 10


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns as text, each with its length in bytes before it, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to when it is joined with the siblings of a proof, one level after the other."""
    return F.aggregate(proof, leaf, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Adds ``first``, a leaf's rank in its tree from 0, and the tree's ``size``. No tree is sorted in one task."""
    order = ["tree", "key", "digest"]
    ordered = saved(saved(leaves, "leaves").repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "ordered_leaves") \
        .withColumn("part", F.shiftright("place", 33))  # the partition's number, by definition of that function
    runs = ordered.groupBy("tree", "part").agg(F.min("place").alias("begin"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.col("begin") - F.coalesce(before, F.lit(0))).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(runs, ["tree", "part"]).select("tree", "size", (F.col("place") - F.col("shift")).alias("first"), "digest", "row")


def _subtrees(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of one level, gathered by the interval that their ancestor ten levels higher covers.

    ``levels`` holds all digests from these nodes up to that ancestor, or to the root of a smaller tree.
    """
    span = 1 << level
    first, size = F.col("first"), F.col("size")
    gathered = nodes.groupBy("tree", "size", (first - first % (span << LEVELS)).alias("first")) \
        .agg(F.sort_array(F.collect_list(F.struct("first", "digest", "row"))).alias("nodes"))
    height = sum((size > span << i).cast("int") for i in range(LEVELS))

    def add_level(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        pairs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / 2).cast("int"))
        return F.concat(levels, F.array(F.transform(pairs, lambda i: F.sha2(
            F.concat(F.get(below, i * 2), F.coalesce(F.get(below, i * 2 + 1), F.lit(""))), 256))))

    digests = F.transform("nodes", lambda n: n["digest"])
    levels = F.aggregate(F.array_repeat(F.lit(0), height), F.array(digests), add_level)
    return saved(gathered.select("tree", "size", "first", F.least(first + (span << LEVELS), size).alias("end"), "nodes", levels.alias("levels")), "subtrees")


def _siblings(levels: Column, place: Column) -> Column:
    """For each level below the top, the digest that completes the parent of the node over ``place``, by its side."""
    def sibling(level: Column, height: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(2), height)).cast("int")
        before = F.when(own % 2 == 1, F.get(level, own - 1)).otherwise("")
        after = F.when(own % 2 == 0, F.coalesce(F.get(level, own + 1), F.lit(""))).otherwise("")
        return F.struct(before.alias("before"), after.alias("after"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), sibling)


def _proved(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``tree``, ``row``, ``proof`` and ``root`` of every leaf, and ``tree`` and ``root`` of every tree."""
    nodes, buckets, roots = _ranked(leaves), [], []
    while True:
        level = LEVELS * len(buckets)
        subtrees = _subtrees(nodes, level)
        top = F.element_at(F.element_at("levels", -1), 1)
        done = F.col("size") <= 1 << level + LEVELS
        buckets.append(subtrees)
        roots.append(subtrees.where(done).select("tree", top.alias("root")))
        nodes = subtrees.where(~done).select("tree", "size", "first", top.alias("digest"), F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))
        if nodes.isEmpty():
            break
    above = None
    for subtrees in reversed(buckets):
        own_root = F.element_at(F.element_at("levels", -1), 1)
        if above is None:
            joined = subtrees.withColumns({"root": own_root, "higher": F.array().cast("array<struct<before:string,after:string>>")})
        else:  # a tree that ends in this bucket has nothing above it
            joined = subtrees.join(above.select("tree", "first", "root", F.col("proof").alias("higher")), ["tree", "first"], "left") \
                .withColumns({"root": F.coalesce("root", own_root), "higher": F.coalesce("higher", F.array())})
        leaf = F.explode(F.transform("nodes", lambda n, i: F.struct(n["first"].alias("first"), n["row"].alias("row"), _siblings(F.col("levels"), i).alias("lower"))))
        above = joined.select("tree", "root", "higher", leaf.alias("leaf")) \
            .select("tree", "leaf.first", "leaf.row", "root", F.concat("leaf.lower", "higher").alias("proof"))
    every_root = roots[0]
    for more in roots[1:]:
        every_root = every_root.unionByName(more)
    return above, every_root


def with_proofs(leaves: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """All columns of the leaves, ``subroot`` (their group's root), ``root`` and ``proof``, the siblings on the way to the root.

    Leaves of a group are ordered by ``key``, equal keys by digest; nulls come first, as a group of nulls does. Two neighbours
    make a node, and the last one of a level may stand alone. A lone leaf is its group's root. Existing columns with
    these three names are replaced. Rows are gathered by the thousand, so leave out long texts. An empty table gives an empty one.
    """
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    packed = leaves.select(F.struct(F.col(group).alias("g")).alias("tree"), F.struct(F.col(key).alias("k")).alias("key"),
                           F.col(digest).alias("digest"), F.struct(*(F.col(c) for c in columns)).alias("row"))
    rows, subroots = _proved(packed)
    groups, _ = _proved(subroots.select(F.struct(F.lit(0).alias("g")).alias("tree"), F.col("tree").alias("key"),
                                        F.col("root").alias("digest"), F.struct("tree").alias("row")))
    groups = groups.select("row.tree", F.col("root").alias("top"), F.col("proof").alias("way"))
    return rows.join(groups, "tree").select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "way").alias("proof"))
