"""Exact search for the largest inner products, with rows in buckets of similar length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.storage import saved
from ratewise.llm.vectors import best_per_query, matrix, slice_of, usable_vectors

#: From this local cosine on, coordinates exclude more rows than lengths do.
COORDINATE_COSINE = 0.5
#: Coordinates of a query, largest first, that coordinate pruning looks at.
FOCUS = 4


def candidates(query: np.ndarray, limit: float, rows: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Positions of a bucket's rows, longest first, whose product with the query can reach the limit.

    The limit over the product of the lengths is the cosine that a row needs here. If it is low, rows are cut off by their length
    alone. If it is high, a row must also lie close to the query in each of its largest coordinates: with the
    unit vectors' share in that coordinate known, the other coordinates add at most the product of what is left of both.
    """
    length = np.sqrt(query @ query)
    if limit <= 0 or not length:
        return np.arange(len(rows)) if limit <= 0 else np.zeros(0, np.int64)
    reach = int(np.searchsorted(-norms, -limit / length * (1 - 1e-9), side="right"))
    at = np.arange(reach)
    if reach and limit / (length * norms[0]) >= COORDINATE_COSINE:
        needed = limit / (length * norms[:reach])
        for c in np.argsort(-np.abs(query))[:FOCUS]:
            q, r = query[c] / length, rows[at, c] / norms[at]
            rest = np.sqrt(max(0.0, 1 - q * q)) * np.sqrt(np.maximum(0.0, 1 - r * r))
            at = at[q * r + rest >= needed[at] - 1e-9]
    return at


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, buckets: int = 8, seed_rows: int = 2048, block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``vector`` with whole numbers, so products are exact; a row is no result of its own id.
    The ``seed_rows`` longest vectors, a fixed number, give each query a product that its results must reach.
    Buckets that are too short for it are never sent to the query. Rows of a bucket and the queries meet in blocks of bounded size.
    """
    columns = "query_id long, vec_id long, score long"
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = saved(vectors.withColumn("norm", length), "vector_lengths")
    if rows.isEmpty():
        return best_per_query(rows.sparkSession.createDataFrame([], columns), k, F.desc("score"))
    edges = sorted(set(rows.approxQuantile("norm", [i / buckets for i in range(1, buckets)], 0.001)))
    rows = rows.withColumn("bucket", sum((F.col("norm") > e).cast("int") for e in edges) if edges else F.lit(0))
    sizes = [(r["bucket"], -(-r["n"] // block_rows), r["longest"]) for r in
             rows.groupBy("bucket").agg(F.count("*").alias("n"), F.max("norm").alias("longest")).collect()]
    seeds = rows.orderBy(F.desc("norm"), "vec_id").limit(seed_rows).toArrow()
    seed_ids, seed_matrix = seeds["vec_id"].to_numpy(), matrix(seeds)

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asking = matrix(pa.Table.from_batches([batch])) if len(batch) else np.zeros((0, seed_matrix.shape[1]))
            scores = asking @ seed_matrix.T
            scores[batch.column(0).to_numpy()[:, None] == seed_ids] = -np.inf
            limit = np.partition(scores, -k, axis=1)[:, -k] if len(seed_ids) >= k else np.full(len(batch), -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(limit)], ["vec_id", "vector", "limit"])

    asked = queries.mapInArrow(limits, "vec_id long, vector array<double>, limit double").withColumn("norm", length)
    parts = max(1, -(-queries.count() // block_rows))
    reachable = F.array(*(F.when(F.col("limit") <= F.col("norm") * longest * (1 + 1e-9) + 1e-9, F.struct(F.lit(b).alias("bucket"), F.lit(n).alias("slices")))
                          for b, n, longest in sizes))
    asked = asked.withColumn("part", slice_of(parts, "vec_id")).withColumn("_b", F.explode(F.filter(reachable, lambda x: x.isNotNull()))) \
        .select("vec_id", "vector", "limit", "part", "_b.bucket", F.explode(F.sequence(F.lit(0), F.col("_b.slices") - 1)).alias("slice"))
    slices = F.element_at(F.create_map(*(F.lit(x) for b, n, _ in sizes for x in (b, n))), F.col("bucket"))
    stored = rows.withColumn("slice", slice_of(slices, "vec_id")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(block: pa.Table, asking: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(block) and len(asking):
            norms = block["norm"].to_numpy()
            order = np.argsort(-norms, kind="stable")
            norms, ids, data = norms[order], block["vec_id"].to_numpy()[order], matrix(block)[order]
            for own, query, limit in zip(asking["vec_id"].to_numpy(), matrix(asking), asking["limit"].to_numpy()):
                at = candidates(query, limit, data, norms)
                at = at[ids[at] != own]
                scores = (data[at] @ query).astype(np.int64)
                if len(at) > k:  # ties at the k-th place stay until the ids decide
                    keep = scores >= np.partition(scores, -k)[-k]
                    at, scores = at[keep], scores[keep]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(np.stack([np.full(len(best), own), ids[at[best]], scores[best]]))
        query_id, vec_id, score = np.concatenate(found, axis=1)
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    keys = ["bucket", "slice", "part"]
    return best_per_query(stored.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, columns), k, F.desc("score"))


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every fiftieth one, in steps of 1/256."""
    table = usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding", allow_zero=True)
    whole = table.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return top_products(whole, whole.where(F.col("vec_id") % 50 == 0))
