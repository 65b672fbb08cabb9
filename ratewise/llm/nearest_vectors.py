"""Approximate nearest neighbours: an inverted-list index whose scan gives up on candidates early."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.storage import saved
from ratewise.llm.vectors import best_per_query, matrix, slice_of, usable_vectors

#: Strictness of the test that abandons a candidate: larger keeps more candidates and recall.
CONFIDENCE = 2.1


def learn_centres(sample: np.ndarray, lists: int, seed: int = 11, rounds: int = 8) -> np.ndarray:
    """Centres of the lists by k-means over the sample."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(axis=1) - 2 * sample @ centres.T).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def scan_list(query: np.ndarray, rotated: np.ndarray, k: int, own: np.ndarray, columns: int = 16) -> np.ndarray:
    """Positions of the rows of one list that may be among the query's ``k`` nearest.

    The first rows are measured in full and give a limit. Of the others, a block of rotated columns at a time is
    added to the squared distance. After a random rotation, the part seen so far estimates the whole, so a
    candidate is dropped once its estimate exceeds the limit by more than chance allows.
    """
    size = rotated.shape[1]
    head = min(len(rotated), 8 * k)
    near = ((rotated[:head] - query) ** 2).sum(axis=1)
    near[own[:head]] = np.inf
    limit = np.partition(near, k - 1)[k - 1] if head > k else np.inf
    alive, partial = np.arange(len(rotated)), np.zeros(len(rotated))
    for start in range(0, size, columns):
        seen = min(start + columns, size)
        partial = partial + ((rotated[alive, start:seen] - query[start:seen]) ** 2).sum(axis=1)
        slack = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
        keep = partial * size / seen <= limit * slack
        alive, partial = alive[keep], partial[keep]
    return alive[~own[alive]]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, probe_share: float = 0.7, least_rows: int = 2000,
                    sample_rows: int = 20_000, block_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest rows found for each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``vector``; a row is no neighbour of its own id. The list centres come from at most
    ``sample_rows`` vectors; every vector is in one list. A query looks into the nearest ``probe_share`` of the lists
    and on until they hold ``least_rows`` rows. Lists and the queries that probe them meet in blocks
    of bounded size, so a vector with very many copies spreads over many tasks.
    """
    total = vectors.count()
    columns = "query_id long, vec_id long, score double"
    if not total:
        return best_per_query(vectors.sparkSession.createDataFrame([], columns), k, F.col("score"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    centres = learn_centres(matrix(sample), max(1, min(1024, int(np.sqrt(total) / 2))))
    rotation = np.linalg.qr(np.random.default_rng(5).normal(size=(centres.shape[1],) * 2))[0]
    norms = (centres ** 2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (norms - 2 * matrix(pa.Table.from_batches([batch])) @ centres.T).argmin(axis=1) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], ["vec_id", "vector", "list"])

    index = saved(vectors.mapInArrow(assign, "vec_id long, vector array<double>, list int"), "vector_lists")
    sizes = np.zeros(len(centres), np.int64)
    for row in index.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    slices = np.maximum(1, -(-sizes // block_rows))

    @F.pandas_udf("array<int>")
    def probes(column: pd.Series) -> pd.Series:
        order = (norms - 2 * np.stack(column) @ centres.T).argsort(axis=1)
        enough = (sizes[order].cumsum(axis=1) < min(least_rows, total)).sum(axis=1) + 1
        return pd.Series([o[:n] for o, n in zip(order, np.maximum(enough, int(np.ceil(probe_share * len(centres)))))])

    per_list = F.array(*(F.lit(int(s)) for s in slices))
    blocks = F.element_at(per_list, F.col("list") + 1)
    queries = queries.withColumn("list", F.explode(probes("vector")))
    asked = queries.groupBy("list").count().agg(F.max("count")).first()[0] or 0
    parts = max(1, -(-asked // block_rows))
    left = index.withColumn("slice", slice_of(blocks, "vec_id")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = queries.withColumn("part", slice_of(parts, "vec_id")).withColumn("slice", F.explode(F.sequence(F.lit(0), blocks - 1)))

    def search(rows: pa.Table, asking: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0))]
        if len(rows) and len(asking):
            ids, own = rows["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
            original, wanted = matrix(rows), matrix(asking)
            rotated, turned = original @ rotation, wanted @ rotation
            for i, query in enumerate(turned):
                at = scan_list(query, rotated, k, ids == own[i])
                distance = np.sqrt(((original[at] - wanted[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], distance))[:k]
                found.append(np.stack([np.full(len(best), i), at[best], distance[best]]))
            which, at, distance = np.concatenate(found, axis=1)
            return pa.table({"query_id": own[which.astype(int)], "vec_id": ids[at.astype(int)], "score": distance})
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    keys = ["list", "slice", "part"]
    return best_per_query(left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, columns), k, F.col("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, searched among all."""
    vectors = usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding", allow_zero=False)
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
