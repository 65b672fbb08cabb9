"""Shared steps of the vector searches: usable rows, blocks of bounded size, and the best rows per query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, key: str, vector: str, allow_zero: bool) -> DataFrame:
    """Rows ``vec_id`` and ``vector`` (doubles) that can take part in a search.

    Null vectors, and those with null or non-finite components, are left out, and so are those
    of another length than most. A null key is left out too.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.col(vector).isNotNull() & (F.size(vector) > 0) & finite & F.col(key).isNotNull()
    if not allow_zero:
        good &= F.exists(vector, lambda x: x != 0)
    rows = vectors.where(good).select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length["n"] if length else 0))


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    values = table.column(column).combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def slice_of(parts: int | Column, *columns: str) -> Column:
    """An even number from 0 to ``parts`` - 1 for each row."""
    return F.pmod(F.xxhash64(*columns), parts if isinstance(parts, Column) else F.lit(parts)).cast("int")


def best_per_query(found: DataFrame, k: int, best_first: Column) -> DataFrame:
    """Ranks from 1 to ``k`` for each query, ties to the smaller ``vec_id``."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best_first, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
