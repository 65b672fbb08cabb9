"""Approximate statistics with bounded memory per group.

* Distinct raters use Spark's HyperLogLog sketches, which start small.
* Score quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
  which return values that occur in the data.
* Heavy products use Spark's frequent-items sketches (``approx_top_k``), which keep
  a fixed number of counters per task whatever its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_raters(ratings: DataFrame, log_registers: int = 14) -> DataFrame:
    """Estimated distinct users per product, off by about 0.8% with the default sketch size."""
    sketch = F.hll_sketch_agg("user_id", log_registers)
    return ratings.groupBy("product_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("raters"))


def approx_score_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile score per product (rank error about 1/accuracy)."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (ratings.groupBy("product_id").agg(q.alias("q"))
            .select("product_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_top_products(ratings: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Products with at least ``support`` of all ratings, with approximate counts, from one pass.

    Every task counts at most ``tracked`` products, so estimates are off by a small multiple of
    all ratings / ``tracked``. Products are kept from three quarters of ``support`` on, so that none at
    ``support`` is lost and none below half of it appears.
    """
    most = min(tracked, int(2 / support))
    found = ratings.agg(F.expr(f"approx_top_k(product_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= 0.75 * support * F.col("n"))
            .select(F.col("t.item").alias("product_id"), F.col("t.count").cast("double").alias("rating_count")))
