"""The record that a product's page in the shop loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.stats import top_n_by_key

TEXTS = ["name", "image_url", "categories", "tags"]
_SIMILAR = "array<struct<product_id:bigint,name:string,image_url:string,score:double>>"


def product_pages(products: DataFrame, ratings: DataFrame, edges: DataFrame, n: int = 20) -> DataFrame:
    """One row per catalog product: its texts, ``rating_count``, ``avg_score`` and ``similar``, its ``n`` most similar products.

    Of several catalog lines with one id, that with the greatest texts counts. Products without ratings have a count of 0 and no mean. Neighbours
    that are the product itself, unknown to the catalog or without a score are left out before the limit. ``similar`` may be empty.
    """
    # The maximum of the texts joined to one struct compares them one after the other.
    texts = products.groupBy("product_id").agg(F.max(F.struct(*TEXTS)).alias("_t")).select("product_id", "_t.*")
    rated = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("rating_count"), F.avg("score").alias("avg_score"))
    known = texts.select(F.col("product_id").alias("similar_id"), "name", "image_url")
    neighbours = edges.where((F.col("product_id") != F.col("similar_id")) & F.col("similarity").isNotNull()).join(known, "similar_id")
    best = top_n_by_key(neighbours, ["product_id"], [F.col("similarity").desc(), F.col("similar_id").asc()], n)
    entry = F.struct(F.col("similar_id").alias("product_id"), "name", "image_url", F.col("similarity").alias("score"))
    nested = best.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("rank", entry.alias("e")))).alias("_s"))
    return texts.join(rated, "product_id", "left").join(nested, "product_id", "left").select(
        "product_id", *TEXTS, F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "avg_score",
        F.coalesce(F.col("_s.e").cast(_SIMILAR), F.array().cast(_SIMILAR)).alias("similar"))
