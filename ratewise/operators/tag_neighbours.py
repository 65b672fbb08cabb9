"""Neighbour lists from shared catalog tags, for products that nobody has rated yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.stats import top_n_by_key


def _weighted(tags: DataFrame, frequent: int) -> DataFrame:
    """``product_id, tag, weight``: the squared weight of each tag, and whether more than ``frequent`` products carry it."""
    products = tags.agg(F.count_distinct("product_id")).first()[0]
    carriers = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("_d"))
    return tags.join(carriers, "tag").select(
        "product_id", "tag", F.pow(F.log(F.lit(float(products)) / F.col("_d")), F.lit(2)).alias("weight"), (F.col("_d") > frequent).alias("frequent"))


def _similarity(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """The cosine of the tag weights of each pair, rounded to 9 decimals, if it is above 0."""
    other = products.select(F.col("product_id").alias("similar_id"), F.col("own").alias("_other"), F.col("norm").alias("_other_norm"))
    shared = F.filter("own", lambda t: F.array_contains("_other.tag", t["tag"]))
    dot = F.aggregate(shared, F.lit(0.0), lambda total, t: total + t["weight"])
    return pairs.join(products, "product_id").join(other, "similar_id").select(
        "product_id", "similar_id", F.round(dot / (F.col("norm") * F.col("_other_norm")), 9).alias("similarity"), "unseen").where("similarity > 0")


def tag_neighbours(tags: DataFrame, targets: DataFrame, n: int = 20, frequent: int = 1000) -> DataFrame:
    """The ``n`` products whose tags are most like those of each target: ``product_id, rank, similar_id, similarity``.

    ``tags`` holds distinct ``product_id, tag``. A tag carried by ``d`` of ``N`` products weighs ``ln(N / d)``; similarity is the
    cosine of the weights. Ties go to the lower id. Products that share no weighty tag are no neighbours.

    Rare tags are looked up first: they weigh most and lead to few products. What a product that shares only frequent tags
    can reach at most is known beforehand, so those tags are looked up only for targets whose list isn't settled by then.
    """
    weighted = _weighted(tags, frequent).persist()
    try:
        products = weighted.groupBy("product_id").agg(
            F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("own"), F.sqrt(F.sum("weight")).alias("norm"),
            F.sqrt(F.sum(F.when(F.col("frequent"), F.col("weight")).otherwise(0.0))).alias("_frequent")) \
            .where("norm > 0").select("product_id", "own", "norm", (F.col("_frequent") / F.col("norm")).alias("unseen")).persist()
        wanted = weighted.join(targets.select("product_id").distinct(), "product_id", "left_semi").where("weight > 0")
        carriers = weighted.where("weight > 0").select("tag", F.col("product_id").alias("similar_id"))

        def best(rows: DataFrame) -> DataFrame:
            pairs = rows.select("product_id", "tag").join(carriers, "tag").where("product_id <> similar_id").select("product_id", "similar_id").distinct()
            return top_n_by_key(_similarity(pairs, products), ["product_id"], [F.col("similarity").desc(), F.col("similar_id").asc()], n)

        first = best(wanted.where("not frequent")).persist()
        settled = first.where((F.col("rank") == n) & (F.col("similarity") > F.col("unseen") + 1e-9)).select("product_id")
        only_rare = products.where("unseen = 0").select("product_id")
        done = settled.unionByName(only_rare).distinct()
        rest = best(wanted.join(done, "product_id", "left_anti"))
        return first.join(done, "product_id", "left_semi").unionByName(rest).select("product_id", "rank", "similar_id", "similarity")
    finally:
        weighted.unpersist()


def add_lists(recs: DataFrame, new: DataFrame) -> DataFrame:
    """The stored lists with new ones in place of missing or empty ones; every other list stays as it is."""
    return recs.join(new.select("product_id"), "product_id", "left_anti").select("product_id", "recs").unionByName(new.select("product_id", "recs"))
