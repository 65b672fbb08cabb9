"""How well recommendation lists predict what users rate next."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranking_measures(lists: DataFrame, test_pairs: DataFrame, names: list[str], n: int = 20) -> DataFrame:
    """``recommender, users, hit_rate, precision, recall, ndcg``: one row for each of ``names``.

    ``lists`` holds ``recommender, user_id, rank, product_id`` with ranks up to ``n``, ``test_pairs`` the distinct ``user_id, product_id`` to
    predict. Measures are means over all users with a test pair; a user without a list counts as 0. Without such users they are null.
    """
    wanted = test_pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("_pairs"))
    gain = F.lit(math.log(2)) / F.log(F.col("rank") + 1.0)
    hits = lists.join(test_pairs, ["user_id", "product_id"]).groupBy("recommender", "user_id").agg(
        F.count(F.lit(1)).alias("_hits"), F.sum(gain).alias("_gain"))
    best = F.array(*(F.lit(sum(1 / math.log2(rank + 1) for rank in range(1, size + 1))) for size in range(1, n + 1)))
    sums = hits.join(wanted, "user_id").groupBy("recommender").agg(
        F.count(F.lit(1)).alias("hit_rate"), F.sum(F.col("_hits") / n).alias("precision"), F.sum(F.col("_hits") / F.col("_pairs")).alias("recall"),
        F.sum(F.col("_gain") / F.get(best, F.least(F.col("_pairs"), F.lit(n)).cast("int") - 1)).alias("ndcg"))
    users = wanted.agg(F.count(F.lit(1)).alias("users"))  # a single row
    rows = users.select(F.explode(F.array(*(F.lit(name) for name in names))).alias("recommender"), "users").join(sums, "recommender", "left")
    return rows.select("recommender", "users", *(
        F.when(F.col("users") > 0, F.coalesce(F.col(c).cast("double"), F.lit(0.0)) / F.col("users")).alias(c) for c in ("hit_rate", "precision", "recall", "ndcg")))
