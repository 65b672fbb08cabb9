"""New user vectors between two model fits, with the product vectors held fixed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.blocks import _block_of, blocked_top_k
from ratewise.operators.factors import ALS_REG_PARAM, USER_LIST_SIZE
from ratewise.operators.lists import nest_recs


#: Users whose normal equations are solved together.
_USERS_AT_ONCE = 256


def _fit_users(reg_param: float):
    """Solves for all users of a partition that is sorted by user; the rows of a batch's last user wait for the next batch."""
    def solved(pdf: pd.DataFrame):
        v, n, total = np.stack(pdf["vec"]), pdf["n"].to_numpy(), pdf["total"].to_numpy()
        users, starts = np.unique(pdf["user_id"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(pdf))
        for first in range(0, len(users), _USERS_AT_ONCE):
            some = [slice(s, e) for s, e in zip(starts[first:first + _USERS_AT_ONCE], ends[first:first + _USERS_AT_ONCE])]
            gram = np.stack([(v[u].T * n[u]) @ v[u] + reg_param * n[u].sum() * np.eye(v.shape[1]) for u in some])
            target = np.stack([v[u].T @ total[u] for u in some])
            yield pd.DataFrame({"user_id": users[first:first + _USERS_AT_ONCE], "features": list(np.linalg.solve(gram, target[:, :, None])[:, :, 0])})

    def run(batches):
        waiting = []
        for pdf in batches:
            if not len(pdf):
                continue
            whole = pdf["user_id"].to_numpy() != pdf["user_id"].iloc[-1]
            if whole.any() or (waiting and waiting[-1]["user_id"].iloc[-1] != pdf["user_id"].iloc[-1]):
                yield from solved(pd.concat([*waiting, pdf[whole]], ignore_index=True))
                waiting = []
            waiting.append(pdf[~whole])
        if waiting:
            yield from solved(pd.concat(waiting, ignore_index=True))
    return run


def fold_in_users(ratings: DataFrame, product_vectors: DataFrame, reg_param: float = ALS_REG_PARAM,
                  products_per_part: int = 20_000) -> DataFrame:
    """``user_id, features``: the regularised least-squares fit of each user's ratings to the product vectors.

    The vector ``x`` minimises the sum of ``(score - x.v)**2`` plus ``reg_param * n * |x|**2`` over the user's ``n``
    ratings of products with a vector ``v``; repeats count each time.  Users without such a rating get no row.
    Normal equations add up, so only users with more than ``products_per_part`` products are summed in parts; all others are solved where
    their ratings meet, many at a time.
    """
    vectors = product_vectors.where(F.col("features").isNotNull()).select(
        "product_id", F.col("features").cast("array<double>").alias("vec"))
    rated = ratings.where(F.col("score").isNotNull() & F.col("user_id").isNotNull()).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    large = rated.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / products_per_part).alias("parts")).where("parts > 1")

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("product_id")
        v, n = np.stack(pdf["vec"]), pdf["n"].to_numpy()
        return pd.DataFrame({"user_id": pdf["user_id"].iloc[:1], "n": n.sum(), "gram": [((v.T * n) @ v).ravel()],
                             "target": [v.T @ pdf["total"].to_numpy()]})

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        target = pdf["target"].sum()
        gram = pdf["gram"].sum().reshape(len(target), -1) + reg_param * pdf["n"].sum() * np.eye(len(target))
        return pd.DataFrame({"user_id": pdf["user_id"].iloc[:1], "features": [np.linalg.solve(gram, target)]})

    schema = "user_id long, features array<double>"
    fitted = (rated.join(large, "user_id", "left_anti").join(vectors, "product_id").select("user_id", "product_id", "n", "total", "vec")
              .repartition("user_id").sortWithinPartitions("user_id", "product_id").mapInPandas(_fit_users(reg_param), schema))
    sums = (rated.join(large, "user_id").join(vectors, "product_id").withColumn("part", _block_of("product_id", F.col("parts")))
            .groupBy("user_id", "part").applyInPandas(add_up, "user_id long, n long, gram array<double>, target array<double>"))
    return fitted.unionByName(sums.groupBy("user_id").applyInPandas(solve, schema))


def refreshed_lists(events: DataFrame, ratings: DataFrame, product_vectors: DataFrame,
                    k: int = USER_LIST_SIZE) -> DataFrame:
    """``user_id, recs`` for every user with an event: the ``k`` best positive scores under the user's new vector.

    Stored ratings and events count together.  Users without a usable rating or a positive score get an empty list.
    """
    covered = events.select("user_id").distinct()
    own = ratings.join(covered, "user_id", "left_semi").select("user_id", "product_id", "score")
    users = fold_in_users(own.unionByName(events.select("user_id", "product_id", "score")), product_vectors)
    items = product_vectors.where(F.col("features").isNotNull()).join(ratings.select("product_id").distinct(), "product_id", "left_semi")
    top = blocked_top_k(users.select(F.col("user_id").alias("id"), F.col("features").alias("vec")),
                        items.select(F.col("product_id").alias("id"), F.col("features").cast("array<double>").alias("vec")),
                        k, min_score=0.0, n_left=covered.count())
    lists = nest_recs(top.select(F.col("left_id").alias("user_id"), F.col("right_id").alias("product_id"), "score"), "user_id")
    empty = F.array().cast("array<struct<product_id:bigint,score:double>>")
    return covered.join(lists, "user_id", "left").select("user_id", F.coalesce("recs", empty).alias("recs"))
