"""Matrix factorisation: fitting ALS, reading factors, scoring and top-N lists."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.vectors import dot
from ratewise.operators.blocks import blocked_top_k
from ratewise.operators.lists import nest_recs

#: Production fit of the offline job: rank 50, 5 iterations, regularisation 0.01.
ALS_RANK = 50
ALS_ITERATIONS = 5
ALS_REG_PARAM = 0.01
USER_LIST_SIZE = 20

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _as_int_id(name: str) -> F.Column:
    """``name`` as int, failing the job (instead of dropping the row) when it does not fit."""
    c = F.col(name)
    return (F.when(c.between(_INT_MIN, _INT_MAX), c.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{name} does not fit in 32 bits: "),
                                              c.cast("string")))))


def als_input(ratings: DataFrame) -> DataFrame:
    """``user, item, rating`` as ALS expects them; every row is one observation."""
    return ratings.select(_as_int_id("user_id").alias("user"), _as_int_id("product_id").alias("item"),
                          F.col("score").cast("float").alias("rating"))


def train_als(ratings: DataFrame, rank: int = ALS_RANK, max_iter: int = ALS_ITERATIONS,
              reg_param: float = ALS_REG_PARAM, seed: int = 0) -> ALSModel:
    """Explicit-feedback ALS on every rating row (repeats are separate observations)."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating",
              implicitPrefs=False, nonnegative=False, coldStartStrategy="drop")
    return als.fit(als_input(ratings))


def user_factors(model: ALSModel) -> DataFrame:
    """``user_id, features array<double>`` of a fitted model."""
    return model.userFactors.select(F.col("id").cast("bigint").alias("user_id"),
                                    F.col("features").cast("array<double>").alias("features"))


def product_factors(model: ALSModel) -> DataFrame:
    """``product_id, features array<double>`` of a fitted model (widened from float)."""
    return model.itemFactors.select(F.col("id").cast("bigint").alias("product_id"),
                                    F.col("features").cast("array<double>").alias("features"))


def factor_table(model: ALSModel) -> DataFrame:
    """All factors in one table: ``kind ('user' or 'product'), id, features``."""
    users = user_factors(model).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features")
    items = product_factors(model).select(F.lit("product").alias("kind"),
                                          F.col("product_id").alias("id"), "features")
    return users.unionByName(items)


def predict_pairs(pairs: DataFrame, user_vectors: DataFrame, product_vectors: DataFrame) -> DataFrame:
    """Adds ``prediction``, the dot product of the pair's factors, in double precision.

    Pairs whose user or product has no factors are dropped (inner joins).
    """
    users = user_vectors.select("user_id", F.col("features").alias("_uf"))
    items = product_vectors.select("product_id", F.col("features").alias("_pf"))
    return (pairs.join(users, "user_id").join(items, "product_id")
            .withColumn("prediction", dot("_uf", "_pf")).drop("_uf", "_pf"))


def predict_ratings(ratings: DataFrame, user_vectors: DataFrame, product_vectors: DataFrame) -> DataFrame:
    """Predictions for the distinct rated ``(user_id, product_id)`` pairs."""
    pairs = ratings.select("user_id", "product_id").distinct()
    return predict_pairs(pairs, user_vectors, product_vectors).select("user_id", "product_id", "prediction")


def _known(ratings: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    ids = ratings.select(key).distinct()
    return vectors.join(ids, key, "left_semi").select(F.col(key).alias("id"),
                                                      F.col("features").cast("array<double>").alias("vec"))


def top_user_recs(ratings: DataFrame, user_vectors: DataFrame, product_vectors: DataFrame,
                  k: int = USER_LIST_SIZE, exclude_rated: bool = False, **block_options) -> DataFrame:
    """Each rating user's ``k`` best positive scores over all rated products.

    Flat output ``user_id, rank, product_id, score``.  Scores are factor dot
    products in double precision; ties go to the lower product id.  With
    ``exclude_rated`` a user's own rated products are removed before the limit.
    """
    users = _known(ratings, user_vectors, "user_id")
    items = _known(ratings, product_vectors, "product_id")
    exclude = None
    if exclude_rated:
        exclude = ratings.select(F.col("user_id").alias("left_id"),
                                 F.col("product_id").alias("right_id")).distinct()
    # The vector tables bound the number of rows; counting the known ones would read the ratings again.
    sizes = {"n_left": user_vectors.count(), "n_right": product_vectors.count(), **block_options}
    top = blocked_top_k(users, items, k, min_score=0.0, exclude=exclude, **sizes)
    return top.select(F.col("left_id").alias("user_id"), "rank",
                      F.col("right_id").alias("product_id"), "score")


def user_rec_lists(flat_recs: DataFrame) -> DataFrame:
    """Nest flat ``user_id, rank, product_id, score`` rows into one list per user."""
    return nest_recs(flat_recs, "user_id")


def model_top_user_recs(model: ALSModel, k: int = USER_LIST_SIZE, **block_options) -> DataFrame:
    """Top ``k`` positive predictions per user of a fitted model (flat form).

    The model's users and products are exactly the rating users and rated products.
    """
    items = product_factors(model).select(F.col("product_id").alias("id"), F.col("features").alias("vec"))
    users = user_factors(model).select(F.col("user_id").alias("id"), F.col("features").alias("vec"))
    top = blocked_top_k(users, items, k, min_score=0.0, **block_options)
    return top.select(F.col("left_id").alias("user_id"), "rank",
                      F.col("right_id").alias("product_id"), "score")

