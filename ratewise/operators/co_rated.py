"""Products liked by the same users ("customers also liked"), from sparse co-occurrence counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.stats import top_n_by_key

#: Above this score a rating is a like.
LIKED_ABOVE = 3.0


def liked_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct ``user_id, product_id`` of which some rating is a like; NaN is none."""
    return ratings.where((F.col("score") > LIKED_ABOVE) & ~F.isnan("score")).select("user_id", "product_id").distinct()


def busiest_users(likes: DataFrame, above: int, most: int = 8) -> list[int]:
    """The users with the most likes, at most ``most`` of them, each with more than ``above``."""
    counts = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > above)
    return [row["user_id"] for row in counts.orderBy(F.desc("n"), "user_id").limit(most).collect()]


def common_users(likes: DataFrame, part_size: int = 500) -> DataFrame:
    """``a, b, common_users`` of every two products (``a < b``) that some user likes both, with ``a_facts`` and ``b_facts``.

    ``likes`` holds ``user_id, product_id`` and ``facts``, a number that belongs to the product.
    A user's products are dealt into parts of about ``part_size``, and every two parts of a user meet in a row of their own. So the
    pairs of a very active user spread over tasks like those of many ordinary users. Pairs are counted before the shuffle.
    """
    sizes = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("_parts"))
    parts = (likes.join(sizes, "user_id")
             .groupBy("user_id", "_parts", F.pmod(F.xxhash64("product_id"), F.col("_parts")).cast("int").alias("_part"))
             .agg(F.collect_list(F.struct("product_id", "facts")).alias("_ids")))
    inside = parts.select(F.col("_ids").alias("_x"), F.col("_ids").alias("_y"))
    several = parts.where("_parts > 1")
    left = several.where("_part < _parts - 1").select(
        "user_id", F.col("_ids").alias("_x"), F.explode(F.sequence(F.col("_part") + 1, F.col("_parts") - 1)).alias("_part"))
    across = left.join(several.select("user_id", "_part", F.col("_ids").alias("_y")), ["user_id", "_part"]).select("_x", "_y")
    pairs = (inside.unionByName(across.unionByName(across.select(F.col("_y").alias("_x"), F.col("_x").alias("_y"))))
             .select(F.inline("_x").alias("a", "a_facts"), "_y").select("a", "a_facts", F.inline("_y").alias("b", "b_facts")).where("a < b"))
    return pairs.groupBy("a", "a_facts", "b", "b_facts").agg(F.count(F.lit(1)).alias("common_users"))


def _offers(products: DataFrame, n: int) -> DataFrame:
    """``busy, similar_id, _others, common_users``: for products liked by the same busy users, the ``n`` that are nearest by those users alone."""
    leaders = top_n_by_key(products, ["busy"], [F.col("users").asc(), F.col("product_id").asc()], n).select(
        F.col("busy").alias("_busy"), F.col("product_id").alias("similar_id"), F.col("users").alias("_others"))
    shared = F.bit_count(F.col("busy").bitwiseAND(F.col("_busy"))).cast("long")
    pairs = products.select("busy").distinct().crossJoin(leaders).withColumn("common_users", shared).where("common_users > 0")
    return top_n_by_key(pairs, ["busy"], _nearest_first(), n).select("busy", "similar_id", "_others", "common_users")


def _nearest_first() -> list[F.Column]:
    """By the square of the cosine times the product's own number of users, a quotient of whole numbers, so that equal similarities are exactly equal."""
    return [(F.col("common_users") * F.col("common_users") / F.col("_others")).desc(), F.col("similar_id").asc()]


def co_rated_products(ratings: DataFrame, n: int = 20, part_size: int = 500, busy_likes: int = 1000) -> DataFrame:
    """For each product the ``n`` others most often liked by the same users.

    ``product_id, rank, similar_id, common_users, similarity``, where similarity is the cosine of the two sets of users.
    Ties go to the lower id.

    The pairs of a user grow with the square of the likes, so those of the few busiest users (over ``busy_likes``) are never listed. Each
    product carries a bit per busy user instead. Pairs that other users have too get the busy users they share added. Pairs that only busy users
    have depend on nothing but these bits and the number of users, so the ``n`` best are found once for all products with the same bits.
    """
    likes = liked_pairs(ratings).where("product_id is not null")
    busy = busiest_users(likes, busy_likes)
    bits = reduce(lambda rest, i: F.when(F.col("user_id") == busy[i], F.lit(1 << i)).otherwise(rest), range(len(busy)), F.lit(0))
    products = likes.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"), F.sum(bits).alias("busy"))
    # Both numbers travel with the product as one, so that the many pairs need no join.
    facts = products.select("product_id", F.shiftleft("users", 8).bitwiseOR(F.col("busy")).alias("facts"))
    counts = common_users(likes.where(~F.col("user_id").isin(busy)).join(facts, "product_id"), part_size)
    shared = F.bit_count(F.col("a_facts").bitwiseAND(F.col("b_facts")).bitwiseAND(F.lit(255)))
    directions = F.array(*(F.struct(F.col(x).alias("product_id"), F.shiftright(f"{x}_facts", 8).alias("_users"), F.col(y).alias("similar_id"),
                                    F.shiftright(f"{y}_facts", 8).alias("_others"), (F.col("common_users") + shared).alias("common_users"))
                           for x, y in (("a", "b"), ("b", "a"))))
    best = top_n_by_key(counts.select(F.inline(directions)), ["product_id"], _nearest_first(), n).drop("rank")
    if busy:
        liked = products.where("busy > 0")
        offered = liked.join(F.broadcast(_offers(liked, n + 1)), "busy").where("product_id <> similar_id")  # one more, as a product isn't its own neighbour
        pairs = best.unionByName(offered.select("product_id", F.col("users").alias("_users"), "similar_id", "_others", "common_users"))
        # An offer counts busy users only; if the pair has others too and is among the best, its full count is there as well.
        best = pairs.groupBy("product_id", "_users", "similar_id", "_others").agg(F.max("common_users").alias("common_users"))
    return top_n_by_key(best, ["product_id"], _nearest_first(), n).select(
        "product_id", "rank", "similar_id", "common_users",
        (F.col("common_users") / F.sqrt(F.col("_users").cast("double") * F.col("_others"))).alias("similarity"))
