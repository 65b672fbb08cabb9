"""Recommendation lists: flattening stored lists into pairs and nesting pairs into lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_recs(recs: DataFrame) -> DataFrame:
    """``product_id, similar_id, similarity`` per distinct directed pair of stored lists.

    A neighbour named twice in one list keeps the score at its last position.  The
    de-duplication runs inside each list (sort by neighbour id, later positions
    first, keep the first of each run), so flattening needs no shuffle and costs
    ``L log L`` for a list of ``L`` entries.  Null lists, empty lists and null
    elements give no rows; self pairs and neighbours missing from the catalog stay.
    """
    tagged = F.transform("recs", lambda x, i: F.struct(x["product_id"].alias("id"), (-i).alias("neg_pos"),
                                                       x["score"].alias("score")))
    present = F.filter(tagged, lambda e: e["id"].isNotNull())
    ordered = recs.select("product_id", F.array_sort(present).alias("_s"))
    last = F.filter("_s", lambda e, i: (i == 0) | (F.get(F.col("_s"), i - 1)["id"] != e["id"]))
    return (ordered.select("product_id", F.explode(last).alias("e"))
            .select("product_id", F.col("e.id").alias("similar_id"), F.col("e.score").alias("similarity")))


def nest_recs(pairs: DataFrame, key: str, item: str = "product_id", score: str = "score",
              limit: int | None = None) -> DataFrame:
    """One row per key with ``recs``: its ``(product_id, score)`` pairs, best first.

    Ties go to the lower product id.  Keys without pairs get no row.  With ``limit``
    only the best ``limit`` pairs are kept, trimmed before grouping.
    """
    if limit is not None:
        from ratewise.operators.stats import top_n_by_key
        pairs = top_n_by_key(pairs, [key], [F.col(score).desc(), F.col(item).asc()], limit, "_rank")
    # Sorting ascending on (-score, id) yields best first with the lower id winning ties.
    entries = F.struct((-F.col(score)).alias("k"), F.col(item).alias("product_id"),
                       F.col(score).alias("score"))
    ordered = F.sort_array(F.collect_list(entries))
    return (pairs.groupBy(key).agg(ordered.alias("_sorted"))
            .select(key, F.transform("_sorted", lambda e: F.struct(
                e["product_id"].alias("product_id"), e["score"].alias("score"))).alias("recs")))


def mended_pairs(edges: DataFrame, catalog_ids: DataFrame, above: float = 0.6) -> DataFrame:
    """The pairs of two different catalog products with a similarity above ``above``, each in both directions.

    If the stored directions differ, the greater similarity holds for both. Null and NaN are no similarity.
    """
    known = catalog_ids.select("product_id")
    sound = (edges.where((F.col("product_id") != F.col("similar_id")) & (F.col("similarity") > above) & ~F.isnan("similarity"))
             .join(known, "product_id", "left_semi").join(known.select(F.col("product_id").alias("similar_id")), "similar_id", "left_semi"))
    both = sound.select("product_id", "similar_id", "similarity").unionByName(
        sound.select(F.col("similar_id").alias("product_id"), F.col("product_id").alias("similar_id"), "similarity"))
    return both.groupBy("product_id", "similar_id").agg(F.max("similarity").alias("similarity"))


def pair_similarity(edges: DataFrame) -> DataFrame:
    """Each directed pair with its reverse similarity, 0.0 when the reverse pair is absent."""
    reverse = edges.select(F.col("product_id").alias("similar_id"),
                           F.col("similar_id").alias("product_id"),
                           F.col("similarity").alias("reverse"))
    return (edges.join(reverse, ["product_id", "similar_id"], "left")
            .select("product_id", "similar_id", F.col("similarity").alias("forward"),
                    F.coalesce("reverse", F.lit(0.0)).alias("reverse")))


def products_without_neighbours(catalog_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Catalog products with no stored neighbour other than themselves."""
    with_neighbour = (edges.where(F.col("similar_id") != F.col("product_id"))
                      .select("product_id").distinct())
    return catalog_ids.select("product_id").join(with_neighbour, "product_id", "left_anti")
