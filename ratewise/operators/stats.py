"""Non-personalised statistics over the rating store.

Every aggregate here is an ordinary ``groupBy`` so Spark combines partial
aggregates before the shuffle: a product holding a large share of all ratings
costs one partial row per map task, not one shuffled row per rating.  Distinct
counts are written as two aggregation levels (pair, then key) for the same
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.calendar import year_month

RATING_COLUMNS = ["user_id", "product_id", "score", "ts"]


def with_year_month(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``year_month`` (``yyyyMM`` as int) of ``ts`` read as epoch seconds in ``tz``."""
    return ratings.select(*RATING_COLUMNS, year_month("ts", tz).alias("year_month"))


def rating_counts(ratings: DataFrame, ascending: bool = True) -> DataFrame:
    """Ratings per product, least rated first by default (ties: lower product id)."""
    counts = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("rating_count"))
    order = F.col("rating_count").asc() if ascending else F.col("rating_count").desc()
    return counts.orderBy(order, F.col("product_id").asc())


def monthly_rating_counts(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Ratings per (month, product) over every month; newest month first, then most rated."""
    counts = (with_year_month(ratings, tz).groupBy("year_month", "product_id")
              .agg(F.count(F.lit(1)).alias("rating_count")))
    return (counts.select("product_id", "rating_count", "year_month")
            .orderBy(F.col("year_month").desc_nulls_last(), F.col("rating_count").desc(),
                     F.col("product_id").asc()))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Mean score per product, highest first (ties: lower product id); no minimum count."""
    return (ratings.groupBy("product_id").agg(F.avg("score").alias("avg_score"))
            .orderBy(F.col("avg_score").desc(), F.col("product_id").asc()))


def rating_statistics(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """The three rankings in one long table ``statistic, product_id, year_month, value``.

    The store is scanned once: ratings are reduced to ``(year_month, product_id)`` counts and score sums, and a product's
    months are then gathered in one row, which gives all of its statistics.
    """
    monthly = (with_year_month(ratings, tz).groupBy("year_month", "product_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total")))
    products = monthly.groupBy("product_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                                 F.collect_list(F.struct("year_month", "n")).alias("months"))

    def row(statistic: str, year_month: F.Column, value: F.Column) -> F.Column:
        return F.struct(F.lit(statistic).alias("statistic"), F.col("product_id"), year_month.alias("year_month"), value.cast("double").alias("value"))

    no_month = F.lit(None).cast("int")
    return products.select(F.inline(F.concat(
        F.array(row("count", no_month, F.col("n")), row("average", no_month, F.col("total") / F.col("n"))),
        F.transform("months", lambda m: row("monthly_count", m["year_month"], m["n"])))))


def distinct_ids(ratings: DataFrame) -> DataFrame:
    """``kind, id``: each distinct user ('user') and product ('product') of the ratings."""
    users = ratings.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct()
    products = ratings.select(F.lit("product").alias("kind"), F.col("product_id").alias("id")).distinct()
    return users.unionByName(products)


def top_n_by_key(df: DataFrame, partition_cols: list[str], order_cols: list, n: int,
                 rank_name: str = "rank") -> DataFrame:
    """Rows ranked ``1..n`` within each partition key by ``order_cols``.

    ``row_number() <= n`` lets Spark insert a partial group limit before the shuffle,
    so a hot key ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= n))


def most_rated_products(ratings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-rated products with their rank (ties: lower product id)."""
    counts = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("rating_count"))
    top = counts.orderBy(F.col("rating_count").desc(), F.col("product_id").asc()).limit(n)
    # ``top`` holds at most n rows, so ranking it in one partition is cheap.
    w = Window.orderBy(F.col("rating_count").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "rating_count")


def monthly_top_products(ratings: DataFrame, n: int = 10, tz: str = "UTC") -> DataFrame:
    """The ``n`` most-rated products of each month (ties: lower product id)."""
    counts = (with_year_month(ratings, tz).groupBy("year_month", "product_id")
              .agg(F.count(F.lit(1)).alias("rating_count")))
    ranked = top_n_by_key(counts, ["year_month"],
                          [F.col("rating_count").desc(), F.col("product_id").asc()], n)
    return ranked.select("year_month", "rank", "product_id", "rating_count")


def score_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings per (product, exact score value)."""
    return ratings.groupBy("product_id", "score").agg(F.count(F.lit(1)).alias("rating_count"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct products, mean score, first and last ``ts`` as stored."""
    per_pair = ratings.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("rating_count"),
        F.count(F.lit(1)).alias("product_count"),
        (F.sum("total") / F.sum("n")).alias("avg_score"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"))


def category_rating_counts(ratings: DataFrame, categories: DataFrame) -> DataFrame:
    """Ratings and distinct rated products per catalog category.

    ``categories`` holds distinct ``(product_id, category)``.  Ratings collapse to one
    count per product before meeting the catalog, so the join is catalog-sized.
    Ratings of products missing from the catalog drop out in the inner join.
    """
    per_product = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (categories.join(per_product, "product_id")
            .groupBy("category")
            .agg(F.sum("n").alias("rating_count"), F.count(F.lit(1)).alias("product_count")))


def orphan_ratings(ratings: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Ratings and distinct raters per product id that the catalog does not know."""
    orphans = ratings.join(catalog_ids, "product_id", "left_anti")
    per_pair = orphans.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("product_id").agg(F.sum("n").alias("rating_count"),
                                              F.count(F.lit(1)).alias("user_count"))


def ratings_dedup(ratings: DataFrame) -> DataFrame:
    """The store without exact repeated rows."""
    return ratings.select(*RATING_COLUMNS).distinct()


def latest_score_per_pair(ratings: DataFrame) -> DataFrame:
    """Each user's current score per product (largest ts, then largest score) and row count."""
    latest = F.max(F.struct("ts", "score")).alias("latest")
    return (ratings.groupBy("user_id", "product_id")
            .agg(latest, F.count(F.lit(1)).alias("rating_count"))
            .select("user_id", "product_id", F.col("latest.score").alias("score"),
                    F.col("latest.ts").alias("ts"), "rating_count"))


def log_event_lag(events_with_arrival: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: events, late ones (lag over the threshold), early ones and the largest lag.

    Input rows are parsed rating events with the record's ``arrived_at``; lag is
    arrival (whole epoch seconds) minus the event's ``ts``.
    """
    from ratewise.functions.calendar import utc_date
    lag = F.unix_seconds("arrived_at") - F.col("ts")
    return (events_with_arrival.select(utc_date("arrived_at").alias("arrival_date"), lag.alias("lag"))
            .groupBy("arrival_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("lag") > late_after_seconds).alias("late_events"),
                 F.count_if(F.col("lag") < 0).alias("early_events"),
                 F.max("lag").alias("max_lag")))
