"""SQL access to the rating store through temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators.stats import with_year_month

#: How active and how satisfied the shop's customers were in each month.
MONTHLY_SATISFACTION_SQL = """
SELECT year_month,
       count(*) AS ratings,
       count(DISTINCT user_id) AS users,
       avg(CASE WHEN score >= 4 THEN 1.0D ELSE 0.0D END) AS liked_share
FROM dated_ratings
GROUP BY year_month
"""


def register_rating_views(spark: SparkSession, ratings: DataFrame, tz: str = "UTC") -> None:
    """Expose the store as ``ratings``, and as ``dated_ratings`` with the calendar month ``year_month`` of each row."""
    ratings.createOrReplaceTempView("ratings")
    with_year_month(ratings, tz).createOrReplaceTempView("dated_ratings")
