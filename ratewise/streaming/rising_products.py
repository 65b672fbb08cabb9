"""A stream that keeps, for every day, the products whose ratings rose most over the week before.

Spark's state holds the distinct events and their counts per day and product. Each batch writes the counts that changed,
then renews the lists of the days that they touch, reading the counts of those days and the two weeks before only.
Nothing depends on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewise.functions.rows import select_where
from ratewise.operators.online import EVENT
from ratewise.operators.stats import top_n_by_key
from ratewise.sources import rating_log, tables
from ratewise.streaming.log_stream import read_batches, read_message_stream, write_batch_partition

#: Events that arrive later than this many seconds after they happened don't count.
MOST_LATE = 3 * 86400
WEEK, LIST_SIZE = 7, 20
_COUNTS = "product_id bigint, rating_count bigint, day int, batch_id bigint"
_LISTS = "day int, entries array<struct<rank:int,product_id:bigint,recent_count:bigint,previous_count:bigint>>"


def _day() -> F.Column:
    """Days from 1970-01-01 to an epoch second."""
    return F.floor(F.col("ts") / F.lit(86400)).cast("int").alias("day")


def events_in_time(log: DataFrame) -> DataFrame:
    """Distinct valid events with a record that arrived in time.

    An event whose earliest record is in time has such a record, and the other way round, so the order of delivery doesn't matter.
    """
    events = rating_log.parse_rating_events(log, keep=("arrived_at",))
    in_time = F.unix_micros("arrived_at") <= (F.col("ts") + MOST_LATE) * 1_000_000
    return select_where(events, in_time, EVENT).dropDuplicates(EVENT)


def rising_products(event_counts: DataFrame, ratings: DataFrame, first: int, last: int, n: int = LIST_SIZE) -> DataFrame:
    """``day, entries`` for each day from ``first`` to ``last`` (days since 1970) that has an event.

    ``event_counts`` holds ``day, product_id, rating_count`` of events, ``ratings`` the stored ratings. A product rises if the day and the
    six before have more ratings than the seven days before these. Ties go to the lower product id; without such a product, ``entries`` is null.
    """
    stored = ratings.where(F.col("ts").between((first - 2 * WEEK + 1) * 86400, last * 86400 + 86399)).groupBy(_day(), "product_id").agg(
        F.count(F.lit(1)).alias("rating_count"))
    days = event_counts.where(F.col("day").between(first, last)).select("day").distinct()
    later = F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK - 1))).alias("_age")
    aged = event_counts.select("day", "product_id", "rating_count").unionByName(stored).select("*", later).withColumn("day", F.col("day") + F.col("_age"))
    sums = aged.join(days, "day", "left_semi").groupBy("day", "product_id").agg(*(
        F.sum(F.when(recent, F.col("rating_count")).otherwise(0)).alias(name)
        for name, recent in (("recent_count", F.col("_age") < WEEK), ("previous_count", F.col("_age") >= WEEK))))
    rising = sums.where("recent_count > previous_count")
    top = top_n_by_key(rising, ["day"], [(F.col("recent_count") - F.col("previous_count")).desc(), F.col("product_id").asc()], n)
    lists = top.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("rank", "product_id", "recent_count", "previous_count"))).alias("entries"))
    return days.join(lists, "day", "left")


def _known_counts(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The newest counts of the days from ``first`` to ``last``; folders of other days aren't opened."""
    folders = [f"{path}/{name}" for name in tables.list_children(spark, path) if name.startswith("day=") and first <= int(name[4:]) <= last]
    rows = spark.read.schema(_COUNTS).option("basePath", path).parquet(*folders)
    return rows.groupBy("day", "product_id").agg(F.max_by("rating_count", "batch_id").alias("rating_count"))


def rising_products_stream(spark: SparkSession, source: str, ratings: str | list[str], root: str, source_format: str = "parquet",
                           source_options: dict[str, str] | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream on a log source; counts, lists and checkpoint lie under ``root``.

    ``ratings`` names the folders of the rating store, read anew for the days of each batch. Every batch adds a file to each day that it
    changes, so a trigger of some minutes suits this stream better than one of seconds.
    """
    folders = [ratings] if isinstance(ratings, str) else ratings
    log = read_message_stream(spark, source, source_format, source_options, max_files_per_trigger)
    counts = events_in_time(log).groupBy(_day(), "product_id").agg(F.count(F.lit(1)).alias("rating_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            first, last = batch.agg(F.min("day"), F.max("day")).first()
            if first is None:
                return
            write_batch_partition(batch, f"{root}/counts", batch_id, partition_by=["day"])
            last += 2 * WEEK - 1  # a rating counts in the lists of its own day and the 13 after it
            known = _known_counts(spark, f"{root}/counts", first - 2 * WEEK + 1, last)
            stored = reduce(DataFrame.unionByName, (spark.read.schema(tables.RATING_SCHEMA).parquet(f).select(*EVENT) for f in folders))
            write_batch_partition(rising_products(known, stored, first, last), f"{root}/lists", batch_id)
        finally:
            batch.unpersist()

    return (counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def read_rising_products(spark: SparkSession, root: str) -> DataFrame:
    """``day, rank, product_id, recent_count, previous_count`` of the current lists."""
    newest = read_batches(spark, f"{root}/lists", _LISTS).groupBy("day").agg(F.max_by("entries", "batch_id").alias("entries"))
    return newest.select(F.date_from_unix_date("day").alias("day"), F.inline("entries"))
