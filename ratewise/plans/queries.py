"""One function per query, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` holds one Parquet file or folder per table (``product_ratings``,
``rating_log``, ``catalog_lines``, ...).  Queries that must write (stored
tables, stream sinks, checkpoints) put their output in a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import (approx, co_rated, factors, lists, online, product_pages as pages, ranking_measures,
                                stats, tag_neighbours)
from ratewise.session import new_work_dir, work_root
from ratewise.sources import catalog, rating_lines, rating_log, tables


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _ratings(spark, d):
    return table(spark, d, "product_ratings")


def _edges(spark, d):
    return lists.flatten_recs(table(spark, d, "product_recs"))


def _events(spark, d):
    # Parsed once and checkpointed: the online queries read the events several times.
    work_root(spark)
    return rating_log.distinct_events(table(spark, d, "rating_log")).checkpoint()


def _vectors(spark, d):
    return table(spark, d, "user_vectors"), table(spark, d, "product_vectors")


# --- text inputs ---------------------------------------------------------------------------

def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write a result as the stored table of that name and read it back."""
    target = f"{new_work_dir(spark, name)}/{name}"
    tables.write_table(rows, target)
    return tables.read_current(spark, target)


def load_products(spark, d):
    from ratewise.plans import jobs
    out = new_work_dir(spark, "load_products")
    jobs.load_products(spark, f"{d}/catalog_lines.parquet", out)
    return tables.read_current(spark, f"{out}/products")


def catalog_quarantine(spark, d):
    return catalog.catalog_quarantine(table(spark, d, "catalog_lines"))


def catalog_id_conflicts(spark, d):
    return catalog.catalog_id_conflicts(table(spark, d, "catalog_lines"))


def tag_counts(spark, d):
    return catalog.tag_counts(table(spark, d, "catalog_lines"))


def load_ratings(spark, d):
    from ratewise.plans import jobs
    store = new_work_dir(spark, "load_ratings")
    jobs.load_ratings(spark, f"{d}/rating_lines.parquet", store)
    return spark.read.schema(tables.RATING_SCHEMA).parquet(f"{store}/ratings").select(*rating_lines.RATING_COLUMNS)


def rating_line_quarantine(spark, d):
    return rating_lines.rating_line_quarantine(table(spark, d, "rating_lines"))


def extract_rating_payloads(spark, d):
    return rating_log.extract_rating_payloads(table(spark, d, "rating_log"))


def parse_rating_events(spark, d):
    return rating_log.parse_rating_events(table(spark, d, "rating_log"))


def payload_quarantine(spark, d):
    return _stored(spark, "payload_quarantine", rating_log.payload_quarantine(table(spark, d, "rating_log")))


def log_event_lag(spark, d):
    parsed = rating_log.parse_rating_events(table(spark, d, "rating_log"), keep=("arrived_at",))
    return stats.log_event_lag(parsed)


# --- stored tables ----------------------------------------------------------------------------

def read_table(spark, d):
    return tables.read_table(spark, f"{d.rstrip('/')}/product_ratings.parquet", tables.RATING_SCHEMA)


def write_table(spark, d):
    target = new_work_dir(spark, "write_table") + "/product_recs"
    recs = table(spark, d, "product_recs")
    tables.write_table(recs, target)
    tables.write_table(recs, target)
    return tables.read_current(spark, target)


def publish_dataset(spark, d):
    from ratewise.plans import jobs
    out = new_work_dir(spark, "publish_dataset")
    jobs.publish_dataset(spark, f"{d}/catalog_lines.parquet", f"{d}/rating_lines.parquet", out)
    return jobs.published_summary(spark, out)


def sql_over_ratings(spark, d):
    from ratewise.operators.views import MONTHLY_SATISFACTION_SQL, register_rating_views
    register_rating_views(spark, _ratings(spark, d))
    return spark.sql(MONTHLY_SATISFACTION_SQL)


def rating_statistics(spark, d):
    from ratewise.plans import jobs
    out = new_work_dir(spark, "rating_statistics")
    jobs.rating_statistics(spark, f"{d}/product_ratings.parquet", out)
    return jobs.read_rating_statistics(spark, out)


def ratings_dedup(spark, d):
    return _stored(spark, "ratings_dedup", stats.ratings_dedup(_ratings(spark, d)))


def append_new_ratings(spark, d):
    from ratewise.plans import jobs
    out = new_work_dir(spark, "append_new_ratings")
    jobs.append_new_ratings(spark, f"{d}/product_ratings.parquet", f"{d}/rating_lines.parquet",
                            f"{d}/rating_log.parquet", out)
    # A second run with the same inputs must not add anything.
    jobs.append_new_ratings(spark, f"{d}/product_ratings.parquet", f"{d}/rating_lines.parquet",
                            f"{d}/rating_log.parquet", out)
    return jobs.read_rating_store(spark, out)


# --- statistics -----------------------------------------------------------------------------------

def with_year_month(spark, d):
    return stats.with_year_month(_ratings(spark, d))


def rating_counts(spark, d):
    return stats.rating_counts(_ratings(spark, d))


def monthly_rating_counts(spark, d):
    return stats.monthly_rating_counts(_ratings(spark, d))


def average_scores(spark, d):
    return stats.average_scores(_ratings(spark, d))


def distinct_ids(spark, d):
    return stats.distinct_ids(_ratings(spark, d))


def most_rated_products(spark, d):
    return stats.most_rated_products(_ratings(spark, d))


def monthly_top_products(spark, d):
    return stats.monthly_top_products(_ratings(spark, d))


def score_histogram(spark, d):
    return stats.score_histogram(_ratings(spark, d))


def user_activity(spark, d):
    return stats.user_activity(_ratings(spark, d))


def category_rating_counts(spark, d):
    return stats.category_rating_counts(_ratings(spark, d),
                                        catalog.product_categories(table(spark, d, "catalog_lines")))


def orphan_ratings(spark, d):
    return stats.orphan_ratings(_ratings(spark, d), catalog.catalog_ids(table(spark, d, "catalog_lines")))


def latest_score_per_pair(spark, d):
    return stats.latest_score_per_pair(_ratings(spark, d))


def approx_distinct_raters(spark, d):
    return approx.approx_distinct_raters(_ratings(spark, d))


def approx_score_quantiles(spark, d):
    return approx.approx_score_quantiles(_ratings(spark, d))


def approx_top_products(spark, d):
    return approx.approx_top_products(_ratings(spark, d))


# --- stored neighbour lists -----------------------------------------------------------------------

def flatten_recs(spark, d):
    return _edges(spark, d)


def pair_similarity(spark, d):
    return lists.pair_similarity(_edges(spark, d))


def products_without_neighbours(spark, d):
    return lists.products_without_neighbours(catalog.catalog_ids(table(spark, d, "catalog_lines")),
                                             _edges(spark, d))


def co_rated_products(spark, d):
    return _stored(spark, "co_rated_products", co_rated.co_rated_products(_ratings(spark, d)))


def product_pages(spark, d):
    return _stored(spark, "product_pages", pages.product_pages(load_products(spark, d), _ratings(spark, d), _edges(spark, d)))


def mend_product_recs(spark, d):
    pairs = lists.mended_pairs(_edges(spark, d), catalog.catalog_ids(table(spark, d, "catalog_lines")))
    return _stored(spark, "mend_product_recs", lists.nest_recs(pairs, "product_id", item="similar_id", score="similarity"))


def fill_missing_neighbours(spark, d):
    from ratewise.plans import jobs
    target = new_work_dir(spark, "fill_missing_neighbours")
    jobs.fill_missing_neighbours(spark, f"{d}/catalog_lines.parquet", f"{d}/product_recs.parquet", target)
    return tables.read_current(spark, f"{target}/tag_neighbours")


# --- factor vectors ----------------------------------------------------------------------------------


def predict_ratings(spark, d):
    return factors.predict_ratings(_ratings(spark, d), *_vectors(spark, d))


def nest_recs(spark, d):
    predicted = factors.predict_ratings(_ratings(spark, d), *_vectors(spark, d))
    return lists.nest_recs(predicted, "user_id", score="prediction")


def top_user_recs(spark, d):
    return factors.top_user_recs(_ratings(spark, d), *_vectors(spark, d))


def user_recs_unrated(spark, d):
    return factors.top_user_recs(_ratings(spark, d), *_vectors(spark, d), exclude_rated=True)


def user_rec_lists(spark, d):
    return _stored(spark, "user_rec_lists", factors.user_rec_lists(factors.top_user_recs(_ratings(spark, d), *_vectors(spark, d))))


# --- model fitting ---------------------------------------------------------------------------------

def train_als(spark, d):
    return factors.factor_table(factors.train_als(_ratings(spark, d)))


def product_factors(spark, d):
    return factors.product_factors(factors.train_als(_ratings(spark, d)))


def offline_recommendations(spark, d):
    from ratewise.plans import jobs
    out = new_work_dir(spark, "offline_recommendations")
    jobs.offline_recommendations(spark, f"{d}/product_ratings.parquet", out)
    return tables.read_current(spark, f"{out}/user_recs")


def offline_product_recs(spark, d):
    from ratewise.plans import jobs
    out = new_work_dir(spark, "offline_product_recs")
    jobs.offline_recommendations(spark, f"{d}/product_ratings.parquet", out)
    return tables.read_current(spark, f"{out}/product_recs")


def release_model(spark, d):
    from ratewise.plans import jobs
    version = jobs.release_model(spark, f"{d}/product_ratings.parquet", _events(spark, d), *_vectors(spark, d), new_work_dir(spark, "release_model"))
    return spark.read.parquet(f"{version}/comparison")


def refresh_user_recs(spark, d):
    from ratewise.plans import jobs
    target = new_work_dir(spark, "refresh_user_recs") + "/user_recs"
    jobs.refresh_user_recs(spark, _events(spark, d), _ratings(spark, d), table(spark, d, "product_vectors"), target)
    return tables.read_current(spark, target)


# --- online scoring ---------------------------------------------------------------------------------

def event_neighbours(spark, d):
    return online.event_neighbours(_events(spark, d), _edges(spark, d))


def exclude_rated(spark, d):
    events = _events(spark, d)
    return online.exclude_rated(online.event_neighbours(events, _edges(spark, d)), _ratings(spark, d), events)


def top_candidates(spark, d):
    return online.candidates_for_events(_events(spark, d), _ratings(spark, d), _edges(spark, d))


def recent_ratings(spark, d):
    return online.recent_ratings(_ratings(spark, d))


def candidate_evidence(spark, d):
    return online.evidence_for_events(_events(spark, d), _ratings(spark, d), _edges(spark, d))


def score_candidates(spark, d):
    return online.score_candidates(
        online.evidence_for_events(_events(spark, d), _ratings(spark, d), _edges(spark, d)))


def event_recommendations(spark, d):
    return online.event_recommendations(_events(spark, d), _ratings(spark, d), _edges(spark, d))


def latest_event_recommendations(spark, d):
    return online.flat_lists(online.latest_recommendations(_events(spark, d), _ratings(spark, d),
                                                           _edges(spark, d)))


def export_history_lists(spark, d):
    return _stored(spark, "export_history_lists", online.history_list_rows(online.current_history(_ratings(spark, d), _events(spark, d))))


# --- streams ---------------------------------------------------------------------------------------------
# Each runs its stream to the end of the available log (availableNow) from a
# fresh checkpoint, then returns the final table read back from the sink.

def _log_source(d):
    return f"{d.rstrip('/')}/rating_log.parquet"


def rising_products_stream(spark, d):
    from ratewise.streaming import rising_products
    root = new_work_dir(spark, "rising_products_stream")
    # The log in several files, so that later batches correct the lists of earlier ones.
    table(spark, d, "rating_log").repartitionByRange(3, "seq").write.parquet(f"{root}/log")
    rising_products.rising_products_stream(spark, f"{root}/log", f"{d.rstrip('/')}/product_ratings.parquet", root,
                                           max_files_per_trigger=1).awaitTermination()
    return rising_products.read_rising_products(spark, root)
