"""Batch jobs with their own entry points: ``python -m ratewise.plans.jobs <job> --help``.

Each job reads its inputs from paths given on the command line and writes
versioned tables (see :mod:`ratewise.sources.tables`), so a rerun or a failed
run never leaves a half-written table behind.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import evaluation, factors, lists, similarity, stats
from ratewise.operators.fold_in import refreshed_lists
from ratewise.operators.tag_neighbours import add_lists, tag_neighbours
from ratewise.sources import catalog, rating_lines, rating_log, tables
from ratewise.sources.lines import read_lines


def _read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_table(spark, path, tables.RATING_SCHEMA)


# --- catalog and rating drops ---------------------------------------------------------------------

def load_products(spark: SparkSession, catalog_path: str, out_dir: str) -> None:
    """Parse the catalog into ``<out>/products`` and set bad lines aside in ``<out>/catalog_quarantine``."""
    classified = catalog.classify_catalog_lines(read_lines(spark, catalog_path)).persist()
    try:
        tables.write_table(classified.where(F.col("reason").isNull()).select(*catalog.PRODUCT_COLUMNS),
                           f"{out_dir}/products")
        tables.write_table(classified.where(F.col("reason").isNotNull()).select("value", "reason"),
                           f"{out_dir}/catalog_quarantine")
    finally:
        classified.unpersist()


def drop_name(lines: DataFrame, path: str) -> str:
    """The file name and a checksum of the lines: two drops share it only if both are equal."""
    count, total = lines.agg(F.count(F.lit(1)), F.sum(F.xxhash64("value").cast("decimal(38,0)"))).first()
    return f"{os.path.basename(path.rstrip('/'))}-{count}-{int(total or 0) % (1 << 64):016x}"


def load_ratings(spark: SparkSession, lines_path: str, store_dir: str, drop_id: str | None = None) -> None:
    """Add a drop's valid ratings to the store under ``drop=<id>``; invalid lines go to quarantine.

    The drop's partition is overwritten, never appended to, so loading the same
    drop again leaves the store unchanged.
    """
    lines = read_lines(spark, lines_path)
    drop_id = drop_id or drop_name(lines, lines_path)
    classified = (rating_lines.classify_rating_lines(lines)
                  .withColumn("drop", F.lit(drop_id)).persist())
    try:
        for name, rows in (("ratings", classified.where(F.col("reason").isNull())
                            .select(*rating_lines.RATING_COLUMNS, "drop")),
                           ("quarantine", classified.where(F.col("reason").isNotNull())
                            .select("value", "reason", "drop"))):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("drop").parquet(f"{store_dir}/{name}"))
    finally:
        classified.unpersist()


def publish_dataset(spark: SparkSession, catalog_path: str, lines_path: str, out_dir: str) -> None:
    """Store products clustered by ``product_id`` and ratings clustered by ``user_id``.

    Range partitioning plus a sort inside each file gives tight min/max statistics
    on the key, so lookups by id read few files and row groups.  Ratings also
    range on ``product_id, ts`` so one very active user spans several files.
    """
    products = catalog.parse_catalog(read_lines(spark, catalog_path))
    ratings = rating_lines.parse_rating_lines(read_lines(spark, lines_path))
    tables.write_table(tables.clustered(products, "product_id"), f"{out_dir}/products")
    tables.write_table(tables.clustered(ratings, "user_id", "product_id", "ts"), f"{out_dir}/ratings")


def published_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """``table, rows, min_key, max_key`` of the published tables, read back."""
    parts = []
    for name, key in (("products", "product_id"), ("ratings", "user_id")):
        df = tables.read_current(spark, f"{out_dir}/{name}")
        parts.append(df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
                            F.min(key).alias("min_key"), F.max(key).alias("max_key")))
    return parts[0].unionByName(parts[1])


# --- statistics -------------------------------------------------------------------------------------

STATISTIC_TABLES = {"count": "rating_counts", "monthly_count": "monthly_rating_counts",
                    "average": "average_scores"}


def rating_statistics(spark: SparkSession, ratings_path: str, out_dir: str, tz: str = "UTC") -> None:
    """Write the three rankings, each as its own table, from one pass over the store."""
    long_form = stats.rating_statistics(_read_ratings(spark, ratings_path), tz).persist()
    try:
        for statistic, name in STATISTIC_TABLES.items():
            tables.write_table(long_form.where(F.col("statistic") == statistic), f"{out_dir}/{name}")
    finally:
        long_form.unpersist()


def read_rating_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = [tables.read_current(spark, f"{out_dir}/{name}") for name in STATISTIC_TABLES.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- merging new ratings into the store -------------------------------------------------------------

def _store_versions(spark: SparkSession, store_dir: str) -> list[str]:
    return [f"{store_dir}/deltas/{v}" for v in tables.committed_versions(spark, f"{store_dir}/deltas")]


def read_rating_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Base rows plus every committed delta: ``user_id, product_id, score, ts, source``."""
    out = tables.read_current(spark, f"{store_dir}/base")
    for version in _store_versions(spark, store_dir):
        out = out.unionByName(spark.read.parquet(f"{version}/rows"))
    return out


def append_new_ratings(spark: SparkSession, ratings_path: str, lines_path: str, log_path: str,
                       store_dir: str, drop_id: str | None = None) -> None:
    """Merge a rating drop and the log's rating events into the store, each at most once.

    The store keeps its base rows and adds one delta per merge.  Each delta's
    ledger records the drops and the highest log ``seq`` merged so far; a drop
    already in the ledger is skipped, log records at or below that ``seq`` are
    skipped, and an event already merged from the log is not added again.
    """
    lines = read_lines(spark, lines_path)
    drop_id = drop_id or drop_name(lines, lines_path)
    if tables.current_version_path(spark, f"{store_dir}/base") is None:
        tables.write_table(_read_ratings(spark, ratings_path).withColumn("source", F.lit("store")), f"{store_dir}/base")
    versions = _store_versions(spark, store_dir)
    ledger = spark.read.parquet(f"{versions[-1]}/ledger").collect() if versions else []
    merged_drops = {r["drop_id"] for r in ledger if r["drop_id"] is not None}
    last_seq = max((r["max_seq"] for r in ledger if r["max_seq"] is not None), default=None)

    parts = []
    if drop_id not in merged_drops:
        parts.append(rating_lines.parse_rating_lines(lines)
                     .withColumn("source", F.lit("lines")))
    log = spark.read.parquet(log_path)
    if last_seq is not None:
        log = log.where(F.col("seq") > last_seq)
    events = rating_log.parse_rating_events(log)
    new_max_seq = events.agg(F.max("seq")).first()[0]
    if new_max_seq is not None:
        fresh = events.select(*rating_lines.RATING_COLUMNS).distinct()
        if versions:
            seen = read_rating_store(spark, store_dir).where(F.col("source") == "log")
            fresh = fresh.join(seen, rating_lines.RATING_COLUMNS, "left_anti")
        parts.append(fresh.withColumn("source", F.lit("log")))
    if not parts:
        return
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    new_ledger = ([(d, None) for d in sorted(merged_drops | {drop_id})]
                  + [(None, max((x for x in (last_seq, new_max_seq) if x is not None), default=None))])
    ledger_df = spark.createDataFrame(new_ledger, "drop_id string, max_seq long")
    tables.write_version_set(spark, f"{store_dir}/deltas", {"rows": rows, "ledger": ledger_df})


# --- neighbour lists ---------------------------------------------------------------------------------

def fill_missing_neighbours(spark: SparkSession, catalog_path: str, recs_path: str, out_dir: str) -> None:
    """Give catalog products without a stored neighbour a list based on shared tags.

    ``<out>/tag_neighbours`` holds the new lists in flat form, ``<out>/product_recs`` all lists together.
    """
    lines, recs = read_lines(spark, catalog_path), spark.read.parquet(recs_path)
    missing = lists.products_without_neighbours(catalog.catalog_ids(lines), lists.flatten_recs(recs))
    tables.write_table(tag_neighbours(catalog.product_tags(lines), missing), f"{out_dir}/tag_neighbours")
    new = lists.nest_recs(tables.read_current(spark, f"{out_dir}/tag_neighbours"), "product_id", item="similar_id", score="similarity")
    tables.write_table(add_lists(recs, new), f"{out_dir}/product_recs")


# --- models -------------------------------------------------------------------------------------------

def refresh_user_recs(spark: SparkSession, events: DataFrame, ratings: DataFrame, product_vectors: DataFrame,
                      target: str) -> None:
    """Replace the stored lists of all users with an event; other users' lists stay as they are."""
    current = refreshed_lists(events, ratings, product_vectors)
    if tables.current_version_path(spark, target) is not None:
        others = tables.read_current(spark, target).join(events.select("user_id").distinct(), "user_id", "left_anti")
        current = current.unionByName(others.select("user_id", "recs"))
    tables.write_table(current, target)


def offline_recommendations(spark: SparkSession, ratings_path: str, out_dir: str, seed: int = 0) -> None:
    """Fit ALS once; write top-20 user lists and similar-product lists from the same model."""
    ratings = _read_ratings(spark, ratings_path)
    model = factors.train_als(ratings, seed=seed)
    user_lists = factors.user_rec_lists(factors.model_top_user_recs(model))
    edges = similarity.similar_products(factors.product_factors(model))
    product_lists = lists.nest_recs(edges, "product_id", item="similar_id", score="similarity")
    tables.write_table(user_lists, f"{out_dir}/user_recs")
    tables.write_table(product_lists, f"{out_dir}/product_recs")


def release_model(spark: SparkSession, ratings_path: str, events: DataFrame, user_vectors: DataFrame, product_vectors: DataFrame,
                  out_dir: str, seed: int = 0) -> str:
    """Fit a new model, compare it with the given one on the newest ratings (``events``) and publish lists of the better one.

    ``comparison``, ``user_recs``, ``product_recs`` and the vectors of the released model are parts of one version of ``out_dir``, so
    readers never see lists of two models. The model in use stays unless the new one has a lower error. Returns the version's path.
    """
    ratings = _read_ratings(spark, ratings_path)
    model = factors.train_als(ratings, seed=seed)
    models = {"current": (user_vectors, product_vectors), "new": (factors.user_factors(model), factors.product_factors(model))}
    compared = evaluation.compare_models(events, models).collect()  # two rows
    error = {row["model"]: row["rmse"] for row in compared}
    released = "new" if error["new"] is not None and error["new"] < error["current"] else "current"
    comparison = spark.createDataFrame([(*row, row["model"] == released) for row in compared],
                                       "model string, test_ratings bigint, rmse double, released boolean")
    users, products = models[released]
    edges = similarity.similar_products(products)
    return tables.write_version_set(spark, out_dir, {
        "comparison": comparison, "user_vectors": users, "product_vectors": products,
        "user_recs": factors.user_rec_lists(factors.top_user_recs(ratings, users, products)),
        "product_recs": lists.nest_recs(edges, "product_id", item="similar_id", score="similarity")})


def tune_als(spark: SparkSession, ratings_path: str, out_dir: str, seed: int = 0) -> DataFrame:
    """Grid-search ALS, write every grid point to ``<out>/als_grid`` and return the best one."""
    grid = evaluation.tune_als(spark, _read_ratings(spark, ratings_path), seed=seed)
    tables.write_table(grid, f"{out_dir}/als_grid")
    return evaluation.best_params(tables.read_current(spark, f"{out_dir}/als_grid"))


# --- command line -----------------------------------------------------------------------------------

def main(argv: list[str] | None = None) -> None:
    from ratewise.session import build_session

    parser = argparse.ArgumentParser(prog="python -m ratewise.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("load_products"); p.add_argument("--catalog"); p.add_argument("--out")
    p = sub.add_parser("load_ratings"); p.add_argument("--lines"); p.add_argument("--store")
    p.add_argument("--drop-id", default=None)
    p = sub.add_parser("publish_dataset"); p.add_argument("--catalog"); p.add_argument("--lines")
    p.add_argument("--out")
    p = sub.add_parser("rating_statistics"); p.add_argument("--ratings"); p.add_argument("--out")
    p.add_argument("--tz", default="UTC")
    p = sub.add_parser("append_new_ratings"); p.add_argument("--ratings"); p.add_argument("--lines")
    p.add_argument("--log"); p.add_argument("--store"); p.add_argument("--drop-id", default=None)
    p = sub.add_parser("fill_missing_neighbours"); p.add_argument("--catalog"); p.add_argument("--product-recs"); p.add_argument("--out")
    p = sub.add_parser("offline_recommendations"); p.add_argument("--ratings"); p.add_argument("--out")
    p.add_argument("--seed", type=int, default=0)
    p = sub.add_parser("release_model"); p.add_argument("--ratings"); p.add_argument("--log"); p.add_argument("--user-vectors")
    p.add_argument("--product-vectors"); p.add_argument("--out"); p.add_argument("--seed", type=int, default=0)
    p = sub.add_parser("tune_als"); p.add_argument("--ratings"); p.add_argument("--out")
    p.add_argument("--seed", type=int, default=0)
    p = sub.add_parser("refresh_user_recs"); p.add_argument("--log"); p.add_argument("--ratings")
    p.add_argument("--product-vectors"); p.add_argument("--lists", help="stored lists, replaced for users with an event in the log")
    for name in ("log_filter_stream", "forward_rating_topic", "rating_event_stream", "online_recommendations_stream",
                 "rating_counts_stream", "rising_products_stream"):
        p = sub.add_parser(name)
        p.add_argument("--source", help="log folder, or topic with --source-format kafka")
        p.add_argument("--source-format", default="kafka" if name == "forward_rating_topic" else "parquet")
        p.add_argument("--source-option", action="append", default=[], metavar="KEY=VALUE")
        p.add_argument("--root", help="folder for the sink tables, state and checkpoint")
        p.add_argument("--available-now", action="store_true",
                       help="process what is available, then stop")
        p.add_argument("--every", default="10 minutes" if name == "rising_products_stream" else "2 seconds", help="time between micro-batches")
        if name in ("log_filter_stream", "forward_rating_topic"):
            p.add_argument("--sink", help="output folder, or topic with --sink-format kafka")
            p.add_argument("--sink-format", default="kafka" if name == "forward_rating_topic" else "parquet")
            p.add_argument("--sink-option", action="append", default=[], metavar="KEY=VALUE")
        if name in ("online_recommendations_stream", "rating_counts_stream", "rising_products_stream"):
            p.add_argument("--ratings", nargs="+", help="folders of the rating store; files added later count from then on")
        if name == "online_recommendations_stream":
            p.add_argument("--product-recs")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "load_products":
        load_products(spark, args.catalog, args.out)
    elif args.job == "load_ratings":
        load_ratings(spark, args.lines, args.store, args.drop_id)
    elif args.job == "publish_dataset":
        publish_dataset(spark, args.catalog, args.lines, args.out)
    elif args.job == "rating_statistics":
        rating_statistics(spark, args.ratings, args.out, args.tz)
    elif args.job == "append_new_ratings":
        append_new_ratings(spark, args.ratings, args.lines, args.log, args.store, args.drop_id)
    elif args.job == "fill_missing_neighbours":
        fill_missing_neighbours(spark, args.catalog, args.product_recs, args.out)
    elif args.job == "refresh_user_recs":
        refresh_user_recs(spark, rating_log.distinct_events(spark.read.parquet(args.log)), _read_ratings(spark, args.ratings),
                          spark.read.parquet(args.product_vectors), args.lists)
    elif args.job == "offline_recommendations":
        offline_recommendations(spark, args.ratings, args.out, args.seed)
    elif args.job == "release_model":
        version = release_model(spark, args.ratings, rating_log.distinct_events(spark.read.parquet(args.log)), spark.read.parquet(args.user_vectors),
                                spark.read.parquet(args.product_vectors), args.out, args.seed)
        spark.read.parquet(f"{version}/comparison").show()
    elif args.job == "tune_als":
        tune_als(spark, args.ratings, args.out, args.seed).show()
    else:
        run_stream(spark, args)


def run_stream(spark: SparkSession, args) -> None:
    """Start one of the log streams from parsed command-line arguments and wait for it."""
    from ratewise.streaming import log_stream, online_stream, rising_products

    trigger = {"availableNow": True} if args.available_now else {"processingTime": args.every}
    options = dict(o.split("=", 1) for o in args.source_option)
    common = dict(source_format=args.source_format, source_options=options, trigger=trigger)
    if args.job == "log_filter_stream":
        query = log_stream.log_filter_stream(spark, args.source, args.sink, f"{args.root}/checkpoint",
                                             sink_format=args.sink_format,
                                             sink_options=dict(o.split("=", 1) for o in args.sink_option), **common)
    elif args.job == "forward_rating_topic":
        topic = {"topic": args.sink} if args.sink_format == "kafka" else {}
        query = log_stream.forward_rating_topic(spark, args.source, args.sink, f"{args.root}/checkpoint", sink_format=args.sink_format,
                                                sink_options=dict(o.split("=", 1) for o in args.sink_option), **topic, **common)
    elif args.job == "rating_event_stream":
        query = log_stream.rating_event_stream(spark, args.source, f"{args.root}/events", f"{args.root}/rejects",
                                               f"{args.root}/checkpoint", **common)
    elif args.job == "online_recommendations_stream":
        _, queries = online_stream.online_recommendations_stream(
            spark, args.source, args.ratings, spark.read.parquet(args.product_recs), args.root, **common)
        return online_stream.wait(queries)
    elif args.job == "rising_products_stream":
        query = rising_products.rising_products_stream(spark, args.source, args.ratings, args.root, **common)
    else:
        query = online_stream.rating_counts_stream(spark, args.source, args.ratings, args.root, **common)
    query.awaitTermination()


if __name__ == "__main__":
    main()
