"""Event-driven recommendations, written as set-based joins over all rating events at once.

For an event ``e`` in which user ``u`` rates product ``p``:

* ``H(e)``: ``u``'s 21 newest entries by ``(ts, product_id, score)`` among all of
  ``u``'s stored ratings and ``u``'s events up to and including ``e``.
* ``R(e)``: every product ``u`` has in the store, plus the products of ``u``'s events
  up to and including ``e``.
* Candidates ``C(e)``: ``p``'s stored neighbours not in ``R(e)``, the 20 most similar
  (ties: lower id); the exclusion comes before the limit.
* Evidence ``E(c)``: entries ``(r, s)`` of ``H(e)`` with ``sim(c, r) >= 0.4``, each
  weighing ``sim(c, r) * s``.
* ``score(c) = mean(evidence) + log10(max(hi, 1)) - log10(max(lo, 1))``, where ``hi``
  counts evidence entries with ``s > 3`` and ``lo`` the rest.  Candidates without
  evidence are dropped; negative scores stay.

Events are ordered within a user by ``(ts, product_id, score)``; an event is
identified by ``(user_id, product_id, score, ts)``, so a redelivered event is one
event.  Every step is a join, window or aggregate keyed by the event, so the work
per event is bounded (at most 20 candidates x 21 history entries) and no
per-event loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.stats import top_n_by_key

EVENT = ["user_id", "product_id", "score", "ts"]
#: History length (the 21 newest entries), candidate count and similarity cuts.
HISTORY_SIZE = 21
CANDIDATE_COUNT = 20
EVIDENCE_MIN_SIMILARITY = 0.4
HIGH_SCORE = 3.0
#: Width of the time buckets that split one user's event sequence across tasks.
HISTORY_BUCKET_SECONDS = 3600


def _entry(ts="ts", product_id="product_id", score="score") -> F.Column:
    """A history entry; structs compare field by field, i.e. by (ts, product_id, score)."""
    return F.struct(F.col(ts).alias("ts"), F.col(product_id).alias("product_id"),
                    F.col(score).alias("score"))


def _newest_first() -> list[F.Column]:
    return [F.col("ts").desc(), F.col("product_id").desc(), F.col("score").desc()]


def _of_event_users(store: DataFrame, events: DataFrame) -> DataFrame:
    """The stored ratings of users with an event; no other user's rows need ranking or shuffling."""
    return store.join(events.select("user_id").distinct(), "user_id", "left_semi")


# --- histories ---------------------------------------------------------------------------

def newest_stored(store: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """Each user's ``n`` newest stored rows (``user_id, product_id, score, ts``)."""
    return top_n_by_key(store.select(*EVENT), ["user_id"], _newest_first(), n, "_pos").drop("_pos")


def recent_ratings(store: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """Each user's ``n`` newest stored ratings, repeats included: ``user_id, position, product_id, score``."""
    ranked = top_n_by_key(store.select(*EVENT), ["user_id"], _newest_first(), n, "position")
    return ranked.select("user_id", "position", "product_id", "score")


def _store_recent(store: DataFrame, n: int) -> DataFrame:
    """``user_id, store_recent``: each user's ``n`` newest stored entries as an array."""
    ranked = top_n_by_key(store.select(*EVENT), ["user_id"], _newest_first(), n, "_pos")
    return ranked.groupBy("user_id").agg(F.collect_list(_entry()).alias("store_recent"))


def _sliding_recent_events(events: DataFrame, n: int, bucket_seconds: int | None) -> DataFrame:
    """Each event with ``recent``: the user's ``n`` newest events up to and including it.

    With ``bucket_seconds`` the per-user sequence is never held by one task: events
    are numbered within (user, time bucket) and offset by the counts of earlier
    buckets, then cut into chunks of ``n``; each chunk sees its own rows plus a
    copy of the previous chunk, which is all a frame of ``n`` rows can reach.
    """
    entry = _entry()
    if bucket_seconds is None:
        w = Window.partitionBy("user_id").orderBy("ts", "product_id", "score").rowsBetween(-(n - 1), 0)
        return events.select(*EVENT, F.collect_list(entry).over(w).alias("recent"))
    ev = events.select(*EVENT, F.floor(F.col("ts") / F.lit(bucket_seconds)).alias("_b"))
    counts = ev.groupBy("user_id", "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("user_id", "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("user_id", "_b").orderBy("ts", "product_id", "score")
    ranked = (ev.withColumn("_i", F.row_number().over(within))
              .join(offsets, ["user_id", "_b"])
              .select(*EVENT, (F.col("_off") + F.col("_i")).alias("_r")))
    chunk = F.floor((F.col("_r") - 1) / F.lit(n))
    # Each event lands in its own chunk and, as context, in the next one.
    copies = F.explode(F.array(F.struct(chunk.alias("_k"), F.lit(True).alias("_own")),
                               F.struct((chunk + 1).alias("_k"), F.lit(False).alias("_own"))))
    frame = Window.partitionBy("user_id", "_k").orderBy("_r").rowsBetween(-(n - 1), 0)
    return (ranked.select(*EVENT, "_r", copies.alias("_c"))
            .select(*EVENT, "_r", "_c._k", "_c._own")
            .select(*EVENT, "_own", F.collect_list(entry).over(frame).alias("recent"))
            .where("_own").drop("_own"))


def _newest(arr: F.Column, n: int) -> F.Column:
    return F.slice(F.sort_array(arr, asc=False), 1, n)


def event_histories(store: DataFrame, events: DataFrame, n: int = HISTORY_SIZE,
                    bucket_seconds: int | None = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Every event with ``history``: ``H(e)`` newest first, as ``array<struct<ts, product_id, score>>``."""
    recent = _sliding_recent_events(events, n, bucket_seconds)
    stored = _store_recent(_of_event_users(store, events), n)
    merged = F.concat("recent", F.coalesce("store_recent", F.array().cast("array<struct<ts:bigint,product_id:bigint,score:double>>")))
    return recent.join(stored, "user_id", "left").select(*EVENT, _newest(merged, n).alias("history"))


def latest_events(events: DataFrame) -> DataFrame:
    """Each user's latest event by ``(ts, product_id, score)``."""
    last = events.groupBy("user_id").agg(F.max(_entry()).alias("_e"))
    return last.select("user_id", F.col("_e.product_id").alias("product_id"),
                       F.col("_e.score").alias("score"), F.col("_e.ts").alias("ts"))


def current_history(store: DataFrame, events: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """For each user with an event: the ``n`` newest of all stored ratings and events, flat.

    ``user_id, position, product_id, score``; position 1 is the newest.
    """
    entries = _of_event_users(store.select(*EVENT), events).unionByName(events.select(*EVENT))
    ranked = top_n_by_key(entries, ["user_id"], _newest_first(), n, "position")
    return ranked.select("user_id", "position", "product_id", "score")


def latest_histories(store: DataFrame, events: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """Each user's latest event with ``history`` (``H`` of that event, newest first)."""
    flat = current_history(store, events, n)
    arrays = flat.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "product_id", "score"))).alias("history"))
    return latest_events(events).join(arrays, "user_id").select(*EVENT, "history")


# --- candidates ----------------------------------------------------------------------------

def event_neighbours(events: DataFrame, edges: DataFrame) -> DataFrame:
    """Each event with every stored neighbour of its product (no exclusion, no limit)."""
    return events.select(*EVENT).join(edges, "product_id").select(*EVENT, "similar_id", "similarity")


def exclude_rated(neighbours: DataFrame, store: DataFrame, events: DataFrame,
                  all_events_seen: bool = False) -> DataFrame:
    """Drops neighbours in ``R(e)``: stored products of the user and products of events up to ``e``.

    A product is in ``R(e)`` through the events when the user's first event on it
    comes no later than ``e``; comparing with that first event is an equi-join on
    ``(user, product)`` instead of a scan over the user's events.  With
    ``all_events_seen`` every event of the user counts (the latest-event case).
    """
    stored = _of_event_users(store, events).select("user_id", F.col("product_id").alias("similar_id"))
    kept = neighbours.join(stored, ["user_id", "similar_id"], "left_anti")
    first = events.groupBy("user_id", F.col("product_id").alias("similar_id")).agg(
        F.min(_entry()).alias("_first"))
    joined = kept.join(first, ["user_id", "similar_id"], "left")
    if all_events_seen:
        keep = F.col("_first").isNull()
    else:
        keep = F.col("_first").isNull() | (F.col("_first") > _entry())
    return joined.where(keep).select(*EVENT, "similar_id", "similarity")


def top_candidates(unrated: DataFrame, n: int = CANDIDATE_COUNT) -> DataFrame:
    """The ``n`` most similar unrated neighbours of each event (ties: lower id)."""
    ranked = top_n_by_key(unrated, EVENT, [F.col("similarity").desc(), F.col("similar_id").asc()], n)
    return ranked.select(*EVENT, "rank", F.col("similar_id").alias("candidate_id"), "similarity")


# --- evidence, scores and lists --------------------------------------------------------------

def candidate_evidence(candidates: DataFrame, histories: DataFrame, edges: DataFrame,
                       min_similarity: float = EVIDENCE_MIN_SIMILARITY) -> DataFrame:
    """One row per (event, candidate, history entry) with ``sim(candidate, entry) >= min_similarity``, which is above 0.

    Each candidate meets the list of its neighbours once, and the history stays one array until the few
    neighbours in it are known; no row is made for a pair of products that aren't similar.
    """
    near = edges.where(F.col("similarity") >= min_similarity).groupBy(F.col("product_id").alias("candidate_id")).agg(
        F.collect_list(F.struct("similar_id", "similarity")).alias("_near"))
    entries = F.transform("history", lambda h, i: F.struct((i + 1).alias("position"), h["product_id"].alias("product_id"),
                                                           h["score"].alias("score")))
    known = histories.select(*EVENT, entries.alias("_entries"), F.col("history.product_id").alias("_known"))
    in_history = F.filter("_near", lambda n: F.array_contains("_known", n["similar_id"]))
    matched = (candidates.select(*EVENT, "candidate_id").join(near, "candidate_id").join(known, EVENT)
               .select(*EVENT, "candidate_id", "_entries", F.explode(in_history).alias("_n")))
    same = F.filter("_entries", lambda e: e["product_id"] == F.col("_n.similar_id"))
    return matched.select(*EVENT, "candidate_id", F.explode(same).alias("_e"), "_n").select(
        *EVENT, "candidate_id", "_e.position", F.col("_e.product_id").alias("history_product_id"), F.col("_e.score").alias("history_score"),
        "_n.similarity", (F.col("_n.similarity") * F.col("_e.score")).alias("evidence"))


def score_candidates(evidence: DataFrame, high_score: float = HIGH_SCORE) -> DataFrame:
    """``n, hi, lo`` and ``value`` per (event, candidate) with evidence."""
    agg = evidence.groupBy(*EVENT, "candidate_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("history_score") > high_score).alias("hi"),
        F.sum("evidence").alias("_sum"))
    lo = F.col("n") - F.col("hi")
    value = (F.col("_sum") / F.col("n") + F.log10(F.greatest(F.col("hi"), F.lit(1)))
             - F.log10(F.greatest(lo, F.lit(1))))
    return agg.select(*EVENT, "candidate_id", "n", "hi", lo.alias("lo"), value.alias("value"))


def recommendation_lists(events: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per event with ``recs`` best first (ties: lower id); empty when nothing scored."""
    nested = (scores.groupBy(*EVENT).agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("value")).alias("k"), F.col("candidate_id").alias("product_id"),
        F.col("value").alias("score")))).alias("_sorted")))
    empty = F.array().cast("array<struct<product_id:bigint,score:double>>")
    recs = F.transform("_sorted", lambda e: F.struct(e["product_id"].alias("product_id"),
                                                     e["score"].alias("score")))
    return (events.select(*EVENT).join(nested, EVENT, "left")
            .select(*EVENT, F.coalesce(recs, empty).alias("recs")))


# --- pipelines ----------------------------------------------------------------------------------

def candidates_for_events(events: DataFrame, store: DataFrame, edges: DataFrame,
                          n: int = CANDIDATE_COUNT) -> DataFrame:
    """``C(e)`` for every event."""
    return top_candidates(exclude_rated(event_neighbours(events, edges), store, events), n)


def evidence_for_events(events: DataFrame, store: DataFrame, edges: DataFrame,
                        bucket_seconds: int | None = HISTORY_BUCKET_SECONDS) -> DataFrame:
    candidates = candidates_for_events(events, store, edges)
    return candidate_evidence(candidates, event_histories(store, events, bucket_seconds=bucket_seconds), edges)


def event_recommendations(events: DataFrame, store: DataFrame, edges: DataFrame,
                          bucket_seconds: int | None = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """For every event, the list the user would get right after it."""
    scores = score_candidates(evidence_for_events(events, store, edges, bucket_seconds))
    return recommendation_lists(events, scores)


def recommend_latest(latest: DataFrame, edges: DataFrame, rated: DataFrame | None = None) -> DataFrame:
    """Lists for one event per user: ``user_id, recs``.

    ``latest`` holds the event and the user's newest entries as the array ``history``, newest first. Rated products come from ``rated``
    (``user_id, product_id``) or, without that, from an array column ``rated``.
    """
    if rated is None:
        unrated = latest.join(edges, "product_id").where(~F.array_contains("rated", F.col("similar_id")))
    else:
        seen = rated.select("user_id", F.col("product_id").alias("similar_id"))
        unrated = event_neighbours(latest, edges).join(seen, ["user_id", "similar_id"], "left_anti")
    evidence = candidate_evidence(top_candidates(unrated.select(*EVENT, "similar_id", "similarity")), latest, edges)
    return recommendation_lists(latest, score_candidates(evidence)).select("user_id", "recs")


def latest_recommendations(events: DataFrame, store: DataFrame, edges: DataFrame) -> DataFrame:
    """Each user's list from their latest event: ``user_id, recs``.

    The latest event sees every event of its user, so its history is the user's
    newest entries overall and its rated set is everything the user rated; no
    sliding window is needed.
    """
    stored = _of_event_users(store, events).select("user_id", "product_id")
    return recommend_latest(latest_histories(store, events), edges, stored.unionByName(events.select("user_id", "product_id")))


def flat_lists(lists: DataFrame, key: str = "user_id") -> DataFrame:
    """``key, rank, product_id, score`` rows of nested lists (empty lists give none)."""
    return lists.select(key, F.posexplode("recs").alias("_i", "_r")).select(
        key, (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_r.product_id").alias("product_id"), F.col("_r.score").alias("score"))


# --- exported history lists ----------------------------------------------------------------

def merged_user_history(old_entries: DataFrame, events: DataFrame, n: int = HISTORY_SIZE) -> DataFrame:
    """Exported lists brought up to date: the user's events newest first, then the old list.

    ``old_entries`` is :func:`ratewise.sources.history_lists.parse_history_lists`
    output.  The first ``n`` entries are kept as ``user_id, position, product_id, score``.
    """
    new = events.select("user_id", "product_id", "score", F.lit(0).alias("_src"), "ts",
                        F.lit(None).cast("int").alias("_old_pos"))
    old = old_entries.select("user_id", "product_id", "score", F.lit(1).alias("_src"),
                             F.lit(None).cast("bigint").alias("ts"), F.col("position").alias("_old_pos"))
    order = [F.col("_src").asc(), *_newest_first(), F.col("_old_pos").asc()]
    ranked = top_n_by_key(new.unionByName(old), ["user_id"], order, n, "position")
    return ranked.select("user_id", "position", "product_id", "score")


def plain_decimal(value: F.Column) -> F.Column:
    """A double's shortest exact decimal, never in exponent form: ``4.0``, ``10000000.0``, ``0.0005``."""
    text = value.cast("string")
    spelled_out = F.regexp_replace(value.cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(spelled_out, text)).otherwise(text)


def history_list_rows(flat_history: DataFrame) -> DataFrame:
    """Render flat histories as key-value lists: ``list_key 'userId:<id>'``, ``entries 'product:score'``.

    Scores print in shortest round-trip form with at least one fractional digit (``4.0``, ``4.5``).
    """
    entry = F.concat(F.col("product_id").cast("string"), F.lit(":"), plain_decimal(F.col("score")))
    lists = flat_history.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("position", entry.alias("e")))).alias("_l"))
    return lists.select(F.concat(F.lit("userId:"), F.col("user_id").cast("string")).alias("list_key"),
                        F.transform("_l", lambda x: x["e"]).alias("entries"))
