"""Rating messages inside application log records.

A rating record contains ``PRODUCT_RATING_PREFIX:`` followed by
``user|product|score|epoch seconds``.  The same functions serve a batch table of
records and a streaming DataFrame of them, since they only use row-local
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.rows import select_where
from ratewise.functions.text import rating_payload, split_keep_empty
from ratewise.sources.rating_lines import RATING_COLUMNS, first_failure, typed_fields

EVENT_KEY = ["user_id", "product_id", "score", "ts"]


def extract_rating_payloads(log: DataFrame) -> DataFrame:
    """``seq, payload`` of records whose marker is followed by some text; not parsed."""
    marked = log.select("seq", rating_payload("value").alias("payload"))
    return select_where(marked, F.col("payload").isNotNull() & (F.col("payload") != ""), ["seq", "payload"])


def classify_payloads(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each record carrying the marker, typed, with ``reason`` null when the payload is valid.

    ``keep`` names record columns (such as ``arrived_at``) to carry along.
    """
    marked = log.select("seq", *keep, rating_payload("value").alias("payload")).where(
        F.col("payload").isNotNull())
    parts = split_keep_empty("payload", "|")
    typed = marked.select("seq", *keep, "payload", F.size(parts).alias("_n"), *typed_fields(parts))
    return typed.select("seq", *keep, "payload", *RATING_COLUMNS,
                        first_failure(F.col("_n"), F.col("payload") == "").alias("reason"))


def parse_rating_events(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``seq`` and the typed event of every record with a valid payload; redeliveries kept."""
    return select_where(classify_payloads(log, keep), F.col("reason").isNull(), ["seq", *keep, *RATING_COLUMNS])


def page_views(log: DataFrame) -> DataFrame:
    """``user_id, product_id, at`` of product page views, ``at`` in epoch seconds.

    Records with the same text are one view, at the earliest arrival.
    """
    found = [F.regexp_extract("value", r"view /product/([0-9]+) user=([0-9]+)", i).try_cast("bigint") for i in (1, 2)]
    views = log.where(F.col("value").contains("view /product/")).groupBy("value").agg(F.min("arrived_at").alias("_first"))
    parsed = views.select(found[1].alias("user_id"), found[0].alias("product_id"), F.unix_seconds("_first").alias("at"))
    return select_where(parsed, F.col("user_id").isNotNull() & F.col("product_id").isNotNull(), parsed.columns)


def payload_quarantine(log: DataFrame) -> DataFrame:
    """Marked records without a usable rating: ``seq, payload, reason``."""
    return select_where(classify_payloads(log), F.col("reason").isNotNull(), ["seq", "payload", "reason"])


def distinct_events(log: DataFrame) -> DataFrame:
    """Valid rating events, a redelivered event (equal in all four fields) counting once."""
    return parse_rating_events(log).select(*EVENT_KEY).distinct()
