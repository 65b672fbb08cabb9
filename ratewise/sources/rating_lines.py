"""Rating drops: ``user,product,score,epoch seconds`` text lines.

Validation follows a fixed order so that every rejected line carries the first
rule it breaks: 'empty', 'fields', 'user', 'product', 'score', 'ts'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.rows import select_where
from ratewise.functions.text import (field, finite_double_or_null, int32_or_null,
                                     split_keep_empty, strip_c0)

RATING_COLUMNS = ["user_id", "product_id", "score", "ts"]


def typed_fields(parts: F.Column) -> list[F.Column]:
    """``user_id, product_id, score, ts`` from a split record (null where a field is invalid)."""
    return [
        int32_or_null(strip_c0(field(parts, 0))).alias("user_id"),
        int32_or_null(strip_c0(field(parts, 1))).alias("product_id"),
        finite_double_or_null(strip_c0(field(parts, 2))).alias("score"),
        int32_or_null(strip_c0(field(parts, 3))).alias("ts"),
    ]


def first_failure(n_fields: F.Column, empty: F.Column) -> F.Column:
    """Reason of the first broken rule for a record typed by :func:`typed_fields`."""
    return (F.when(empty, F.lit("empty"))
            .when(n_fields < 4, F.lit("fields"))
            .when(F.col("user_id").isNull(), F.lit("user"))
            .when(F.col("product_id").isNull(), F.lit("product"))
            .when(F.col("score").isNull(), F.lit("score"))
            .when(F.col("ts").isNull(), F.lit("ts")))


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (null for a valid line)."""
    parts = split_keep_empty("value", ",")
    typed = lines.select("value", parts.alias("_parts")).select(
        "value", F.size("_parts").alias("_n"), *typed_fields(F.col("_parts")))
    return typed.select(
        "value", *RATING_COLUMNS,
        first_failure(F.col("_n"), strip_c0("value") == "").alias("reason"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings of the valid lines; repeated lines each give a row."""
    return select_where(classify_rating_lines(lines), F.col("reason").isNull(), RATING_COLUMNS)


def rating_line_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with the reason they were set aside."""
    return select_where(classify_rating_lines(lines), F.col("reason").isNotNull(), ["value", "reason"])
