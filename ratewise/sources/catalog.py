"""The product catalog: ``id^name^category ids^item code^image url^categories^tags`` lines.

Fields 2 and 3 are never used.  Quotes are kept verbatim, empty fields stay empty
strings, and every field is trimmed of leading and trailing characters at or
below U+0020.  A line is a product when it has at least seven fields and a
32-bit integer id; anything else is set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.rows import select_where
from ratewise.functions.text import drop_bom, field, int32_or_null, split_keep_empty, strip_c0

PRODUCT_COLUMNS = ["product_id", "name", "image_url", "categories", "tags"]


def classify_catalog_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null for a valid line)."""
    parts = split_keep_empty(drop_bom("value"), "^")
    df = lines.select("value", parts.alias("_parts"))
    product_id = int32_or_null(strip_c0(field(F.col("_parts"), 0)))
    reason = (F.when(F.size("_parts") < 7, F.lit("fields"))
              .when(product_id.isNull(), F.lit("id")))
    return df.select(
        "value",
        reason.alias("reason"),
        product_id.alias("product_id"),
        *[strip_c0(field(F.col("_parts"), i)).alias(name)
          for i, name in ((1, "name"), (4, "image_url"), (5, "categories"), (6, "tags"))],
    )


def parse_catalog(lines: DataFrame) -> DataFrame:
    """One product row per valid line; repeated lines and ids each keep their row."""
    return select_where(classify_catalog_lines(lines), F.col("reason").isNull(), PRODUCT_COLUMNS)


def catalog_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a product: ``value`` unchanged and ``reason`` ('fields' or 'id')."""
    return select_where(classify_catalog_lines(lines), F.col("reason").isNotNull(), ["value", "reason"])


def catalog_ids(lines: DataFrame) -> DataFrame:
    """Distinct product ids of the valid catalog lines."""
    return parse_catalog(lines).select("product_id").distinct()


def catalog_id_conflicts(lines: DataFrame) -> DataFrame:
    """Ids found on two or more valid lines, with how many distinct contents they carry."""
    products = parse_catalog(lines)
    return (products.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("name", "image_url", "categories", "tags").alias("variant_count"))
            .where(F.col("line_count") >= 2))


def _list_members(lines: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct ``(product_id, member)`` of a ``|``-separated field, united over an id's lines."""
    members = F.explode(F.transform(F.split(F.col(column), r"\|", -1), strip_c0))
    return (parse_catalog(lines)
            .select("product_id", members.alias(name))
            .where(F.col(name) != "")
            .distinct())


def product_categories(lines: DataFrame) -> DataFrame:
    """Distinct ``(product_id, category)`` of the catalog."""
    return _list_members(lines, "categories", "category")


def product_tags(lines: DataFrame) -> DataFrame:
    """Distinct ``(product_id, tag)`` of the catalog."""
    return _list_members(lines, "tags", "tag")


def tag_counts(lines: DataFrame) -> DataFrame:
    """Number of distinct catalog products carrying each tag."""
    return product_tags(lines).groupBy("tag").agg(F.count(F.lit(1)).alias("product_count"))
