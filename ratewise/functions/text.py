"""Text-field validation and parsing as built-in Column expressions.

All parsing stays inside Spark's code-generated expressions: fields are trimmed
with one regular expression, integers are checked by shape and then by range
through ``try_cast``, and nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Marker that introduces a rating message inside an application log record.
RATING_MARKER = "PRODUCT_RATING_PREFIX:"

# Characters trimmed from both ends of every field: U+0000 to U+0020 (controls and the ASCII space).
_C0_AND_SPACE = "".join(chr(c) for c in range(0x21))
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_BOM = "\ufeff"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_c0(c: Column | str) -> Column:
    """Trim leading and trailing characters at or below U+0020 (full-width spaces stay)."""
    return F.trim(col_(c), F.lit(_C0_AND_SPACE))


def int32_or_null(trimmed: Column | str) -> Column:
    """The value of an optional-sign decimal integer in the signed 32-bit range, as bigint.

    Anything else (other characters, an empty field, overflow) gives null.
    """
    c = col_(trimmed)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int")).cast("bigint")


def finite_double_or_null(trimmed: Column | str) -> Column:
    """The value of a finite decimal number; NaN, infinities, empty text and junk give null."""
    c = col_(trimmed)
    value = F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def drop_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    c = col_(c)
    return F.when(c.startswith(_BOM), F.substring(c, 2, 1 << 30)).otherwise(c)


def split_keep_empty(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty and trailing fields."""
    return F.split(col_(c), _regex_quote(delimiter), -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, null when the array is shorter."""
    return F.get(parts, index)


def rating_payload(value: Column | str) -> Column:
    """Text after the first rating marker, up to the next marker or the end, trimmed.

    Null when the record carries no marker.
    """
    v = col_(value)
    return F.when(v.contains(RATING_MARKER),
                  strip_c0(F.split_part(v, F.lit(RATING_MARKER), F.lit(2))))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in s)
