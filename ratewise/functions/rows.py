"""Row selection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows meeting ``condition``, each parsed expression evaluated once.

    A plain ``where`` on a column computed by a projection is pushed below that
    projection with the column's whole expression copied into the condition, so a
    parse would run once to filter and again to project.  Expanding a zero-or-one
    element array keeps the projection as it is and drops rows by producing none.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))
