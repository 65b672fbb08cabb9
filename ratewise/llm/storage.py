"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewise.session import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later steps start from the files, so a lost executor costs a new read, not a new computation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
