"""Stored tables: schema-checked reads, atomic replace writes and key-clustered layouts.

A *versioned table* is a folder of immutable versions, ``<table>/v-<stamp>-<id>``.
Writing creates a new version; readers take the newest version whose write
committed (Spark's committer leaves ``_SUCCESS`` only after every task is done).
A failed or interrupted write therefore never hides the previous contents,
which gives ``replace`` semantics on any Hadoop-compatible file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("tags", T.StringType()),
])

RECS_TYPE = T.ArrayType(T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
]))


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, failing on a missing column or a type change.

    Nothing is cast: a stored ``int`` where ``bigint`` is declared is an error, never a
    silently converted or null column.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif _strip_nullability(stored[f.name]) != _strip_nullability(f.dataType):
            problems.append(f"{f.name} is {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Scan a stored table and bind it to ``schema`` (see :func:`bind_schema`)."""
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    return bind_schema(df, schema)


# --- versioned tables -------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream watches before anything has been written to it."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


COMMIT_MARKER = "_COMMITTED"


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Committed version folders of a versioned table, oldest first."""
    names = sorted(n for n in list_children(spark, table_path) if n.startswith("v-"))
    return [n for n in names
            if path_exists(spark, f"{table_path}/{n}/_SUCCESS")
            or path_exists(spark, f"{table_path}/{n}/{COMMIT_MARKER}")]


def _new_version_name() -> str:
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version_set(spark: SparkSession, table_path: str, parts: dict[str, DataFrame],
                      fmt: str = "parquet") -> str:
    """Write several DataFrames as one version (``<version>/<part>``), committed together.

    The version counts only once the commit marker exists, which is written after
    every part has committed.
    """
    target = f"{table_path}/{_new_version_name()}"
    for name, df in parts.items():
        df.write.format(fmt).mode("errorifexists").save(f"{target}/{name}")
    fs, marker = _fs(spark, f"{target}/{COMMIT_MARKER}")
    fs.create(marker, False).close()
    return target


def current_version_path(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return f"{table_path}/{versions[-1]}" if versions else None


def write_table(df: DataFrame, table_path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None, partition_by: list[str] | None = None) -> str:
    """Replace the contents of a versioned table with ``df``; returns the new version's path.

    The previous version stays readable until the new one has committed.
    """
    target = f"{table_path}/{_new_version_name()}"
    writer = df.write.format(fmt).options(**(options or {})).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return target


def read_current(spark: SparkSession, table_path: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a versioned table."""
    path = current_version_path(spark, table_path)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    df = spark.read.format(fmt).load(path)
    return bind_schema(df, schema) if schema is not None else df


def clustered(df: DataFrame, key: str, *tie_breakers: str, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``key`` so that files are key-clustered.

    Later scans filtering on ``key`` skip files and row groups through Parquet
    min/max statistics.  The tie-breaker columns take part in the range bounds,
    so one very hot key is spread over several files instead of one.
    """
    cols = [key, *tie_breakers]
    out = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return out.sortWithinPartitions(*cols)
