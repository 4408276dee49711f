"""Tables kept as numbered versions: each write adds ``version=<n>`` and then a
marker, and readers take the highest marked version.  A failed write leaves no
marker and is ignored; earlier versions stay readable."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.sources.tables import path_exists

MARKERS = "_versions"


def _marked(spark: SparkSession, root: str) -> list[int]:
    path = os.path.join(root, MARKERS)
    if not path_exists(spark, path):
        return []
    rows = spark.read.schema("version long").option("recursiveFileLookup", "true").parquet(path).collect()
    return sorted(int(r[0]) for r in rows)


def current_version(spark: SparkSession, root: str) -> int | None:
    marked = _marked(spark, root)
    return marked[-1] if marked else None


def folder_columns(columns: list[str]) -> dict[str, Column]:
    """Columns to partition files by in place of ``columns``, which then stay in the files.

    A folder's name cannot tell empty text from null and has a limited length, so it holds
    a marked beginning of the value only.
    """
    return {f"folder_{c}": F.concat(F.lit("v."), F.left(F.col(c).cast("string"), F.lit(40))) for c in columns}


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns its number."""
    spark = df.sparkSession
    number = (current_version(spark, root) or 0) + 1
    # a large folder is split over several tasks, small ones share a task
    folders = folder_columns(partition_by or [])
    rows = df.withColumns(folders).hint("rebalance", *[F.col(c) for c in folders]) if folders else df
    writer = rows.write.mode("overwrite")
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(os.path.join(root, f"version={number}"))
    spark.createDataFrame([(number,)], "version long").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, MARKERS, str(number))
    )
    return number


def read_version(spark: SparkSession, root: str, schema: T.StructType, number: int | None = None) -> DataFrame:
    """Version ``number`` (default the current one) with the given column types."""
    number = number if number is not None else current_version(spark, root)
    if number is None:
        return spark.createDataFrame([], schema)
    path = os.path.join(root, f"version={number}")
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*[f.name for f in schema.fields])


def latest_or(spark: SparkSession, root: str | None, schema: T.StructType, first: DataFrame) -> DataFrame:
    """The current version of the table at ``root``, or ``first`` where there is none yet."""
    number = current_version(spark, root) if root else None
    return first if number is None else read_version(spark, root, schema, number)
