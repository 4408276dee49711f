"""Parquet tables in a folder, one ``<name>.parquet`` per table, and the schemas
of the inputs the jobs expect."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The Kafka source schema; landed topics and file streams use it too.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("family", T.StringType()),
        T.StructField("atdate", T.StringType()),
        T.StructField("collation_sum_name", T.StringType()),
        T.StructField("collation_name", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("log_count", T.LongType()),
    ]
)

WORD_TOTALS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]
)

LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType = KAFKA_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream: every parquet file of the folder
    whose name matches ``<name>.parquet`` or lands later under ``<name>/``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def shared_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (the shared folder a cluster
    names for checkpoints).  Only a local session without that setting gets one
    made under the machine's temporary folder, as tests do.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        existing = spark.sparkContext.getCheckpointDir()
        base = existing
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="logtally-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, "logtally", f"{job}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
