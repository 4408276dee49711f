"""Kafka-shaped records: decoding and removal of redelivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import decode_utf8, utc_date

RECORD_KEY = ["topic", "partition", "offset"]


def decode_messages(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text next to the record's position and time."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"),
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies of a record are identical in every column, so every
    column of a projection of the records is a function of the record key and
    ``distinct`` keeps exactly one row per key.  That runs as a hash aggregate
    over the key columns; ``dropDuplicates`` on a subset would carry the other
    columns through ``first()`` in a sort aggregate.  Project away wide columns
    first: the shuffle moves whatever is left.
    """
    return records.distinct()


def lines(records: DataFrame) -> DataFrame:
    """Records as ``topic, partition, offset, timestamp, line`` with the value decoded."""
    return records.select(
        "topic", "partition", "offset", "timestamp", decode_utf8("value").alias("line")
    )


def redelivery(records: DataFrame) -> DataFrame:
    """Records, distinct records and redelivered copies per topic partition and
    arrival day (UTC).  Copies are identical rows, so they share a day."""
    keyed = records.select("topic", "partition", "offset", utc_date(F.col("timestamp")).alias("arrival_day"))
    per_record = keyed.groupBy("topic", "partition", "arrival_day", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("topic", "partition", "arrival_day").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("copies"),
    )
