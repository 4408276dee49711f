"""Kafka input and output through Spark's Kafka connector.

The jobs take any streaming DataFrame in the Kafka source schema, so these
helpers only build the reader and writer: which topics, from which saved
positions, and how much per trigger.  The connector package
(``spark-sql-kafka-0-10``) must be on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EARLIEST = -2  # Spark's code for "earliest" in startingOffsets


def starting_offsets(positions: DataFrame, partitions: dict[str, int] | None = None) -> str:
    """``startingOffsets`` JSON from saved positions (``topic, partition, next_offset``).

    A negative or missing position reads the partition from its earliest
    offset.  ``partitions`` (topic -> partition count) lists partitions that
    may have no saved row; Spark needs every partition named.  The positions
    table has one row per partition, so it is collected to the driver.
    """
    out: dict[str, dict[str, int]] = {}
    for topic, count in (partitions or {}).items():
        out.setdefault(topic, {}).update({str(p): EARLIEST for p in range(count)})
    for r in positions.select("topic", "partition", "next_offset").collect():
        nxt = r["next_offset"]
        out.setdefault(r["topic"], {})[str(r["partition"])] = EARLIEST if nxt is None or nxt < 0 else int(nxt)
    return json.dumps(out, sort_keys=True)


def _reader_options(
    bootstrap_servers: str,
    topics: list[str],
    starting: str | None,
    max_offsets_per_trigger: int | None,
    min_partitions: int | None,
    options: dict[str, str] | None,
) -> dict[str, str]:
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting or "latest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update(options or {})
    return opts


def read_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics``; ``starting`` is ``latest``, ``earliest`` or
    the JSON of :func:`starting_offsets`.  ``min_partitions`` splits large
    topic partitions over more tasks."""
    opts = _reader_options(bootstrap_servers, topics, starting, max_offsets_per_trigger, min_partitions, options)
    return spark.readStream.format("kafka").options(**opts).load()


def read_batch(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting: str = "earliest",
    ending: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a fixed offset range of ``topics`` as a batch DataFrame."""
    opts = _reader_options(bootstrap_servers, topics, starting, None, None, options)
    opts["endingOffsets"] = ending
    return spark.read.format("kafka").options(**opts).load()


def as_messages(df: DataFrame, value: str = "value", key: str | None = None) -> DataFrame:
    """``key, value`` string columns as the Kafka sink expects."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def write_batch(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key, value`` rows to ``topic``."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option(
        "topic", topic
    ).save()


def write_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict | None = None):
    """Publish a streaming DataFrame of ``key, value`` rows to ``topic``."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
