"""Queries over consumer positions (``consumer_offsets``) and the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import offsets as off
from logtally.operators.messages import RECORD_KEY, dedupe_records
from logtally.sources.tables import read_table

LOGS = "log_messages"
POSITIONS = "consumer_offsets"
TOPIC_TABLES = ("log_messages", "text_messages", "click_lines")


def offsets_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset per log topic partition after reading everything."""
    return off.next_offsets(read_table(spark, tables_dir, LOGS))


def offsets_resume(spark: SparkSession, tables_dir: str, group: str = "log-rollup") -> DataFrame:
    """Log records the group has not read yet."""
    recs = read_table(spark, tables_dir, LOGS).select(*RECORD_KEY, "timestamp", "value")
    mine = off.group_positions(read_table(spark, tables_dir, POSITIONS), group)
    # the position test needs only the record key, so read records are dropped
    # before copies are removed and never reach the shuffle
    return dedupe_records(off.unread(recs, mine))


def offsets_commit(spark: SparkSession, tables_dir: str, group: str = "log-rollup") -> DataFrame:
    """The positions table after the group consumed every unread log record."""
    return off.commit(
        read_table(spark, tables_dir, POSITIONS), read_table(spark, tables_dir, LOGS), group
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread offsets behind each saved position, over all three topics' tables."""
    offsets = None
    for name in TOPIC_TABLES:
        part = read_table(spark, tables_dir, name).select("topic", "partition", "offset")
        offsets = part if offsets is None else offsets.unionByName(part)
    return off.lag(read_table(spark, tables_dir, POSITIONS), off.partition_ranges(offsets))
