"""Queries over the click topic (``click_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import clicks as ck
from logtally.operators.messages import RECORD_KEY, dedupe_records
from logtally.sources.tables import read_table

CLICKS = "click_lines"


def click_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click messages as typed events."""
    recs = dedupe_records(read_table(spark, tables_dir, CLICKS).select(*RECORD_KEY, "value"))
    return ck.parse_clicks(recs)


def click_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed click events encoded back into tab-separated messages."""
    return ck.encode_clicks(click_parse(spark, tables_dir))


def click_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks whose event_date is not the UTC date of their timestamp."""
    return ck.date_check(click_parse(spark, tables_dir))
