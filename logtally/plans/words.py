"""Queries over the free-text topic (``text_messages``) and the stored word
totals (``word_totals``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import totals as tt
from logtally.operators import words as wd
from logtally.operators.messages import RECORD_KEY, dedupe_records
from logtally.sources.tables import WORD_TOTALS_SCHEMA, read_table, shared_work_dir
from logtally.sources.versions import latest_or, read_version, write_version

TEXT = "text_messages"
WORD_TOTALS = "word_totals"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_records(read_table(spark, tables_dir, TEXT).select(*RECORD_KEY, "timestamp", "value"))


def word_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its position in the line."""
    return wd.tokenize(_records(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every distinct word over the whole table."""
    return wd.word_counts(wd.tokenize(_records(spark, tables_dir), keep=[]))


def word_totals_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored word totals plus this table's word counts, written as the next
    version of the word table at ``store_dir`` and read back from it.  A later run
    with the same ``store_dir`` adds to what the last one wrote."""
    stored = latest_or(spark, store_dir, WORD_TOTALS_SCHEMA, read_table(spark, tables_dir, WORD_TOTALS))
    merged = tt.merge(stored, word_count(spark, tables_dir), ["word"], "count")
    root = store_dir or shared_work_dir(spark, "word_totals")
    number = write_version(merged, root)
    return read_version(spark, root, WORD_TOTALS_SCHEMA, number)


def word_totals_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts split into updates of stored words and inserts of new ones."""
    stored = read_table(spark, tables_dir, WORD_TOTALS)
    return tt.changes(stored, word_count(spark, tables_dir), ["word"], "count").select(
        "word", "change", "old_count", "count"
    )


def window_tumbling(spark: SparkSession, tables_dir: str, width: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling window of message time."""
    return wd.window_counts(_records(spark, tables_dir), width, None)


def window_sliding(
    spark: SparkSession, tables_dir: str, length: str = "15 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Word counts over sliding windows of message time."""
    return wd.window_counts(_records(spark, tables_dir), length, slide)


def window_preview(spark: SparkSession, tables_dir: str, console: bool = True) -> DataFrame:
    """The first ten sliding-window rows by window start and word, also
    printed to the console (a top-10, so the rows are kept rather than computed again)."""
    rows = wd.preview(window_sliding(spark, tables_dir))
    if console:
        rows = rows.persist()  # ten rows, computed once
        rows.show(10, truncate=False)
    return rows
