"""Queries over stored daily totals (``log_totals``) and new counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import totals as tt
from logtally.operators.rollup import TOTALS_KEY, group_report, reowned
from logtally.plans.logs import app_lookup, log_counts_all
from logtally.sources.tables import TOTALS_SCHEMA, read_table, shared_work_dir
from logtally.sources.versions import latest_or, read_version, write_version

LOG_TOTALS = "log_totals"
MEASURE = "log_count"
TOTALS_COLUMNS = TOTALS_KEY + [MEASURE]


def totals_recent(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2026-03-04", days: int = 2
) -> DataFrame:
    """Stored rows of days after the cutoff (``as_of`` minus ``days``)."""
    return tt.recent(read_table(spark, tables_dir, LOG_TOTALS), as_of, days).select(*TOTALS_COLUMNS)


def _stored(spark: SparkSession, tables_dir: str, store_dir: str | None) -> DataFrame:
    """The newest version at ``store_dir``, before there is one the table of stored totals."""
    return latest_or(spark, store_dir, TOTALS_SCHEMA, read_table(spark, tables_dir, LOG_TOTALS).select(*TOTALS_COLUMNS))


def _next_version(rows: DataFrame, store_dir: str | None, partition_by: str = "family") -> DataFrame:
    spark = rows.sparkSession
    root = store_dir or shared_work_dir(spark, "log_totals")
    return read_version(spark, root, TOTALS_SCHEMA, write_version(rows.select(*TOTALS_COLUMNS), root, [partition_by]))


def _merged(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return tt.merge(_stored(spark, tables_dir, store_dir), log_counts_all(spark, tables_dir), TOTALS_KEY, MEASURE)


def totals_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored totals plus the daily counts of the whole log table, written as the
    next version of the totals table at ``store_dir`` and read back from it.  A later
    run with the same ``store_dir`` adds to what the last one wrote."""
    return _next_version(_merged(spark, tables_dir, store_dir), store_dir)


def totals_compacted(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored totals with repeated keys folded into one row, as the next version of
    the table, partitioned by day."""
    return _next_version(tt.summed(_stored(spark, tables_dir, store_dir), TOTALS_KEY, MEASURE), store_dir, "atdate")


def totals_reowned(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored totals restated under the owners that apps have today, as the next
    version of the table, so that history stays comparable after apps have moved."""
    lookup = app_lookup(spark, tables_dir)
    return _next_version(tt.summed(reowned(_stored(spark, tables_dir, store_dir), lookup), TOTALS_KEY, MEASURE), store_dir)


def totals_backfill(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, since: str = "20260302"
) -> DataFrame:
    """Stored totals with all days from ``since`` on counted anew from the logs, as the
    next version of the table, to repair them after a faulty run."""
    before = _stored(spark, tables_dir, store_dir).where(F.col("atdate") < since)
    recounted = log_counts_all(spark, tables_dir).where(F.col("atdate") >= since)
    return _next_version(tt.merge(before, recounted, TOTALS_KEY, MEASURE), store_dir)


def totals_audit(spark: SparkSession, tables_dir: str, store_dir: str | None = None, since: str = "20260302") -> DataFrame:
    """Stored totals against a recount of the raw logs, per family and day from ``since`` on,
    to find the days that need :func:`totals_backfill`.  Correct days are reported too."""
    recent = F.col("atdate") >= since
    stored, counted = _stored(spark, tables_dir, store_dir).where(recent), log_counts_all(spark, tables_dir).where(recent)
    return tt.audit(stored, counted, TOTALS_KEY, MEASURE, ["family", "atdate"])


def group_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Java, PHP and nginx errors, requests and failed requests of each owning group
    and day, over the stored totals and the whole log table."""
    return group_report(_merged(spark, tables_dir))


def totals_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New daily counts as updates of stored keys and inserts of unseen keys."""
    stored = read_table(spark, tables_dir, LOG_TOTALS)
    return tt.changes(stored, log_counts_all(spark, tables_dir), TOTALS_KEY, MEASURE)


def totals_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys held by more than one row."""
    return tt.duplicate_keys(read_table(spark, tables_dir, LOG_TOTALS), TOTALS_KEY, MEASURE)
