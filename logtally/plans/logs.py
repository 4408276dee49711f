"""Queries over the log topics: decoding, routing, parsing, owner lookup and
daily counts.  Each function takes a session and the folder holding the
tables (``log_messages``, ``app_mapping_lines``) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions import decode_utf8
from logtally.operators import events, rollup
from logtally.operators import lookup as lk
from logtally.operators.logs import (
    JAVA_ERROR,
    NGINX_ACCESS,
    NGINX_ERROR,
    PHP_ERROR,
    LogFamily,
    is_unrouted,
    matched_families,
    parse_family,
    route,
)
from logtally.operators.messages import RECORD_KEY, decode_messages, dedupe_records, redelivery
from logtally.sources.tables import read_table, shared_work_dir
from logtally.sources.versions import read_version, write_version

LOGS = "log_messages"
LOOKUP_LINES = "app_mapping_lines"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOGS)


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.app_lookup(read_table(spark, tables_dir, LOOKUP_LINES))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record with key and value decoded as UTF-8, copies included."""
    return decode_messages(_records(spark, tables_dir))


def message_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each log record, all seven columns unchanged."""
    return dedupe_records(_records(spark, tables_dir))


def redelivery_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct records and redelivered copies per log topic partition
    and arrival day: how much the removal of copies removes."""
    return redelivery(_records(spark, tables_dir))


def log_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and family whose marker occurs in the line."""
    recs = dedupe_records(_records(spark, tables_dir).select(*RECORD_KEY, "value"))
    return route(recs)


def log_route_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose line holds the markers of two or more families."""
    recs = dedupe_records(_records(spark, tables_dir).select(*RECORD_KEY, "value"))
    line = decode_utf8("value")
    return (
        recs.select(*RECORD_KEY, matched_families(line).alias("families"), line.alias("line"))
        .where(F.size("families") >= 2)
    )


def unrouted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that belong to no family: null values or lines with no marker."""
    recs = _records(spark, tables_dir).select(*RECORD_KEY, decode_utf8("value").alias("value_text"))
    return dedupe_records(recs.where(is_unrouted(F.col("value_text"))))


def _parse(spark: SparkSession, tables_dir: str, fam: LogFamily) -> DataFrame:
    recs = _records(spark, tables_dir).select(*RECORD_KEY, "value")
    parsed = parse_family(recs, fam, keep=RECORD_KEY)
    return dedupe_records(parsed)


def java_error_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Java error lines as app, lookup key and day, with a reject reason."""
    return _parse(spark, tables_dir, JAVA_ERROR).select(
        *RECORD_KEY, "app", "lookup_key", "atdate", "reject_reason"
    )


def php_error_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PHP error lines as app, trimmed lookup key and day, with a reject reason."""
    return _parse(spark, tables_dir, PHP_ERROR).select(
        *RECORD_KEY, "app", "lookup_key", "atdate", "reject_reason"
    )


def nginx_error_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nginx error lines as server, lookup key, level and day, with a reject reason."""
    return _parse(spark, tables_dir, NGINX_ERROR).select(
        *RECORD_KEY,
        F.col("app").alias("server"),
        "lookup_key",
        F.col("detail").alias("level"),
        "atdate",
        "reject_reason",
    )


def nginx_access_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nginx access lines as server, lookup key, status class and day, with a reject reason."""
    return _parse(spark, tables_dir, NGINX_ACCESS).select(
        *RECORD_KEY,
        F.col("app").alias("server"),
        "lookup_key",
        F.col("detail").alias("status_class"),
        "atdate",
        "reject_reason",
    )


def log_quarantine(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Malformed and unrouted records with family and reason, written to their
    own table at ``store_dir`` (a new version per run) and read back."""
    rows = rollup.quarantine(_records(spark, tables_dir)).select(
        *RECORD_KEY, "family", "reject_reason", "value_text"
    )
    root = store_dir or shared_work_dir(spark, "log_quarantine")
    number = write_version(rows, root)
    return read_version(spark, root, rows.schema, number)


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records counted per family and reason."""
    return rollup.reject_counts(_records(spark, tables_dir))


def log_rejects_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records counted per arrival day (UTC), family and reason."""
    return rollup.reject_counts(_records(spark, tables_dir), by_arrival_day=True)


def error_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each app's Java and PHP errors by kind, with first and last sighting, to see
    what causes them and what is new."""
    return rollup.error_signatures(_records(spark, tables_dir), (JAVA_ERROR, PHP_ERROR))


def server_outages(spark: SparkSession, tables_dir: str, min_failed: int = 2) -> DataFrame:
    """When each server was down: unbroken runs of failed requests, with their start, end
    and recovery."""
    return events.server_outages(_records(spark, tables_dir), min_failed)


def failure_causes(spark: SparkSession, tables_dir: str, within_seconds: int = 300) -> DataFrame:
    """Which kinds of Java and PHP errors precede failed requests of the same app, to find
    the errors that users feel."""
    return events.failure_causes(_records(spark, tables_dir), within_seconds)


def app_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mapping per app key from the owner lookup file, the last line winning."""
    return _lookup(spark, tables_dir)


def app_lookup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup lines the loader ignores, and why."""
    return lk.app_lookup_rejects(read_table(spark, tables_dir, LOOKUP_LINES))


def app_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System, group and per-family owner names of every looked-up app."""
    return lk.app_hierarchy(_lookup(spark, tables_dir))


def log_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of all four families with typed key columns."""
    return rollup.daily_counts(_records(spark, tables_dir), _lookup(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str, fam: LogFamily) -> DataFrame:
    return rollup.daily_counts(_records(spark, tables_dir), _lookup(spark, tables_dir), (fam,))


def java_error_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid Java error lines per day, owning group and app."""
    return _daily(spark, tables_dir, JAVA_ERROR).select(
        "atdate", "collation_name", F.col("app_name").alias("platform_name"), "log_count"
    )


def php_error_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid PHP error lines per day, owning group and app."""
    return _daily(spark, tables_dir, PHP_ERROR).select(
        "atdate", "collation_name", F.col("app_name").alias("platform_name"), "log_count"
    )


def nginx_error_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid nginx error lines per day, group, system, server and level."""
    return _daily(spark, tables_dir, NGINX_ERROR).select(
        "atdate",
        "collation_sum_name",
        "collation_name",
        F.col("app_name").alias("server_name"),
        F.col("detail").alias("level_name"),
        "log_count",
    )


def nginx_access_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid nginx requests per day, group, system, server and status class."""
    return _daily(spark, tables_dir, NGINX_ACCESS).select(
        "atdate",
        "collation_sum_name",
        "collation_name",
        F.col("app_name").alias("server_name"),
        F.col("detail").alias("status_code"),
        "log_count",
    )


def unmapped_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names in valid lines that the lookup does not map, with counts and days."""
    return rollup.unmapped_apps(_records(spark, tables_dir), _lookup(spark, tables_dir))


def late_arrivals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and day, counted lines that reached the broker on a later day."""
    return rollup.late_arrivals(_records(spark, tables_dir))


def nginx_error_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, 4xx and 5xx responses and the error share per server and day."""
    return rollup.error_rates(nginx_access_daily(spark, tables_dir))


def top_error_apps_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The apps with the most Java and PHP error lines each day, ranked."""
    counts = rollup.daily_counts(_records(spark, tables_dir), _lookup(spark, tables_dir), (JAVA_ERROR, PHP_ERROR))
    return rollup.top_apps(counts, k)


def app_error_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Java and PHP error lines per app and day with the change against the
    app's previous day with data."""
    counts = rollup.daily_counts(_records(spark, tables_dir), _lookup(spark, tables_dir), (JAVA_ERROR, PHP_ERROR))
    return rollup.error_trend(counts)
