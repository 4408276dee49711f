"""Daily counts per log family, owner resolution and data-quality reports.

Every count works from one row per record and family: copies of a record
(equal topic, partition and offset) are removed on the narrow parsed rows, so
the wide log text never crosses a shuffle.  Counts are aggregated before the
owner lookup is joined, which makes the join input as small as the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions import field, raw_split, trim_control, utc_date
from logtally.operators.logs import FAMILIES, LogFamily, parse_all, parse_family, with_line
from logtally.operators.lookup import app_hierarchy
from logtally.operators.messages import RECORD_KEY

# where Java and PHP error lines keep their message
MESSAGE_FIELD = 4
TOTALS_KEY = ["family", "atdate", "collation_sum_name", "collation_name", "app_name", "detail"]


def counted_lines(
    records: DataFrame, families: tuple[LogFamily, ...] = FAMILIES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Valid parsed lines, one row per record and family, with the columns ``keep``."""
    parsed = parse_all(records, families, keep=[*RECORD_KEY, *keep])
    return (
        parsed.where(F.col("reject_reason").isNull())
        .drop("reject_reason")
        .distinct()
    )


def _owner_columns(owner_rule: str):
    """(collation_sum_name, collation_name) for a family's resolution rule."""
    matched = F.col("app_key").isNotNull()
    two = F.col("group_name").isNotNull()
    app = F.col("app")
    if owner_rule == "error":
        name = F.when(two, F.col("group_name")).when(matched, F.col("mapping")).otherwise(app)
        return F.lit(None).cast("string"), name
    if owner_rule == "nginx_error":
        return (
            F.when(two, F.col("group_name")).otherwise(app),
            F.when(two, F.col("system_name")).otherwise(app),
        )
    if owner_rule == "nginx_access":
        return (
            F.when(two, F.col("group_name")).when(matched, F.col("mapping")).otherwise(app),
            F.when(two, F.col("system_name")).when(matched, F.col("mapping")).otherwise(app),
        )
    raise ValueError(f"unknown owner rule {owner_rule}")


def owner_hierarchy(lookup: DataFrame) -> DataFrame:
    """The lookup's hierarchy; Spark broadcasts it where its size allows."""
    return app_hierarchy(lookup)


def resolve_owners(
    counts: DataFrame,
    lookup: DataFrame | None,
    families: tuple[LogFamily, ...] = FAMILIES,
    hierarchy: DataFrame | None = None,
) -> DataFrame:
    """Attach owner names to pre-aggregated counts.

    ``counts`` has ``family, atdate, app, lookup_key, detail, log_count``;
    ``lookup`` has ``app_key, mapping`` (or pass ``hierarchy`` from
    :func:`owner_hierarchy` to reuse one).  The result has the totals key columns.
    """
    if hierarchy is None:
        hierarchy = owner_hierarchy(lookup)
    joined = counts.join(hierarchy, counts["lookup_key"] == hierarchy["app_key"], "left")
    sum_name = F.lit(None).cast("string")
    name = F.lit(None).cast("string")
    for fam in families:
        s, n = _owner_columns(fam.owner_rule)
        is_fam = F.col("family") == F.lit(fam.name)
        sum_name = F.when(is_fam, s).otherwise(sum_name)
        name = F.when(is_fam, n).otherwise(name)
    return joined.select(
        "family",
        "atdate",
        sum_name.alias("collation_sum_name"),
        name.alias("collation_name"),
        F.col("app").alias("app_name"),
        "detail",
        "log_count",
    )


def daily_counts(
    records: DataFrame,
    lookup: DataFrame | None,
    families: tuple[LogFamily, ...] = FAMILIES,
    hierarchy: DataFrame | None = None,
) -> DataFrame:
    """Counts of valid lines per family, day, owner, app and detail."""
    counted = counted_lines(records, families)
    per_app = counted.groupBy("family", "atdate", "app", "lookup_key", "detail").agg(
        F.count(F.lit(1)).alias("log_count")
    )
    return resolve_owners(per_app, lookup, families, hierarchy)


def _rejected(records: DataFrame, families: tuple[LogFamily, ...], keep: list[str]) -> DataFrame:
    """Malformed lines and unrouted records, one row per record and family."""
    parsed = parse_all(records, families, keep=keep, unrouted=True)
    return parsed.where(F.col("reject_reason").isNotNull()).select(*keep, "family", "reject_reason").distinct()


def quarantine(records: DataFrame, families: tuple[LogFamily, ...] = FAMILIES) -> DataFrame:
    """Malformed lines per family with the reason, and unrouted records with
    family null and reason ``unrouted``; one row per record and family."""
    rows = _rejected(with_line(records), families, [*RECORD_KEY, "timestamp", "line"])
    return rows.select(*RECORD_KEY, "timestamp", "family", "reject_reason", F.col("line").alias("value_text"))


def reject_counts(
    records: DataFrame, by_arrival_day: bool = False, families: tuple[LogFamily, ...] = FAMILIES
) -> DataFrame:
    """Malformed and unrouted records per (family, reason), optionally per arrival
    day.  Copies are told by the record key, so no text is shuffled."""
    keys = ["family", "reject_reason"]
    if not by_arrival_day:
        return _rejected(records, families, RECORD_KEY).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    rows = _rejected(records, families, [*RECORD_KEY, "timestamp"])
    return rows.groupBy(utc_date(F.col("timestamp")).alias("arrival_day"), *keys).agg(F.count(F.lit(1)).alias("count"))


def message_kind(message: Column) -> Column:
    """The kind of error that a message reports: its text up to the first colon or line feed."""
    return F.substring_index(F.substring_index(message, "\n", 1), ":", 1)


def error_signatures(records: DataFrame, families: tuple[LogFamily, ...]) -> DataFrame:
    """Valid error lines per app and kind of error, with first and last sighting.

    The kind is the message up to its first colon or line feed.  Only that part of a
    message leaves the scan, never its stack trace.
    """
    found = []
    for fam in families:
        lines = parse_family(records, fam, keep=[*RECORD_KEY, "timestamp", "line"]).where(F.col("reject_reason").isNull())
        message = field(raw_split(F.col("line"), fam.marker), MESSAGE_FIELD)
        kind = message_kind(message)
        found.append(
            lines.select(
                *RECORD_KEY, "timestamp", F.lit(fam.name).alias("family"), F.col("app").alias("app_name"), kind.alias("signature")
            )
        )
    rows = reduce(DataFrame.unionByName, found).distinct()
    return rows.groupBy("family", "app_name", "signature").agg(
        F.count(F.lit(1)).alias("lines"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def reowned(totals: DataFrame, lookup: DataFrame, families: tuple[LogFamily, ...] = FAMILIES) -> DataFrame:
    """Stored totals under the owners that ``lookup`` gives their apps now.  Rows of
    families not in ``families`` keep their owners."""
    known = F.col("family").isin([f.name for f in families])
    as_written = F.col("family").isin([f.name for f in families if not f.trim_key])
    app = F.col("app_name")
    counts = totals.where(known).select(
        "family", "atdate", app.alias("app"), F.when(as_written, app).otherwise(trim_control(app)).alias("lookup_key"), "detail", "log_count"
    )
    return resolve_owners(counts, lookup, families).unionByName(totals.where(~known | F.col("family").isNull()))


def group_report(totals: DataFrame) -> DataFrame:
    """Errors and requests of each owning group and day over all log families."""
    errors = F.col("family").isin("java_error", "php_error")
    named = totals.where(errors | F.col("family").isin("nginx_error", "nginx_access")).withColumn(
        "group_name", F.when(errors, F.col("collation_name")).otherwise(F.col("collation_sum_name"))
    )
    requests = F.col("family") == "nginx_access"
    measures = {
        "java_errors": F.col("family") == "java_error",
        "php_errors": F.col("family") == "php_error",
        "nginx_errors": F.col("family") == "nginx_error",
        "requests": requests,
        "failed_requests": requests & F.col("detail").eqNullSafe("500"),
    }
    return named.groupBy("atdate", "group_name").agg(
        *[F.sum(F.when(rows, F.col("log_count")).otherwise(0)).cast("bigint").alias(name) for name, rows in measures.items()]
    )


def unmapped_apps(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Names in valid lines whose lookup key maps to nothing, per family."""
    # count per day first (a hash aggregate on text keys), then take the first
    # and last day over those few rows per app
    per_day = counted_lines(records).groupBy("family", "app", "lookup_key", "atdate").agg(
        F.count(F.lit(1)).alias("lines")
    )
    per_app = per_day.groupBy("family", "app", "lookup_key").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.min("atdate").alias("first_day"),
        F.max("atdate").alias("last_day"),
    )
    keys = lookup.select(F.col("app_key"))
    missing = per_app.join(keys, per_app["lookup_key"] == keys["app_key"], "left_anti")
    return missing.select(
        "family", F.col("app").alias("app_name"), "lines", "first_day", "last_day"
    )


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per family and day: counted lines, those reaching the broker on a later
    UTC day, and the largest delay in days."""
    counted = counted_lines(records, keep=("timestamp",))
    day = F.when(F.col("atdate").rlike("^[0-9]{8}$"), F.try_to_date(F.col("atdate"), "yyyyMMdd"))
    dated = counted.select(
        "family", "atdate", day.alias("day"), utc_date(F.col("timestamp")).alias("arrival")
    ).where(F.col("day").isNotNull())
    late = F.col("arrival") > F.col("day")
    return dated.groupBy("family", "atdate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        F.coalesce(F.max(F.when(late, F.datediff("arrival", "day"))), F.lit(0)).cast("int").alias(
            "max_days_late"
        ),
    )


def error_rates(access_counts: DataFrame) -> DataFrame:
    """Requests, client errors (4xx), server errors (5xx) and their share per
    day and server, from nginx access counts (``status_code`` classes)."""
    by_server = ["atdate", "collation_sum_name", "collation_name", "server_name"]
    code = F.col("status_code")
    out = access_counts.groupBy(*by_server).agg(
        F.sum("log_count").cast("bigint").alias("requests"),
        F.sum(F.when(code == F.lit("400"), F.col("log_count")).otherwise(0)).cast("bigint").alias("client_errors"),
        F.sum(F.when(code == F.lit("500"), F.col("log_count")).otherwise(0)).cast("bigint").alias("server_errors"),
    )
    return out.withColumn(
        "error_rate", ((F.col("client_errors") + F.col("server_errors")) / F.col("requests")).cast("double")
    )


def top_apps(error_counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` apps with the most error lines per day (Java and PHP added),
    ties broken by app name.  Ranking runs on per-day, per-app sums, so each
    window partition holds one day's apps, never log lines."""
    from pyspark.sql import Window

    per_app = error_counts.groupBy("atdate", "app_name").agg(F.sum("log_count").cast("bigint").alias("errors"))
    w = Window.partitionBy("atdate").orderBy(F.col("errors").desc(), F.col("app_name").asc())
    ranked = per_app.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("atdate", "rank", "app_name", "errors")


def error_trend(error_counts: DataFrame) -> DataFrame:
    """Error lines per app and day (Java and PHP added) next to the app's
    previous day with data, and the change.  The window runs over per-day sums,
    so even the busiest app's partition holds one row per day."""
    from pyspark.sql import Window

    per_day = error_counts.groupBy("app_name", "atdate").agg(F.sum("log_count").cast("bigint").alias("errors"))
    w = Window.partitionBy("app_name").orderBy("atdate")
    return per_day.select(
        "atdate",
        "app_name",
        "errors",
        F.lag("atdate").over(w).alias("previous_day"),
        F.lag("errors").over(w).alias("previous_errors"),
        (F.col("errors") - F.lag("errors").over(w)).cast("bigint").alias("change"),
    )
