"""Single log events with typed fields, and what they tell about failures.

A busy server or app may hold a large share of all events, so nothing here sorts all of one
name's events in one task: rows are first reduced within hours, and only the few rows that
remain are put in order across hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import field, trim_control
from logtally.operators.logs import FAMILIES, JAVA_ERROR, NGINX_ACCESS, PHP_ERROR, parse_valid
from logtally.operators.messages import RECORD_KEY
from logtally.operators.rollup import MESSAGE_FIELD, message_kind

ERROR_FIELDS = {"level": 2, "message": MESSAGE_FIELD}
REQUEST_FIELDS = {"client": 2, "method": 3, "path": 4, "status": 7}
BYTES_FIELD = 6
HOUR = 3_600_000_000  # microseconds


def event_time(text: Column) -> Column:
    """A line's own time in UTC: ``yyyyMMddHHmmss``, the same with three digits of
    milliseconds, or ``yyyy-MM-dd HH:mm:ss``.  Null for other forms, times that do not
    exist and the year 0000."""
    digits = F.regexp_replace(text, "^(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6.")
    iso = F.when(text.rlike(r"^[0-9]{14}([0-9]{3})?\z"), F.concat(digits, F.lit("0Z"))).when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.concat(text, F.lit("Z"))
    )
    return F.when(~text.startswith("0000"), iso.try_cast("timestamp"))


def log_events(records: DataFrame) -> DataFrame:
    """One row per valid line and family, with the line's fields as written.

    Copies of a record give copies of its rows.
    """
    fields, family = F.col("fields"), F.col("family")
    request = family == NGINX_ACCESS.name
    time = F.coalesce(*[F.when(family == f.name, field(fields, f.time_field)) for f in FAMILIES])
    size = F.when(request, field(fields, BYTES_FIELD))
    return parse_valid(records, [*RECORD_KEY, "timestamp"]).select(
        *RECORD_KEY,
        "family",
        event_time(time).alias("event_time"),
        F.col("timestamp").alias("arrived_at"),
        field(fields, 0).alias("host"),
        F.col("app").alias("app_name"),
        "lookup_key",
        *[F.when(~request, field(fields, at)).alias(name) for name, at in ERROR_FIELDS.items()],
        *[F.when(request, field(fields, at)).alias(name) for name, at in REQUEST_FIELDS.items()],
        F.when(size.rlike(r"^[0-9]{1,18}\z"), size.try_cast("bigint")).alias("bytes"),
    )


def _hour(time: str) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(HOUR))


def _merged_runs(runs: DataFrame, *within: str | Column) -> DataFrame:
    """Neighbouring ``runs`` of a server that are all down or all up, made one: those that
    share ``within`` only."""
    in_order = Window.partitionBy("server", *within).orderBy("first")
    turned = F.coalesce(F.col("down") != F.lag("down").over(in_order), F.lit(True))
    numbered = runs.select("*", *[c.alias("_part") for c in within], turned.cast("int").alias("_turned"))
    by = ["server", *(["_part"] if within else [])]
    run = F.sum("_turned").over(Window.partitionBy(*by).orderBy("first"))
    return (
        numbered.withColumn("_run", run)
        .groupBy(*by, "_run", "down")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"))
        .select("server", "down", "first", "last", "requests")
    )


def server_outages(records: DataFrame, min_failed: int = 2) -> DataFrame:
    """Unbroken runs of failed requests per server, from the first failure to the last, and
    when the server next answered.

    Requests of one server at the same time are one moment, which is down if all of them
    failed.  Runs with fewer than ``min_failed`` failed requests are left out.
    """
    requests = (
        log_events(records)
        .where((F.col("family") == NGINX_ACCESS.name) & F.col("event_time").isNotNull())
        .select(*RECORD_KEY, F.col("lookup_key").alias("server"), "event_time", F.col("status").startswith("5").alias("failed"))
        .distinct()
    )
    moments = requests.groupBy("server", "event_time").agg(F.every("failed").alias("down"), F.count(F.lit(1)).alias("requests"))
    moments = moments.select("server", "down", F.col("event_time").alias("first"), F.col("event_time").alias("last"), "requests")
    runs = _merged_runs(_merged_runs(moments, _hour("first")))
    recovered = F.lead("first").over(Window.partitionBy("server").orderBy("first"))
    return (
        runs.withColumn("recovered_at", recovered)
        .where(F.col("down") & (F.col("requests") >= min_failed))
        .select(
            "server",
            F.col("first").alias("down_from"),
            F.col("last").alias("last_failure"),
            "recovered_at",
            F.col("requests").alias("failed_requests"),
        )
    )


def failure_causes(records: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Per app and kind of Java or PHP error: how many failed and other requests of the app
    came at most ``within_seconds`` after such an error, beside all of its requests.

    The times after the errors of one kind are cut into spans that do not overlap, so each
    request counts once.  A span's requests are the running count at its end less that before
    its start, within one app and hour; errors and requests are never paired.
    """
    error = F.col("family").isin(JAVA_ERROR.name, PHP_ERROR.name)
    events = (
        log_events(records)
        .where((error | (F.col("family") == NGINX_ACCESS.name)) & F.col("event_time").isNotNull())
        .select(
            *RECORD_KEY,
            "family",
            trim_control(F.col("app_name")).alias("app_name"),
            F.when(error, message_kind(F.col("message"))).alias("signature"),
            F.unix_micros("event_time").alias("at"),
            F.col("status").startswith("5").alias("failed"),
        )
        .distinct()
    )
    counts = events.groupBy("app_name", "signature", "at").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("failed"), F.count_if(~F.col("failed")).alias("other")
    )
    hour = F.floor(F.col("at") / F.lit(HOUR))
    until = F.col("at") + F.lit(within_seconds * 1_000_000)
    errors = counts.where(F.col("signature").isNotNull())
    requests = counts.where(F.col("signature").isNull()).select("app_name", hour.alias("hour"), "at", "failed", "other")

    hours = errors.select("*", until.alias("until"), F.explode(F.sequence(hour, F.floor(until / F.lit(HOUR)))).alias("hour"))
    spans = hours.groupBy("app_name", "signature", "hour", F.greatest("at", F.col("hour") * HOUR).alias("start")).agg(
        F.least(F.max("until"), (F.col("hour") + 1) * HOUR - 1).alias("end"), F.sum(F.when(F.col("hour") == hour, F.col("n")).otherwise(0)).alias("errors")
    )
    following = F.lead("start").over(Window.partitionBy("app_name", "signature", "hour").orderBy("start"))
    spans = spans.withColumn("end", F.least("end", following - 1))

    # At one time, a span's start sorts before the requests, and its end after them.
    edges = spans.select(
        "app_name",
        "hour",
        "signature",
        F.explode(
            F.array(
                F.struct(F.col("start").alias("at"), F.lit(0).alias("side"), F.lit(-1).alias("sign"), F.col("errors").alias("errors")),
                F.struct(F.col("end").alias("at"), F.lit(2).alias("side"), F.lit(1).alias("sign"), F.lit(0).cast("bigint").alias("errors")),
            )
        ).alias("edge"),
    ).select("app_name", "hour", "signature", "edge.*")
    line = edges.unionByName(requests.withColumn("side", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy("app_name", "hour").orderBy("at", "side").rowsBetween(Window.unboundedPreceding, 0)
    before = lambda kind: (F.col("sign") * F.coalesce(F.sum(kind).over(so_far), F.lit(0))).alias(f"{kind}_after")
    found = line.select("app_name", "signature", "errors", before("failed"), before("other")).where(F.col("signature").isNotNull())
    found = found.groupBy("app_name", "signature").agg(*[F.sum(c).alias(c) for c in ("errors", "failed_after", "other_after")])
    totals = requests.groupBy("app_name").agg(F.sum("failed").alias("failed_requests"), F.sum("other").alias("other_requests"))
    whole = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return found.join(totals, "app_name", "left").select(
        "app_name", "signature", *[whole(c) for c in ("errors", "failed_after", "failed_requests", "other_after", "other_requests")]
    )
