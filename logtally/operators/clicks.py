"""Click events: tab-separated messages of six fields, their typed form and
the stale-date check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions import decode_utf8, utc_date_of_millis

CLICK_COLUMNS = ["event_date", "ts_ms", "user_id", "page_id", "channel", "action"]

_INT = r"^-?[0-9]+\z"

# Epoch milliseconds of the years 1 to 9999; other times have no date.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def parse_clicks(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed click events; a line that does not give six well-formed fields
    is left out.  One trailing newline is removed before splitting on tabs."""
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    text = F.regexp_replace(decode_utf8("value"), "\\n\\z", "")
    split = records.select(*keep, F.split(text, "\\t", -1).alias("_f"))
    f = [F.get(F.col("_f"), i) for i in range(6)]
    date_ok = f[0].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    event_date = F.when(date_ok, F.try_to_date(f[0], "yyyy-MM-dd"))
    ts_ms = F.when(f[1].rlike(_INT), f[1].try_cast("bigint"))
    user_null = f[2] == F.lit("null")
    user_id = F.when(f[2].rlike(_INT), f[2].try_cast("bigint"))
    page_id = F.when(f[3].rlike(_INT), f[3].try_cast("bigint"))
    typed = split.select(
        *keep,
        (F.size("_f") == 6).alias("_six"),
        event_date.alias("event_date"),
        ts_ms.alias("ts_ms"),
        user_null.alias("_user_null"),
        user_id.alias("user_id"),
        page_id.alias("page_id"),
        f[4].alias("channel"),
        f[5].alias("action"),
    )
    valid = (
        F.col("_six")
        & F.col("event_date").isNotNull()
        & F.col("ts_ms").between(FIRST_MS, LAST_MS)
        & (F.col("_user_null") | F.col("user_id").isNotNull())
        & F.col("page_id").isNotNull()
    )
    return typed.where(valid).select(*keep, *CLICK_COLUMNS)


def encode_click(event_date: Column, ts_ms: Column, user_id: Column, page_id: Column, channel: Column, action: Column) -> Column:
    """Tab-separated message of a click; a null user is the text ``null``."""
    return F.concat_ws(
        "\t",
        F.date_format(event_date, "yyyy-MM-dd"),
        ts_ms.cast("string"),
        F.coalesce(user_id.cast("string"), F.lit("null")),
        page_id.cast("string"),
        channel,
        action,
    )


def encode_clicks(clicks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    return clicks.select(*keep, encode_click(*[F.col(c) for c in CLICK_COLUMNS]).alias("value"))


def date_check(clicks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clicks whose event_date differs from the UTC date of their timestamp."""
    keep = keep if keep is not None else ["topic", "partition", "offset"]
    dated = clicks.select(*keep, "event_date", utc_date_of_millis(F.col("ts_ms")).alias("ts_date"))
    return dated.where(F.col("event_date") != F.col("ts_date")).select(
        *keep, "event_date", "ts_date", F.datediff("ts_date", "event_date").cast("int").alias("days_behind")
    )


def to_messages(clicks: DataFrame) -> DataFrame:
    """Clicks as keyless Kafka messages (``value`` string), ready for a Kafka sink."""
    return clicks.select(F.lit(None).cast("string").alias("key"), encode_click(*[F.col(c) for c in CLICK_COLUMNS]).alias("value"))


def daily_actions(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day of their timestamp, channel, user and action; actions other than
    ``View`` and ``Register`` are counted together under null."""
    action = F.when(F.col("action").isin("View", "Register"), F.col("action"))
    keyed = clicks.select(utc_date_of_millis(F.col("ts_ms")).alias("click_date"), "channel", "user_id", action.alias("action"))
    return keyed.groupBy("click_date", "channel", "user_id", "action").agg(F.count("*").alias("count"))


def daily_visitors(actions: DataFrame) -> DataFrame:
    """Views, registrations and different users per day and channel, from the counts of
    :func:`daily_actions` added up over any number of batches.  Clicks without a user
    count, but are no visitor."""
    made = lambda action: F.coalesce(F.sum(F.when(F.col("action") == action, F.col("count"))), F.lit(0)).cast("bigint")
    users = actions.groupBy("click_date", "channel", "user_id").agg(made("View").alias("views"), made("Register").alias("registrations"))
    return users.groupBy("click_date", "channel").agg(
        F.sum("views").alias("views"), F.sum("registrations").alias("registrations"), F.count("user_id").alias("visitors")
    )


def visit_parts(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Clicks with a user, reduced to one row per stretch of the user's clicks without a
    pause over ``gap_ms``, and page.

    Stretches end with the hour, so that no task sorts all clicks of a busy user.  Clicks
    that come later can join stretches, never split them: parts of any number of batches
    give the same visits.
    """
    order = [F.col(c) for c in ("ts_ms", "topic", "partition", "offset")]
    in_hour = Window.partitionBy("user_id", F.floor(F.col("ts_ms") / 3_600_000)).orderBy(*order)
    before = F.lag("ts_ms").over(in_hour)
    starts = F.when(before.isNull() | (F.col("ts_ms") - before > gap_ms), F.col("ts_ms"))
    stretches = clicks.where(F.col("user_id").isNotNull()).withColumn("_starts", starts).withColumn("part_start", F.last("_starts", True).over(in_hour))
    return stretches.groupBy("user_id", "part_start", "page_id").agg(
        F.max("ts_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("action") == "Register").alias("registrations"),
        F.min(F.struct(*order, "channel")).alias("entry"),
    )


def visits(parts: DataFrame, gap_ms: int) -> DataFrame:
    """Each user's visits, from the rows of :func:`visit_parts` with the same gap: clicks that
    follow each other without a longer pause."""
    of_user = Window.partitionBy("user_id").orderBy("part_start")
    until = F.max("last_ms").over(of_user.rangeBetween(Window.unboundedPreceding, -1))
    starts = F.when(until.isNull() | (F.col("part_start") - until > gap_ms), F.col("part_start"))
    so_far = of_user.rangeBetween(Window.unboundedPreceding, 0)
    whole = parts.withColumn("_starts", starts).withColumn("visit_start", F.max("_starts").over(so_far))
    pages = whole.groupBy("user_id", "visit_start", "page_id").agg(
        F.max("last_ms").alias("last_ms"), F.sum("clicks").alias("clicks"), F.sum("registrations").alias("registrations"), F.min("entry").alias("entry")
    )
    found = pages.groupBy("user_id", "visit_start").agg(
        F.max("last_ms").alias("last_ms"),
        F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("pages"),
        F.min(F.struct("entry", "page_id")).alias("first"),
        F.sum("registrations").alias("registrations"),
    )
    return found.select(
        "user_id",
        F.timestamp_millis("visit_start").alias("visit_start"),
        F.timestamp_millis("last_ms").alias("visit_end"),
        "clicks",
        "pages",
        F.col("first.page_id").alias("entry_page"),
        F.col("first.entry.channel").alias("entry_channel"),
        "registrations",
    )
