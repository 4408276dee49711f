"""Small inputs with hand-worked results, including odd rows."""

import datetime as dt

from pyspark.sql import types as T

from logtally.sources.tables import KAFKA_SCHEMA

LOOKUP_LINES = [
    "shop:web=retail",
    "pay:billing=finance",
    "crm:sales",
    "tri:a=b=c",
    "dup:old=x",
    "dup:new=y",
    "tail:t=u:",
    "broken",
    "a:b:c",
    "empty:",
]

LOG_LINES = [
    "h#@#shop#@#x#@#20181016120000#@#boom",
    "h#@#shop#@#x#@#20181016130000#@#saw #~# here",
    "h#@#crm#@#x#@#20181016120000#@#boom",
    "h#@#tri#@#x#@#20181016120000#@#boom",
    "h#@#ghost#@#x#@#20181017000000#@#boom",
    "h#@# shop#@#x#@#20181016120000#@#boom",
    "h#@#shop#@#x#@#20181016#@#boom",
    "h#@#shop#@#x#@#20181016120000#@#",
    "h#~@~#pay#~@~#x#~@~#20181016120000#~@~#boom",
    "h#~@~# pay#~@~#x#~@~#20181016120000#~@~#boom",
    "h#~@~#dup#~@~#x#~@~#2018-10-16 12:00#~@~#boom",
    "h#~#20181016120000#~#error#~#x#~#x#~#shop",
    "h#~#20181016120000#~#warn#~#x#~#x#~#crm",
    "h#~#20181016120000#~#crit#~#x#~#x#~#ghost",
    "h#!@!#shop#!@!#x#!@!#x#!@!#x#!@!#20181016120000#!@!#x#!@!#404",
    "h#!@!#shop#!@!#x#!@!#x#!@!#x#!@!#20181016120001#!@!#x#!@!#499#!@!#extra",
    "h#!@!#crm#!@!#x#!@!#x#!@!#x#!@!#20181016120000#!@!#x#!@!#200",
    "h#!@!#ghost#!@!#x#!@!#x#!@!#x#!@!#20181016120000#!@!#x#!@!#-",
    "h#!@!#shop#!@!#x#!@!#x#!@!#x#!@!#20181016120000#!@!#x#!@!##!@!#extra",
    "heartbeat",
]

# (family, atdate, collation_sum_name, collation_name, app_name, detail, log_count)
EXPECTED_COUNTS = [
    ("java_error", "20181016", None, "retail", "shop", None, 2),
    ("java_error", "20181016", None, "sales", "crm", None, 1),
    ("java_error", "20181016", None, "a=b=c", "tri", None, 1),
    ("java_error", "20181017", None, "ghost", "ghost", None, 1),
    ("java_error", "20181016", None, " shop", " shop", None, 1),
    ("php_error", "20181016", None, "finance", "pay", None, 1),
    ("php_error", "20181016", None, "finance", " pay", None, 1),
    ("php_error", "2018-10-", None, "y", "dup", None, 1),
    ("nginx_error", "20181016", "retail", "web", "shop", "error", 1),
    ("nginx_error", "20181016", "crm", "crm", "crm", "warn", 1),
    ("nginx_error", "20181016", "ghost", "ghost", "ghost", "crit", 1),
    ("nginx_access", "20181016", "retail", "web", "shop", "400", 2),
    ("nginx_access", "20181016", "sales", "sales", "crm", "200", 1),
    ("nginx_access", "20181016", "ghost", "ghost", "ghost", "-00", 1),
]

# (1-based line, family, reason)
EXPECTED_REJECTS = [
    (2, "nginx_error", "too_few_fields"),
    (7, "java_error", "short_time"),
    (8, "java_error", "too_few_fields"),
    (19, "nginx_access", "empty_status"),
    (20, None, "unrouted"),
]


def kafka_rows(spark, values, topic="logs", partition=0, start_offset=0, start_ts=None, key=None):
    """Kafka-shaped rows for test lines, one offset each (made-up records)."""
    ts0 = start_ts or dt.datetime(2018, 10, 16, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, v in enumerate(values):
        rows.append(
            (
                None if key is None else key.encode(),
                None if v is None else v.encode("utf-8"),
                topic,
                partition,
                start_offset + i,
                ts0 + dt.timedelta(seconds=i),
                0,
            )
        )
    return spark.createDataFrame(rows, KAFKA_SCHEMA)


def lines_frame(spark, lines):
    return spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(lines)],
        T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]),
    )
