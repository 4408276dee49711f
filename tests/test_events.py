"""Single log events, outages, causes of failures and visits, against plain versions or
results worked out by hand.  All log lines and clicks are made up for the test."""

import datetime as dt
import os
import random

from fixture_data import kafka_rows
from pyspark.sql import functions as F

from logtally.operators import clicks as ck
from logtally.operators import events

START = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)


def _time(seconds):
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y%m%d%H%M%S")


def _request(server, seconds, status):
    return "#!@!#".join(["h", server, "c", "GET", "/", _time(seconds), "5", status])


def _error(app, seconds, message):
    return "#@#".join(["h", app, "x", _time(seconds), message])


def _land(df, landing, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(landing, f"{name}.parquet"))


def test_event_times(spark):
    texts = {
        "20260302100000": 0, "20260302100000250": 250_000, "2026-03-02 10:00:00": 0,
        "20260230100000": None, "20260302240000": None, "00000302100000": None, "2026-03-02T10:00:00": None,
        "20260302100000\n": None, "2026030210000025": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_micros(events.event_time(F.col("t"))).alias("at"))
    base = int(START.timestamp()) * 1_000_000
    assert {r.t: None if r["at"] is None else r["at"] - base for r in rows.collect()} == texts


def test_outages(spark):
    hour = 3600
    lines = [_request("web", s, "200") for s in (0, 3 * hour, 5 * hour)]
    lines += [_request("web", s, "503") for s in (10, 10, hour + 10, 3 * hour, 4 * hour)]  # at three hours one of two failed
    lines += [_request(" db", s, "500") for s in (7, 8)] + [_request("db", 3, "-")]
    records = kafka_rows(spark, [*lines, "web is down", None])
    found = events.server_outages(records.union(records))
    second = lambda t: None if t is None else int(t - START.timestamp())
    times = [F.unix_seconds(c).alias(c) for c in ("down_from", "last_failure", "recovered_at")]
    rows = {(r[0], *map(second, r[1:4]), r[4]) for r in found.select("server", *times, "failed_requests").collect()}
    assert rows == {("web", 10, hour + 10, 3 * hour, 3), ("db", 7, 8, None, 2)}
    assert events.server_outages(records, min_failed=1).count() == 3


def test_causes_match_pairs_of_errors_and_requests(spark):
    draw = random.Random(5)
    errors = [(draw.choice("ab"), draw.randint(0, 9000), draw.choice(["Full", "Slow"])) for _ in range(40)] + [("c", 5, "Full")]
    requests = [(draw.choice("abd"), draw.randint(0, 9000), draw.choice(["200", "500"])) for _ in range(400)]
    lines = [_error(a, s, f"{kind}: x") for a, s, kind in errors] + [_request(f"{a}\t", s, status) for a, s, status in requests]
    records = kafka_rows(spark, lines)
    for within in (0, 300, 4000):
        found = {tuple(r) for r in events.failure_causes(records.union(records), within).collect()}
        expected = set()
        for app, kind in {(a, k) for a, _, k in errors}:
            times = [s for a, s, k in errors if (a, k) == (app, kind)]
            own = [(s, status == "500") for a, s, status in requests if a == app]
            after = [failed for s, failed in own if any(0 <= s - t <= within for t in times)]
            failed = sum(f for _, f in own)
            expected.add((app, kind, len(times), sum(after), failed, len(after) - sum(after), len(own) - failed))
        assert found == expected


def test_no_events(spark):
    none = kafka_rows(spark, [])
    assert not events.log_events(none).count() and not events.server_outages(none).count() and not events.failure_causes(none).count()


def test_busy_users_are_reduced_within_hours(spark):
    parts = ck.visit_parts(ck.parse_clicks(kafka_rows(spark, [f"2026-03-02\t{i * 1000}\t1\t{i % 2}\tx\tView" for i in range(7200)])), 60_000)
    assert parts.count() == 4
    assert ck.visits(parts, 60_000).first()["clicks"] == 7200
