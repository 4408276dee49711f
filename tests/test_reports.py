"""Reports and repairs over stored totals, errors by kind and the model's evaluation,
against results worked out by hand."""

import math
import os

from fixture_data import LOOKUP_LINES, kafka_rows, lines_frame

from logtally.operators import rollup
from logtally.operators import training as tr
from logtally.operators.logs import JAVA_ERROR, PHP_ERROR
from logtally.operators.lookup import app_lookup
from logtally.plans import totals
from logtally.sources.tables import TOTALS_SCHEMA

STORED = [
    ("java_error", "20181015", None, "old", "shop", None, 4),
    ("java_error", "20181015", None, "old", "shop", None, 4),
    ("java_error", "20181016", None, "retail", "shop", None, 10),
    ("nginx_error", "2018-10-", "old", "old", " shop", "warn", 1),
    ("nginx_access", "20181015", "retail", "web", "shop", "500", 2),
    ("nginx_access", "20181015", "retail", "web", "shop", None, 3),
    ("other", "20181016", "x", "y", "shop", None, 7),
]
LINE = "h#@#shop#@#x#@#20181016120000#@#boom"


def _tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _folder(spark, root, name, lines):
    """A folder of tables made up for the test."""
    folder = os.path.join(root, name)
    kafka_rows(spark, lines).write.parquet(os.path.join(folder, "log_messages.parquet"))
    lines_frame(spark, LOOKUP_LINES).write.parquet(os.path.join(folder, "app_mapping_lines.parquet"))
    spark.createDataFrame(STORED, TOTALS_SCHEMA).write.parquet(os.path.join(folder, "log_totals.parquet"))
    return folder


def test_merges_build_on_the_last_version(spark, workdir):
    store = os.path.join(workdir, "store")
    totals.totals_merge(spark, _folder(spark, workdir, "a", [LINE]), store)
    merged = totals.totals_merge(spark, _folder(spark, workdir, "b", [LINE, LINE]), store)
    counts = {(r["family"], r["atdate"], r["detail"]): r["log_count"] for r in merged.collect()}
    assert counts[("java_error", "20181016", None)] == 10 + 1 + 2
    assert counts[("java_error", "20181015", None)] == 8
    assert len(counts) == 6


def test_backfill_replaces_days_and_keeps_earlier_ones(spark, workdir):
    folder = _folder(spark, workdir, "a", [LINE])
    repaired = totals.totals_backfill(spark, folder, os.path.join(workdir, "store"), since="20181016")
    assert _tuples(repaired) == sorted(
        [
            ("java_error", "20181015", None, "old", "shop", None, 8),
            ("java_error", "20181016", None, "retail", "shop", None, 1),
            *STORED[3:6],
        ],
        key=repr,
    )


def test_owners_of_today(spark):
    stored = spark.createDataFrame(STORED, TOTALS_SCHEMA)
    rows = _tuples(rollup.reowned(stored, app_lookup(lines_frame(spark, LOOKUP_LINES))))
    assert ("nginx_error", "2018-10-", "retail", "web", " shop", "warn", 1) in rows
    assert rows.count(("java_error", "20181015", None, "retail", "shop", None, 4)) == 2
    assert STORED[-1] in rows and len(rows) == len(STORED)


def test_group_report(spark):
    rows = _tuples(rollup.group_report(spark.createDataFrame(STORED, TOTALS_SCHEMA)))
    assert rows == [
        ("2018-10-", "old", 0, 0, 1, 0, 0),
        ("20181015", "old", 8, 0, 0, 0, 0),
        ("20181015", "retail", 0, 0, 0, 5, 2),
        ("20181016", "retail", 10, 0, 0, 0, 0),
    ]


def test_errors_by_kind(spark):
    lines = [
        "h#@#shop#@#x#@#20181016120000#@#CartNotFound: id=7\n at x",
        "h#@#shop#@#x#@#20181016120000#@#CartNotFound\n at: y",
        "h#@#shop#@#x#@#20181016120000#@#: no kind",
        "h#~@~#pay#~@~#x#~@~#20181016120000#~@~#saw #@# here",
        "h#@#shop#@#x#@#short#@#CartNotFound: rejected",
        None,
    ]
    records = kafka_rows(spark, lines)
    found = rollup.error_signatures(records.union(records), (JAVA_ERROR, PHP_ERROR))
    assert _tuples(found.select("family", "app_name", "signature", "lines")) == [
        ("java_error", "shop", "", 1),
        ("java_error", "shop", "CartNotFound", 2),
        ("php_error", "pay", "saw #@# here", 1),
    ]
    seen = found.where("lines = 2").first()
    assert (seen["last_seen"] - seen["first_seen"]).total_seconds() == 1


def test_reject_counts_shuffle_no_text(spark):
    counts = rollup.reject_counts(kafka_rows(spark, ["heartbeat", None, "a#@#b"]))
    assert _tuples(counts) == [("java_error", "too_few_fields", 1), (None, "unrouted", 2)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "line#" in line]


def test_evaluation(spark):
    rows = [("train", 1.0, [2.0]), ("train", 0.0, [-1.0]), ("train", 0.0, [2.0]), ("test", 1.0, [0.0])]
    got = {r["part"]: r for r in tr.evaluate(spark.createDataFrame(rows, "part string, label double, features array<double>"), [1.0]).collect()}
    assert got["train"]["rows"] == 3 and math.isclose(got["train"]["accuracy"], 2 / 3)
    assert math.isclose(got["train"]["auc"], 0.75)
    loss = (math.log1p(math.exp(-2)) + math.log1p(math.exp(-1)) + math.log1p(math.exp(2))) / 3
    assert math.isclose(got["train"]["log_loss"], loss)
    assert got["test"]["auc"] is None and got["test"]["accuracy"] == 0 and math.isclose(got["test"]["log_loss"], math.log(2))
