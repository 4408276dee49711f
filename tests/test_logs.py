from fixture_data import EXPECTED_COUNTS, EXPECTED_REJECTS, LOG_LINES, LOOKUP_LINES, lines_frame
from pyspark.sql import functions as F

from logtally.operators import lookup as lk
from logtally.operators import rollup
from logtally.operators.logs import FAMILIES, NGINX_ACCESS, parse_family


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_lookup_keeps_two_part_lines_last_wins(spark):
    lookup = lk.app_lookup(lines_frame(spark, LOOKUP_LINES))
    got = {r["app_key"]: r["mapping"] for r in lookup.collect()}
    assert got == {"shop": "web=retail", "pay": "billing=finance", "crm": "sales", "tri": "a=b=c", "dup": "new=y", "tail": "t=u"}


def test_lookup_rejects(spark):
    rejects = lk.app_lookup_rejects(lines_frame(spark, LOOKUP_LINES + ["", ":::"]))
    got = {r["line_no"]: (r["reason"], r["parts"]) for r in rejects.collect()}
    assert got == {
        5: ("superseded", 2),
        8: ("not_two_parts", 1),
        9: ("not_two_parts", 3),
        10: ("not_two_parts", 1),
        11: ("not_two_parts", 1),
        12: ("not_two_parts", 0),
    }


def test_hierarchy_owner_names(spark):
    h = lk.app_hierarchy(lk.app_lookup(lines_frame(spark, LOOKUP_LINES)))
    got = {r["app_key"]: tuple(r)[2:] for r in h.collect()}
    assert got["shop"] == ("web", "retail", "retail", "retail", "web", "retail", "web")
    assert got["crm"] == (None, None, "sales", "crm", "crm", "sales", "sales")


def test_daily_counts_golden(spark, make_records):
    records = make_records(LOG_LINES)
    lookup = lk.app_lookup(lines_frame(spark, LOOKUP_LINES))
    got = rollup.daily_counts(records, lookup).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, EXPECTED_COUNTS))


def test_rejects_golden(spark, make_records):
    records = make_records(LOG_LINES)
    q = rollup.quarantine(records).collect()
    got = sorted(((r["offset"] + 1, r["family"], r["reject_reason"]) for r in q), key=repr)
    assert got == sorted(EXPECTED_REJECTS, key=repr)


def test_copies_count_once(spark, make_records):
    records = make_records(LOG_LINES)
    doubled = records.unionByName(records)
    lookup = lk.app_lookup(lines_frame(spark, LOOKUP_LINES))
    assert _counts(rollup.daily_counts(doubled, lookup)) == _counts(rollup.daily_counts(records, lookup))


def test_new_batch_doubles_counts(spark, make_records):
    first = make_records(LOG_LINES)
    second = make_records(LOG_LINES, start_offset=100)
    lookup = lk.app_lookup(lines_frame(spark, LOOKUP_LINES))
    got = {tuple(r)[:-1]: r[-1] for r in rollup.daily_counts(first.unionByName(second), lookup).collect()}
    for row in EXPECTED_COUNTS:
        assert got[row[:-1]] == 2 * row[-1]


def test_routed_equals_counted_plus_rejected(spark, make_records):
    records = make_records(LOG_LINES + [None, "", "x#~#y"])
    from logtally.operators.logs import parse_all

    parsed = parse_all(records)
    counted = rollup.counted_lines(records).count()
    rejected = parsed.where(F.col("reject_reason").isNotNull()).count()
    assert parsed.count() == counted + rejected
    unrouted = rollup.quarantine(records).where(F.col("family").isNull()).count()
    assert unrouted == 3  # heartbeat, null and empty values


def test_nginx_access_reasons_and_nulls(spark, make_records):
    lines = [
        "h#!@!#s#!@!#x#!@!#x#!@!#x#!@!#20181016120000#!@!#x",
        "h#!@!#s#!@!#x#!@!#x#!@!#x#!@!#20181016#!@!#x#!@!#200",
        "h#!@!#s#!@!#x#!@!#x#!@!#x#!@!##!@!#x#!@!##!@!#z",
    ]
    rows = {r["offset"]: r for r in parse_family(make_records(lines), NGINX_ACCESS).collect()}
    assert rows[0]["reject_reason"] == "too_few_fields" and rows[0]["app"] is None
    assert rows[1]["reject_reason"] == "short_time" and rows[1]["detail"] == "200" and rows[1]["atdate"] is None
    assert rows[2]["reject_reason"] == "empty_status" and rows[2]["detail"] is None and rows[2]["app"] == "s"


def test_no_lookup_falls_back_to_names(spark, make_records):
    records = make_records(LOG_LINES)
    empty = spark.createDataFrame([], "app_key string, mapping string")
    rows = rollup.daily_counts(records, empty).collect()
    for r in rows:
        assert r["collation_name"] == r["app_name"]
        if r["family"].startswith("nginx"):
            assert r["collation_sum_name"] == r["app_name"]


def test_every_family_has_a_spec():
    assert [f.name for f in FAMILIES] == ["java_error", "php_error", "nginx_error", "nginx_access"]
