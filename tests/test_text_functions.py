from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions import day_prefix, has_fields, java_split, java_split_char, raw_split, status_class, trim_control


def java_split_ref(s: str, d: str) -> list[str]:
    """String.split with a literal delimiter: trailing empty fields dropped,
    an empty input still one empty field."""
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_examples(spark):
    cases = ["a#@#@#", "#@#a", "a#@##@#", "#@#", "", "abc", "a#@#b#@#", "#@##@#x#@#"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = df.select("s", java_split(F.col("s"), "#@#").alias("p")).collect()
    for row in got:
        assert row["p"] == java_split_ref(row["s"], "#@#"), row["s"]


def test_split_char_examples(spark):
    cases = ["a b a", " a  A  ", "", "  ", "a\tb", "a:", "::", "a:b:", "a:b:c", "x \n"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    for d in [" ", ":"]:
        got = df.select("s", java_split_char(F.col("s"), d).alias("p")).collect()
        for row in got:
            assert row["p"] == java_split_ref(row["s"], d), (row["s"], d)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="#@~!x ", max_size=12), min_size=1, max_size=30))
def test_split_matches_java_split_model(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    markers = ["#@#", "#~@~#", "#~#", "#!@!#"]
    cols = [java_split(F.col("s"), m).alias(f"p{i}") for i, m in enumerate(markers)]
    cols += [raw_split(F.col("s"), m).alias(f"r{i}") for i, m in enumerate(markers)]
    cols += [java_split_char(F.col("s"), " ").alias("sp")]
    for row in df.select("s", *cols).collect():
        s = row["s"]
        for i, m in enumerate(markers):
            ref = java_split_ref(s, m)
            assert row[f"p{i}"] == ref
            assert row[f"r{i}"] == s.split(m)
        assert row["sp"] == java_split_ref(s, " ")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="#@x", max_size=14), min_size=1, max_size=20), st.integers(1, 6))
def test_has_fields_counts_after_trailing_drop(spark, strings, n):
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    rows = df.select("s", has_fields(raw_split(F.col("s"), "#@#"), n).alias("ok")).collect()
    for row in rows:
        assert row["ok"] == (len(java_split_ref(row["s"], "#@#")) >= n), (row["s"], n)


def test_scalar_helpers(spark):
    df = spark.createDataFrame(
        [("20181016120000", "404", " \tpay\x01 "), ("20181016", "-", "pay"), ("", "", "")],
        "t string, s string, k string",
    )
    rows = df.select(day_prefix(F.col("t")).alias("d"), status_class(F.col("s")).alias("c"), trim_control(F.col("k")).alias("k")).collect()
    assert [r["d"] for r in rows] == ["20181016", None, None]
    assert [r["c"] for r in rows] == ["400", "-00", "00"]
    assert [r["k"] for r in rows] == ["pay", "pay", ""]
