import datetime as dt

from pyspark.sql import functions as F
from logtally.operators import words as wd


def test_tokenize_cases(spark, make_records):
    values = ["a b a", " a  A  ", "", "  ", "a\tb", None, "Café café CAFÉ Café"]
    rows = wd.tokenize(make_records(values)).collect()
    by_offset = {}
    for r in rows:
        by_offset.setdefault(r["offset"], []).append((r["pos"], r["word"]))
    assert sorted(by_offset[0]) == [(1, "a"), (2, "b"), (3, "a")]
    assert sorted(by_offset[1]) == [(1, ""), (2, "a"), (3, ""), (4, "A")]
    assert by_offset[2] == [(1, "")]
    assert 3 not in by_offset and 5 not in by_offset
    assert by_offset[4] == [(1, "a\tb")]
    counts = {r["word"]: r["count"] for r in wd.word_counts(wd.tokenize(make_records(values[-1:]))).collect()}
    assert len(counts) == 4


def test_sliding_window_example(spark, make_records):
    base = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    recs = make_records(["a b", "a", "b", "a"], start_ts=base)
    # made-up times 1, 6, 11 and 16 seconds after a multiple of 5
    times = [1, 6, 11, 16]
    recs = recs.withColumn(
        "timestamp",
        F.element_at(F.array(*[F.lit(base + dt.timedelta(seconds=t)) for t in times]), (F.col("offset") + 1).cast("int")),
    )
    got = {}
    counted = wd.window_counts(recs, "15 seconds", "5 seconds").select(
        (F.unix_seconds("window_start") - F.lit(int(base.timestamp()))).alias("start"), "word", "count"
    )
    for r in counted.collect():
        got[(r["start"], r["word"])] = r["count"]
    expected = {
        (-10, "a"): 1, (-10, "b"): 1, (-5, "a"): 2, (-5, "b"): 1, (0, "a"): 2, (0, "b"): 2,
        (5, "a"): 2, (5, "b"): 1, (10, "a"): 1, (10, "b"): 1, (15, "a"): 1,
    }
    assert got == expected


def test_each_row_in_three_windows(spark, make_records):
    recs = make_records(["w"] * 20)
    total = wd.window_counts(recs, "15 seconds", "5 seconds").agg(F.sum("count")).first()[0]
    assert total == 60
    tumbling = wd.window_counts(recs, "5 seconds", None).agg(F.sum("count")).first()[0]
    assert tumbling == 20


def test_preview_order(spark, make_records):
    recs = make_records(["b a", "é z", "A"])
    rows = wd.preview(wd.window_counts(recs, "15 seconds", "5 seconds"), 10).collect()
    keys = [(r["window_start"], r["word"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1].encode("utf-8")))
    assert len(rows) == 10
