"""The physical plans are the ones wanted at scale: pruned scans, a
broadcast lookup join on pre-aggregated rows, no Python in the row path."""

import contextlib
import io
import re

from logtally.plans import logs, offsets, words


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark, sf001):
    text = formatted(logs.log_counts_all(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    scans = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    log_scan = [s for s in scans if "value" in s][0]
    assert "key:" not in log_scan and "timestampType" not in log_scan
    # partial aggregation before every shuffle of log rows
    assert text.count("partial_count") >= 1


def test_word_scan_is_pruned(spark, sf001):
    text = formatted(words.word_count(spark, sf001))
    scan = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text)][0]
    assert "key:" not in scan and "timestampType" not in scan
    assert "PythonUDF" not in text


def test_offsets_read_only_position_columns(spark, sf001):
    text = formatted(offsets.offsets_next(spark, sf001))
    scan = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)[0]
    assert scan == "struct<topic:string,partition:int,offset:bigint>"
