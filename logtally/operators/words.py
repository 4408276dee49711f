"""Words of free-text messages: tokenizing, counting and time windows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import decode_utf8, java_split_char

RECORD_KEY = ["topic", "partition", "offset"]


def tokens(text, delimiter: str = " "):
    """Words of a line split on a single character, trailing empty words
    dropped; an empty line is one empty word and a null line has none."""
    return F.coalesce(java_split_char(text, delimiter), F.array().cast("array<string>"))


def tokenize(records: DataFrame, delimiter: str = " ", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence with its 1-based position ``pos``."""
    keep = keep if keep is not None else RECORD_KEY
    text = decode_utf8("value") if "value" in records.columns else F.col("text")
    return records.select(*keep, F.posexplode(tokens(text, delimiter)).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("pos"), "word"
    )


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences per distinct word (compared exactly)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _common_slot(length: str, slide: str) -> str:
    """The longest stretch of time that both spans, such as ``15 seconds``, are multiples of."""
    spans = []
    for text in (length, slide):
        number, unit = text.split()
        spans.append(dt.timedelta(**{unit.rstrip("s") + "s": int(number)}) // dt.timedelta(milliseconds=1))
    return f"{math.gcd(*spans)} milliseconds"


def window_counts(
    records: DataFrame,
    length: str = "15 seconds",
    slide: str | None = "5 seconds",
    delimiter: str = " ",
    time_col: str = "timestamp",
) -> DataFrame:
    """Word counts per time window of ``time_col``.

    Windows start at every multiple of ``slide`` since the epoch (UTC); a row
    counts in every window holding its time.  ``slide=None`` gives tumbling
    windows.  Nothing is dropped as late.  Words of sliding windows are counted per
    slot of time first, and each slot's counts then go to the windows that hold it.
    """
    text = decode_utf8("value") if "value" in records.columns else F.col("text")
    slot = F.window(time_col, length if slide is None else _common_slot(length, slide))
    words = records.select(slot.alias("w"), F.explode(tokens(text, delimiter)).alias("word"))
    counts = words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
    if slide is not None:
        slots = counts.select(F.col("w.start").alias("at"), "word", "count")
        placed = slots.select(F.window("at", length, slide).alias("w"), "word", "count")
        counts = placed.groupBy("w", "word").agg(F.sum("count").alias("count"))
    return counts.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "word",
        "count",
    )


def preview(window_rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` window rows by window start, then word (code point order)."""
    return window_rows.orderBy("window_start", "word").limit(n)
