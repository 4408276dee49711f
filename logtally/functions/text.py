"""String column expressions with the semantics of the log formats.

The log producers split lines the way ``java.lang.String.split`` does: the
delimiter is literal text matched left to right without overlaps, and trailing
empty fields are dropped (an empty input still gives one empty field).  Spark's
``split`` keeps trailing empty fields, so the helpers here add that last step
while staying inside whole-stage code generation wherever possible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what Java's String.trim() removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def literal_pattern(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    if not text:
        raise ValueError("delimiter must not be empty")
    return "".join(f"\\x{{{ord(c):x}}}" for c in text)


def decode_utf8(col: Column | str) -> Column:
    """Binary Kafka key or value as UTF-8 text; null stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def raw_split(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter keeping every field, trailing empties included."""
    return F.split(col, literal_pattern(delimiter), -1)


def has_fields(parts: Column, n: int) -> Column:
    """True when ``parts`` (from :func:`raw_split`) holds at least ``n`` fields once
    trailing empty fields are dropped.

    That holds exactly when some field at 0-based index ``n - 1`` or later is
    non-empty, which ``slice`` and ``array_join`` answer without a lambda.
    """
    if n <= 0:
        return parts.isNotNull()
    if n == 1:
        # No delimiter found gives the whole input as one field, even when empty.
        return (F.size(parts) == 1) | (F.length(F.array_join(parts, "")) > 0)
    return F.length(F.array_join(F.slice(parts, n, F.size(parts)), "")) > 0


def field(parts: Column, index: int) -> Column:
    """0-based field of a split line, null when out of range."""
    return F.get(parts, index)


def java_split_char(col: Column, delimiter: str) -> Column:
    """Split on a single-character delimiter and drop trailing empty fields.

    A run of trailing delimiters is removed first (one character cannot overlap
    itself, so this equals dropping trailing empty fields); an input made only of
    delimiters gives no fields and an empty input gives one empty field.
    """
    if len(delimiter) != 1:
        raise ValueError("java_split_char takes one character; use java_split")
    pattern = literal_pattern(delimiter)
    stripped = F.regexp_replace(col, pattern + "+\\z", "")
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def java_split(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter of any length and drop trailing empty fields.

    Multi-character delimiters can overlap themselves (``a#@#@#`` splits into
    ``a`` and ``@#``), so the trailing fields are found on the split array.
    """
    if len(delimiter) == 1:
        return java_split_char(col, delimiter)
    parts = raw_split(col, delimiter)
    first_filled_from_end = F.array_position(
        F.transform(F.reverse(parts), lambda x: x != F.lit("")), True
    )
    keep = F.when(first_filled_from_end == 0, F.lit(0)).otherwise(
        F.size(parts) - first_filled_from_end + 1
    )
    return F.when(col == F.lit(""), F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def day_prefix(time: Column) -> Column:
    """First 8 characters of a time field when it is longer than 8, else null."""
    return F.when(F.length(time) > 8, F.substring(time, 1, 8))


def status_class(status: Column) -> Column:
    """First character of an HTTP status followed by ``00``, unvalidated."""
    return F.concat(F.substring(status, 1, 1), F.lit("00"))


def trim_control(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, controls)."""
    return F.trim(col, F.lit(CONTROL_AND_SPACE))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_millis(ms: Column) -> Column:
    """Calendar date in UTC of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))
