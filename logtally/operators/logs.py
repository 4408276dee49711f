"""Log families: routing by marker, parsing into typed columns, reject reasons.

A log family is described by a small spec; one parser handles all four.  The
marker is both the routing test (a line belongs to every family whose marker it
contains) and the field delimiter.  Fields are numbered from 0 after trailing
empty fields are dropped; extra fields are allowed and ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions import (
    day_prefix,
    decode_utf8,
    field,
    has_fields,
    raw_split,
    status_class,
    trim_control,
)

TOO_FEW_FIELDS = "too_few_fields"
EMPTY_STATUS = "empty_status"
SHORT_TIME = "short_time"
UNROUTED = "unrouted"


@dataclass(frozen=True)
class LogFamily:
    """Where a family keeps its fields.

    ``app_field`` holds the app (Java, PHP) or server (nginx) name; ``detail``
    is the nginx error level taken as is, or the nginx access status reduced to
    its class.  ``trim_key`` says whether the lookup key is the trimmed name.
    """

    name: str
    marker: str
    min_fields: int
    app_field: int
    time_field: int
    trim_key: bool
    level_field: int | None = None
    status_field: int | None = None
    owner_rule: str = "error"


# The four families: name, marker, minimum field count, app/server field,
# time field, whether the lookup key is trimmed, and the detail field.
JAVA_ERROR = LogFamily("java_error", "#@#", 5, 1, 3, False)
PHP_ERROR = LogFamily("php_error", "#~@~#", 5, 1, 3, True)
NGINX_ERROR = LogFamily("nginx_error", "#~#", 6, 5, 1, True, level_field=2, owner_rule="nginx_error")
NGINX_ACCESS = LogFamily("nginx_access", "#!@!#", 8, 1, 5, True, status_field=7, owner_rule="nginx_access")

FAMILIES: tuple[LogFamily, ...] = (JAVA_ERROR, PHP_ERROR, NGINX_ERROR, NGINX_ACCESS)
FAMILY_BY_NAME = {f.name: f for f in FAMILIES}

PARSED_FIELDS = ["app", "lookup_key", "detail", "atdate", "reject_reason"]


def _col(fam: LogFamily, what: str) -> str:
    return f"_{what}_{fam.name}"


def _field_columns(fam: LogFamily, line: Column) -> list[Column]:
    """Step 1: the raw split of a routed line (null when the marker is absent)."""
    return [F.when(line.contains(fam.marker), raw_split(line, fam.marker)).alias(_col(fam, "parts"))]


def _scalar_columns(fam: LogFamily) -> list[Column]:
    """Step 2: the fields the family reads, each computed once per line.

    Keeping them as plain columns (rather than inside the generator of step 3)
    lets whole-stage code generation evaluate each one a single time.
    """
    parts = F.col(_col(fam, "parts"))
    cols = [
        parts.isNotNull().alias(_col(fam, "routed")),
        has_fields(parts, fam.min_fields).alias(_col(fam, "ok")),
        field(parts, fam.app_field).alias(_col(fam, "app")),
        field(parts, fam.time_field).alias(_col(fam, "time")),
    ]
    detail_field = fam.status_field if fam.status_field is not None else fam.level_field
    if detail_field is not None:
        cols.append(field(parts, detail_field).alias(_col(fam, "detail")))
    return cols


def _parsed_struct(fam: LogFamily, with_fields: bool) -> Column:
    """Step 3: parsed fields of one family from the step 2 columns."""
    enough = F.col(_col(fam, "ok"))
    app = F.when(enough, F.col(_col(fam, "app")))
    lookup_key = trim_control(app) if fam.trim_key else app
    time = F.col(_col(fam, "time"))
    reason = F.when(~enough, F.lit(TOO_FEW_FIELDS))
    detail = F.lit(None).cast("string")
    if fam.status_field is not None:
        status = F.col(_col(fam, "detail"))
        empty = status == F.lit("")
        reason = reason.when(empty, F.lit(EMPTY_STATUS))
        detail = F.when(enough & ~empty, status_class(status))
    elif fam.level_field is not None:
        detail = F.when(enough, F.col(_col(fam, "detail")))
    reason = reason.when(F.length(time) <= 8, F.lit(SHORT_TIME))
    atdate = F.when(reason.isNull(), day_prefix(time))
    return F.struct(
        F.lit(fam.name).alias("family"),
        app.alias("app"),
        lookup_key.alias("lookup_key"),
        detail.alias("detail"),
        atdate.alias("atdate"),
        reason.alias("reject_reason"),
        *([F.col(_col(fam, "parts")).alias("fields")] if with_fields else []),
    )


def with_line(records: DataFrame) -> DataFrame:
    """Add the decoded value as ``line`` (kept if already there)."""
    if "line" in records.columns:
        return records
    return records.withColumn("line", decode_utf8("value"))


def _unrouted_struct() -> Column:
    """The row of a record that no family takes."""
    nothing = [F.lit(None).cast("string").alias(c) for c in ["family", *PARSED_FIELDS[:-1]]]
    return F.struct(*nothing, F.lit(UNROUTED).alias("reject_reason"))


def _parse(
    records: DataFrame, families: tuple[LogFamily, ...], keep: list[str], unrouted: bool = False, with_fields: bool = False
) -> DataFrame:
    line = F.col("line")
    split = with_line(records).select(*keep, *[c for f in families for c in _field_columns(f, line)])
    whole = [_col(f, "parts") for f in families] if with_fields else []
    fields = split.select(*keep, *whole, *[c for f in families for c in _scalar_columns(f)])
    tagged = [F.when(F.col(_col(f, "routed")), _parsed_struct(f, with_fields)) for f in families]
    if unrouted:
        tagged.append(F.when(~reduce(or_, [F.col(_col(f, "routed")) for f in families]), _unrouted_struct()))
    exploded = fields.select(*keep, F.explode(F.array(*tagged)).alias("_r")).where(F.col("_r").isNotNull())
    found = ["family", *PARSED_FIELDS, *(["fields"] if with_fields else [])]
    return exploded.select(*keep, *[F.col(f"_r.{c}").alias(c) for c in found])


def parse_valid(records: DataFrame, keep: list[str], families: tuple[LogFamily, ...] = FAMILIES) -> DataFrame:
    """The rows of :func:`parse_all` without a reject reason, and all ``fields`` of the line."""
    return _parse(records, families, keep, with_fields=True).where(F.col("reject_reason").isNull()).drop("reject_reason")


def parse_family(records: DataFrame, fam: LogFamily, keep: list[str] | None = None) -> DataFrame:
    """One row per record whose line holds ``fam``'s marker, with the parsed
    fields ``app, lookup_key, detail, atdate, reject_reason``.

    ``keep`` lists input columns carried through (default topic, partition,
    offset, timestamp).
    """
    keep = keep or ["topic", "partition", "offset", "timestamp"]
    routed = with_line(records).where(F.col("line").contains(fam.marker))
    return _parse(routed, (fam,), keep).drop("family")


def parse_all(
    records: DataFrame,
    families: tuple[LogFamily, ...] = FAMILIES,
    keep: list[str] | None = None,
    unrouted: bool = False,
) -> DataFrame:
    """Route and parse in one pass: one row per record and family whose marker
    the line contains, with a ``family`` column and the parsed fields.

    Each line is scanned once; a family's split runs only for lines holding its
    marker, and every field is computed once before the rows are generated.
    Lines that hold no marker, and null ones, produce no row, or with ``unrouted``
    one row without a family.
    """
    keep = keep or ["topic", "partition", "offset", "timestamp"]
    return _parse(records, families, keep, unrouted)


def route(records: DataFrame, families: tuple[LogFamily, ...] = FAMILIES) -> DataFrame:
    """One row per record and family whose marker occurs in the line; ``line`` kept."""
    src = with_line(records)
    line = F.col("line")
    tags = F.array(*[F.when(line.contains(f.marker), F.lit(f.name)) for f in families])
    return src.select("topic", "partition", "offset", F.explode(tags).alias("family"), "line").where(
        F.col("family").isNotNull()
    )


def matched_families(line: Column, families: tuple[LogFamily, ...] = FAMILIES) -> Column:
    """Names of the families whose marker the line holds, in ascending order."""
    return F.sort_array(
        F.array_compact(F.array(*[F.when(line.contains(f.marker), F.lit(f.name)) for f in families]))
    )


def is_unrouted(line: Column, families: tuple[LogFamily, ...] = FAMILIES) -> Column:
    """True for a null line or one holding no family marker."""
    any_marker = F.lit(False)
    for f in families:
        any_marker = any_marker | line.contains(f.marker)
    return line.isNull() | ~any_marker
