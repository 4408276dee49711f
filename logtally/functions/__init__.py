"""Column expressions shared by the operators."""

from logtally.functions.text import (
    CONTROL_AND_SPACE,
    decode_utf8,
    day_prefix,
    field,
    has_fields,
    java_split,
    java_split_char,
    raw_split,
    status_class,
    trim_control,
    utc_date,
    utc_date_of_millis,
)
from logtally.functions.hashing import md5_percent

__all__ = [
    "CONTROL_AND_SPACE",
    "decode_utf8",
    "day_prefix",
    "field",
    "has_fields",
    "java_split",
    "java_split_char",
    "raw_split",
    "status_class",
    "trim_control",
    "utc_date",
    "utc_date_of_millis",
    "md5_percent",
]
