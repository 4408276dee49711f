"""Repeatable hash buckets, computable by any SQL engine that has MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_percent(text: Column, modulo: int = 100) -> Column:
    """The first 8 hex digits of MD5(text) read as an integer, modulo ``modulo``."""
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(modulo))
