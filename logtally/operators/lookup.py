"""The owner lookup file: ``app:system=group`` lines mapping an application to
the system that owns it and the group above that system."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions import java_split_char

NOT_TWO_PARTS = "not_two_parts"
SUPERSEDED = "superseded"


def lookup_parts(lookup_lines: DataFrame) -> DataFrame:
    """``line_no, line`` plus the ``:``-separated parts and their count."""
    return lookup_lines.select(
        "line_no", "line", java_split_char(F.col("line"), ":").alias("parts")
    ).withColumn("n_parts", F.size("parts"))


def app_lookup(lookup_lines: DataFrame) -> DataFrame:
    """One mapping per app key: lines of exactly two parts, the largest line
    number winning.  Nothing is trimmed."""
    kept = lookup_parts(lookup_lines).where(F.col("n_parts") == 2).select(
        F.col("parts")[0].alias("app_key"), F.col("parts")[1].alias("mapping"), "line_no"
    )
    return kept.groupBy("app_key").agg(
        F.max_by("mapping", "line_no").alias("mapping"), F.max("line_no").alias("line_no")
    )


def app_lookup_rejects(lookup_lines: DataFrame) -> DataFrame:
    """Lines the loader ignores: not two parts, or replaced by a later line."""
    parts = lookup_parts(lookup_lines)
    winners = app_lookup(lookup_lines).select("line_no")
    ignored = parts.join(winners, "line_no", "left_anti")
    return ignored.select(
        "line_no",
        "line",
        F.when(F.col("n_parts") != 2, F.lit(NOT_TWO_PARTS)).otherwise(F.lit(SUPERSEDED)).alias("reason"),
        F.col("n_parts").cast("int").alias("parts"),
    )


def app_hierarchy(lookup: DataFrame) -> DataFrame:
    """System and group of each app key, and the owner names each family stores.

    A mapping of exactly two ``=`` parts is ``system=group``.  Other mappings
    keep no hierarchy; the families then fall back to the mapping or the app
    key, each in its own way.  Pairs are (collation_sum_name, collation_name).
    """
    parts = java_split_char(F.col("mapping"), "=")
    with_parts = lookup.select("app_key", "mapping", parts.alias("_m"))
    two = F.size("_m") == 2
    system = F.when(two, F.col("_m")[0])
    group = F.when(two, F.col("_m")[1])
    return with_parts.select(
        "app_key",
        "mapping",
        system.alias("system_name"),
        group.alias("group_name"),
        F.when(two, group).otherwise(F.col("mapping")).alias("error_owner"),
        F.when(two, group).otherwise(F.col("app_key")).alias("nginx_error_sum"),
        F.when(two, system).otherwise(F.col("app_key")).alias("nginx_error_name"),
        F.when(two, group).otherwise(F.col("mapping")).alias("nginx_access_sum"),
        F.when(two, system).otherwise(F.col("mapping")).alias("nginx_access_name"),
    )
