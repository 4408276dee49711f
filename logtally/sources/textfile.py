"""Numbered lines of a small text file, such as the owner lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a text file, numbered from 1 in file order.

    Lines end at ``\\n`` only, so a carriage return before it stays part of the
    line.  The file is read whole into one row to keep its order, which suits
    lookup files of bounded size; large inputs belong in a table or topic.
    An unreadable path raises instead of giving an empty lookup.
    """
    text = spark.read.text(path, wholetext=True)
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    return text.select(F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )
