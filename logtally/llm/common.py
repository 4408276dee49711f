"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.sources.tables import shared_work_dir

FILTER_BITS = 1 << 25
FREQUENT = 1000  # keys with more than this part of all rows are frequent


def text_or_empty(name: str) -> Column:
    """The named text column, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the cluster's shared checkpoint folder and
    read it back: later steps start from the files, whichever executors are lost."""
    path = shared_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_blocks(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``max_bytes``
    together (one row at least), so that work arrays stay small."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(text)).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + (size or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)


def join_groups(rows: DataFrame, groups: DataFrame, keys: str | list[str], size: str, total: int) -> DataFrame:
    """Join ``rows``, ``total`` in number, with ``groups``, which holds each key at most once
    and in ``size`` how many of the rows have it.

    Keys with more than a thousandth of all rows are fewer than a thousand, so they are
    broadcast and their rows stay where they are; only the other rows are shuffled.
    """
    frequent = F.col(size) * FREQUENT > total
    few = F.broadcast(groups.where(frequent))
    others = rows.join(few, keys, "left_anti").join(groups.where(~frequent), keys)
    return rows.join(few, keys).unionByName(others)


def _maybe_among(ids: DataFrame, id_col: str = "id") -> Column:
    """A test of the column ``id_col`` against a Bloom filter of 4 MB over ``ids``: true for each of
    them, and for few other ids, or for more of them the more ids there are."""
    places = lambda name: [F.pmod(F.xxhash64(name, F.lit(seed)), F.lit(FILTER_BITS)) for seed in (1, 2)]
    marks = ids.select(F.explode(F.array(*places("id"))).alias("place")).groupBy((F.col("place") / 64).cast("int").alias("word"))
    words = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow()
    filter_ = np.zeros(FILTER_BITS // 64, np.int64)
    filter_[words.column("word").to_numpy()] = words.column("bits").to_numpy()

    @F.pandas_udf("boolean")
    def maybe(a: pd.Series, b: pd.Series) -> pd.Series:
        first, second = (filter_[x.to_numpy() >> 6] >> (x.to_numpy() & 63) & 1 for x in (a, b))
        return pd.Series((first & second).astype(bool))

    return maybe(*places(id_col))


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``id`` is among ``ids``, which holds each id once.

    A Bloom filter drops most other rows before the join, so that wide rows are shuffled
    only where they are wanted.
    """
    return rows.where(_maybe_among(ids)).join(ids, "id")


def rows_without_ids(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``rows`` whose ``id_col`` is not in the column ``id`` of ``ids``.  Only those that a
    Bloom filter takes for one of them are shuffled to be sure.  Rows without an id stay."""
    maybe = _maybe_among(ids, id_col)
    unsure = rows.where(maybe).join(ids.select(F.col("id").alias(id_col)), id_col, "left_anti")
    return rows.where(~maybe).unionByName(unsure.select(rows.columns))
