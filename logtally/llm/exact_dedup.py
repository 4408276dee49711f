"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is its bytes read as the digits of a number in some base, modulo
2**61 - 1.  The fingerprint of two joined parts follows from those of the parts, shifted
by the length of the second: fixed chunks are hashed side by side and then combined,
however long the text.  Texts with equal fingerprints are compared chunk by chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import join_groups, row_blocks, rows_with_ids, stored, text_or_empty

MODULUS = (1 << 61) - 1
CHUNK = 1 << 13
SEGMENT = CHUNK << 7
COMPARED_CHUNK = 1 << 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASES = (1_102_302_935_188_462_039, 640_901_437_700_613_917, 1_893_042_517_339_230_101)


class Fingerprinter:
    """Polynomial hashes in one base; :meth:`join` combines those of adjacent parts."""

    def __init__(self, base: int):
        self.base = base
        powers = [1]
        for _ in range(CHUNK - 1):
            powers.append(powers[-1] * base % MODULUS)
        powers = np.array(powers[::-1], np.uint64)
        # halves of 31 bits: sums over a chunk of bytes stay below 2**64
        self.high, self.low = powers >> np.uint64(31), powers & np.uint64((1 << 31) - 1)

    def chunks(self, data: bytes) -> list[tuple[int, int]]:
        """(fingerprint, length) of each chunk, all computed side by side."""
        whole = np.zeros(-(-len(data) // CHUNK) * CHUNK, np.uint64)
        first = len(whole) - len(data)  # the first chunk is the short one
        whole[first:] = np.frombuffer(data, np.uint8)
        rows = whole.reshape(-1, CHUNK)
        sums = zip((rows @ self.high).tolist(), (rows @ self.low).tolist(), strict=True)
        return [(((high << 31) + low) % MODULUS, CHUNK - first * (i == 0)) for i, (high, low) in enumerate(sums)]

    def join(self, left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
        return (left[0] * pow(self.base, right[1], MODULUS) + right[0]) % MODULUS, left[1] + right[1]

    def of(self, data: bytes) -> tuple[int, int]:
        whole = (0, 0)
        for at in range(0, len(data), SEGMENT):
            for part in self.chunks(data[at : at + SEGMENT]):
                whole = self.join(whole, part)
        return whole


def fingerprints(docs: DataFrame, base: int, id_col: str, text_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Fingerprint and byte length of every text without white space, and the text's own length."""
    given = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"), *carry)
    kept = given.drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Fingerprinter(base)
        for batch in row_blocks(batches, "text"):
            texts = batch.column("text")
            found = [hasher.of(x.translate(None, WHITE_SPACE)) for x in texts.cast(pa.binary()).to_pylist()]
            new = [
                pa.array([x[0] for x in found], pa.int64()),
                pa.array([x[1] for x in found], pa.int64()),
                pa.compute.utf8_length(texts).cast(pa.int64()),
            ]
            names = [f.name for f in kept.fields]
            yield pa.record_batch([*(batch.column(n) for n in names), *new], names=[*names, "hash", "n_bytes", "n_chars"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.fields)
    return given.mapInArrow(run, f"{fields}, hash bigint, n_bytes bigint, n_chars bigint")


def _differing_chunk(docs: DataFrame, shared: DataFrame, id_col: str, text_col: str) -> bool:
    """Whether any two texts under one fingerprint differ.  Each chunk's least and
    greatest content meet in a partial aggregation, so copies cost no shuffle."""
    bare = F.regexp_replace(text_or_empty(text_col), r"[\x20\x09-\x0D]+", "").cast("binary")
    texts = rows_with_ids(docs.select(F.col(id_col).alias("id"), bare.alias("bare")), shared)
    chunk = texts.select(
        "hash", "n_bytes", "bare", F.explode(F.sequence(F.lit(0), F.length("bare").cast("int"), F.lit(COMPARED_CHUNK))).alias("at")
    ).select("hash", "n_bytes", "at", F.expr(f"substring(bare, at + 1, {COMPARED_CHUNK})").alias("chunk"))
    ends = chunk.groupBy("hash", "n_bytes", "at").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
    return not ends.where("least != most").isEmpty()


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    bases: Sequence[int] = BASES,
) -> DataFrame:
    """Group texts that are equal but for ASCII white space; one row per input row:
    the id, ``keep_id``, ``group_size``, ``kept`` and the columns named in ``carry``.

    The text with the most characters stays, of equally long ones that with the
    smallest id.  A null text counts as empty, and all empty texts are one group.
    Rows that repeat an id are counted one by one and stay or go together.  If the
    comparison finds different texts under one fingerprint, everything is hashed
    again in the next base.
    """
    for base in bases:
        marks = stored(fingerprints(docs, base, id_col, text_col, carry), "fingerprints")
        groups = marks.groupBy("hash", "n_bytes").agg(
            F.count("*").alias("group_size"), F.min(F.struct(-F.col("n_chars"), F.col("id"))).getField("id").alias("keep_id")
        )
        groups, total = stored(groups, "groups"), marks.count()
        shared = join_groups(marks, groups.where("group_size > 1"), ["hash", "n_bytes"], "group_size", total)
        shared = stored(shared.select("id", "hash", "n_bytes").distinct(), "shared-fingerprints")
        if not _differing_chunk(docs, shared, id_col, text_col):
            return join_groups(marks, groups, ["hash", "n_bytes"], "group_size", total).select(
                F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), *carry
            )
    raise RuntimeError("different texts share a fingerprint in every base given")
