"""Removal of long byte strings that occur more than once in a corpus.

A string's starting places are ranked by ever longer prefixes, and only places that share
their rank with another go on to the next length.  Ranking every byte of a corpus would
move many times its size, so the first two rounds rank blocks of starts: all starts whose
window has the same least-hashed place, the anchor.  Equal strings have equal anchors.

1. Blocks are ranked by the stretch behind the anchor that all their strings contain.
2. Those that share it are ranked by everything that their strings cover together; equal
   blocks repeat as a whole.
3. Where only some strings of a block may repeat, around the edges of repeats, the block is
   cut into small pieces, which go through the same two steps, and those at last into
   single starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import join_groups, row_blocks, stored, text_or_empty
from logtally.llm.words import BASE, INVERSE, mixed

LENGTH = 400
GRAM = 16
SEGMENT = 1 << 17
PIECES = (16, 1)  # starts in a piece, round by round
_VALUE = np.random.default_rng(67).integers(1, 1 << 63, 256, np.uint64)
COLUMNS = ["key", "anchor", "first", "last", "alone", "core", "whole"]
SCHEMA = "key bigint, anchor int, first int, last int, alone boolean, core bigint, whole bigint"
LOW = np.uint64((1 << 20) - 1)


class Hasher:
    """Hashes of any stretch of up to ``size`` bytes from running sums."""

    def __init__(self, size: int):
        steps = np.full(size + 1, BASE, np.uint64)
        back = np.full(size + 1, INVERSE, np.uint64)
        steps[0] = back[0] = 1
        self.up, self.down = np.cumprod(steps), np.cumprod(back)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * self.up[: len(data)])])

    def stretch(self, sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((sums[stop] - sums[start]) * self.down[start] + (stop - start).astype(np.uint64))


def _anchors(hasher: Hasher, sums: np.ndarray, starts: int, window: int) -> np.ndarray:
    """For each of the first ``starts`` places, the place with the least hash in the window
    from there on; the last of several."""
    n = starts + window - 1
    at = np.arange(n)
    least = mixed((sums[GRAM : GRAM + n] - sums[:n]) * hasher.down[:n]) & ~LOW | (LOW - at.astype(np.uint64))
    width = 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (LOW - (least & LOW)).astype(np.int64)


def _segments(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(offset, bytes, number of starts) of parts that hold every start's whole string."""
    total = len(data) - length + 1
    for at in range(0, total, SEGMENT):
        starts = min(SEGMENT, total - at)
        yield at, data[at : at + starts + length - 1], starts


def _blocks(docs: DataFrame, length: int) -> DataFrame:
    """One row per block: its text's ``key``, its ``anchor``, ``first`` and ``last`` start, and
    hashes of the stretch all its strings contain and of all they cover."""
    window = length * 5 // 8

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(SEGMENT + length)
        for batch in row_blocks(batches, "text"):
            found: list[tuple[np.ndarray, ...]] = []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for at, part, starts in _segments(np.frombuffer(text, np.uint8), length):
                    sums = hasher.sums(part)
                    anchor = _anchors(hasher, sums, starts, window)
                    first = np.flatnonzero(np.diff(anchor, prepend=-1))
                    last = np.append(first[1:], starts) - 1
                    held = anchor[first]
                    core = hasher.stretch(sums, held, held + length - window + 1)
                    whole = mixed(hasher.stretch(sums, first, last + length) + (held - first).astype(np.uint64))
                    found.append((np.full(len(first), i), held + at, first + at, last + at, core, whole))
            if found:
                row, *places, core, whole = (np.concatenate(x) for x in zip(*found, strict=True))
                columns = [batch.column("key").take(pa.array(row)), *(pa.array(x.astype(np.int32)) for x in places)]
                columns += [pa.array(np.ones(len(row), bool)), *(pa.array(x.astype(np.int64)) for x in (core, whole))]
                yield pa.record_batch(columns, names=COLUMNS)

    return docs.select("key", "text").mapInArrow(run, SCHEMA)


def _pieces(docs: DataFrame, size: int, length: int) -> DataFrame:
    """Cut the blocks in ``parts`` of each text into pieces of ``size`` starts, counted from
    the anchor, and hash those like blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(SEGMENT + length)
        for batch in row_blocks(batches, "text", 1 << 19):
            rows = zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("parts").to_pylist(), strict=True)
            for key, text, parts in rows:
                data = np.frombuffer(text, np.uint8)
                found = []
                for part in parts:
                    begin, end, anchor = part["first"], part["last"], part["anchor"]
                    sums = hasher.sums(data[begin : end + length])
                    grid = np.arange((begin - anchor) // size, (end - anchor) // size + 1) * size + anchor - begin
                    first, last = np.maximum(grid, 0), np.minimum(grid + size - 1, end - begin)
                    core = hasher.stretch(sums, grid + size - 1, grid + length)
                    whole = mixed(hasher.stretch(sums, first, last + length) + (first - grid).astype(np.uint64))
                    found.append((np.full(len(grid), anchor), first + begin, last + begin, np.full(len(grid), part["alone"]), core, whole))
                anchor, first, last, alone, core, whole = (np.concatenate(x) for x in zip(*found, strict=True))
                columns = [np.full(len(core), key, np.int64), *(x.astype(np.int32) for x in (anchor, first, last)), alone, *(x.astype(np.int64) for x in (core, whole))]
                yield pa.record_batch([pa.array(x) for x in columns], names=COLUMNS)

    return docs.select("key", "text", "parts").mapInArrow(run, SCHEMA)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere
    else in the corpus, the same text included.

    Returns one row per input row: the id, ``n_bytes`` of the text in UTF-8, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.  All strings are
    judged on the input.  Matches do not cross texts.  A null text is empty; texts shorter
    than ``length`` stay whole.  Repeated rows repeat each other.  Other columns are
    ignored, whatever their names.
    """
    given = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    given = given.withColumn("key", F.xxhash64("id", "text"))
    blocks, repeated = _blocks(given, length), []
    for size in (*PIECES, None):
        blocks = stored(blocks, "blocks")
        shared = blocks.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed")).where("n > 1")
        blocks = join_groups(blocks, shared, "core", "n", blocks.count()).drop("n")
        if size:
            blocks = stored(blocks, "blocks")
            classes = blocks.groupBy("core", "whole", "mixed").agg(
                F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "anchor", "alone")).alias("one")
            )
            # a block that repeats as a whole still shows which strings of others repeat
            edges = classes.where("mixed").select("one.key", F.struct("one.first", "one.last", "one.anchor", (F.col("one.alone") & (F.col("n") == 1)).alias("alone")).alias("part"))
            parts = edges.groupBy("key").agg(F.collect_list("part").alias("parts"))
            whole = join_groups(blocks, classes.where("n > 1").select("core", "whole", "n"), ["core", "whole"], "n", blocks.count())
            blocks = _pieces(given.join(parts, "key"), size, length)
        else:
            whole = blocks
        repeated.append(whole.where("alone").select("key", "first", "last"))
    runs = reduce(DataFrame.union, repeated).distinct().groupBy("key").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            sizes, removed, spans, kept = [], [], [], []
            columns = (batch.column("text").cast(pa.binary()), batch.column("first"), batch.column("last"))
            for text, first, last in zip(*(c.to_pylist() for c in columns), strict=True):
                change = np.zeros(len(text) + 1, np.int32)
                if first:
                    np.add.at(change, first, 1)
                    np.add.at(change, np.array(last) + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone, prepend=False) & gone).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            new = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.record_batch([batch.column("id"), *new, pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = given.schema["id"].dataType.simpleString()
    marked = given.join(runs, "key", "left").select("id", "text", "first", "last")
    return marked.mapInArrow(run, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)
