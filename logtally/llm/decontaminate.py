"""Benchmark passages in a corpus, exact or slightly edited.

A passage of m characters with at most k edits still shares m - q + 1 - kq of its q-grams
with the benchmark text, all near one diagonal.  Counting shared q-grams in overlapping
diagonal bands leaves few places, and a banded alignment settles those.

Benchmark texts are searched whole, and long ones as overlapping passages too, so that a
document which copies only part of one is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from logtally.llm.common import row_blocks, stored, text_or_empty

Q = 8  # less for short texts whose edits leave no shared run of 8 characters
MOST_EDITS = 0.1  # per character of the benchmark text
PASSAGE = 80  # characters; any copied stretch half as long again holds a whole passage
BLOCK_CHARS = 1 << 19
WINDOW = 1 << 18
FILTER_BITS = 22
NO_CHAR = np.uint64(1 << 32)


def _codes(text: str) -> np.ndarray:
    """Code points in lower case, white space as spaces; places stay those of the text."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower()[0] for c in text)
    codes = np.frombuffer(low.encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes[(codes >= 9) & (codes <= 13) | (codes == 160)] = 32
    return codes


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of the q-gram at every place."""
    n = max(0, len(codes) - q + 1)
    total = np.zeros(n, np.uint64)
    for i in range(q):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    return total ^ (total >> np.uint64(29))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + count), one after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def aligned_edits(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text`` starting anywhere in
    [first, first + width) and staying in that band of diagonals; and that stretch."""
    # One number holds the edits so far and, below them, the diagonal where the stretch began.
    diagonals = np.arange(width)
    steps = diagonals * width
    too_many = (len(item) + 1) * width
    places = np.arange(first, first + width + len(item))
    outside = (places < 0) | (places >= len(text))
    near = np.where(outside, NO_CHAR, text[np.clip(places, 0, len(text) - 1)])
    cost = np.where((places[:width] >= 0) & (places[:width] <= len(text)), 0, too_many) + diagonals
    for i, char in enumerate(item):
        part = near[i : i + width]
        moved = cost + width * (part != char) + too_many * (part == NO_CHAR)
        np.minimum(moved[:-1], cost[1:] + width, out=moved[:-1])
        cost = np.minimum.accumulate(moved - steps) + steps
    best = int(cost.argmin())
    edits, began = divmod(int(cost[best]), width)
    return edits, first + began, first + best + len(item)


def _budget(size: int, most_edits: float) -> int:
    return min(int(size * most_edits), size - 1)


def passages(item: object, text: str) -> Iterator[tuple[tuple[object, int, int, bool], str]]:
    """The whole text and, where it is long enough, its passages; each under the item, its
    place in the text and whether it is the whole."""
    yield (item, 0, len(text), True), text
    if len(text) >= PASSAGE * 3 // 2:
        for at in sorted({*range(0, len(text) - PASSAGE, PASSAGE // 2), len(text) - PASSAGE}):
            yield (item, at, at + PASSAGE, False), text[at : at + PASSAGE]


def benchmarks(items: list[tuple[object, str]], most_edits: float = MOST_EDITS) -> list[Benchmark]:
    """The texts by the longest q-gram, of ``Q`` characters at most, that their edits leave whole."""
    groups: dict[int, list[tuple[object, str]]] = {}
    for item in items:
        size = len(item[1])
        groups.setdefault(min(Q, size // (_budget(size, most_edits) + 1)), []).append(item)
    return [Benchmark(group, most_edits, q) for q, group in groups.items()]


class Benchmark:
    """The q-grams of a block of benchmark texts, ready for lookup."""

    def __init__(self, items: list[tuple[object, str]], most_edits: float, q: int):
        self.q = q
        self.ids = [i for i, _ in items]
        self.codes = [_codes(t) for _, t in items]
        size = np.array([len(c) for c in self.codes])
        self.longest = int(size.max())
        self.edits = np.array([_budget(n, most_edits) for n in size.tolist()])
        self.least = size - q + 1 - self.edits * q
        grams = [_grams(c, q) for c in self.codes]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        self.place = np.concatenate([np.arange(len(g)) for g in grams])
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """(item, edits, start, end) of the best place of every benchmark text found."""
        codes = _codes(text)
        found: dict[int, tuple[int, int, int]] = {}
        reach = 2 * self.longest
        for at in range(0, max(1, len(codes) - self.q + 1), WINDOW):
            window = codes[at : at + WINDOW + reach]
            for item, edits, start, end in self._search(window):
                place = (edits, at + start, at + end)
                found[item] = min(found.get(item, place), place)
        for item, (edits, start, end) in found.items():
            yield self.ids[item], edits, start, end

    def _search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        grams = _grams(codes, self.q)
        hits = np.flatnonzero(self.seen[grams >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        real = self.grams[at] == grams[hits]
        hits, at = hits[real], at[real]
        if not len(hits):
            return
        pairs = _ranges(self.first[at], self.count[at])
        item, place, hits = self.item[pairs], self.place[pairs], np.repeat(hits, self.count[at])
        enough = (np.bincount(item, minlength=len(self.ids)) >= self.least)[item]
        item, place, hits = item[enough], place[enough], hits[enough]
        if not len(hits):
            return
        diagonal = hits - place
        half = self.edits[item] + 1
        # any run of `half` diagonals lies inside one of two rows of bands twice as wide
        for shift in (0, 1):
            band = (diagonal + shift * half) // (2 * half)
            _, group, count = np.unique(item * (len(codes) + 2 * self.longest) + band, return_inverse=True, return_counts=True)
            dense = count[group] >= self.least[item]
            keys = np.unique(np.stack([item, band, place])[:, dense], axis=1)
            fresh = np.flatnonzero(np.any(np.diff(keys[:2], axis=1, prepend=-(1 << 60)), axis=0))
            shared = np.diff(np.append(fresh, keys.shape[1]))
            for i, b in keys[:2, fresh[shared >= self.least[keys[0, fresh]]]].T.tolist():
                exact = codes.tobytes().find(self.codes[i].tobytes())
                if exact >= 0 and exact % 8 == 0:
                    yield i, 0, exact // 8, exact // 8 + len(self.codes[i])
                    continue
                edits = int(self.edits[i])
                wide = 2 * (edits + 1)
                fewest, start, end = aligned_edits(self.codes[i], codes, b * wide - shift * (edits + 1) - edits, wide + 2 * edits)
                if fewest <= edits:
                    yield i, fewest, start, end


def _blocks(rows: Iterable, most_chars: int) -> Iterator[list[tuple[object, str]]]:
    block: list[tuple[object, str]] = []
    held = 0
    for row in rows:
        if block and held + len(row["text"]) > most_chars:
            yield block
            block, held = [], 0
        block.append((row["id"], row["text"]))
        held += len(row["text"])
    if block:
        yield block


def leaks(known: list[Benchmark], text: str) -> Iterator[tuple[object, int, int, int, int, int]]:
    """(item, place in it, edits, place in ``text``) of the benchmark texts found in ``text``,
    or of their passages where the whole is not there."""
    found = [place for part in known for place in part.search(text)]
    whole = {key[0] for key, *_ in found if key[3]}
    for (item, first, last, is_whole), edits, start, end in found:
        if is_whole or item not in whole:
            yield item, first, last, edits, start, end


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    most_edits: float = MOST_EDITS,
) -> DataFrame:
    """Every benchmark text that a document contains with at most ``most_edits`` edits per
    character, or else every passage of it: both ids, the place in the benchmark text
    (``item_start``, ``item_end``), ``edits``, and the place in the document (``start``, ``end``).

    Case does not matter and all white space is alike.  The benchmark is a query set: it is
    read in blocks of half a million characters, each of which meets all documents.  The
    driver holds one block at a time; where there are more, the findings of each are written
    before the next is read.  Benchmark texts that are null or shorter than 8 characters match
    nothing; repeated ones give repeated rows.  Null and empty documents contain nothing.
    Other columns are ignored, whatever their names.
    """
    given = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where(F.length("text") >= Q)
    kinds = given.schema["id"].dataType, items.schema["id"].dataType
    places = ["item_start", "item_end", "edits", "start", "end"]
    item_type = to_arrow_type(kinds[1])
    schema = f"id {kinds[0].simpleString()}, item {kinds[1].simpleString()}, " + ", ".join(f"{c} int" for c in places)

    def against(block: list[tuple[object, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = benchmarks([part for item in block for part in passages(*item)], most_edits)
            for batch in row_blocks(batches, "text"):
                ids, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
                rows = [(i, *leak) for i, text in zip(ids, texts, strict=True) for leak in leaks(known, text)]
                if rows:
                    types = [batch.schema.field("id").type, item_type, *[pa.int32()] * len(places)]
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.record_batch(columns, names=["id", "item", *places])

        return given.mapInArrow(run, schema)

    blocks = _blocks(items.toLocalIterator(), BLOCK_CHARS)
    block, following = next(blocks, None), next(blocks, None)
    if following is None:
        found = against(block) if block else docs.sparkSession.createDataFrame([], schema)
    else:
        parts = [stored(against(b), "leaks") for b in chain([block, following], blocks)]
        found = reduce(DataFrame.union, parts)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
