"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with a period that no neighbouring word extends.  Every run
contains a Lyndon word as long as its period, at a place where that word is the longest Lyndon
word to start there, in one order of the words or in the reverse order.  The first phase of
Baier's suffix sorting finds these words: it groups places until each group shares its longest
Lyndon word.  A run of three periods or more holds its word twice in a row; the equal stretches
around both copies are extended to both sides, which gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import row_blocks, text_or_empty
from logtally.llm.words import BASE, mixed

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_groups(ranks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The length of the longest Lyndon word that starts at each place, and a number that
    places share if and only if they share that word.

    ``ranks`` numbers the different words from 0 without gaps.  Places start grouped by their
    first word.  Groups are taken from the highest down.  Each member adds its Lyndon word to
    the closest place on its left that is in a lower group; places of a group that grow alike
    leave it for a new one just above.
    """
    n, groups = len(ranks), max(ranks) + 1
    group, length = list(ranks), [1] * n
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, g in enumerate(ranks):
        members[g].append(i)
    lower, higher = list(range(-1, groups - 1)), list(range(1, groups + 1))
    higher[-1] = -1
    # the places not yet taken, linked in order
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    current = groups - 1
    while current >= 0:
        grown: dict[int, int] = {}
        size = 0
        for i in members[current]:
            if group[i] == current:
                a, b = left[i], right[i]
                if b < n:
                    left[b] = a
                if a >= 0:
                    right[a] = b
                    grown[a] = grown.get(a, 0) + 1
                size = length[i]
        leaving: dict[tuple[int, int], list[int]] = {}
        for i, times in grown.items():
            leaving.setdefault((times, group[i]), []).append(i)
            length[i] += times * size
        for times, old in sorted(leaving, reverse=True):
            new, above = len(members), higher[old]
            members.append(leaving[times, old])
            lower.append(old)
            higher.append(above)
            higher[old] = new
            if above >= 0:
                lower[above] = new
            for i in members[new]:
                group[i] = new
        members[current] = []
        current = lower[current]
    return np.array(length), np.array(group)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` share from their start on."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        differ = a[at : at + step][: n - at] != b[at : at + step][: n - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def all_runs(ranks: np.ndarray) -> set[tuple[int, int, int]]:
    """Start, length and period of every run of at least three periods."""
    n, found = len(ranks), set()
    for order in (ranks, ranks.max() - ranks):
        length, group = lyndon_groups(order.tolist())
        place = np.arange(n)
        follower = np.minimum(place + length, n - 1)
        squares = (place + length < n) & (group[follower] == group)
        leader = np.maximum(place - length, 0)
        first = squares & ~((place >= length) & (group[leader] == group))
        for i in np.flatnonzero(first).tolist():
            p = int(length[i])
            start = i - _common(ranks[:i][::-1], ranks[: i + p][::-1])
            stop = i + p + _common(ranks[i:], ranks[i + p :])
            if stop - start >= 3 * p:
                found.add((start, stop - start, p))
    return found


def text_runs(words: list[bytes], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Runs of at least ``min_words`` words and ``min_repeats`` periods, by start, then period.

    All words of such a run lie in short phrases that occur twice in it, so only stretches
    of repeated phrases are searched.
    """
    phrase = 1 + min_words * (min_repeats - 2) // min_repeats
    if len(words) < min_words:
        return []
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    if len(known) == len(words):
        return []
    hashes = mixed(codes.astype(np.uint64) + np.uint64(1))
    count = len(words) - phrase + 1
    phrases = np.zeros(count, np.uint64)
    for k in range(phrase):
        phrases = phrases * np.uint64(BASE) + hashes[k : k + count]
    order = np.argsort(phrases)
    same = np.flatnonzero(phrases[order[1:]] == phrases[order[:-1]])
    if not len(same):
        return []
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.unique(np.concatenate([order[same], order[same + 1]]))
    edges[repeated] += 1
    edges[repeated + phrase] -= 1
    bounds = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False, append=False))
    runs = []
    for start, stop in zip(bounds[::2].tolist(), bounds[1::2].tolist(), strict=True):
        if stop - start >= min_words:
            ranks = np.unique(codes[start:stop], return_inverse=True)[1]
            runs += [(start + s, n, p) for s, n, p in all_runs(ranks) if n >= max(min_words, min_repeats * p)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """The id, ``runs`` and ``collapsed`` of every text.

    ``runs`` lists start, length and period, in words from 0, of each run of at least ``min_words``
    words and ``min_repeats`` (3 or more) periods, by start, then period.  ``collapsed`` is
    the text with only the first period of every run, its words joined by one space.  Words
    are separated by ASCII white space and compared exactly.

    One row comes back per input row, repeated rows included.  A null text is empty and has
    no runs.  Other columns of ``docs`` are ignored, whatever their names.
    """
    if min_repeats < 3:
        raise ValueError("only runs of at least three periods are found")
    given = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            runs, collapsed = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = text.split()
                found = text_runs(words, min_words, min_repeats)
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                collapsed.append(b" ".join(words))
            columns = [batch.column("id"), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, names=["id", "runs", "collapsed"])

    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return given.mapInArrow(run, schema).withColumnRenamed("id", id_col)
