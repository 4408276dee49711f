"""Near duplicates by weighted MinHash over TF-IDF shingles.

A text is a weighted set of shingles, runs of five words.  A shingle weighs its count in
the text times the mean inverse document frequency of its words.  Improved consistent
weighted sampling draws samples that two texts share as often as their weighted Jaccard
similarity says.  Texts that share a band of samples are compared exactly.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import row_blocks, rows_with_ids, stored, text_or_empty
from logtally.llm.components import connected_components
from logtally.llm.words import mixed, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 12
ROWS = 3
CELLS = 1 << 17
SKETCH_ROWS = 2
ROUNDING = 1e-4
STEP = np.uint64(0xD6E8FEB86659FD93)


def _cells(words: np.ndarray) -> list[np.ndarray]:
    return [((words >> np.uint64(17 * i)) & np.uint64(CELLS - 1)).astype(np.int64) for i in range(SKETCH_ROWS)]


@dataclass
class WordFrequencies:
    """In how many texts words occur, from a count-min sketch of fixed size.

    What a cell holds beyond its share of all words belongs to frequent words; words below
    a thousandth of all texts are alike.
    """

    counts: np.ndarray
    texts: int

    def weights(self, words: np.ndarray) -> np.ndarray:
        """Inverse document frequencies; never 0."""
        mean = self.counts.sum(1) / CELLS
        seen = np.min([row[c] - m for row, c, m in zip(self.counts, _cells(words), mean, strict=True)], axis=0)
        return np.log1p(self.texts / (1 + np.maximum(seen, 0) + self.texts / 1000)).astype(np.float32)


def word_frequencies(docs: DataFrame, text_col: str = "text") -> WordFrequencies:
    """Count the texts that each word occurs in, over all rows of ``docs``."""
    given = docs.select(text_or_empty(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKETCH_ROWS, CELLS), np.int64)
        for batch in row_blocks(batches, "text"):
            (words,), bounds = word_hashes(batch.column("text").to_pylist())
            once = [np.unique(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            for row, cells in zip(counts, _cells(np.concatenate(once)), strict=True):
                row += np.bincount(cells, minlength=CELLS)
            yield pa.record_batch([pa.array([-1]), pa.array([batch.num_rows])], names=["cell", "n"])
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts.ravel()[used])], names=["cell", "n"])

    # -1 stands for the number of texts
    cells = given.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SKETCH_ROWS * CELLS + 1, np.int64)
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    counts, texts = counts[:-1], int(counts[-1])
    return WordFrequencies(counts.reshape(SKETCH_ROWS, CELLS), texts)


def weighted_shingles(texts: list[str], frequencies: WordFrequencies) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of each text, sorted, and their weights.  A text of fewer than
    five words is one shingle; a text without words has none."""
    (words,), bounds = word_hashes(texts)
    weights = frequencies.weights(words)
    n = max(0, len(words) - SHINGLE + 1)
    runs, sums = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    for i in range(SHINGLE):
        runs = runs * STEP + words[i : i + n]
        sums = sums + weights[i : i + n]
    runs, sums = mixed(runs), sums / np.float32(SHINGLE)
    found = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= SHINGLE:
            shingles, first, count = np.unique(runs[a : b - SHINGLE + 1], return_index=True, return_counts=True)
            found.append((shingles, sums[a : b - SHINGLE + 1][first] * count.astype(np.float32)))
        else:
            short = words[a:b]
            whole = np.array([sum(int(w) * int(STEP) ** i for i, w in enumerate(short)) % (1 << 64)] if b > a else [], np.uint64)
            found.append((mixed(whole), weights[a:b].sum(keepdims=True)[: len(whole)]))
    return found


class WeightedSampler:
    """Improved consistent weighted sampling: the draws of a shingle depend on nothing but
    16 bits of its hash, so all texts see the same ones."""

    def __init__(self, samples: int = BANDS * ROWS, seed: int = 17):
        rng = np.random.default_rng(seed)
        shape = (1 << 16, samples)
        self.r = rng.gamma(2, 1, shape).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, shape)).astype(np.float32)
        self.beta = rng.random(shape, np.float32)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hashed sample per draw."""
        best = np.full(self.r.shape[1], np.inf, np.float32)
        drawn = np.zeros(self.r.shape[1], np.uint64)
        columns = np.arange(len(best))
        for at in range(0, len(shingles), 2048):
            part = shingles[at : at + 2048]
            row = (part >> np.uint64(48)).astype(np.int64)
            r, beta = self.r[row], self.beta[row]
            level = np.floor(np.log(weights[at : at + 2048])[:, None] / r + beta)
            value = self.log_c[row] - r * (level - beta + 1)
            least = value.argmin(0)
            value = value[least, columns]
            new = mixed(part[least] + level[least, columns].astype(np.int64).astype(np.uint64) * STEP)
            drawn = np.where(value < best, new, drawn)
            best = np.minimum(best, value)
        return drawn


def signatures(docs: DataFrame, frequencies: WordFrequencies) -> DataFrame:
    """For each row of (id, text): two hashes of its whole shingle set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in row_blocks(batches, "text"):
            whole, bands = [], []
            for shingles, weights in weighted_shingles(batch.column("text").to_pylist(), frequencies):
                if len(shingles):
                    counted = mixed(shingles + np.round(weights * 64).astype(np.uint64))
                    whole.append((int(counted.sum()), int(mixed(counted).sum())))
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for row in sampler.sample(shingles, weights).reshape(BANDS, ROWS).T:
                        keys = mixed(keys * STEP + row)
                    bands.append(keys.astype(np.int64).tolist())
                else:
                    whole.append((None, None))
                    bands.append([])
            first, second = (pa.array([None if x[i] is None else x[i] - (1 << 63) for x in whole], pa.int64()) for i in (0, 1))
            yield pa.record_batch([batch.column("id"), first, second, pa.array(bands, pa.list_(pa.int64()))], names=["id", "a", "b", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, a bigint, b bigint, bands array<bigint>")


def similar_pairs(pairs: DataFrame, texts: DataFrame, frequencies: WordFrequencies, least: float) -> DataFrame:
    """Those of the pairs (u, v) whose weighted Jaccard similarity is at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[object, tuple[np.ndarray, np.ndarray]] = OrderedDict()
        for batch in row_blocks(row_blocks(batches, "text_v"), "text_u"):
            keys, others = batch.column("v").to_pylist(), batch.column("u").to_pylist()
            sets = weighted_shingles(batch.column("text_u").to_pylist(), frequencies)
            kept = []
            for i, (key, (shingles, weights)) in enumerate(zip(keys, sets, strict=True)):
                if key not in recent:
                    recent[key] = weighted_shingles([batch.column("text_v")[i].as_py()], frequencies)[0]
                    if len(recent) > 4:
                        recent.popitem(last=False)
                theirs, their_weights = recent[key]
                _, here, there = np.intersect1d(shingles, theirs, assume_unique=True, return_indices=True)
                shared = float(np.minimum(weights[here], their_weights[there]).sum(dtype=np.float64))
                if shared >= least * (float(weights.sum(dtype=np.float64)) + float(their_weights.sum(dtype=np.float64)) - shared):
                    kept.append(i)
            yield pa.record_batch([pa.array([x[i] for i in kept], batch.schema.field(n).type) for n, x in (("u", others), ("v", keys))], names=["u", "v"])

    kind = pairs.schema["u"].dataType.simpleString()
    both = pairs.join(texts.select(F.col("id").alias("u"), F.col("text").alias("text_u")), "u").join(
        texts.select(F.col("id").alias("v"), F.col("text").alias("text_v")), "v"
    )
    return both.select("u", "v", "text_u", "text_v").mapInArrow(run, f"u {kind}, v {kind}")


def shared_weights(texts: DataFrame, frequencies: WordFrequencies) -> DataFrame:
    """For each of the texts (id, text), its whole weight and that of the shingles which
    other texts among them have too.  The second bounds what any pair can share."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            sets = weighted_shingles(batch.column("text").to_pylist(), frequencies)
            rows = np.repeat(np.arange(len(sets)), [len(x[0]) for x in sets])
            shingles, weights = (np.concatenate([x[i] for x in sets]) for i in (0, 1))
            columns = [batch.column("id").take(pa.array(rows)), pa.array(shingles.astype(np.int64)), pa.array(weights)]
            yield pa.record_batch(columns, names=["id", "shingle", "weight"])

    rows = texts.select("id", "text").mapInArrow(run, f"id {kind}, shingle bigint, weight float")
    # a shingle in one text only names that text; all that is summed of others is their number
    shingles = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id"), F.sum("weight").alias("weight"))
    alone = shingles.where("n = 1").groupBy("id").agg(F.sum("weight").alias("alone"))
    whole = rows.groupBy("id").agg(F.sum("weight").alias("whole"))
    return whole.join(alone, "id", "left").select("id", "whole", (F.col("whole") - F.coalesce("alone", F.lit(0.0))).alias("common"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of every row: the id, ``class_id`` (the least id in the
    class), ``class_size`` and ``kept``, true for the row that stands for its class.

    Texts belong together if a chain of texts links them, each at least ``least`` similar
    to the next.  Texts with equal shingles are one from the start.  In each bucket of texts
    that share a band, all are compared with the most central one.  Texts that this leaves
    apart are then compared with all others of the bucket outside their own class, but for
    pairs whose common shingles cannot weigh enough.  A text
    without words, such as a null or empty one, is a class of its own.  Ids should be unique
    and not null; rows that repeat an id share its class.  Other columns are ignored,
    whatever their names.
    """
    given = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    frequencies = word_frequencies(given)
    marks = stored(signatures(given, frequencies), "signatures")
    same = marks.where("a is not null").groupBy("a", "b").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    same = stored(same, "classes")

    rows = same.select(F.col("first").alias("id"), F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(rows.join(shared, "key"), "buckets")
    central = buckets.groupBy("id").agg(F.sum("n").alias("weight"))
    leaders = buckets.join(central, "id").groupBy("key").agg(F.min(F.struct(-F.col("weight"), F.col("id"))).getField("id").alias("v"))
    first = stored(buckets.join(leaders, "key").where("id != v").select(F.col("id").alias("u"), "v").distinct(), "pairs")
    texts = stored(rows_with_ids(given, buckets.select("id").distinct()), "texts")
    links = stored(similar_pairs(first, texts, frequencies, least), "links")

    classes = connected_components(links)
    placed = stored(
        buckets.join(classes, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")), "buckets"
    )
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("key").agg(F.min(F.struct(-F.col("n"), F.col("component"))).getField("component").alias("main"), F.count("*").alias("parts"))
    split = stored(placed.join(main.where("parts > 1"), "key"), "split")
    bounds = shared_weights(texts.join(split.select("id").distinct(), "id"), frequencies)
    split = split.join(bounds.where(F.col("common") >= (least - ROUNDING) * F.col("whole")), "id")
    split = split.join(same.select(F.col("first").alias("id"), "bands"), "id")
    apart = split.where("component != main").select(
        "key", F.col("id").alias("u"), F.col("component").alias("own"), *(F.col(c).alias(f"{c}_u") for c in ("whole", "common", "bands"))
    )
    most = F.least("common", "common_u")
    rest = (
        apart.join(split, "key")
        .where((F.col("own") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("u") < F.col("id"))))
        .where(most >= (least - ROUNDING) * (F.col("whole") + F.col("whole_u") - most))
        .where(F.col("key") == F.get(F.array_intersect("bands", "bands_u"), 0))  # each pair in its first bucket only
        .select("u", F.col("id").alias("v"))
    )
    rest = rest.join(first, ["u", "v"], "anti").join(first.select(F.col("v").alias("u"), F.col("u").alias("v")), ["u", "v"], "anti")
    more = similar_pairs(stored(rest, "pairs"), texts, frequencies, least)
    classes = connected_components(links.union(more))

    named = same.join(classes.withColumnRenamed("id", "first"), "first", "left").select("a", "b", F.coalesce("component", "first").alias("class_id"))
    placed = marks.select("id", "a", "b").join(named, ["a", "b"], "left").select("id", F.coalesce("class_id", "id").alias("class_id"))
    counts = placed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return placed.join(counts, "class_id").select(
        F.col("id").alias(id_col), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept")
    )
