"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their beginnings.  Besides a weight, each term has a
short vector; the products of the vectors score pairs of terms that are harmless apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import row_blocks, text_or_empty
from logtally.llm.words import word_hashes

BEGINNINGS = (5, 6, 7, 8, 9, 10)
BITS = 20


def text_terms(texts: list[str]) -> list[np.ndarray]:
    """The distinct hashed terms of each text."""
    (words, *parts), bounds = word_hashes(texts, BEGINNINGS)
    shift = np.uint64(64 - BITS)
    found = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        terms = np.concatenate([words[a:b], *(p[a:b][p[a:b] > 0] for p in parts)])
        found.append(np.unique((terms >> shift).astype(np.int32)))
    return found


@dataclass
class FactorizationMachine:
    """Weights of the terms seen in training; ``terms`` is sorted, others weigh nothing.
    ``values`` says what a term counts for in a text that has it."""

    terms: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, terms: np.ndarray) -> float:
        """Probability of the label 1."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        at = at[self.terms[at] == terms]
        return 1 / (1 + np.exp(-np.clip(self._raw(at), -30, 30)))

    def _raw(self, at: np.ndarray) -> float:
        x = self.values[at]
        v = self.vectors[at] * x[:, None]
        total = v.sum(0)
        return float(self.bias + self.weights[at] @ x + 0.5 * (total @ total - (v * v).sum()))

    @classmethod
    def train(
        cls,
        rows: list[np.ndarray],
        labels: np.ndarray,
        factors: int = 4,
        epochs: int = 10,
        rate: float = 0.05,
        decay: float = 1e-4,
        prior: float = 60.0,
        margin: float = 0.3,
        positive: float = 4.0,
        seed: int = 7,
    ) -> FactorizationMachine:
        """Logistic loss, one text at a time, with a step size per weight (AdaGrad).

        A term's value is how far its share of texts labelled 1 departs from the overall
        share, on the log-odds scale, after adding ``prior`` texts of the overall share;
        terms within ``margin`` of it are left out.
        Texts labelled 1 are the fewer and weigh ``positive`` times as much.
        """
        terms, count = np.unique(np.concatenate([*rows, np.zeros(1, np.int32)]), return_counts=True)
        ones, of_ones = np.unique(np.concatenate([*(r for r, y in zip(rows, labels, strict=True) if y), np.zeros(1, np.int32)]), return_counts=True)
        toxic = np.zeros(len(terms))
        toxic[np.searchsorted(terms, ones)] = of_ones
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        odds = np.log((toxic + prior * share) / (np.maximum(count - toxic, 0) + prior * (1 - share))) - np.log(share / (1 - share))
        kept = np.flatnonzero(np.abs(odds) > margin)
        if not len(kept):
            kept = np.zeros(1, np.int64)
        terms, values = terms[kept], np.maximum(np.abs(odds[kept]) - margin, 0).astype(np.float32)

        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.01, (len(terms), factors)).astype(np.float32)
        model = cls(terms, values, np.zeros(len(terms), np.float32), vectors, float(np.log(share / (1 - share))))
        found = [np.searchsorted(terms, np.intersect1d(r, terms, assume_unique=True)) for r in rows]
        seen_w, seen_v = np.full(len(terms), 1e-2, np.float32), np.full((len(terms), factors), 1e-1, np.float32)
        seen_b = 1e-2
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                at = found[i]
                error = 1 / (1 + np.exp(-np.clip(model._raw(at), -30, 30))) - labels[i]
                error *= positive if labels[i] else 1.0
                x = values[at]
                v = model.vectors[at] * x[:, None]
                step_w = error * x + decay * model.weights[at]
                step_v = error * x[:, None] * (v.sum(0) - v) + decay * model.vectors[at]
                seen_w[at] += step_w**2
                seen_v[at] += step_v**2
                seen_b += error**2
                model.weights[at] -= rate * step_w / np.sqrt(seen_w[at])
                model.vectors[at] -= rate * step_v / np.sqrt(seen_v[at])
                model.bias -= rate * error / np.sqrt(seen_b)
        return model


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 10_000
) -> FactorizationMachine:
    """Train on the texts that ``labels`` covers: at most ``max_rows``, those with the
    smallest hashed ids.

    The ids are picked before any text is read.  An id with several labels has the greatest
    of them, and null labels are left out; a null text is empty.  With no rows the model
    gives every text one half.
    """
    given = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    order = [F.xxhash64("id"), "id"]
    chosen = given.orderBy(*order).limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_blocks(batches, "text"):
            packed = [t.tobytes() for t in text_terms(batch.column("text").to_pylist())]
            yield pa.record_batch([pa.array(packed, pa.binary()), batch.column("label"), batch.column("id")], names=["terms", "label", "id"])

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.select("text", "label", "id").mapInArrow(terms, f"terms binary, label int, id {kind}")
    rows = rows.orderBy(*order, "terms").limit(max_rows).toArrow()  # ids may repeat
    rows = rows.sort_by([("id", "ascending"), ("terms", "ascending")])
    return FactorizationMachine.train(
        [np.frombuffer(x, np.int32) for x in rows.column("terms").to_pylist()], rows.column("label").to_numpy().astype(np.float32)
    )


def toxicity(text: Column, model: FactorizationMachine) -> Column:
    """The score of a text column, from 0 to 1.  A null text is empty and gets the model's
    score of an empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = row_blocks(iter([pa.record_batch([texts], names=["text"])]), "text")
            scores = [model.score(t) for part in parts for t in text_terms(part.column("text").to_pylist())]
            yield pa.array(scores, pa.float64())

    return score(F.coalesce(text.cast("string"), F.lit("")))
